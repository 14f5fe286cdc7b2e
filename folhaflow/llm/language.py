"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.common import extend, held_out, prepare, table, text_bytes

FEATURES = 2048
#: Positions of a text that are turned into features at once.
PIECE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (languages x bits, -1 or 1), one linear classifier per bit, and its weight."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of a text's hashed byte pairs and triples, A-Z lower-cased."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(data) - 2, PIECE):
        part = data[at:at + PIECE + 2].astype(np.uint32)
        pair = part[:-1] * np.uint32(0x9E3779B1) + part[1:] * np.uint32(0x85EBCA77)
        triple = pair[:-1] + part[2:] * np.uint32(0xC2B2AE3D)
        for keys in (pair[: len(triple)] ^ np.uint32(0x27D4EB2F), triple):
            keys = (keys ^ keys >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(keys >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """One codeword per language, far apart from each other.

    Up to five languages get every distinct two-way split as a bit.  More get
    10 log2(n) random splits, the best-separated of 50 draws.
    """
    if n <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=n - 1)][1:]
        return np.array(splits, np.float32).T.reshape(n, -1)
    rng, best, apart = np.random.default_rng(5), None, -1
    for _ in range(50):
        codes = rng.choice(np.float32([-1, 1]), (n, int(10 * np.log2(n))))
        least = int((len(codes[0]) - codes @ codes.T + np.eye(n) * 1e9).min())
        if least > apart:
            best, apart = codes, least
    return best


def fit(languages: list[str], rows: np.ndarray, labels: np.ndarray, steps: int = 300) -> LanguageModel:
    """Fit the bit classifiers together by logistic regression with momentum."""
    codes = codewords(len(languages))
    x = np.hstack([rows * 10, np.ones((len(rows), 1), np.float32)])
    y = codes[labels]
    share = 1 / np.bincount(labels, minlength=len(languages))[labels]
    share = (share / share.sum()).astype(np.float32)[:, None]
    w, move = np.zeros((x.shape[1], codes.shape[1]), np.float32), 0.0
    for _ in range(steps):
        slope = -y / (1 + np.exp(np.clip(y * (x @ w), -30, 30)))
        move = 0.9 * move - 0.3 * (x.T @ (slope * share) + 1e-5 * w)
        w += move
    right = ((x @ w * y > 0) * share).sum(axis=0)
    return LanguageModel(languages, codes, w, np.maximum(2 * right - 1, 0.01).astype(np.float32))


def learn_languages(docs: DataFrame, train_rows: int = 4000) -> LanguageModel:
    """Fit on a bounded sample of the labelled rows: about ``train_rows``, spread evenly over the languages.

    Rows without text or ``lang`` teach nothing, and copies of a text in one
    language count once.  Rows are chosen by a hash of their text, so reruns agree.  Without any row the model knows no language.
    """
    prepare(docs)
    rows = docs.filter("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    languages = sorted(counts)
    each = train_rows / len(languages)
    shares = F.create_map(*(F.lit(v) for lang in languages for v in (lang, min(1.0, each / counts[lang]))))
    drawn = F.pmod("key", F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(text).tobytes() for text in text_bytes(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(made, pa.binary())], names=["lang", "x"])

    sample = sorted((r["lang"], bytes(r["x"])) for r in
                    rows.filter(drawn).dropDuplicates(["lang", "key"]).select("lang", "text").mapInArrow(run, "lang string, x binary").collect())
    present = sorted({lang for lang, _ in sample})
    if not present:
        return learn_languages(docs, train_rows * 10)
    x = np.stack([np.frombuffer(x, np.float32) for _, x in sample])
    return fit(present, x, np.array([present.index(lang) for lang, _ in sample]))


def decode(model: LanguageModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword by weighted logistic loss: its index, its probability, and the runner-up's."""
    margins = np.hstack([x * 10, np.ones((len(x), 1), np.float32)]) @ model.weights
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None]) @ model.trust
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    chance /= chance.sum(axis=1, keepdims=True)
    order = np.sort(chance, axis=1)
    second = order[:, -2] if order.shape[1] > 1 else np.zeros(len(x))
    return chance.argmax(axis=1), order[:, -1], second


def identify_languages(docs: DataFrame, model: LanguageModel, gap: float = 0.1) -> DataFrame:
    """Add ``lang_pred, score, ambiguous`` to every document, from its whole ``text`` alone.

    A null text and one without a letter are ``und`` with score 0, as is every
    text when the model knows no language.  ``ambiguous`` marks texts whose
    two nearest codewords differ by less than ``gap`` in probability.
    """
    shared = prepare(docs).sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        known, n = shared.value, batch.num_rows
        names, scores, unsure = ["und"] * n, [0.0] * n, [False] * n
        texts = list(text_bytes(batch.column("text")))
        told = [i for i, t in enumerate(texts) if known.languages and any(map(str.isalpha, t.decode()))]
        if told:
            best, score, second = decode(known, np.stack([features(texts[i]) for i in told]))
            for i, k, p, q in zip(told, best.tolist(), score.tolist(), second.tolist()):
                names[i], scores[i], unsure[i] = known.languages[k], min(1.0, p), p - q < gap
        return [pa.array(names), pa.array(scores, pa.float64()), pa.array(unsure)]

    return extend(docs, predict, "lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the labelled ones is kept out of training."""
    docs = table(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~held_out("doc_id", 5)))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id", 5).alias("held_out"), "lang_pred", "score", "ambiguous")
