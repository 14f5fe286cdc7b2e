"""Language-model scoring: word counts of the whole corpus and a recurrent network over words and their classes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.common import held_out, prepare, table, text_bytes
from folhaflow.llm.recurrent import Network, Signs

#: Frequent words known to every task, word classes, and documents that give the network its start.
HEAD, CLASSES, FIRST_DOCS = 150_000, 32, 2000
#: Words with weights of their own, and words that the network tells apart within a class.
READ, SLOTS = 4096, 32
#: Numbers of the network in one row while tasks' results are averaged, and tasks averaged together.
PART, TEAM = 8192, 200
#: Tokens that a task gathers before it trains on them, so that a few long texts do not leave most lanes idle.
GATHERED = 4_000_000
#: Smoothing of every count.
ADDED = 0.1
#: The end of a text, counted as a token; no word is empty.
END = b""


@dataclass(frozen=True)
class Words:
    """Frequent words with the sign that the network knows them by, and logs; class 0 holds all other words.

    ``log_in_slot`` is a word's share of its slot, which less frequent words of a class share.
    """

    places: dict[bytes, int]
    signs: np.ndarray
    known: Signs
    log_count: np.ndarray
    log_in_slot: np.ndarray
    log_total: float
    log_rest: float


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over whole texts, A-Z lower-cased, with one end token (the empty word) a text."""
    prepare(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                   names=["word", "n"])

        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                counts.update(text.lower().split())
                counts[END] += 1
                if len(counts) > 300_000:
                    yield out()
                    counts = Counter()
        yield out()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> tuple[Words, int]:
    """The frequent words, ``HEAD`` at most, in classes of about equal weight; and the number of tokens.

    Words are cut off at a count, found from a histogram of its logarithm.
    """
    band = F.floor(F.log2("n") * 16)
    bands = sorted((tuple(r) for r in counts.groupBy(band).agg(F.count("*"), F.sum("n")).collect()), reverse=True)
    tokens, distinct, taken, least = sum(b[2] for b in bands), sum(b[1] for b in bands), 0, None
    for value, words, _ in bands:
        if taken + words > HEAD:
            break
        taken, least = taken + words, value
    head = counts.filter((band >= (least if least is not None else 0)) | (F.col("word") == END)).collect() if bands else []
    head = sorted(((r["n"], bytes(r["word"])) for r in head), key=lambda x: (-x[0], x[1]))
    n = np.array([x[0] for x in head], np.float64)
    ended = np.array([x[1] == END for x in head], bool)
    share = np.cumsum(np.where(ended, 0, n)) / max(1.0, n[~ended].sum())
    classes = np.where(ended, 1, 2 + np.minimum((share * (CLASSES - 2)).astype(int), CLASSES - 3)).astype(np.int32)
    # The most frequent words of each class have a slot and a sign of their own.
    order = np.argsort(classes, kind="stable")
    rank = np.empty(len(head), np.int64)
    rank[order] = np.arange(len(head)) - np.searchsorted(classes[order], classes[order])
    read = (np.arange(len(head)) < READ) | ended
    slots = np.where(read & (rank < SLOTS), rank, SLOTS)
    signs = np.where(read, np.cumsum(read) - 1, read.sum() + classes)
    mass = np.bincount(classes * (SLOTS + 1) + slots, n + ADDED, CLASSES * (SLOTS + 1)).reshape(CLASSES, SLOTS + 1)
    mass[0, SLOTS] = 1
    prior = np.log(np.maximum(mass / np.maximum(mass.sum(axis=1, keepdims=True), 1e-300), 1e-300))
    known = Signs(np.concatenate([classes[read], np.arange(CLASSES)]).astype(np.int32), np.concatenate([slots[read], np.full(CLASSES, SLOTS)]).astype(np.int32),
                  np.where(mass > 0, prior, -1e9).astype(np.float32))
    rest = tokens - n.sum() + ADDED * (distinct - len(n) + 1)
    return Words({x[1]: i for i, x in enumerate(head)}, np.append(signs, read.sum()).astype(np.uint16), known,
                 np.append(np.log10(n + ADDED), 0), np.append(np.log10((n + ADDED) / mass[classes, slots]), 0),
                 float(np.log10(tokens + ADDED * (distinct + 1))), float(np.log10(rest))), int(tokens)


def places(words: Words, text: bytes) -> tuple[list[bytes], np.ndarray]:
    """Places of a text's tokens among the frequent words (-1: none), and the tokens that have none."""
    tokens = [*text.lower().split(), END]
    found = np.fromiter(map(words.places.get, tokens, repeat(-1)), np.int32, len(tokens))
    return [tokens[i] for i in np.flatnonzero(found < 0).tolist()], found


def train_network(docs: DataFrame, words: Words) -> Network:
    """Train on all ``docs``: a first pass over a small sample, then every task over its own texts.

    The sample (about ``FIRST_DOCS`` documents, chosen by a hash) gives all
    tasks the same start; the network is the mean of what they learn from
    their whole texts, weighted by tokens and averaged in Spark.
    """
    sc = prepare(docs).sparkContext
    shared = sc.broadcast(words)
    count = docs.count()
    docs = docs.select("text", F.xxhash64("text").alias("key"))
    drawn = F.pmod("key", F.lit(1_000_000)) < 1_000_000 * min(1.0, FIRST_DOCS / max(1, count))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.signs[places(shared.value, t)[1]].tobytes() for t in text_bytes(batch.column(0))]
            yield pa.record_batch([pa.array(found, pa.binary())], names=["signs"])

    first = sorted(bytes(r[0]) for r in docs.filter(drawn).dropDuplicates(["key"]).select("text").mapInArrow(signed, "signs binary").collect())
    network = Network(words.known)
    if first:
        order = np.random.default_rng(1).permutation(len(first))
        sample = [np.frombuffer(first[i], np.uint16).astype(np.int32) for i in order]
        for rate in (0.02, 0.01, 0.005):
            for at in range(0, len(sample), 250):
                network.train(sample[at:at + 250], rate)
    start = sc.broadcast(network.values)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens, texts, size = Network(shared.value.known, values=start.value.copy()), 0, [], 0
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                texts.append(shared.value.signs[places(shared.value, text)[1]])
                size += len(texts[-1])
                if size >= GATHERED:
                    own.train(texts, 0.001)
                    tokens, texts, size = tokens + size, [], 0
        if texts:
            own.train(texts, 0.001)
            tokens += size
        if tokens:
            parts = [own.values[at:at + PART].astype(np.float64) * tokens for at in range(0, len(own.values), PART)]
            yield pa.record_batch([pa.array(np.arange(len(parts))), pa.array(np.full(len(parts), TaskContext.get().partitionId() // TEAM)),
                                   pa.array(np.full(len(parts), tokens)), pa.array(parts, pa.list_(pa.float64()))], names=["part", "team", "tokens", "total"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([row.values.to_numpy() for chunk in table.column("total").chunks for row in chunk], axis=0)
        return pa.table({"part": table.column("part")[:1], "tokens": pa.array([pc.sum(table.column("tokens")).as_py()]),
                         "total": pa.array([total], pa.list_(pa.float64()))})

    shape = "part long, tokens long, total array<double>"
    learnt = docs.select("text").mapInArrow(learn, "part long, team long, tokens long, total array<double>")
    sums = learnt.groupBy("part", "team").applyInArrow(add, shape).groupBy("part").applyInArrow(add, shape).collect()
    values = start.value.copy()
    for r in sums:
        values[r["part"] * PART:(r["part"] + 1) * PART] = np.array(r["total"]) / r["tokens"]
    return Network(words.known, values=values)


def score_documents(docs: DataFrame, train: DataFrame) -> DataFrame:
    """Log10 probability of every whole text under a model learnt from the rows of ``train``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` is the smoothed unigram model.  ``score`` multiplies, for
    each token, the network's probabilities of the word's class and of the word in
    it, both given all of the text before; words that are too rare for that
    share a probability by their counts.  A null or empty text
    is one end token.  Repeated ``doc_id`` values are scored as one document.

    Frequent words are looked up inside the tasks.  The others go to the table
    of counts by a join, so no task holds the vocabulary.
    """
    sc = prepare(docs).sparkContext
    counts = word_counts(train).checkpoint()
    words, tokens = frequent_words(counts)
    shared, network = sc.broadcast(words), train_network(train, words)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                split = [places(known, t) for t in text_bytes(part.column(1))]
                sizes = np.array([len(p) for _, p in split])
                flat = np.concatenate([p for _, p in split])
                logs = network.log_chances([known.signs[p] for _, p in split]) / np.log(10) + known.log_in_slot[flat]
                firsts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, firsts) for x in (flat >= 0, known.log_count[flat], logs.astype(np.float64))]
                rare = np.flatnonzero(flat < 0)
                owner = np.repeat(np.arange(len(sizes)), sizes)[rare]
                others = [t for tokens, _ in split for t in tokens]
                # No word holds a space, so these keys match no count and spread evenly.
                keys = [b" %d" % i for i in range(at, at + len(sizes))]
                own = pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                                                 names=["tokens", "known", "logs", "model"])
                yield pa.record_batch([part.column(0), pa.array(keys, pa.binary()), own], schema=schema(part))
                if len(others):
                    yield pa.record_batch([part.column(0).take(pa.array(owner)), pa.array(others, pa.binary()),
                                           pa.nulls(len(others), own.type)], schema=schema(part))

    def schema(part: pa.RecordBatch) -> pa.Schema:
        own = pa.struct([("tokens", pa.int64()), ("known", pa.int64()), ("logs", pa.float64()), ("model", pa.float64())])
        return pa.schema([("doc_id", part.schema[0].type), ("word", pa.binary()), ("own", own)])

    scored = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, word binary, own struct<tokens: long, known: long, logs: double, model: double>")
    rare = F.col("own").isNull()
    logs = F.when(rare, F.log10(F.coalesce("n", F.lit(0)) + ADDED)).otherwise(0.0)
    sums = scored.join(counts, "word", "left").groupBy("doc_id").agg(
        F.sum("own.tokens").alias("n_tokens"),
        (F.sum("own.known") + F.count_if(rare & F.col("n").isNotNull())).alias("n_known"),
        F.count_if(rare).alias("rare"), F.sum(logs).alias("rare_logs"),
        F.sum("own.logs").alias("logs"), F.sum("own.model").alias("model"))
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") - F.col("n_tokens") * words.log_total).alias("base_score"),
        (F.col("model") + F.col("rare_logs") - F.col("rare") * words.log_rest).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document of the data folder; a tenth of them is kept out of training."""
    docs = table(spark, data_dir, "documents")
    scores = score_documents(docs, docs.filter(~held_out("doc_id", 10)))
    return scores.withColumn("held_out", held_out("doc_id", 10)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
