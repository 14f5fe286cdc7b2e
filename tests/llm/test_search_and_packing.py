"""Hard negatives, lexical search and packing against plain statements of what they promise, on invented rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folhaflow.llm import hard_negatives, lexical_search, packing
from folhaflow.llm.common import tokenizer_file


def negatives_by_hand(rows, anchors, positives=5, negatives=5):
    """Every anchor compared with every row."""
    whole = {i: (label, [math.floor(256 * float(x)) for x in v]) for i, label, v in rows}
    out = set()
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(whole[a][1], v)), i) for i, (_, v) in whole.items() if i != a and len(v) == len(whole[a][1]))
        for p, positive in [s for s in scored if whole[s[1]][0] == whole[a][0]][:positives]:
            near = [s for s in scored if whole[s[1]][0] != whole[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(a, positive, r + 1, i, -p, -n) for r, (n, i) in enumerate(near[:negatives])}
    return out


def test_hard_negatives_equal_plain_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.standard_normal(12) * 0.4).astype(np.float32).tolist()) for i in range(500)]
    rows += [(500 + i, i % 4, rows[0][2]) for i in range(40)] + [(600, 1, [0.0] * 12), (610, 2, [0.0] * 12), (620, 1, [1.0, 2.0]), (630, 2, [1.0, 1.9]), (640, 1, [1.0, 2.0])]
    odd = [(700, 1, None), (710, None, [1.0] * 12), (720, 1, [None] * 12), (730, 1, [float("nan")] * 12), (740, 1, [float("inf")] * 12), (None, 1, [1.0] * 12)]
    for name, value in (("BLOCK", 150), ("SHARED", 20), ("STEP", 32)):
        monkeypatch.setattr(hard_negatives, name, value)
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, embedding array<float>, rank int")
    got = hard_negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == negatives_by_hand(rows, [i for i, *_ in rows if i % 10 == 0]) and len(got) > 500
    assert hard_negatives.mine_negatives(table.limit(0), F.lit(True)).count() == 0


def ranking_by_hand(docs, items, k):
    """Every document scored for every item."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, asked in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in asked}
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // max(1, n_terms)
            scored.append((-sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if c[t]), i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k]) if s < 0]
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = ["casa", "The", "über", "Ünal", "x1", "rain", "of", "a", "señor", "data", "0", "中文"] + [f"w{i}" for i in range(300)]
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "-", "_"]) for w in rng.choices(words, [30] * 12 + [1] * 300, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(600)]
    docs += [(i, docs[3][1]) for i in range(600, 700)] + [(700, None), (701, ""), (702, " ,"), (3, docs[3][1]), (703, "rain " * 50_000)]
    items = [(i, text(12)) for i in range(25)] + [(90, None), (91, "nowhere"), (92, "THE the"), (92, "rain"), (93, docs[3][1])]
    for name, value in (("POSTINGS", 3000), ("SHORT", 40), ("WIDTH", 4), ("QUERY_TERMS", 100)):
        monkeypatch.setattr(lexical_search, name, value)
    tables = [spark.createDataFrame([(*r, 1) for r in rows], f"{key} long, text string, score int") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    got = [tuple(r) for r in lexical_search.search_documents(tables[0].repartition(3), tables[1], 20).collect()]
    assert sorted(got) == sorted(ranking_by_hand(docs, items, 20))
    assert lexical_search.search_documents(tables[0].limit(0), tables[1]).count() == 0
    assert lexical_search.search_documents(tables[0], tables[1].limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    found.encode_special_tokens = True
    return found


def packed(docs):
    """Pieces by sequence, after checking that each sequence is gapless."""
    sequences = defaultdict(list)
    for r in packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect():
        sequences[r["sequence_id"]].append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = np.cumsum([len(r["ids"]) // 4 for r in pieces]).tolist()
        assert [r["offset"] for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 1024
    return sequences


def test_packing_gives_back_every_document(spark, tokenizer, monkeypatch):
    rng = random.Random(8)
    texts = [None, "", " ", "a  b \n c", "<|endoftext|>", "é中 'S it's", " " * 1_500_000 + "x", "one two " * 3000]
    texts += [" ".join(rng.choices(["rain", "über", "x1", "of"], k=rng.randrange(900))) for _ in range(400)]
    monkeypatch.setattr(packing, "TOGETHER", 40_000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")], "doc_id long, text string, ids string")
    found = defaultdict(dict)
    sequences = packed(docs.coalesce(2))
    for r in (r for pieces in sequences.values() for r in pieces):
        assert r["start"] not in found[r["doc_id"]]
        found[r["doc_id"]][r["start"]] = r
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids, pieces = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], sorted(found[i].items())
        assert b"".join(p["ids"] for _, p in pieces) == np.array(ids, "<u4").tobytes()
        assert {p["doc_tokens"] for _, p in pieces} == {len(ids)}
        assert [s for s, _ in pieces] == [0, *np.cumsum([len(p["ids"]) // 4 for _, p in pieces]).tolist()[:-1]]
    tokens = sum(len(r["ids"]) // 4 for pieces in sequences.values() for r in pieces)
    assert len(sequences) * 1024 - tokens <= 1024 * 2 + tokens / 63
    assert not packed(docs.limit(0))


def test_pieces_go_to_the_tightest_window():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 500)
    rooms, want = [], np.empty(500, int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [(room, w) for w, room in enumerate(rooms) if room >= lengths[i]]
        if not fits:
            rooms.append(100)
            fits = [(100, len(rooms) - 1)]
        want[i] = min(fits)[0] - lengths[i]
        rooms[min(fits)[1]] -= lengths[i]
    places = packing.best_fit_decreasing(lengths, 100)
    assert sorted(100 - np.bincount(places, lengths)) == sorted(rooms)
