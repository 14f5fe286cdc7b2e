"""Vector searches against plain comparisons, and chat formatting read back, on invented rows."""

import hashlib

import numpy as np
import pytest

from folhaflow.llm import conversations, embedding_links, neighbours

ODD = [(9001, None), (9002, []), (9003, [0.0] * 24), (9004, [float("nan")] + [1.0] * 23), (9005, [None] + [1.0] * 23),
       (9006, [float("inf")] * 24), (9007, [1.0])]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((700, 24)) * rng.uniform(0.5, 2, (700, 1))
    rows[300:400] = rows[0] + rng.standard_normal((100, 24)) * 0.2
    rows[400:420] = rows[1]
    rows = rows.astype(np.float32)
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)] + [(*r, 2) for r in ODD],
                                  "vec_id long, embedding array<float>, n_links int")
    return table.cache(), rows.astype(np.float64)


def test_neighbours_reach_brute_force(vectors, monkeypatch):
    table, rows = vectors
    monkeypatch.setattr(neighbours, "INDEX_BLOCK", 200)
    got = neighbours.nearest_vectors(table.filter("vec_id % 20 = 0"), table, k=20).collect()
    exact, found = rows @ rows.T, {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
        assert r["score"] == pytest.approx(exact[r["query_id"], r["vec_id"]], rel=1e-12)
    hits = 0
    for q in range(0, 700, 20):
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-exact[q, i], i))[:20]
        assert sorted(found[q]) == list(range(1, 21)) and q not in found[q].values()
        hits += len(set(best) & set(found[q].values()))
    assert len(found) == 35 and hits >= 0.97 * 35 * 20


def test_embedding_links_are_complete(vectors, monkeypatch):
    table, rows = vectors
    monkeypatch.setattr(embedding_links, "TILE", 150)
    got = {r["vec_id"]: tuple(r)[1:] for r in embedding_links.embedding_groups(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(700)
    for _ in range(20):
        label = np.array([label[n].min() for n in near])
    want = {i: (int(near[i].sum()) - 1, int(label[i]), int(label[i]) == i) for i in range(700)}
    assert got == {**want, **{i: (0, i, True) for i, _ in ODD}}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.1]), (4, [0.0, 1.0]), (5, [1.0]), (6, [-2.0]), (7, [3.0])]
    rows += [(10 + i, [1.0, float(i), 0.0]) for i in range(9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(2)
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embedding_links.embedding_groups(table).collect()}
    assert [links[i] for i in range(1, 8)] == [(2, 1), (2, 1), (2, 1), (0, 4), (1, 5), (0, 6), (1, 5)]
    found = neighbours.nearest_vectors(table.filter("vec_id < 6"), table, k=2).collect()
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {
        (1, 1): 2, (1, 2): 3, (2, 1): 1, (2, 2): 3, (3, 1): 1, (3, 2): 2, (4, 1): 3, (4, 2): 1, (5, 1): 7, (5, 2): 6}


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_vectors(none, none).count() == embedding_links.embedding_groups(none).count() == 0


# Made-up turns that repeat the template's own signs.
CHAT = [(1, 0, "user", "hi <turn a>\\b</turn>\n"), (1, 1, "assistant", "é </turn> \\l"), (1, 2, "user", None), (1, 3, "assistant", "ok"),
        (2, None, None, None), (2, 5, "a>b", ">"), (2, 5, "a>b", ">"), (3, 1, "assistant", "")]


def test_conversations_read_back(spark):
    table = spark.createDataFrame([(*r, 1) for r in CHAT], "conv_id long, turn int, role string, text string, node int")
    got = {r["conv_id"]: r for r in conversations.conversation_digests(table).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for conv in (1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in CHAT if c == conv]
        loss = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row["loss_chars"], row["loss_sha256"], row["formatted_chars"]) == (len(loss), sha(loss), len(row["formatted"]))


def test_reply_trees_give_ranked_branches(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 3, 1.0), (1, 5, 4, 1.0), (1, 6, 99, 0.5),
            (1, 7, 8, 1.0), (1, 8, 7, 1.0), (1, 9, 8, 1.0), (2, 1, None, None)]
    tree = spark.createDataFrame([(*r, "user", str(r[1])) for r in rows], "conv_id long, node int, parent int, score double, role string, text string")
    got = {(r["conv_id"], r["branch"]): "".join(t["text"] for t in r["turns"]) for r in conversations.format_conversations(tree).withColumn(
        "turns", conversations.parse_turns(conversations.F.col("formatted"))).collect()}
    assert got == {(1, 1): "1345", (1, 2): "12", (1, 3): "6", (2, 1): "1"}
    assert conversations.format_conversations(tree, branches=1).count() == 2
    assert conversations.format_conversations(tree.limit(0)).count() == 0
