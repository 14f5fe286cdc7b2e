"""Training-data jobs on small invented tables, against plain statements of what they promise."""

import dataclasses
import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from folhaflow.llm import byte_pairs, language, language_model, mixing, pieces, repeats, token_counts
from folhaflow.llm.common import held_out, tokenizer_file
from folhaflow.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, score int, kept string"


def invented(n, seed=1):
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["casa", "The", "über", "fenêtre", "x\ty", "rain", "of", "a", "señor", "data", "|", "0"]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \n", "1 2 3", "one", "one two", "É" * 150, "ab" * 400, "ab" * 300, "a\0b", "▁ x", "  two  spaces "]
    while len(texts) < n:
        text = " ".join(rng.choices(words, k=rng.choice([5, 60, 400])))
        texts += rng.choice([[text], [text, text], [text, text + " end"], [text[:90] + passage + text[90:]]])
    return [(i, t, None, rng.choice(["b", "a", None]), 1, "x") for i, t in enumerate(texts[:n])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(150), SCHEMA).repartition(5).cache()


def test_components_reach_the_smallest_id(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (70, 60), (None, 1), (80, 80)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 60: 50, 70: 50}


def cut_plainly(rows, length):
    seen, result = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i + 1:i + length + 1] = True
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone[1:]) if not g)
        result[doc] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("shard", [1 << 20, 3000])
def test_repeats_match_a_table_of_all_strings(docs, shard, monkeypatch):
    rows = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    if shard == 1 << 20:
        cut = repeats.remove_repeats(docs).withColumn("hash", F.sha2("kept", 256))
        assert cut_plainly(rows, 100) == {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["hash"]) for r in cut.collect()}
        return
    monkeypatch.setattr(repeats, "SHARD", shard)  # many suffix arrays for one gram
    parts = sorted((int(g), doc, int(a), text[a:a + n + 99]) for doc, t in rows for text in [(t or "").encode()]
                   for a, n, g in zip(*repeats.runs(np.frombuffer(text, np.uint8), 100)))
    one_gram = [(7, *p[1:]) for p in sorted(parts, key=lambda p: p[1:])]
    for given in (parts, one_gram):
        gone = defaultdict(set)
        for doc, first, last in repeats.repeated_runs(iter(given), 100):
            gone[doc] |= set(range(first, last + 100))
        assert {d: len(g) for d, g in gone.items()} == {d: c[1] for d, c in cut_plainly(rows, 100).items() if c[1]}


def test_a_line_in_many_surroundings_fills_no_group(spark, monkeypatch):
    rng = random.Random(8)
    line = "a line of fifty bytes that stands in every text 12"

    def around():
        return "".join(rng.choices("abcdefgh ", k=rng.randint(80, 200)))

    shared = [around() for _ in range(5)]
    rows = [(i, around() + (shared[i % 5] if i % 3 else "") + line + (shared[i % 4] if i % 2 else around())) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    monkeypatch.setattr(repeats, "COMMON", 20)
    common, groups = repeats.common_grams(docs, 100), defaultdict(set)
    for _, text in rows:
        data = text.encode()
        for first, count, gram in zip(*repeats.split_runs(np.frombuffer(data, np.uint8), 100, common)):
            groups[gram].add(data[first:first + count + 99])
    assert len(common) and max(map(len, groups.values())) < 20
    cut = repeats.remove_repeats(docs).withColumn("hash", F.sha2("kept", 256)).collect()
    assert cut_plainly(rows, 100) == {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["hash"]) for r in cut}


def test_repeated_rows_are_no_repetition_of_themselves(spark):
    once = " ".join(f"word{i}" for i in range(60))
    rows = [(1, once), (1, once), (2, "x" + once), (3, None), (3, None)]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in cut) == [(1, 0), (1, 0), (2, len(once)), (3, 0), (3, 0)]


def test_a_common_gram_is_spread():
    grams = np.array([5, 9, 5, 5, 7, 5, 9])
    made = repeats.spread(grams)
    assert (made & (1 << repeats.GRAM_BITS) - 1 == grams).all()
    assert (made == grams).tolist() == [True, True, True, False, True, False, True]
    assert len(set(made[[3, 5]].tolist())) == 2


def test_token_histogram_sums(docs):
    import base64
    import tiktoken

    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("t", pat_str=byte_pairs.PATTERN, mergeable_ranks=merges, special_tokens={})
    sizes = [len(encoding.encode_ordinary(r["text"] or "")) for r in docs.collect()]
    rows = token_counts.length_histogram(token_counts.token_lengths(docs, ranks)).collect()
    assert sorted(r["n_tokens"] for r in rows) == sorted(set(sizes))
    for r in rows:
        n = r["n_tokens"]
        assert (r["n_docs"], r["docs_at_least"]) == (sizes.count(n), sum(s >= n for s in sizes))
        assert (r["tokens_at_least"], r["truncated_total"]) == (sum(s for s in sizes if s >= n), sum(min(s, n) for s in sizes))
        assert r["quantile"] == pytest.approx(sum(s <= n for s in sizes) / len(sizes))


def test_very_long_white_space_is_counted(spark):
    docs = spark.createDataFrame([(" " * 1_500_000 + "x",), ("\n" * 1_200_000,)], "text string")
    lengths = token_counts.token_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    # A space is a token, two line breaks are one.
    assert sorted(r[0] for r in lengths) == [600_000, 1_500_000]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 30), s) for i, s in enumerate(["a"] * 900 + ["b"] * 30 + [None] * 200 + ["c"] * 100)]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 3
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    free = {s for s in size if target[s] < 3 * size[s] - 1e-6}
    weight = {"a": 1, "b": 2, "c": 3, None: 1}
    assert free and len({round(target[s] / weight[s], 4) for s in free}) == 1
    assert all(abs(taken[s] - target[s]) <= 15 for s in size)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(4)
    words = {"en": "the of and house water with this", "de": "der und nicht Straße über ein ist", "fr": "le être maison dans où les pas"}
    rows = [(i, " ".join(rng.choices(words[x].split(), k=rng.randint(5, 60))), x) for i, x in enumerate(rng.choices([*words], k=400))]
    rows += [(900, None, "en"), (901, "", None), (902, "123 !?", "de"), (903, "the house " * 60_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter(~held_out("doc_id", 5)))
    got = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "en"]
    held = [r["doc_id"] for r in docs.filter(held_out("doc_id", 5) & (F.col("doc_id") < 400)).collect()]
    assert len(held) > 40 and all(got[i]["lang_pred"] == rows[i][2] for i in held)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_documents_stay_when_none_has_a_language(spark):
    rows = [(1, "the house", None), (2, None, None), (3, "12 !?\n", None), (4, "1\n日本", None), (5, "", None)]
    kept = corpus_pipeline.keep_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3]]


def test_a_very_common_text_teaches_its_language_once(spark):
    rows = [("un texte très commun",) * 1] * 3000 + [(f"le mot {i}",) for i in range(500)]
    docs = spark.createDataFrame([(t, "fr") for t, in rows] + [(f"the word {i}", "en") for i in range(500)], "text string, lang string")
    seen = []
    fit, language.fit = language.fit, lambda names, x, y: seen.append(len(x)) or fit(names, x, y)
    try:
        language.learn_languages(docs, 200)
        language.learn_languages(docs, 100_000)
    finally:
        language.fit = fit
    assert 100 < seen[0] < 320 and seen[1] == 1001


def test_mix_takes_good_documents_first(spark):
    rng = random.Random(9)
    docs = [(i, "w " * rng.randint(1, 30), "ab"[i % 2], rng.choice([2.0, 1.0, 0.5])) for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, quality double")
    got = {r["doc_id"]: r for r in mixing.mix_sources(table, F.col("quality")).collect()}
    draws = {r[0]: r[1] for r in table.select("doc_id", (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(7)), 11) + 0.5) / 2.0 ** 53).collect()}
    for source in "ab":
        own = sorted((-math.log(draws[i]) / q, i, len(t) // 2) for i, t, s, q in docs if s == source)
        size = sum(n for *_, n in own)
        epochs, before = got[own[0][1]]["target"] // size, 0
        for _, i, n in own:
            assert got[i]["copies"] == epochs + (before + n / 2 <= got[i]["target"] - epochs * size)
            before += n
    taken = lambda quality: np.mean([got[i]["copies"] for i, _, s, q in docs if q == quality and s == "a"])
    assert taken(2.0) > taken(1.0) + 0.1 > taken(0.5) + 0.2


def test_pipeline_stages_keep_extra_columns(spark, tmp_path):
    """Each stage on texts made up for it, with columns named like those that stages add."""
    extra = ["copies", "copy", "kept", "n_bytes", "n_removed", "n_spans", "score", "lang_pred", "ambiguous", "quality_weight", "times"]
    passage = "".join(random.Random(1).choices("abcdefgh é", k=150))
    rows = [(1, "the house and the garden of the town", "en"), (2, "la maison et le jardin de la ville", "fr"), (3, "12 34", "en"),
            (4, "é" + passage + "ü\ufffd", "fr"), (5, "x" + passage + "ö", "fr"), (6, "the house and the garden of the town", "en")]
    docs = spark.createDataFrame([(*r, "s", len(r[1]), *(f"{c}{r[0]}" for c in extra)) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in extra))
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def after(stage):
        out = getattr(corpus_pipeline, stage)(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        found = out.collect()
        assert all(r[c] == f"{c}{r['doc_id']}" for r in found for c in extra)
        return {r["doc_id"]: r for r in found}

    assert set(after("keep_languages")) == {1, 2, 4, 5, 6}
    assert set(after("drop_near_duplicates")) == {1, 2, 3, 4, 5}
    cut = after("drop_repeated_passages")  # "ü" and "ö" begin with the same byte
    assert cut[4]["text"] == rows[3][1] and cut[5]["text"] == "x" and cut[5]["n_chars"] == 1 and cut[1]["text"] == cut[6]["text"]
    mixed = corpus_pipeline.mix(spark, docs, str(tmp_path)).collect()
    assert sorted({r["doc_id"] for r in mixed}) == [1, 2, 3, 4, 5, 6] and mixed[0]["copies"].startswith("copies")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    texts = [r["text"] for r in pieces.decode_pieces(encoded, tokenizer_file("piece_bpe_32k.model")).collect()]
    assert sorted(texts) == sorted([rows[0][1], rows[1][1], rows[3][1], "x"])


def test_codewords_are_apart():
    for n in (1, 2, 5, 12):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n


def test_pieces_restore_texts_and_score_best(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, model).cache()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(r["restored"] and r["n_pieces"] == len(r["pieces"]) for r in encoded.collect())
    assert {r["doc_id"]: r["text"] for r in pieces.decode_pieces(encoded, model).collect()} == texts
    vocabulary = pieces.read_vocabulary(model)
    zipf = -np.log(np.maximum(1, np.minimum(32_000, -vocabulary.scores))).astype(np.float32) - 3
    vocabulary = dataclasses.replace(vocabulary, scores=zipf, merges=False)  # as a model with log probabilities
    known = {vocabulary.pieces[i]: float(vocabulary.scores[i]) for i in vocabulary.ids.tolist()}
    single = float(vocabulary.scores.min()) - 10

    def best(word):
        scores = [0.0]
        for end in range(1, len(word) + 1):
            scores.append(max(scores[s] + known.get(word[s:end], single if end - s == 1 else -1e9) for s in range(end)))
        return scores[-1]

    words = [w.encode() for w in (" fenêtre", " übergang", "   x", "zz\u0001", " internationalisation")]
    for word, ids in zip(words, pieces.encode_words(vocabulary, words)):
        parts = [vocabulary.pieces[i] for i in ids.tolist()]
        assert b"".join(parts) == word
        assert sum(known.get(p, single) for p in parts) == pytest.approx(best(word), abs=1e-3)


def test_merges_give_the_ids_of_the_library():
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Encoder(pieces.read_vocabulary(model))
    rng = random.Random(6)
    letters = "etaoinshrdlu" * 3 + "  éßñ中文日本\n\t\0🙂ᚠ.,1"
    texts = ["thed", "", " ", "\n", "a" * 5000, "é" * 700, "ᚠ🙂x", *((t or "").replace("▁", "") for _, t, *_ in invented(150))]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(600)]
    assert [i.tolist() for i in encoder.encode([t.encode() for t in texts])] == library.encode(texts)


def test_scores_follow_the_counts_and_beat_them(spark):
    rng = random.Random(5)
    words = [["the", "house", "Water", "w%d"], ["der", "und", "nicht", "v%d"]]
    rows = [(i, " ".join(w % rng.randint(0, 300) if "%" in w else w for w in rng.choices(words[i % 2], k=50))) for i in range(600)]
    rows += [(1000, None), (1001, "never seen"), (1002, "the house " * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    split = {r[0]: r[1] for r in docs.select("doc_id", held_out("doc_id", 10)).collect()}
    count = defaultdict(int)
    tokens = {d: [*(t or "").encode().lower().split(), b""] for d, t in rows}
    for d, own in tokens.items():
        for t in own if not split[d] else []:
            count[t] += 1
    total, distinct = sum(count.values()), len(count)
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, docs.filter(~held_out("doc_id", 10))).collect()}
    for d, own in tokens.items():
        base = sum(np.log10((count.get(t, 0) + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert got[d]["base_score"] == pytest.approx(base, rel=1e-9)
        assert (got[d]["n_tokens"], got[d]["n_known"], got[d]["train_tokens"]) == (len(own), sum(t in count for t in own), total)
    held = [got[d] for d in tokens if split[d] and d < 1000]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) * 0.9


def small_network():
    """Seven signs in three classes; the last class has words with a slot and others that share one."""
    from folhaflow.llm.recurrent import Network, Signs

    prior = np.log([[1e-9, 1e-9, 1], [0.7, 0.3, 1e-9], [0.5, 0.2, 0.3]])
    prior[0, :2] = prior[1, 2] = -1e9
    net = Network(Signs(np.array([0, 1, 1, 2, 2, 2, 2]), np.array([2, 0, 1, 0, 1, 2, 2]), prior), 4)
    net.values = np.random.default_rng(1).standard_normal(len(net.values)) * 0.5
    return net


def chances_by_hand(net, text):
    """Log probabilities of one text's signs, a word at a time."""
    table, gates, new, out, bias, slots = net.views(net.values)
    sign, h, state, before, logs = lambda x: x / (1 + np.abs(x)), net.hidden, np.zeros(net.hidden), len(net.signs.classes), []
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    for word in text:
        given = table[:, before]
        both = (sign(gates @ state + given[:2 * h]) + 1) / 2
        fresh = sign(new @ (both[h:] * state) + given[2 * h:])
        state, before = state + both[:h] * (fresh - state), word
        kind, slot = net.signs.classes[word], net.signs.slots[word]
        inside = softmax(slots.reshape(*net.signs.prior.shape, h)[kind] @ state + net.signs.prior[kind])
        logs.append(np.log(softmax(out @ state + bias[:, 0])[kind]) + np.log(inside[slot]))
    return logs


def test_network_scores_word_by_word():
    net, rng = small_network(), np.random.default_rng(2)
    texts = [rng.integers(0, 7, n) for n in (70, 3, 1, 40, 33)]
    assert net.log_chances(texts) == pytest.approx(np.concatenate([chances_by_hand(net, t) for t in texts]), abs=1e-4)
    # Two words of one class in exchanged places.
    one, other = (net.log_chances([np.array(t)]).sum() for t in ([0, 1, 3, 2, 0], [0, 2, 3, 1, 0]))
    assert abs(one - other) > 1e-3


def test_network_gradient():
    from folhaflow.llm.recurrent import streams

    net, rng = small_network(), np.random.default_rng(0)
    texts = [rng.integers(0, 7, n).astype(np.int32) for n in (7, 3, 9, 1)]
    s = streams(texts, 7, 3)
    loss = lambda: -np.mean(np.concatenate([chances_by_hand(net, t) for t in texts]))
    slope = net.slopes(s, 0, net.forward(s, 0, np.zeros((4, s.given.shape[1]))))
    for i in range(0, len(slope), 5):
        kept = net.values[i]
        net.values[i] = kept + 1e-5
        up = loss()
        net.values[i] = kept - 1e-5
        assert (up - loss()) / 2e-5 == pytest.approx(slope[i], abs=1e-6)
        net.values[i] = kept
