"""People linking, nearest mapped keys and approximate figures on made-up records."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from folhaflow.llm.components import connected_components
from folhaflow.operators import people as P
from folhaflow.operators.people import identity_groups
from folhaflow.operators.summaries import contract_amount_stats


def test_names_and_posts_link_only_as_a_pair(spark):
    rows = [("R", 1, "A|B", "1", "C"), ("R", 2, "A", "2", "B|C"), ("R", 3, "a", "3", "b|c"), ("R", 4, "X", "1", "Y")]
    df = spark.createDataFrame(rows, "report_id string, row_idx long, name string, tax_id string, post string")
    assert {r.row_idx: r.group_id for r in identity_groups(df).collect()} == {1: "R#1", 2: "R#2", 3: "R#2", 4: "R#1"}


def test_people_without_a_month_are_counted_exactly(spark):
    df = spark.range(400).select(F.when(F.col("id") % 2 == 0, "2026-01").alias("month"), F.lit("A").alias("contract"),
                                 (F.col("id") % 200).cast("string").alias("tax_id"))
    assert {r.month: r.approx_people for r in P.approx_distinct_people(df).collect()} == {None: 100, "2026-01": 100}


def test_long_amounts_stay_exact(spark):
    amount = Decimal("12345678901234567.891234")
    df = spark.createDataFrame([("A", amount)] * 600 + [("B", Decimal(i)) for i in range(1, 6)], "contract string, amount decimal(28,6)")
    found = {(r.contract, r.q): r.amount for r in P.approx_amount_quantiles(df).collect()}
    assert {v for (c, _), v in found.items() if c == "A"} == {amount} and found["B", 0.5] == 3
    assert {r.contract: r.median_amount for r in contract_amount_stats(df).collect()} == {"A": amount, "B": 3}


def test_nearest_key_is_within_three_edits(spark):
    unmapped = spark.createDataFrame([("PORTARIA SUL", 4), ("XYZ", 1), ("PORTAL", 2)], "post_key string, n_records long")
    mapped = spark.createDataFrame([("PORTARIA SU", "A"), ("PORTARIA SUD", "B"), ("PORTAO", "C"), ("DEPOSITO", "D")], "post_key string, contract string")
    got = {r.post_key: (r.nearest_key, r.distance, r.contract) for r in P.nearest_keys(unmapped, mapped).collect()}
    assert got == {"PORTARIA SUL": ("PORTARIA SU", 1, "A"), "PORTAL": ("PORTAO", 1, "C")}


def test_nearest_keys_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    change = lambda k: "".join(rng.choice(["", c + "X", "Y", c, c, c, c, c, c, c, c, c]) for c in k)
    mapped = sorted({"".join(rng.choices("AB ", k=rng.randint(1, 16))) for _ in range(150)})
    unmapped = sorted({change(k) for k in mapped} | {"A", "B" * 30} - {""})
    expected = {}
    distances = spark.createDataFrame([(u, m) for u in unmapped if u for m in mapped], "u string, m string").select("u", "m", F.levenshtein("u", "m").alias("d"))
    for r in distances.filter("d <= 3").collect():
        expected[r.u] = min(expected.get(r.u, (9, "")), (r.d, r.m))
    got = P.nearest_keys(spark.createDataFrame([(u, 1) for u in unmapped if u], "post_key string, n_records long"),
                         spark.createDataFrame([(m, "C") for m in mapped], "post_key string, contract string")).collect()
    assert {r.post_key: (r.distance, r.nearest_key) for r in got} == expected and len(expected) > 100


def test_frequent_posts_are_found_among_many_rare_ones(spark):
    # Made-up keys: 60,000 that occur once or twice, some frequent ones and some just too rare to report.
    rare = spark.range(90_000).select(F.concat(F.lit("K"), (F.col("id") % 60_000).cast("string")).alias("post_key"))
    common = {"": 5000, "A": 2000, "B": 1100, "C": 450, "D": 300}
    rows = rare.unionByName(spark.createDataFrame([(k,) for k, n in common.items() for _ in range(n)], "post_key string")).repartition(7)
    total = 90_000 + sum(common.values())
    got = {r.post_key: r.est_records for r in P.frequent_unmapped_posts(rows.withColumn("contract", F.lit("SEM_CONTRATO"))).collect()}
    assert {k for k, n in common.items() if n > 0.01 * total} <= set(got) <= {k for k, n in common.items() if n >= 0.005 * total}
    assert all(abs(n - common[k]) <= 0.005 * total for k, n in got.items())
    assert P.frequent_unmapped_posts(rows.withColumn("contract", F.lit("A"))).count() == 0


def test_tax_ids_are_found_elsewhere(spark):
    rows = [(1, "Ána  Lima", "Sul", "000.000.001-11", "00000000111"), (2, "ANA LIMA", "sul", "00000000111", "00000000111"),
            (3, "Ana Lima", "SUL", "999.999.999-99", "99999999999"), (4, "ana lima", "Sul", None, ""), (5, "Ana Lima", "Sul", "111", "00000000111"),
            (6, "Ana Lima", "Norte", "12", "00000000012"), (7, "Bia", "Sul", "1", "00000000001"), (8, None, "Sul", None, ""),
            (9, "Ana Lima", "Sul", "١٢٣", "123")]
    records = spark.createDataFrame([("R", *r) for r in rows], "report_id string, row_idx long, name string, post string, tax_cell string, tax_id string")
    got = {r.row_idx: tuple(r)[3:] for r in P.tax_id_corrections(records).collect()}
    assert got == {4: ("", "00000000111", 2, 2), 9: ("123", "00000000111", 2, 2)}


def test_median_band_on_a_large_group(spark):
    # Made-up amounts: one large contract with many repeated values and a small one.
    df = spark.range(200_000).select(
        F.when(F.col("id") % 1000 == 0, "SMALL").otherwise("BIG").alias("contract"),
        ((F.col("id") * 7919) % 30011 / 100).cast("decimal(28,6)").alias("amount"),
    )
    got = {r.contract: r.median_amount for r in contract_amount_stats(df).collect()}
    for c in ("BIG", "SMALL"):
        vals = sorted(r.amount for r in df.filter(F.col("contract") == c).collect())
        assert got[c] == vals[(len(vals) + 1) // 2 - 1]


def test_identity_groups_on_a_long_chain(spark):
    # Made-up records: a chain of 300 people where each shares a tax ID with
    # the next one or the name and post with the previous one.
    rows = []
    for i in range(300):
        tax = f"{i // 2:011d}" if i % 2 == 0 else f"{(i - 1) // 2:011d}"
        name = f"PESSOA {(i + 1) // 2}"
        rows.append(("R", i, name, tax, "POSTO A"))
    df = spark.createDataFrame(rows, "report_id string, row_idx long, name string, tax_id string, post string")
    got = {(r.group_id, r.group_size) for r in identity_groups(df).collect()}
    assert got == {("R#0", 300)}


def test_people_whose_details_never_vary_need_no_following(spark, monkeypatch):
    # Made-up records: 20 people, three times each.
    rows = [("R", i, f"PESSOA {i % 20}", f"{i % 20:011d}", "POSTO A") for i in range(60)]
    df = spark.createDataFrame(rows, "report_id string, row_idx long, name string, tax_id string, post string")
    followed = []

    def components(links):
        followed.append(links.filter("a <> b").count())
        return connected_components(links)

    monkeypatch.setattr(P, "connected_components", components)
    assert {(r.row_idx, r.group_id, r.group_size) for r in identity_groups(df).collect()} == {(i, f"R#{i % 20}", 3) for i in range(60)}
    assert followed == [0]
