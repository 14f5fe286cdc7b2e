"""Records upsert: arrival order, re-application and older deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from folhaflow import queries as Q
from folhaflow.context import ReportContext
from folhaflow.plans import upsert as U
from folhaflow.sources import tables as T


def _rows(df):
    return sorted(map(tuple, df.select("report_id", "row_idx", "file_id", "name", "tax_id", "post", "amount").collect()))


def test_upsert_converges_and_ignores_replays(spark, sf001, scratch):
    target = os.path.join(scratch, "target")
    rows = T.sheet_rows(spark, sf001)
    batches = U.delivery_batches(rows, 3)
    for b in batches:
        U.apply_batch(spark, b, target)
    first = _rows(U.target_records(spark, target))
    want = _rows(ReportContext(spark, sf001).records_with_file)
    assert first == want
    U.apply_batch(spark, batches[0], target)  # older deliveries once more
    assert _rows(U.target_records(spark, target)) == first


def test_records_upsert_query_matches_clean_records(spark, sf001):
    got = sorted((r.report_id, r.row_idx, r.amount) for r in Q.records_upsert(spark, sf001).collect())
    want = sorted((r.report_id, r.row_idx, r.amount) for r in Q.clean_records(spark, sf001).collect())
    assert got == want


def test_compaction_keeps_current_deliveries_only(spark, scratch):
    # Made-up deliveries: R1 is corrected, R2's later file has no header; rows land twice.
    sheet = [["NOME", "CPF", "POSTO", "VALOR"], ["Ana", "1", "Sul", "5,00"], ["Bia", "2", "Sul", "6,00"]]
    start = dt.datetime(2026, 6, 1)
    files = {11: ("R1", 1, sheet), 12: ("R1", 2, sheet[:2]), 21: ("R2", 1, sheet), 22: ("R2", 3, [["notes"]]), 31: ("R3", 1, sheet), 13: ("R1", 0, sheet)}
    batch = lambda *ids: spark.createDataFrame(
        [(i, files[i][0], "C", "f", start + dt.timedelta(days=files[i][1]), 0, "S", n, cells) for i in ids for n, cells in enumerate(files[i][2])] * 2, T.SHEET_ROWS_SCHEMA)
    stores = [os.path.join(scratch, f"store-{n}") for n in range(4)]
    held = lambda store: {r.file_id: r["count"] for r in spark.read.parquet(f"{store}/records").groupBy("file_id").count().collect()}
    for ids in ((11, 21), (12, 22, 31)):
        U.apply_batch(spark, batch(*ids), stores[0])
    assert held(stores[0]) == {11: 2, 21: 2, 12: 1, 31: 2}
    U.compact(spark, stores[0], stores[1])
    assert held(stores[1]) == {12: 1, 31: 2} and spark.read.parquet(f"{stores[1]}/rows").count() == 2 + 1 + 3
    assert _rows(U.target_records(spark, stores[1])) == _rows(U.target_records(spark, stores[0]))
    U.apply_batch(spark, batch(13, 21), stores[1])  # older deliveries, one of them of a report without records
    U.compact(spark, stores[1], stores[2])
    U.compact(spark, stores[2], stores[3])
    assert held(stores[2]) == held(stores[3]) == {12: 1, 31: 2}
    assert _rows(U.target_records(spark, stores[3])) == _rows(U.target_records(spark, stores[0]))


def test_compaction_keeps_the_rows_of_a_file_together(spark, scratch):
    rows = spark.createDataFrame([(f, f"R{f}", "C", "a", dt.datetime(2026, 1, 1), 0, "S", i, ["x"]) for f in range(5) for i in range(50)], T.SHEET_ROWS_SCHEMA)
    U.apply_batch(spark, rows, f"{scratch}/a")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        U.compact(spark, f"{scratch}/a", f"{scratch}/b")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    places = spark.read.parquet(f"{scratch}/b/rows").select("file_id", F.input_file_name().alias("place")).distinct()
    assert places.count() == 5
