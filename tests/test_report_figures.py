"""Figures of a report need each cell moved once and each post looked up once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from folhaflow.operators import reports as R
from folhaflow.streaming import report_ingest as RI


def test_cells_are_not_shuffled_twice(spark):
    body = spark.createDataFrame([(1, "R1", "C", 0, ["NOME"])], "file_id long, report_id string, company string, row_idx long, cells array<string>")
    plan = R.classify_rows(body)._jdf.queryExecution().executedPlan().toString()
    assert ", cells, cells#" not in plan


def test_posts_are_looked_up_once_per_report(spark):
    # Made-up records: two spellings of a known post, and an unknown one.
    posts = ["Sul", "SUL ", "Sul", "Norte", "Norte", "norte"]
    day = dt.datetime(2026, 1, 1)
    records = spark.createDataFrame([("R1", i, p, Decimal(i), day) for i, p in enumerate(posts)],
                                    "report_id string, row_idx long, post string, amount decimal(28,6), received_at timestamp")
    lookup = spark.createDataFrame([("SUL", "A")], "post_key string, contract string")
    assert RI.post_figures(records, lookup).count() == 4
    assert sorted(map(tuple, RI.summary(records, lookup).collect())) == [("R1", "A", 3, Decimal(3)), ("R1", "SEM_CONTRATO", 3, Decimal(12))]
    unmapped = RI.unmapped_posts(records, lookup).select("post_key", "n_records", "received_at", F.col("example.row_idx"), F.col("example.post"))
    assert list(map(tuple, unmapped.collect())) == [("NORTE", 3, day, 3, "Norte")]
