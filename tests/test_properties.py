"""Plan shape and invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from folhaflow.context import ReportContext
from folhaflow.sources import tables as T


def test_cleaning_stays_in_the_jvm(spark, sf001):
    ctx = ReportContext(spark, sf001)
    cleaning = ctx.records._jdf.queryExecution().executedPlan().toString()
    for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in cleaning


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = ReportContext(spark, sf001).records._jdf.queryExecution().executedPlan().toString()
    assert "sheet_name" not in plan and "file_name" not in plan


def test_repartitioning_changes_nothing(spark, sf001):
    base = ReportContext(spark, sf001).assigned
    shuffled = ReportContext(spark, sf001, sheet_rows=T.sheet_rows(spark, sf001).repartition(17, "row_idx")).assigned
    cols = ["report_id", "row_idx", "name", "tax_id", "post", "amount", "contract"]
    assert sorted(map(tuple, base.select(cols).collect())) == sorted(map(tuple, shuffled.select(cols).collect()))


def test_lookup_keeps_the_row_count_and_totals(spark, odd):
    ctx = ReportContext(spark, odd)
    assert ctx.assigned.count() == ctx.records.count()
    total = ctx.records.agg(F.sum("amount")).first()[0]
    by_contract = ctx.assigned.groupBy("contract").agg(F.sum("amount").alias("s")).agg(F.sum("s")).first()[0]
    assert total == by_contract
