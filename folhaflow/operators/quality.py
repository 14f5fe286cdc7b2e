"""Data-quality and people checks over clean and assigned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.text import match_key, ustrip
from folhaflow.functions.values import TOTAL_TYPE, amount, amount_text, digits_only

_ZERO_NUMBER = "^[+-]?(0+\\.?0*|\\.0+)([eE][+-]?[0-9]+)?$"


def tax_id_quality(classified: DataFrame) -> DataFrame:
    """Per report: tax IDs that are missing, padded, over-long or fine."""
    recs = classified.filter(F.col("row_kind") == "record")
    d = F.coalesce(F.char_length(digits_only(F.col("tax_cell"))), F.lit(0))
    status = (
        F.when(d == 0, "missing")
        .when(d <= C.TAX_ID_WIDTH - 1, "padded")
        .when(d > C.TAX_ID_WIDTH, "long")
        .otherwise("ok")
    )
    return recs.groupBy("report_id", status.alias("status")).agg(F.count("*").alias("n_records"))


def amount_parse_failures(classified: DataFrame) -> DataFrame:
    """Records whose non-empty amount text parsed to zero without being a zero number."""
    recs = classified.filter(F.col("row_kind") == "record")
    cell = F.col("amount_cell")
    cleaned = F.replace(F.replace(ustrip(cell), F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    failed = (
        cell.isNotNull()
        & (cleaned != "")
        & (amount(cell) == 0)
        & ~amount_text(cell).rlike(_ZERO_NUMBER)
    )
    return recs.filter(failed).select("report_id", "row_idx", cell.alias("raw"))


def duplicate_people_in_report(records: DataFrame) -> DataFrame:
    """People (tax IDs) listed more than once in the same report."""
    recs = records.filter(F.col("tax_id") != "")
    return (
        recs.groupBy("report_id", "tax_id")
        .agg(
            F.count("*").alias("n_records"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            F.array_sort(F.collect_list("row_idx")).alias("row_idxs"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .filter(F.col("n_records") >= 2)
    )


def tax_id_name_conflicts(records: DataFrame) -> DataFrame:
    """Tax IDs that appear under two or more different name keys.

    Reduced first to distinct ``(tax_id, name_key)`` and ``(tax_id,
    report_id)`` pairs, so a tax ID's group holds its distinct names, not
    its records.
    """
    recs = records.filter((F.col("tax_id") != "") & (F.col("name") != "")).select(
        "tax_id", "report_id", match_key(F.col("name")).alias("name_key")
    )
    names = recs.select("tax_id", "name_key").distinct().groupBy("tax_id").agg(
        F.count("*").alias("n_names"), F.array_sort(F.collect_list("name_key")).alias("name_keys")
    ).filter(F.col("n_names") >= 2)
    reports = recs.select("tax_id", "report_id").distinct().groupBy("tax_id").agg(
        F.count("*").alias("n_reports")
    )
    return names.join(reports, "tax_id").select("tax_id", "n_names", "name_keys", "n_reports")


def people_in_several_contracts(assigned: DataFrame) -> DataFrame:
    """People split across two or more contracts within one report."""
    recs = assigned.filter(F.col("tax_id") != "")
    return (
        recs.groupBy("report_id", "tax_id")
        .agg(
            F.array_sort(F.collect_set("contract")).alias("contracts"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        )
        .filter(F.size("contracts") >= 2)
    )


def employee_monthly_history(assigned_with_month: DataFrame) -> DataFrame:
    """One line per person and report month."""
    recs = assigned_with_month.filter((F.col("tax_id") != "") & F.col("month").isNotNull())
    return recs.groupBy("tax_id", "month").agg(
        F.count("*").alias("n_records"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.array_sort(F.collect_set("contract")).alias("contracts"),
        F.count_distinct("report_id").alias("n_reports"),
    )


def employee_amount_changes(history: DataFrame) -> DataFrame:
    """Change of each person's monthly amount from their previous month with data."""
    w = Window.partitionBy("tax_id").orderBy("month")
    out = history.select(
        "tax_id", "month",
        F.lag("month").over(w).alias("prev_month"),
        "total_amount",
        F.lag("total_amount").over(w).alias("prev_amount"),
    ).filter(F.col("prev_month").isNotNull())
    return out.withColumn("delta", (F.col("total_amount") - F.col("prev_amount")).cast(TOTAL_TYPE))


def late_deliveries(files_with_month: DataFrame, grace_days: int = 35) -> DataFrame:
    """Files received later than the first day of their month plus ``grace_days``."""
    first_day = F.to_timestamp(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd")
    limit = first_day + F.make_interval(days=F.lit(grace_days))
    late = files_with_month.filter(F.col("month").isNotNull() & (F.col("received_at") > limit))
    seconds = F.unix_timestamp("received_at") - F.unix_timestamp(limit)
    return late.select(
        "file_id", "report_id", "month", "received_at",
        F.floor(seconds / 86400).cast("int").alias("days_late"),
    )


def company_month_coverage(report_months: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per company, every month from its first to its last report month, gaps included.

    The month range of a company is expanded with ``sequence`` from its own
    bounds, so the output grows with the months covered, not with records.
    """
    months = report_months.filter(F.col("month").isNotNull())
    flagged = months.join(rejected.select("report_id", F.lit(1).alias("bad")), "report_id", "left")
    counts = flagged.groupBy("company", "month").agg(
        F.count("*").alias("n_reports"), F.count("bad").alias("n_rejected")
    )
    bounds = months.groupBy("company").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    grid = bounds.select(
        "company",
        F.explode(F.sequence(_month_start(F.col("lo")), _month_start(F.col("hi")), F.expr("interval 1 month"))).alias("d"),
    ).select("company", F.date_format("d", "yyyy-MM").alias("month"))
    out = grid.join(counts, ["company", "month"], "left")
    return out.select(
        "company", "month",
        F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
    )


def _month_start(month: F.Column) -> F.Column:
    """First day of a ``YYYY-MM`` month."""
    return F.to_date(F.concat(month, F.lit("-01")))
