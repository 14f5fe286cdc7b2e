"""Figures over assigned records: per report, per contract, per month, per batch.

All of these are grouped aggregates with map-side partial aggregation; no
group is ever collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.values import TOTAL_TYPE, brl

UNMAPPED = C.UNMAPPED


def _total(col: str = "amount") -> F.Column:
    return F.sum(col).cast(TOTAL_TYPE)


def contract_summary(assigned: DataFrame) -> DataFrame:
    """Records and money per ``(report_id, contract)``, with the BRL text and code-point rank."""
    summary = assigned.groupBy("report_id", "contract").agg(
        F.count("*").alias("n_records"), _total().alias("total_amount")
    )
    return with_text_and_rank(summary)


def with_text_and_rank(summary: DataFrame) -> DataFrame:
    """Add the BRL text and the code-point rank to records and money per ``(report_id, contract)``."""
    rank = F.row_number().over(Window.partitionBy("report_id").orderBy("contract"))
    return summary.select(
        "report_id", "contract", "n_records", "total_amount",
        brl(F.col("total_amount")).alias("total_brl"),
        rank.cast("int").alias("position"),
    )


def report_kpis(assigned: DataFrame, n_mapping_keys: DataFrame) -> DataFrame:
    """Headline figures per report with records.

    ``n_mapping_keys`` is a one-row DataFrame (size of the version's lookup).
    """
    unmapped = F.col("contract") == UNMAPPED
    kpis = assigned.groupBy("report_id").agg(
        F.count("*").alias("n_records"),
        _total().alias("total_amount"),
        F.count_distinct(F.when(~unmapped, F.col("contract"))).alias("n_contracts"),
        F.count_if(unmapped).alias("n_unmapped"),
        F.count_distinct(F.when(unmapped, F.col("post"))).alias("n_unmapped_posts"),
    )
    one = n_mapping_keys.select(F.lit(1).alias("_one"), "n_mapping_keys")
    return kpis.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")


def unmapped_posts(unmapped: DataFrame) -> DataFrame:
    """Distinct unmapped post spellings per report, ranked by code point."""
    posts = unmapped.groupBy("report_id", "post").agg(F.count("*").alias("n_records"))
    rank = F.row_number().over(Window.partitionBy("report_id").orderBy("post"))
    return posts.select("report_id", "post", "n_records", rank.cast("int").alias("position"))


def batch_kpis(assigned: DataFrame, n_reports: DataFrame, n_rejected: DataFrame) -> DataFrame:
    """One row of figures for the whole batch."""
    unmapped = F.col("contract") == UNMAPPED
    figures = assigned.agg(
        F.count("*").alias("n_records"),
        _total().alias("total_amount"),
        F.count_if(unmapped).alias("n_unmapped"),
        F.count_distinct(F.when(F.col("tax_id") != "", F.col("tax_id"))).alias("n_distinct_tax_ids"),
        F.count_distinct(F.when(~unmapped, F.col("contract"))).alias("n_contracts"),
    )
    one = F.lit(1).alias("_one")
    out = (
        n_reports.select(one, "*")
        .join(n_rejected.select(one, "*"), "_one")
        .join(figures.select(one, "*"), "_one")
    )
    return out.select(
        "n_reports", "n_rejected", "n_records",
        F.coalesce("total_amount", F.lit(0).cast(TOTAL_TYPE)).alias("total_amount"),
        "n_unmapped", "n_distinct_tax_ids", "n_contracts",
    )


def contract_monthly_totals(assigned_with_month: DataFrame) -> DataFrame:
    """Money and headcount per ``(month, contract)``; a NULL month is its own group."""
    nonempty = F.when(F.col("tax_id") != "", F.col("tax_id"))
    return assigned_with_month.groupBy("month", "contract").agg(
        F.count_distinct("report_id").alias("n_reports"),
        F.count("*").alias("n_records"),
        F.count_distinct(nonempty).alias("n_tax_ids"),
        _total().alias("total_amount"),
    )


def company_contract_totals(assigned_with_company: DataFrame) -> DataFrame:
    return assigned_with_company.groupBy("company", "contract").agg(
        F.count_distinct("report_id").alias("n_reports"),
        F.count("*").alias("n_records"),
        _total().alias("total_amount"),
    )


def post_totals(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("report_id", "post_key").agg(
        F.max("contract").alias("contract"),
        F.count("*").alias("n_records"),
        _total().alias("total_amount"),
        F.count_distinct("post").alias("n_spellings"),
    )


def contract_share(summary: DataFrame) -> DataFrame:
    """Share of the report's money and headcount per contract (doubles)."""
    per_report = Window.partitionBy("report_id")
    rep_amount = F.sum("total_amount").over(per_report)
    rep_records = F.sum("n_records").over(per_report)
    return summary.select(
        "report_id", "contract",
        F.when(rep_amount != 0, F.col("total_amount").cast("double") / rep_amount.cast("double")).alias("amount_share"),
        (F.col("n_records").cast("double") / rep_records.cast("double")).alias("record_share"),
    )


def contract_running_totals(monthly: DataFrame) -> DataFrame:
    """Cumulative and month-over-month money per contract (NULL months left out)."""
    m = monthly.filter(F.col("month").isNotNull()).select("contract", "month", "total_amount")
    w = Window.partitionBy("contract").orderBy("month")
    running = F.sum("total_amount").over(w.rowsBetween(Window.unboundedPreceding, 0))
    change = F.col("total_amount") - F.lag("total_amount").over(w)
    return m.select(
        "contract", "month", "total_amount",
        running.cast(TOTAL_TYPE).alias("running_amount"),
        change.cast(TOTAL_TYPE).alias("change_amount"),
    )


def top_contracts_by_amount(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contracts with the most money per month (a top-k report)."""
    m = monthly.filter(F.col("month").isNotNull() & (F.col("contract") != UNMAPPED))
    w = Window.partitionBy("month").orderBy(F.col("total_amount").desc(), F.col("contract"))
    ranked = m.select("month", "contract", "total_amount", F.row_number().over(w).alias("rank"))
    return ranked.filter(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "contract", "total_amount"
    )


def contract_amount_stats(assigned: DataFrame, accuracy: int = 10000, band: float = 0.0015) -> DataFrame:
    """Extremes, mean, exact lower median and zero/negative counts per contract.

    The exact median (element ``floor((n+1)/2)`` of the sorted amounts) is
    found in two passes without gathering a contract's amounts: a
    Greenwald-Khanna summary (``percentile_approx``, rank error
    ``1/accuracy``) gives amounts ``lo`` and ``hi`` at the 50% point minus
    and plus ``band``, which bracket the median.  The second pass counts the
    amounts below ``lo`` and ranks only the distinct amounts inside
    ``[lo, hi]``, a small slice of each contract.  Both passes compare
    amounts in double precision, so rounding cannot separate them.
    """
    qs = [0.5 - band, 0.5 + band]
    base = assigned.groupBy("contract").agg(
        F.count("*").alias("n_records"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        (F.sum("amount").cast("double") / F.count("*")).alias("mean_amount"),
        F.count_if(F.col("amount") == 0).alias("n_zero"),
        F.count_if(F.col("amount") < 0).alias("n_negative"),
        F.percentile_approx(F.col("amount").cast("double"), qs, accuracy).alias("pq"),
    )
    bounds = base.select(
        "contract",
        F.floor((F.col("n_records") + 1) / 2).alias("target"),
        F.col("pq")[0].alias("lo"),
        F.col("pq")[1].alias("hi"),
    )
    marked = assigned.select("contract", "amount").join(bounds, "contract")
    rounded = F.col("amount").cast("double")
    below = marked.filter(rounded < F.col("lo")).groupBy("contract").agg(F.count("*").alias("below"))
    inside = marked.filter(rounded.between(F.col("lo"), F.col("hi"))).groupBy(
        "contract", "amount"
    ).agg(F.count("*").alias("c"))
    w = Window.partitionBy("contract").orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        inside.join(below, "contract", "left")
        .join(bounds.select("contract", "target"), "contract")
        .withColumn("cum", F.coalesce("below", F.lit(0)) + F.sum("c").over(w))
    )
    median = ranked.filter(
        (F.col("cum") >= F.col("target")) & (F.col("cum") - F.col("c") < F.col("target"))
    ).select("contract", F.col("amount").alias("median_amount"))
    return base.join(median, "contract", "left").select(
        "contract", "n_records", "min_amount", "max_amount", "mean_amount",
        "median_amount", "n_zero", "n_negative",
    )


def mapping_coverage(records: DataFrame, tables: DataFrame, versions: DataFrame) -> DataFrame:
    """Per report and valid version: how many records and how much money it maps.

    ``records`` carry ``post_key``; ``tables``: ``mapping_id, post_key,
    contract`` of the ``versions`` (one row per valid ``mapping_id``).  Records are
    first reduced to one row per ``(report_id, post_key)``; only those are
    joined with the lookups.
    """
    per_key = records.groupBy("report_id", "post_key").agg(
        F.count("*").alias("n"), _total().alias("amt")
    )
    totals = per_key.groupBy("report_id").agg(
        F.sum("n").alias("n_records"), _total("amt").alias("total")
    )
    hits = tables.filter(F.col("contract") != UNMAPPED).select("mapping_id", "post_key")
    mapped = per_key.join(hits, "post_key").groupBy("report_id", "mapping_id").agg(
        F.sum("n").alias("n_mapped"), _total("amt").alias("mapped_amount")
    )
    grid = totals.crossJoin(versions.select("mapping_id"))
    out = grid.join(mapped, ["report_id", "mapping_id"], "left")
    zero = F.lit(0).cast(TOTAL_TYPE)
    mapped_amount = F.coalesce("mapped_amount", zero)
    return out.select(
        "report_id", "mapping_id", "n_records",
        F.coalesce("n_mapped", F.lit(0)).cast("long").alias("n_mapped"),
        mapped_amount.cast(TOTAL_TYPE).alias("mapped_amount"),
        (F.col("total") - mapped_amount).cast(TOTAL_TYPE).alias("unmapped_amount"),
    )


def contract_headcount_changes(assigned_with_month: DataFrame) -> DataFrame:
    """People per contract and month, with joiners and leavers against the previous month.

    People are distinct non-empty tax IDs.  The previous month is the
    contract's latest earlier month with data.  Joiners are people of this
    month absent from the previous one; leavers the reverse.  Everything is
    joins and grouped counts over distinct ``(contract, month, tax_id)``
    rows; the only window runs over a contract's months.
    """
    people = assigned_with_month.filter((F.col("tax_id") != "") & F.col("month").isNotNull()).select(
        "contract", "month", "tax_id"
    ).distinct()
    months = people.select("contract", "month").distinct()
    prev = months.withColumn(
        "prev_month", F.lag("month").over(Window.partitionBy("contract").orderBy("month"))
    )
    earlier = people.select(
        "contract", F.col("month").alias("prev_month"), "tax_id", F.lit(True).alias("was_there")
    )
    per = (
        people.join(prev, ["contract", "month"])
        .join(earlier, ["contract", "prev_month", "tax_id"], "left")
        .groupBy("contract", "month", "prev_month")
        .agg(
            F.count("*").alias("n_people"),
            F.count_if(F.col("was_there").isNull()).alias("joiners"),
            F.count("was_there").alias("stayers"),
        )
    )
    sizes = per.select("contract", F.col("month").alias("prev_month"), F.col("n_people").alias("prev_people"))
    out = per.join(sizes, ["contract", "prev_month"], "left")
    return out.select(
        "contract", "month", "n_people", "prev_month", "joiners",
        F.when(F.col("prev_month").isNotNull(), F.col("prev_people") - F.col("stayers"))
        .otherwise(F.lit(0)).cast("long").alias("leavers"),
    )
