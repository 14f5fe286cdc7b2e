"""What corrected deliveries and new mapping versions changed in figures and exports given out before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.text import match_key
from folhaflow.functions.values import TOTAL_TYPE
from folhaflow.operators import reports as R
from folhaflow.plans.export import shows_post
from folhaflow.plans.requests import STATUS_OK
from folhaflow.sources import deliveries as D


def _money(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def _assign(keyed: DataFrame, tables: DataFrame) -> DataFrame:
    found = keyed.join(tables.select("mapping_id", "post_key", "contract"), ["mapping_id", "post_key"], "left")
    return found.withColumn("contract", F.coalesce("contract", F.lit(C.UNMAPPED)))


def contract_restatements(rows: DataFrame, mapping_rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Money per month and contract as first reported, after corrected deliveries, and under the latest mapping.

    The first two use the mapping version in force when the report's first
    file arrived: the latest published by then, or the earliest of all.
    ``tables``: lookups of all versions.  Records are summed per file and post
    before they meet the versions.
    """
    arrival = F.struct("received_at", "file_id")
    reports = D.delivered_files(rows).groupBy("report_id").agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
    published = mapping_rows.groupBy("mapping_id").agg(F.max("published_at").alias("published_at"))
    # One row with an entry for each published version.
    versions = published.agg(F.collect_list(F.struct("published_at", "mapping_id")).alias("versions")).withColumn("one", F.lit(1))
    known = F.filter("versions", lambda v: v["published_at"] <= F.col("first.received_at"))
    earliest = F.filter("versions", lambda v: v["published_at"] == F.array_min(F.col("versions.published_at")))
    in_force = F.coalesce(F.array_max(known)["mapping_id"], F.array_max(earliest)["mapping_id"])
    count = lambda kind, file, mapping: F.struct(F.lit(kind).alias("kind"), F.col(file).alias("file_id"), mapping.alias("mapping_id"))
    counts = reports.withColumn("one", F.lit(1)).join(F.broadcast(versions), "one").select(
        F.col("last.file_id").alias("last_file"), F.inline(F.array(
            count("first", "first.file_id", in_force), count("corrected", "last.file_id", in_force),
            count("current", "last.file_id", F.array_max("versions")["mapping_id"]))))
    chosen = reports.select(F.explode(F.array("first.file_id", "last.file_id")).alias("file_id")).distinct()
    classified = R.classify_rows(D.file_sheet_rows(rows, chosen))
    posts = (R.clean_records(classified, "file_id").groupBy("file_id", match_key(F.col("post")).alias("post_key"))
             .agg(F.sum("amount").alias("amount")))
    months = R.report_meta(classified).select(F.col("file_id").alias("last_file"), R.period_month(F.col("period")).alias("month"))
    sums = _assign(counts.join(posts, "file_id"), tables).join(months, "last_file", "left").groupBy("month", "contract").agg(
        *(_money(F.when(F.col("kind") == kind, F.col("amount"))).alias(f"{kind}_amount") for kind in ("first", "corrected", "current")))
    return sums.withColumns({
        "by_correction": (F.col("corrected_amount") - F.col("first_amount")).cast(TOTAL_TYPE),
        "by_mapping": (F.col("current_amount") - F.col("corrected_amount")).cast(TOTAL_TYPE)})


def outdated_exports(rows: DataFrame, validated: DataFrame, tables: DataFrame) -> DataFrame:
    """Exported contract sheets whose lines differ now, because their report was corrected after the request.

    Lines are compared in order, as the sheet shows them.  Requests for the
    same two files and mapping version share one comparison.
    """
    files = D.delivered_files(rows).select("report_id", F.struct("received_at", "file_id").alias("arrival"))
    asked = ["request_id", "report_id", "mapping_id", "include_unmapped"]
    pairs = validated.filter(F.col("status") == STATUS_OK).join(files, "report_id").groupBy(asked).agg(
        F.max(F.when(F.col("arrival.received_at") <= F.col("requested_at"), F.col("arrival")))["file_id"].alias("sent"),
        F.max("arrival")["file_id"].alias("present")).filter("sent <> present")
    case = ["mapping_id", "sent", "present"]
    sides = pairs.select(case).distinct().select(*case, F.posexplode(F.array("sent", "present")).alias("side", "file_id"))
    body = D.file_sheet_rows(rows, sides.select("file_id").distinct())
    records = R.clean_records(R.classify_rows(body), "file_id").drop("report_id").withColumn("post_key", match_key(F.col("post")))
    lines = _assign(sides.join(records, "file_id"), tables)
    place = F.row_number().over(Window.partitionBy(*case, "side", "contract").orderBy("row_idx"))
    line = F.struct("name", "tax_id", "amount", F.when(shows_post(F.col("contract")), F.col("post")).alias("post"))
    both = lines.withColumns({"place": place, "line": line}).groupBy(*case, "contract", "place").agg(
        F.max(F.when(F.col("side") == 0, F.col("line"))).alias("old"), F.max(F.when(F.col("side") == 1, F.col("line"))).alias("new"))
    changed = both.groupBy(*case, "contract").agg(
        F.count("old").alias("sent_records"), F.count("new").alias("present_records"),
        _money(F.col("old.amount")).alias("sent_amount"), _money(F.col("new.amount")).alias("present_amount"),
        F.bool_or(~F.col("old").eqNullSafe(F.col("new"))).alias("differs")).filter("differs")
    change = F.when(F.col("sent_records") == 0, "added").when(F.col("present_records") == 0, "removed").otherwise("changed")
    return pairs.join(changed, case).filter(F.col("include_unmapped") | (F.col("contract") != C.UNMAPPED)).select(
        "request_id", "contract", "report_id", change.alias("change"),
        "sent_records", "present_records", "sent_amount", "present_amount")
