"""Month-end export: one archive per report month, with a workbook per contract over all companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.context import ReportContext
from folhaflow.functions.names import archive_name
from folhaflow.functions.values import TOTAL_TYPE
from folhaflow.plans import export as X
from folhaflow.plans import render as RN


def numbered_records(assigned: DataFrame) -> DataFrame:
    """Add ``n``, each record's number (from 1) in its month's workbook of a contract, by report and row.

    Records are numbered within their report only; running sums over the
    reports' sizes do the rest, so a contract with very many records never
    meets in one task.
    """
    book = ["month", "contract"]
    sizes = assigned.groupBy(*book, "report_id").agg(F.count("*").alias("size"))
    before = Window.partitionBy(*book).orderBy("report_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*book, "report_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy(*book, "report_id").orderBy("row_idx"))
    return assigned.withColumn("own", own).join(starts, [*book, "report_id"]).withColumn("n", F.col("start") + F.col("own")).drop("own", "start")


def run_monthly_archives(spark: SparkSession, data_dir: str, out_dir: str, mapping_id: int | None = None,
                         max_lines: int = C.MAX_SHEET_ROWS) -> DataFrame:
    """Write the archives of all months below ``out_dir``; returns ``report_id, row_idx, month, contract, sheet_no, line``.

    A contract with more records than a sheet holds goes on in the workbook's
    next sheet.  The total over the whole contract follows its last record.
    Reports without a month are left out.
    """
    if max_lines < 3:
        raise ValueError("a sheet needs lines for its header, a record and the total")
    assigned = ReportContext(spark, data_dir, mapping_id).assigned_with_month.filter("month is not null")
    numbered_records(assigned).write.parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    on_sheet = max_lines - 2
    sheet, line = F.floor((F.col("n") - 1) / on_sheet).cast("int") + 1, ((F.col("n") - 1) % on_sheet + 2).cast("int")
    suffix = F.concat(F.substring("month", 6, 2), F.lit("-"), F.substring("month", 1, 4))
    contracts = records.groupBy("month", "contract").agg(F.count("*").alias("n_records"), F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"))
    manifest = X.export_manifest(contracts.withColumn("suffix", suffix), "month")
    books = manifest.select("month", "contract", "entry_no", "entry_name", "sheet_title", "n_columns", "n_records", "total_amount",
                            archive_name(suffix).alias("archive"))
    cells = ["archive", "entry_no", "entry_name", "sheet_title", "n_columns", "sheet_no", "line", "is_total", "name", "tax_id", "post", "amount"]
    body = records.withColumns({"sheet_no": sheet, "line": line, "is_total": F.lit(False)}).join(
        books.drop("n_records", "total_amount"), ["month", "contract"]).select(*cells)
    last = {"n": F.col("n_records")}
    totals = books.withColumns(last).withColumns({
        "sheet_no": sheet, "line": line + 1, "is_total": F.lit(True), "name": F.lit(""), "tax_id": F.lit(""), "post": F.lit(None).cast("string"),
        "amount": F.col("total_amount")}).select(*cells)
    RN.write_archives(body.unionByName(totals), f"{out_dir}/archives").write.parquet(f"{out_dir}/archive_index")
    return records.select("report_id", F.col("row_idx").cast("long").alias("row_idx"), "month", "contract", sheet.alias("sheet_no"), line.alias("line"))
