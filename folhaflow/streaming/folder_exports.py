"""Export every report workbook dropped into a folder as its own archive, as it arrives.

Each file is a run of its own: decoded once, cleaned without regard to other
deliveries of its report, split by contract and written as one archive.  The
results are tables below the target folder, one part for each batch of files:
``files``, ``decoded``, ``sheet_rows``, ``records``, ``archives``, ``outcomes``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folhaflow import config as C
from folhaflow.functions.names import archive_name, month_suffix, reference_month
from folhaflow.functions.values import TOTAL_TYPE
from folhaflow.operators import reports as R
from folhaflow.operators.mapping import assign_contracts
from folhaflow.plans import export as X
from folhaflow.plans import render as RN
from folhaflow.plans.upsert import path_exists
from folhaflow.sources import deliveries as D
from folhaflow.sources import workbooks as W

BINARY_FILES = "path string, modificationTime timestamp, length long, content binary"


def dropped_workbooks(spark: SparkSession, folder: str, bytes_per_batch: int = 128_000_000) -> DataFrame:
    """Stream of the workbooks that arrive as ``<folder>/<report_id>/<file_id>/<arrival>/<file name>``.

    ``arrival`` counts microseconds since 1970 (UTC).  Every batch has a fixed
    cost, so batches are cut by size: thousands of small workbooks go together.
    """
    found = (spark.readStream.format("binaryFile").schema(BINARY_FILES).option("recursiveFileLookup", True)
             .option("maxBytesPerTrigger", bytes_per_batch).load(folder))
    part = lambda n: F.element_at(F.split("path", "/"), -n)
    return found.select(part(3).cast("long").alias("file_id"), part(4).alias("report_id"), F.lit(None).cast("string").alias("company"),
                        part(1).alias("file_name"), F.timestamp_micros(part(2).cast("long")).alias("received_at"), "content")


def landed_part(spark: SparkSession, out_dir: str, table: str, batch: int, make: Callable[[], DataFrame]) -> DataFrame:
    """What one batch adds to a table: made once, also when a stopped batch is started again.

    ``steps`` lists the finished parts; what a stopped write left is not in it and never read.
    """
    steps = f"{out_dir}/steps"
    done = spark.read.parquet(steps).filter((F.col("table") == table) & (F.col("batch") == batch)).first() if path_exists(spark, steps) else None
    run = done["run"] if done else f"r{uuid.uuid4().hex}"
    path = f"{out_dir}/{table}/run={run}"
    if not done:
        make().write.parquet(path)
        spark.createDataFrame([(table, batch, run)], "table string, batch long, run string").coalesce(1).write.mode("append").parquet(steps)
    return spark.read.parquet(path)


def landed_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """All finished parts of a table."""
    runs = spark.read.parquet(f"{out_dir}/steps").filter(F.col("table") == table).select("run")
    return spark.read.parquet(f"{out_dir}/{table}").join(runs, "run", "left_semi").drop("run")


def file_outcomes(files: DataFrame, decoded: DataFrame, with_header: DataFrame, manifest: DataFrame, names: DataFrame) -> DataFrame:
    """``file_id, contract, report_id, outcome, n_records, total_amount, archive_name``: every report file, each contract once."""
    fits = F.col("n_records") + 2 <= C.MAX_SHEET_ROWS
    unreadable = decoded.filter("entry = 'file' and code is not null").select("file_id", "code")
    outcome = (F.when(F.col("contract").isNotNull(), F.when(fits, "EXPORTED").otherwise("TOO_MANY_ROWS"))
               .when(F.col("code").isNotNull(), F.col("code")).when(F.col("header").isNull(), "BAD_HEADER").otherwise("NO_RECORDS"))
    return (files.select("file_id", "report_id").join(manifest.select(F.col("request_id").alias("file_id"), "contract", "n_records", "total_amount"), "file_id", "left")
            .join(unreadable, "file_id", "left").join(with_header.withColumn("header", F.lit(True)), "file_id", "left")
            .join(names.select(F.col("request_id").alias("file_id"), "archive_name"), "file_id")
            .select("file_id", "contract", "report_id", outcome.alias("outcome"), F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
                    F.coalesce("total_amount", F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
                    F.when(outcome == "EXPORTED", F.col("archive_name")).alias("archive_name")))


def export_files(uploads: DataFrame, batch: int, lookup: DataFrame, out_dir: str) -> None:
    """Decode, clean and export one batch of files; ``lookup`` maps post keys to contracts."""
    spark = uploads.sparkSession
    land = lambda table, make: landed_part(spark, out_dir, table, batch, make)
    files = land("files", lambda: uploads.drop("content"))
    decoded = land("decoded", lambda: W.decode_workbooks(uploads))
    land("sheet_rows", lambda: W.workbook_sheet_rows(files, decoded))
    body = D.file_sheet_rows(W.as_deliveries(files, decoded))
    records = land("records", lambda: assign_contracts(R.clean_records(R.classify_rows(body), "file_id"), lookup)).withColumnRenamed("file_id", "request_id")
    reports = files.filter(~F.col("report_id").startswith(C.MAPPING_REPORT_PREFIX))
    # The day of arrival in UTC, whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    month = reference_month(day, F.lit(None).cast("int"), F.lit(None).cast("int"))
    suffix = month_suffix(month["month"], month["year"])
    names = reports.select(F.col("file_id").alias("request_id"), F.col("file_id").cast("string").alias("folder"),
                           archive_name(suffix).alias("archive_name"), suffix.alias("suffix"))
    contracts = records.groupBy("request_id", "contract").agg(F.count("*").alias("n_records"), F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"))
    manifest = X.export_manifest(contracts.join(names.select("request_id", "suffix"), "request_id"))
    land("archives", lambda: RN.write_archives(RN.export_lines(X.export_rows(records), manifest, names), f"{out_dir}/archive_files"))
    with_header = R.report_layout(body, reports).filter(R.has_full_layout()).select("file_id")
    land("outcomes", lambda: file_outcomes(reports, decoded, with_header, manifest, names))


def start_folder_exports(uploads: DataFrame, lookup: DataFrame, out_dir: str, checkpoint_location: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start exporting a stream of workbooks (see :func:`dropped_workbooks`)."""
    writer = uploads.writeStream.foreachBatch(lambda batch, number: export_files(batch, number, lookup, out_dir)).option(
        "checkpointLocation", checkpoint_location)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
