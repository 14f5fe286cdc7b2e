"""Keep tables about reports current as sheet rows arrive, in batches of any size.

The target folder holds

- ``rows``: every landed sheet row, by batch (``version=...``),
- ``records`` and any derived tables: what each batch made of the reports it
  touched, again by version,
- ``applied``: one row per report and batch, written last.

A batch touches some reports.  They are rebuilt from all of their landed rows,
so a file may arrive in pieces, late or repeatedly, and only touched reports
are written.  Readers take each report from its last applied version.  What a
stopped batch wrote has no row in ``applied`` and is never read; applying the
batch again makes up for it.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators import reports as R
from folhaflow.sources import deliveries as D


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any filesystem that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def clean_current(rows: DataFrame) -> DataFrame:
    """Clean records of the current delivery of each report, with ``file_id`` and ``received_at``."""
    current = D.current_deliveries(rows).select("report_id", "file_id", "received_at")
    body = D.file_sheet_rows(rows, current)
    records = R.clean_records(R.classify_rows(body), "file_id")
    return records.join(current.select("file_id", "received_at"), "file_id")


def apply_batch(spark: SparkSession, batch: DataFrame, target: str,
                derived: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Apply landed sheet rows; ``derived`` names further tables (with ``report_id``) made from the records."""
    version = f"v{uuid.uuid4().hex}"
    own = f"{target}/rows/version={version}"
    batch.write.parquet(own)
    rows = spark.read.schema(batch.schema).parquet(own)
    touched, number = rows.select("report_id").distinct(), 0
    if path_exists(spark, f"{target}/applied"):
        applied = spark.read.parquet(f"{target}/applied")
        number = (applied.agg(F.max("number")).first()[0] or 0) + 1
        earlier = applied.join(touched, "report_id", "left_semi").select("report_id", "version")
        landed = spark.read.parquet(f"{target}/rows").join(earlier, ["report_id", "version"], "left_semi")
        rows = rows.unionByName(landed.select(rows.columns))
    clean_current(rows).write.parquet(f"{target}/records/version={version}")
    records = spark.read.parquet(f"{target}/records/version={version}")
    for name, make in (derived or {}).items():
        make(records).write.parquet(f"{target}/{name}/version={version}")
    touched.select("report_id", F.lit(version).alias("version"), F.lit(number).cast("long").alias("number")).write.mode(
        "append").parquet(f"{target}/applied")


def current_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One table of the target, each report as its last applied batch left it."""
    last = spark.read.parquet(f"{target}/applied").groupBy("report_id").agg(
        F.max_by("version", "number").alias("version"))
    return spark.read.parquet(f"{target}/{name}").join(last, ["report_id", "version"], "left_semi").drop("version")


def compact(spark: SparkSession, target: str, new_target: str, tables: tuple[str, ...] = ("records",)) -> None:
    """Write a copy of the store that holds the current delivery of each report and nothing else.

    Replaced deliveries, landed copies and results of earlier batches are left
    out; ``tables`` names the results to take along.  The current delivery keeps
    its landed rows, also if it gave no records, so older ones that arrive later
    are still ignored.  ``target`` is not changed: go on with ``new_target`` and
    remove ``target`` once nothing reads it.
    """
    version = f"v{uuid.uuid4().hex}"
    applied = spark.read.parquet(f"{target}/applied")
    landed = spark.read.parquet(f"{target}/rows").join(applied.select("report_id", "version").distinct(), ["report_id", "version"], "left_semi")
    current = landed.join(D.current_deliveries(landed).select("report_id", "file_id"), ["report_id", "file_id"], "left_semi")
    # A file's rows are much alike: kept together, they take far less room on the way and in the store.
    together = current.drop("version").repartition("file_id")
    together.dropDuplicates(["file_id", "sheet_idx", "row_idx"]).write.parquet(f"{new_target}/rows/version={version}")
    for name in tables:
        current_rows(spark, target, name).write.parquet(f"{new_target}/{name}/version={version}")
    applied.groupBy("report_id").agg(F.max("number").alias("number")).select("report_id", F.lit(version).alias("version"), "number").write.parquet(
        f"{new_target}/applied")


def target_records(spark: SparkSession, target: str) -> DataFrame:
    """Clean records of every report plus the ``file_id`` they came from."""
    return current_rows(spark, target, "records").select(
        "report_id", "row_idx", "file_id", "name", "tax_id", "post", "amount")


def delivery_batches(rows: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split landed rows into about ``n_batches`` slices of arrival time.

    Boundaries are approximate quantiles (0.1% rank error) of the files'
    arrival times, a handful of scalars on the driver.
    """
    arrived = F.unix_micros("received_at")
    files = rows.select("file_id", arrived.alias("t")).distinct()
    cuts = sorted(set(files.approxQuantile("t", [i / n_batches for i in range(1, n_batches)], 0.001)))
    ends = [None, *cuts, None]
    after = lambda low: F.lit(True) if low is None else arrived > low
    upto = lambda high: F.lit(True) if high is None else arrived <= high
    return [rows.filter(after(low) & upto(high)) for low, high in zip(ends[:-1], ends[1:])]
