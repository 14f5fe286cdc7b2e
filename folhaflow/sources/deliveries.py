"""Which landed rows count: the current file of each report, each row once.

A report can be delivered several times (a corrected re-delivery keeps the
``report_id`` and gets a new ``file_id``), and a file can be landed twice
(identical rows).  Everything downstream reads the latest delivery of each
report, sheet 0, with copies counted once.

The file-level tables here are aggregates with map-side partial
aggregation: the shuffle carries one row per file and partition, not the
sheet rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivered_files(rows: DataFrame) -> DataFrame:
    """One row per delivered file: ``file_id, report_id, company, file_name, received_at``."""
    return rows.groupBy("file_id").agg(
        F.max("report_id").alias("report_id"),
        F.max("company").alias("company"),
        F.max("file_name").alias("file_name"),
        F.max("received_at").alias("received_at"),
    )


def current_deliveries(rows: DataFrame) -> DataFrame:
    """Per report, the file that counts: latest ``received_at``, ties to the larger ``file_id``.

    Columns: ``report_id, file_id, received_at, n_files, superseded``.
    """
    files = rows.groupBy("report_id", "file_id").agg(F.max("received_at").alias("received_at"))
    latest = F.max(F.struct("received_at", "file_id"))
    return (
        files.groupBy("report_id")
        .agg(latest.alias("_cur"), F.count("*").alias("n_files"))
        .select(
            "report_id",
            F.col("_cur.file_id").alias("file_id"),
            F.col("_cur.received_at").alias("received_at"),
            "n_files",
            (F.col("n_files") > 1).alias("superseded"),
        )
    )


def file_sheet_rows(rows: DataFrame, file_ids: DataFrame | None = None) -> DataFrame:
    """Sheet-0 rows ``file_id, report_id, company, row_idx, cells`` of the chosen files.

    All files when ``file_ids`` is None.  Landed copies of a row are still
    there: cleaning drops them where it has each sheet together anyway.  The
    semi-join against the file list is planned by Spark: broadcast when the
    list is small at run time, sort-merge otherwise.
    """
    body = rows.filter(F.col("sheet_idx") == 0).select("file_id", "report_id", "company", "row_idx", "cells")
    if file_ids is not None:
        body = body.join(file_ids.select("file_id"), "file_id", "left_semi")
    return body


def landed_duplicates(rows: DataFrame) -> DataFrame:
    """Files whose rows were landed more than once.

    Columns: ``file_id, report_id, n_rows`` (distinct ``(sheet_idx, row_idx)``),
    ``n_extra`` (rows beyond the first copy of each).
    """
    per_row = rows.groupBy("file_id", "sheet_idx", "row_idx").agg(
        F.count("*").alias("copies"), F.max("report_id").alias("report_id")
    )
    return (
        per_row.groupBy("file_id")
        .agg(
            F.max("report_id").alias("report_id"),
            F.count("*").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_extra"),
        )
        .filter(F.col("n_extra") > 0)
    )


# Reference SQL (DuckDB, tables registered as views under their names).
CURRENT_DELIVERIES_SQL = """
WITH files AS (
    SELECT report_id, file_id, max(received_at) AS received_at
    FROM va_sheet_rows GROUP BY report_id, file_id
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC, file_id DESC) AS rn,
           count(*) OVER (PARTITION BY report_id) AS n_files
    FROM files
)
SELECT report_id, file_id, received_at, n_files, n_files > 1 AS superseded
FROM ranked WHERE rn = 1
"""

LANDED_DUPLICATES_SQL = """
WITH per_row AS (
    SELECT file_id, sheet_idx, row_idx, max(report_id) AS report_id, count(*) AS copies
    FROM va_sheet_rows GROUP BY file_id, sheet_idx, row_idx
)
SELECT file_id, max(report_id) AS report_id, count(*) AS n_rows, CAST(sum(copies - 1) AS BIGINT) AS n_extra
FROM per_row GROUP BY file_id HAVING sum(copies - 1) > 0
"""
