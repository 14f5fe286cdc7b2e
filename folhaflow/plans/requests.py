"""Export requests: de-duplicate, validate and resolve the reference month.

A request asks for one report to be exported with one mapping version as
an archive of per-contract workbooks.  Bad requests are quarantined with
the first reason that applies; good ones are resolved to their month,
year and ``include_unmapped`` flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.names import archive_name, month_suffix, reference_month

STATUS_OK = "OK"


def unique_requests(requests: DataFrame) -> DataFrame:
    """Requests once: rows equal in ``request_id`` are copies."""
    return requests.dropDuplicates(["request_id"])


def with_reference_month(requests: DataFrame) -> DataFrame:
    rm = reference_month(F.col("run_date"), F.col("ref_month"), F.col("ref_year"))
    return requests.withColumn("_rm", rm).select(
        "*",
        F.col("_rm.month").alias("month"),
        F.col("_rm.year").alias("year"),
        month_suffix(F.col("_rm.month"), F.col("_rm.year")).alias("suffix"),
    ).drop("_rm")


def reference_months(requests: DataFrame) -> DataFrame:
    """``request_id, month, year, suffix`` of every distinct request."""
    return with_reference_month(unique_requests(requests)).select("request_id", "month", "year", "suffix")


def validate_requests(requests: DataFrame, known_reports: DataFrame, known_mappings: DataFrame) -> DataFrame:
    """Status and resolution of every distinct request.

    ``known_reports``: distinct ``report_id`` delivered as sheet rows or
    workbooks; ``known_mappings``: distinct ``mapping_id``.  Both are
    reduced to distinct keys before the lookups.
    """
    reqs = with_reference_month(unique_requests(requests))
    reps = known_reports.select("report_id").distinct().withColumn("_rep", F.lit(True))
    maps = known_mappings.select("mapping_id").distinct().withColumn("_map", F.lit(True))
    j = reqs.join(reps, "report_id", "left").join(maps, "mapping_id", "left")
    status = (
        F.when(F.col("_rep").isNull(), "UNKNOWN_REPORT")
        .when(F.col("_map").isNull(), "UNKNOWN_MAPPING")
        .when(F.col("ref_month").isNotNull() & ~F.col("ref_month").between(1, 12), "BAD_MONTH")
        .when(
            F.col("ref_year").isNotNull() & ~F.col("ref_year").between(C.MIN_YEAR, C.MAX_YEAR),
            "BAD_YEAR",
        )
        .otherwise(STATUS_OK)
    )
    ok = F.col("status") == STATUS_OK
    return j.withColumn("status", status).select(
        "request_id", "report_id", "mapping_id", "status",
        F.when(ok, F.col("month")).alias("ref_month"),
        F.when(ok, F.col("year")).alias("ref_year"),
        F.coalesce("include_unmapped", F.lit(True)).alias("include_unmapped"),
        F.when(ok, F.col("suffix")).alias("suffix"),
        "requested_at",
    )


def archive_names(validated: DataFrame) -> DataFrame:
    """Archive name and folder of every valid request; no two requests share a folder."""
    ok = validated.filter(F.col("status") == STATUS_OK)
    return ok.select(
        "request_id", "report_id", archive_name(F.col("suffix")).alias("archive_name"),
        F.concat_ws("/", "report_id", F.col("request_id").cast("string")).alias("folder"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).
_RESOLVED_SQL = """
WITH q AS (
    SELECT * FROM export_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY requested_at) = 1
), d AS (
    SELECT *, CAST(date_trunc('month', run_date) + INTERVAL 1 MONTH AS DATE) AS nxt,
           (ref_month IS NULL OR ref_month BETWEEN 1 AND 12)
           AND (ref_year IS NULL OR ref_year BETWEEN 2020 AND 2099) AS in_range
    FROM q
), r AS (
    SELECT *,
           CAST(CASE WHEN in_range THEN coalesce(ref_month, month(nxt)) END AS INTEGER) AS m,
           CAST(CASE WHEN in_range THEN coalesce(ref_year, year(nxt)) END AS INTEGER) AS y
    FROM d
)
"""

REFERENCE_MONTH_SQL = _RESOLVED_SQL + """
SELECT request_id, m AS month, y AS year,
       CASE WHEN m IS NOT NULL THEN lpad(CAST(m AS VARCHAR), 2, '0') || '-' || lpad(CAST(y AS VARCHAR), 4, '0') END AS suffix
FROM r
"""

REQUEST_VALIDATION_SQL = _RESOLVED_SQL + """
, known_reports AS (
    SELECT report_id FROM va_sheet_rows UNION SELECT report_id FROM va_workbooks
), known_mappings AS (
    SELECT DISTINCT mapping_id FROM post_mapping_rows
), s AS (
    SELECT r.*,
           CASE WHEN r.report_id NOT IN (SELECT report_id FROM known_reports) THEN 'UNKNOWN_REPORT'
                WHEN r.mapping_id NOT IN (SELECT mapping_id FROM known_mappings) THEN 'UNKNOWN_MAPPING'
                WHEN ref_month IS NOT NULL AND ref_month NOT BETWEEN 1 AND 12 THEN 'BAD_MONTH'
                WHEN ref_year IS NOT NULL AND ref_year NOT BETWEEN 2020 AND 2099 THEN 'BAD_YEAR'
                ELSE 'OK' END AS status
    FROM r
)
SELECT request_id, report_id, mapping_id, status,
       CASE WHEN status = 'OK' THEN m END AS ref_month,
       CASE WHEN status = 'OK' THEN y END AS ref_year,
       coalesce(include_unmapped, true) AS include_unmapped
FROM s
"""

ARCHIVE_NAMES_SQL = """
WITH v AS (""" + REQUEST_VALIDATION_SQL + """)
SELECT request_id, report_id,
       'RELATORIO VA POR CONTRATO ' || lpad(CAST(ref_month AS VARCHAR), 2, '0') || '-'
       || lpad(CAST(ref_year AS VARCHAR), 4, '0') || '.zip' AS archive_name,
       report_id || '/' || request_id AS folder
FROM v WHERE status = 'OK'
"""
