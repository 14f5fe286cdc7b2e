"""Declared schemas of the landed tables and readers that enforce them.

Reading with a declared schema (instead of trusting whatever a Parquet
footer says) keeps one plan valid across all deliveries and lets Catalyst
push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("report_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sheet_idx", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("report_id", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

MAPPING_ROWS_SCHEMA = T.StructType([
    T.StructField("mapping_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("row_idx", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

EXPORT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("report_id", T.StringType()),
    T.StructField("mapping_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("ref_month", T.IntegerType()),
    T.StructField("ref_year", T.IntegerType()),
    T.StructField("include_unmapped", T.BooleanType()),
])

SCHEMAS = {
    "va_sheet_rows": SHEET_ROWS_SCHEMA,
    "va_workbooks": WORKBOOKS_SCHEMA,
    "post_mapping_rows": MAPPING_ROWS_SCHEMA,
    "export_requests": EXPORT_REQUESTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "va_sheet_rows")


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "va_workbooks")


def mapping_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_mapping_rows")


def export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_requests")
