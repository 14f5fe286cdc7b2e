"""Whole jobs: the report batch and the export batch.

``run_report_batch`` cleans the current delivery of every report, assigns
contracts with one mapping version and lands records, summaries, unmapped
posts and errors as Parquet tables.  ``run_export_batch`` writes one
archive of per-contract workbooks for every valid export request.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.context import ReportContext
from folhaflow.functions.text import match_key
from folhaflow.operators import mapping as M
from folhaflow.operators import summaries as S
from folhaflow.plans import export as X
from folhaflow.plans import render as RN
from folhaflow.plans import requests as P
from folhaflow.sources import tables as T
from folhaflow.sources import workbooks as W


class BadMapping(Exception):
    """The chosen mapping version lacks the post or contract column."""


@dataclass(frozen=True)
class ReportBatchOutput:
    records: str
    summary: str
    unmapped_posts: str
    errors: str
    archives: str | None = None


def chosen_version(ctx: ReportContext) -> int:
    """The mapping version to apply: the given one, or the one published last."""
    if ctx.mapping_id is not None:
        return int(ctx.mapping_id)
    return int(M.latest_mapping_id(ctx.mapping_rows).first()["mapping_id"])


def validate_version(ctx: ReportContext, mapping_id: int) -> None:
    """Stop the run when the version's header is not valid."""
    heads = M.mapping_headers(ctx.mapping_rows).filter(F.col("mapping_id") == mapping_id).collect()
    if not heads or not heads[0]["valid"]:
        raise BadMapping(f"mapping version {mapping_id} lacks Nome_EasyApp or CONTRATO (BAD_MAPPING)")


def run_report_batch(spark: SparkSession, data_dir: str, out_dir: str, mapping_id: int | None = None,
                     sheet_rows: DataFrame | None = None, month: int | None = None, year: int | None = None,
                     include_unmapped: bool = True) -> ReportBatchOutput:
    """Clean, assign and land the current reports; optionally export them all for one month.

    Records are written clustered by report (one shuffle on ``report_id``,
    sorted by row within it), so readers of one report touch few files.
    With ``month`` and ``year``, every report with records is also exported
    as an archive named by that month (``archives`` folder), through the
    same export plan as explicit requests.
    """
    ctx = ReportContext(spark, data_dir, mapping_id, sheet_rows=sheet_rows)
    version = chosen_version(ctx)
    validate_version(ctx, version)
    ctx = ReportContext(spark, data_dir, version, sheet_rows=sheet_rows)
    names = ("records", "summary", "unmapped_posts", "errors")
    out = ReportBatchOutput(*(os.path.join(out_dir, n) for n in names))
    ctx.errors.drop("file_id").write.mode("overwrite").parquet(out.errors)
    assigned = ctx.assigned.select("report_id", "row_idx", "name", "tax_id", "post", "amount", "contract")
    (assigned.repartition("report_id").sortWithinPartitions("report_id", "row_idx")
     .write.mode("overwrite").parquet(out.records))
    landed = spark.read.parquet(out.records)
    S.contract_summary(landed).write.mode("overwrite").parquet(out.summary)
    unmapped = landed.filter(F.col("contract") == "SEM_CONTRATO")
    S.unmapped_posts(unmapped).write.mode("overwrite").parquet(out.unmapped_posts)
    if month is None or year is None:
        return out
    requests = landed.select("report_id").distinct().select(
        F.xxhash64("report_id").alias("request_id"),
        "report_id",
        F.lit(version).cast("long").alias("mapping_id"),
        F.current_timestamp().alias("requested_at"),
        F.current_date().alias("run_date"),
        F.lit(month).cast("int").alias("ref_month"),
        F.lit(year).cast("int").alias("ref_year"),
        F.lit(include_unmapped).alias("include_unmapped"),
    )
    archives = os.path.join(out_dir, "archives")
    validated, rows, manifest = export_plan(spark, data_dir, requests, sheet_rows=sheet_rows)
    _land(written_archives(rows, manifest, P.archive_names(validated), archives), os.path.join(out_dir, "archive_index"))
    return ReportBatchOutput(*(os.path.join(out_dir, n) for n in names), archives=archives)


def export_plan(spark: SparkSession, data_dir: str, requests: DataFrame | None = None,
                sheet_rows: DataFrame | None = None, records_path: str | None = None):
    """Validated requests, their export lines and their manifest.

    Lines and manifest are both made from the clean records; with
    ``records_path`` these are landed there first, so sheets are cleaned once.
    """
    ctx = ReportContext(spark, data_dir, sheet_rows=sheet_rows)
    known_reports = ctx.rows.select("report_id").unionByName(T.workbooks(spark, data_dir).select("report_id"))
    reqs = requests if requests is not None else T.export_requests(spark, data_dir)
    validated = P.validate_requests(reqs, known_reports, ctx.mapping_rows.select("mapping_id"))
    keyed = ctx.records.withColumn("post_key", match_key(F.col("post")))
    if records_path:
        keyed = spark.read.parquet(_land(keyed, records_path))
    req_records = X.request_records(validated, keyed, ctx.mapping_table)
    manifest = X.export_manifest(X.kept_contracts(validated, keyed, ctx.mapping_table))
    return validated, X.export_rows(req_records), manifest


def written_archives(rows: DataFrame, manifest: DataFrame, names: DataFrame, out_dir: str, max_lines: int = C.MAX_SHEET_ROWS) -> DataFrame:
    """Write the archives of all requests below ``out_dir``; one row per request with something to write."""
    written = RN.write_archives(RN.export_lines(rows, manifest, names, max_lines), out_dir)
    place = F.concat_ws("/", "folder", "archive_name").alias("archive")
    return names.select("request_id", "report_id", "archive_name", place).join(written, "archive").drop("archive")


def run_export_batch(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one archive per valid request that has something to export, once; returns what was written.

    Contracts too long for one sheet are left out of their archive and
    listed by ``oversize_contracts``.
    """
    validated, rows, manifest = export_plan(spark, data_dir, records_path=f"{out_dir}/records")
    return spark.read.parquet(_land(written_archives(rows, manifest, P.archive_names(validated), out_dir), f"{out_dir}/archive_index"))


def run_export(spark: SparkSession, data_dir: str, out_dir: str, max_lines: int = C.MAX_SHEET_ROWS) -> DataFrame:
    """Export landed and uploaded reports and account for every request.

    Writes the archives below ``out_dir`` and returns ``request_id, contract,
    outcome, n_records, total_amount, archive``: each contract ``EXPORTED`` or
    ``TOO_MANY_ROWS``; a request without contracts has one row with the reason.
    """
    uploads = T.workbooks(spark, data_dir)
    decoded_path = _land(W.decode_workbooks(uploads), f"{out_dir}/decoded")
    decoded = spark.read.parquet(decoded_path)
    rows = all_deliveries(spark, data_dir, decoded)
    ctx = ReportContext(spark, data_dir, sheet_rows=rows)
    valid = M.mapping_headers(ctx.mapping_rows).filter("valid").select("mapping_id")
    known = rows.select("report_id").unionByName(uploads.select("report_id"))
    validated = P.validate_requests(T.export_requests(spark, data_dir), known, ctx.mapping_rows.select("mapping_id"))
    records_path = _land(ctx.records.withColumn("post_key", match_key(F.col("post"))), f"{out_dir}/records")
    keyed = spark.read.parquet(records_path)
    usable = validated.join(valid, "mapping_id", "left_semi")
    records = X.request_records(usable, keyed, ctx.mapping_table)
    manifest = spark.read.parquet(_land(X.export_manifest(X.kept_contracts(usable, keyed, ctx.mapping_table)), f"{out_dir}/manifest"))
    names = P.archive_names(validated)
    _land(written_archives(X.export_rows(records), manifest, names, f"{out_dir}/archives", max_lines), f"{out_dir}/archive_index")
    outcomes = X.export_outcomes(validated, manifest, valid, ctx.current.select("report_id"), ctx.errors, names, max_lines)
    return spark.read.parquet(_land(outcomes, f"{out_dir}/outcomes"))


def all_deliveries(spark: SparkSession, data_dir: str, decoded: DataFrame) -> DataFrame:
    """Landed sheet rows together with those of decoded report uploads."""
    return T.sheet_rows(spark, data_dir).unionByName(W.as_deliveries(T.workbooks(spark, data_dir), decoded))


def _land(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def run_mapping_load(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Validate every mapping version's header, record ``BAD_MAPPING`` versions, land the lookups.

    Writes ``mapping`` (``mapping_id, post_key, contract, row_idx``, one row
    per version and key, clustered by version) and ``mapping_errors``.
    """
    rows = T.mapping_rows(spark, data_dir)
    table = M.mapping_table(rows).select("mapping_id", "post_key", "contract", "row_idx")
    return {
        "mapping_errors": _land(M.mapping_errors(rows), os.path.join(out_dir, "mapping_errors")),
        "mapping": _land(table.repartition("mapping_id", "post_key").sortWithinPartitions("mapping_id", "post_key"),
                         os.path.join(out_dir, "mapping")),
    }


def run_request_validation(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Quarantine bad export requests with their reason and land the resolved good ones."""
    known_reports = T.sheet_rows(spark, data_dir).select("report_id").unionByName(
        T.workbooks(spark, data_dir).select("report_id")
    )
    validated = P.validate_requests(
        T.export_requests(spark, data_dir), known_reports, T.mapping_rows(spark, data_dir).select("mapping_id")
    ).select("request_id", "report_id", "mapping_id", "status", "ref_month", "ref_year", "include_unmapped")
    landed = os.path.join(out_dir, "_validated")
    _land(validated, landed)
    v = spark.read.parquet(landed)
    ok = F.col("status") == P.STATUS_OK
    return {
        "requests": _land(v.filter(ok), os.path.join(out_dir, "requests")),
        "quarantine": _land(v.filter(~ok), os.path.join(out_dir, "quarantine")),
    }


def run_workbook_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Decode uploads by content, record unreadable files, land their sheet rows.

    Decoding runs once: the decoded entries are landed first and both
    outputs read them back.
    """
    uploads = T.workbooks(spark, data_dir)
    decoded_path = _land(W.decode_workbooks(uploads), os.path.join(out_dir, "_decoded"))
    decoded = spark.read.parquet(decoded_path)
    mixed = W.ingest_mixed(uploads, decoded)
    return {
        "decoded": decoded_path,
        "files": _land(mixed, os.path.join(out_dir, "files")),
        "errors": _land(
            mixed.filter(F.col("code").isNotNull()).select("file_id", "file_name", "code"),
            os.path.join(out_dir, "errors"),
        ),
        "sheet_rows": _land(W.workbook_sheet_rows(uploads, decoded), os.path.join(out_dir, "sheet_rows")),
    }


def run_workbook_reports(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Decode report uploads, union them with the landed sheet rows as deliveries, land the records."""
    landed = run_workbook_ingest(spark, data_dir, os.path.join(out_dir, "ingest"))
    union = all_deliveries(spark, data_dir, spark.read.parquet(landed["decoded"]))
    records = ReportContext(spark, data_dir, sheet_rows=union).records
    landed["records"] = _land(
        records.repartition("report_id").sortWithinPartitions("report_id", "row_idx"),
        os.path.join(out_dir, "records"),
    )
    return landed
