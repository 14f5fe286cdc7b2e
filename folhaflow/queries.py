"""Named jobs over a data directory: ``job(spark, data_dir) -> DataFrame``.

Each function reads the landed tables under ``data_dir`` (see
:mod:`folhaflow.sources.tables`) and returns a lazy DataFrame; nothing is
collected.  Functions that depend on a mapping version take ``mapping_id``
(default: the version published last).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.context import ReportContext
from folhaflow.functions.names import safe_file_name, sheet_title
from folhaflow.functions.text import match_key
from folhaflow.functions.values import amount, brl, tax_id
from folhaflow.operators import mapping as M
from folhaflow.operators import people as L
from folhaflow.operators import quality as Q
from folhaflow.operators import reports as R
from folhaflow.operators import summaries as S
from folhaflow.plans import batch as B
from folhaflow.plans import corrections as K
from folhaflow.plans import monthly as MO
from folhaflow.plans import render as RN
from folhaflow.plans import requests as P
from folhaflow.plans import upsert as U
from folhaflow.sources import deliveries as D
from folhaflow.session import checkpoint_dir
from folhaflow.sources import tables as T


# ---- column functions over the landed cells ---------------------------------

def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match key of every distinct cell text of the report and mapping sheets."""
    texts = (
        T.sheet_rows(spark, data_dir).select(F.explode("cells").alias("raw"))
        .unionByName(T.mapping_rows(spark, data_dir).select(F.explode("cells").alias("raw")))
        .filter(F.col("raw").isNotNull())
        .distinct()
    )
    return texts.select("raw", match_key(F.col("raw")).alias("key"))


def normalize_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised tax ID of every distinct tax ID cell of the employee rows."""
    ctx = ReportContext(spark, data_dir)
    raw = ctx.classified.filter(F.col("row_kind") == "record").select(F.col("tax_cell").alias("raw")).distinct()
    return raw.select("raw", tax_id(F.col("raw")).alias("tax_id"))


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decimal of every distinct amount cell of the employee rows."""
    ctx = ReportContext(spark, data_dir)
    raw = ctx.classified.filter(F.col("row_kind") == "record").select(F.col("amount_cell").alias("raw")).distinct()
    return raw.select("raw", amount(F.col("raw")).alias("amount"))


def safe_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe file name and sheet title of every contract of every mapping version."""
    table = M.mapping_table(T.mapping_rows(spark, data_dir))
    contracts = table.select("contract").union(
        spark.range(1).select(F.lit(C.UNMAPPED).alias("contract"))
    ).distinct()
    fname = safe_file_name(F.col("contract"))
    return contracts.select("contract", fname.alias("file_name"), sheet_title(fname).alias("sheet_title"))


def format_brl(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Brazilian currency text of every distinct contract total."""
    summary = contract_summary(spark, data_dir, mapping_id)
    return summary.select("total_amount").distinct().select(
        F.col("total_amount").alias("amount"), brl(F.col("total_amount")).alias("brl")
    )


# ---- deliveries ---------------------------------------------------------------

def current_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered file that counts for each report."""
    return D.current_deliveries(T.sheet_rows(spark, data_dir))


def landed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose sheet rows were landed more than once."""
    return D.landed_duplicates(T.sheet_rows(spark, data_dir))


# ---- report cleaning ------------------------------------------------------------

def report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row and column positions of each report."""
    return ReportContext(spark, data_dir).layout.drop("file_id")


def row_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of every row of each report with a full layout."""
    return ReportContext(spark, data_dir).classified.select("report_id", "row_idx", "row_kind")


def row_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each kind per report."""
    return R.row_kind_counts(ReportContext(spark, data_dir).classified)


def report_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period and map code of each report."""
    return ReportContext(spark, data_dir).meta.drop("file_id", "company")


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean employee records of the current delivery of every report."""
    return ReportContext(spark, data_dir).records


def report_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that cannot be processed and why."""
    return ReportContext(spark, data_dir).errors.drop("file_id")


def footer_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-looking rows lost below a report's first footer marker."""
    return R.footer_dropped_records(ReportContext(spark, data_dir).classified)


def printed_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed grand total against the sum of the clean records."""
    ctx = ReportContext(spark, data_dir)
    return R.printed_total_check(ctx.classified, ctx.records_with_file)


def subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed post subtotals against the records of their blocks."""
    return R.subtotal_check(ReportContext(spark, data_dir).classified)


# ---- mapping ----------------------------------------------------------------------

def mapping_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-key to contract lookup of every mapping version."""
    return M.mapping_table(T.mapping_rows(spark, data_dir)).select(
        "mapping_id", "post_key", "contract", "n_rows"
    )


def mapping_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the validated lookup of every version with a valid header (and its errors); return it."""
    out = B.run_mapping_load(spark, data_dir, RN.run_folder(spark, "mapping-load"))
    return spark.read.parquet(out["mapping"])


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys a version lists with different contracts, and the winner."""
    return M.mapping_conflicts(T.mapping_rows(spark, data_dir))


def mapping_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts added, removed or re-assigned between consecutive versions."""
    return M.mapping_version_diff(T.mapping_rows(spark, data_dir))


def assign_contracts(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Every clean record with its post key and contract."""
    return ReportContext(spark, data_dir, mapping_id).assigned


def unmapped_records(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Records in the SEM_CONTRATO bucket."""
    return ReportContext(spark, data_dir, mapping_id).unmapped.drop("contract")


def unmapped_posts(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Distinct unmapped post spellings per report."""
    return S.unmapped_posts(ReportContext(spark, data_dir, mapping_id).unmapped)


def unused_mapping_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapping entries that no clean record uses."""
    ctx = ReportContext(spark, data_dir)
    used = ctx.records.select(match_key(F.col("post")).alias("post_key")).distinct()
    return ctx.mapping_table.join(used, "post_key", "left_anti").select("mapping_id", "post_key", "contract")


def post_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each work post grouped under their match key."""
    recs = ReportContext(spark, data_dir).records.withColumn("post_key", match_key(F.col("post")))
    return recs.groupBy("post_key", "post").agg(
        F.count("*").alias("n_records"), F.count_distinct("report_id").alias("n_reports")
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report and mapping version: records and money the version resolves."""
    ctx = ReportContext(spark, data_dir)
    versions = M.mapping_headers(ctx.mapping_rows).filter("valid")
    recs = ctx.records.withColumn("post_key", match_key(F.col("post")))
    return S.mapping_coverage(recs, ctx.mapping_table, versions)


# ---- summaries -----------------------------------------------------------------------

def contract_summary(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Records and money per contract in each report."""
    return S.contract_summary(ReportContext(spark, data_dir, mapping_id).assigned)


def report_kpis(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Headline figures per report."""
    ctx = ReportContext(spark, data_dir, mapping_id)
    n_keys = ctx.lookup.agg(F.count("*").alias("n_mapping_keys"))
    return S.report_kpis(ctx.assigned, n_keys)


def batch_kpis(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """One set of figures for the whole batch of current reports."""
    ctx = ReportContext(spark, data_dir, mapping_id)
    n_reports = ctx.rows.agg(F.count_distinct("report_id").alias("n_reports"))
    n_rejected = ctx.errors.agg(F.count("*").alias("n_rejected"))
    return S.batch_kpis(ctx.assigned, n_reports, n_rejected)


def contract_monthly_totals(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Money and headcount per contract and report month."""
    return S.contract_monthly_totals(ReportContext(spark, data_dir, mapping_id).assigned_with_month)


def company_contract_totals(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Money and headcount per issuing company and contract."""
    return S.company_contract_totals(ReportContext(spark, data_dir, mapping_id).assigned_with_month)


def post_totals(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Money and headcount per report and post key."""
    return S.post_totals(ReportContext(spark, data_dir, mapping_id).assigned)


def contract_share(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Each contract's share of its report's money and headcount."""
    return S.contract_share(contract_summary(spark, data_dir, mapping_id))


def contract_running_totals(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Cumulative money per contract, month by month."""
    return S.contract_running_totals(contract_monthly_totals(spark, data_dir, mapping_id))


def top_contracts_by_amount(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """The ten contracts with the most money in each month."""
    return S.top_contracts_by_amount(contract_monthly_totals(spark, data_dir, mapping_id))


def contract_amount_stats(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Distribution of individual amounts per contract."""
    return S.contract_amount_stats(ReportContext(spark, data_dir, mapping_id).assigned)




# ---- quality and people -------------------------------------------------------------

def tax_id_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, padded, over-long and fine tax IDs per report."""
    return Q.tax_id_quality(ReportContext(spark, data_dir).classified)


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose amount text could not be read as a number."""
    return Q.amount_parse_failures(ReportContext(spark, data_dir).classified)


def duplicate_people_in_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """People listed more than once in the same report."""
    return Q.duplicate_people_in_report(ReportContext(spark, data_dir).records)


def tax_id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax IDs printed under different names across reports."""
    return Q.tax_id_name_conflicts(ReportContext(spark, data_dir).records)


def people_in_several_contracts(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """People split across several contracts within one report."""
    return Q.people_in_several_contracts(ReportContext(spark, data_dir, mapping_id).assigned)


def employee_monthly_history(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Money and contracts per person and report month."""
    return Q.employee_monthly_history(ReportContext(spark, data_dir, mapping_id).assigned_with_month)


def employee_amount_changes(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Change of each person's monthly amount from their previous month."""
    return Q.employee_amount_changes(employee_monthly_history(spark, data_dir, mapping_id))


def late_deliveries(spark: SparkSession, data_dir: str, grace_days: int = 35) -> DataFrame:
    """Report files that arrived long after the month they cover (every delivery, not only current)."""
    rows = T.sheet_rows(spark, data_dir)
    files = D.delivered_files(rows)
    meta = R.report_meta(R.classify_rows(D.file_sheet_rows(rows)))
    months = meta.select("file_id", R.period_month(F.col("period")).alias("month"))
    return Q.late_deliveries(files.join(months, "file_id"), grace_days)


def company_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months each company delivered a readable report for, gaps included."""
    ctx = ReportContext(spark, data_dir)
    return Q.company_month_coverage(ctx.report_months, ctx.errors)


# ---- export requests and export plans -------------------------------------------------

def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    known_reports = T.sheet_rows(spark, data_dir).select("report_id").unionByName(
        T.workbooks(spark, data_dir).select("report_id")
    )
    known_mappings = T.mapping_rows(spark, data_dir).select("mapping_id")
    return P.validate_requests(T.export_requests(spark, data_dir), known_reports, known_mappings)


def reference_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference month and year of each export request."""
    return P.reference_months(T.export_requests(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land good and quarantined export requests; return both together (status says which)."""
    out = B.run_request_validation(spark, data_dir, RN.run_folder(spark, "request-validation"))
    return spark.read.parquet(out["requests"]).unionByName(spark.read.parquet(out["quarantine"]))


def archive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive name and folder of every valid export request."""
    return P.archive_names(_validated(spark, data_dir))


def _keyed_records(ctx: ReportContext) -> DataFrame:
    return ctx.records.withColumn("post_key", match_key(F.col("post")))


# ---- people linking, approximate figures, re-deliveries --------------------------------

def employee_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records grouped into people through shared tax IDs or identical name and post."""
    checkpoint_dir(spark)
    return L.identity_groups(ReportContext(spark, data_dir).records)


def unmapped_post_nearest_keys(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Closest mapped key (edit distance at most 3) of every unmapped post key."""
    ctx = ReportContext(spark, data_dir, mapping_id)
    keys = ctx.unmapped.filter(F.col("post_key") != "").groupBy("post_key").agg(
        F.count("*").alias("n_records")
    )
    return L.nearest_keys(keys, ctx.lookup)


def approx_distinct_people(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Estimated distinct people per contract and month."""
    return L.approx_distinct_people(ReportContext(spark, data_dir, mapping_id).assigned_with_month)


def approx_amount_quantiles(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Approximate amount percentiles per contract."""
    return L.approx_amount_quantiles(ReportContext(spark, data_dir, mapping_id).assigned)


def approx_frequent_unmapped_posts(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Unmapped post keys that carry the most records."""
    return L.frequent_unmapped_posts(ReportContext(spark, data_dir, mapping_id).assigned)


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the current delivery of a re-delivered report changed against the one before it."""
    rows = T.sheet_rows(spark, data_dir)
    files = D.delivered_files(rows)
    ranked = files.select(
        "report_id", "file_id",
        F.row_number().over(
            Window.partitionBy("report_id").orderBy(F.col("received_at").desc(), F.col("file_id").desc())
        ).alias("rank"),
    ).filter(F.col("rank") <= 2)
    pairs = ranked.groupBy("report_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("file_id"))).alias("new_file"),
        F.max(F.when(F.col("rank") == 2, F.col("file_id"))).alias("old_file"),
    ).filter(F.col("old_file").isNotNull())
    chosen = pairs.select(F.explode(F.array("new_file", "old_file")).alias("file_id"))
    body = D.file_sheet_rows(rows, chosen)
    recs = R.clean_records(R.classify_rows(body), "file_id")
    new = recs.join(pairs.select(F.col("new_file").alias("file_id")), "file_id", "left_semi").select(
        "report_id", "row_idx", F.struct("name", "tax_id", "post", "amount").alias("n")
    )
    old = recs.join(pairs.select(F.col("old_file").alias("file_id")), "file_id", "left_semi").select(
        "report_id", "row_idx", F.struct("name", "tax_id", "post", "amount").alias("o")
    )
    both = new.join(old, ["report_id", "row_idx"], "full_outer")
    change = (
        F.when(F.col("o").isNull(), "added")
        .when(F.col("n").isNull(), "removed")
        .when(F.col("n") != F.col("o"), "changed")
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "report_id", "row_idx", "change",
        F.col("o.amount").alias("old_amount"), F.col("n.amount").alias("new_amount"),
        F.col("o.tax_id").alias("old_tax_id"), F.col("n.tax_id").alias("new_tax_id"),
    )


# ---- uploaded workbooks ------------------------------------------------------------------


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sheet rows of every readable upload (unreadable ones go to an errors table)."""
    out = B.run_workbook_ingest(spark, data_dir, RN.run_folder(spark, "workbook-ingest"))
    return spark.read.parquet(out["sheet_rows"])


def workbook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land clean records over landed sheet rows and freshly decoded report uploads together."""
    out = B.run_workbook_reports(spark, data_dir, RN.run_folder(spark, "workbook-reports"))
    return spark.read.parquet(out["records"])


# ---- files and whole jobs ---------------------------------------------------------------

def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One styled workbook per kept contract of each valid request."""
    validated, rows, manifest = B.export_plan(spark, data_dir)
    return RN.render_workbooks(RN.export_lines(rows, manifest, P.archive_names(validated)))


def export_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid request's archive into its report's folder under a new run folder."""
    return B.run_export_batch(spark, data_dir, RN.run_folder(spark, "archives"))


def export_run(spark: SparkSession, data_dir: str, max_lines: int = C.MAX_SHEET_ROWS) -> DataFrame:
    """Export landed and uploaded reports; what became of every request and contract."""
    return B.run_export(spark, data_dir, RN.run_folder(spark, "export-run"), max_lines)


def va_export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export job: archives for every valid request, named by the reference month."""
    return B.run_export_batch(spark, data_dir, RN.run_folder(spark, "export-batch"))


def va_report_batch(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """The report job; returns the landed assigned records."""
    out = B.run_report_batch(spark, data_dir, RN.run_folder(spark, "report-batch"), mapping_id)
    return spark.read.parquet(out.records)


def records_upsert(spark: SparkSession, data_dir: str, n_batches: int = 4) -> DataFrame:
    """Apply every delivery in arrival order to a records table, then once more; return the table.

    The second pass over the last batch shows that re-applying changes nothing.
    """
    run = RN.run_folder(spark, "records-upsert")
    target = os.path.join(run, "target")
    rows = T.sheet_rows(spark, data_dir)
    batches = U.delivery_batches(rows, n_batches)
    for batch in batches + batches[-1:]:
        U.apply_batch(spark, batch, target)
    return U.target_records(spark, target)


def block_post_hints(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """Records without a post, with their block's post and the contract it would map to."""
    ctx = ReportContext(spark, data_dir, mapping_id)
    hints = R.block_post_hints(ctx.classified)
    lookup = ctx.lookup.select(F.col("post_key").alias("suggested_key"), "contract")
    return hints.join(lookup, "suggested_key", "left").select(
        "report_id", "row_idx", "name", "tax_id", "suggested_post", "suggested_key",
        F.coalesce("contract", F.lit(C.UNMAPPED)).alias("contract"),
    )


def contract_headcount_changes(spark: SparkSession, data_dir: str, mapping_id: int | None = None) -> DataFrame:
    """People per contract and month, with joiners and leavers against the previous month."""
    return S.contract_headcount_changes(ReportContext(spark, data_dir, mapping_id).assigned_with_month)


# ---- corrections, uploads and read-back ----------------------------------------------------


def contract_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each contract's monthly money moved since it was first reported, by corrections and by mapping versions."""
    mapping = T.mapping_rows(spark, data_dir)
    return K.contract_restatements(T.sheet_rows(spark, data_dir), mapping, M.mapping_table(mapping))


def outdated_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported contract workbooks to issue again, because their report was corrected after the request."""
    tables = M.mapping_table(T.mapping_rows(spark, data_dir))
    return K.outdated_exports(T.sheet_rows(spark, data_dir), _validated(spark, data_dir), tables)


def next_mapping_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft the next mapping sheet, write it as CSV (``Nome_EasyApp``, ``CONTRATO``) and return it with its sources."""
    folder = RN.run_folder(spark, "mapping-draft")
    M.next_draft(T.mapping_rows(spark, data_dir), ReportContext(spark, data_dir).records).write.parquet(f"{folder}/draft")
    draft = spark.read.parquet(f"{folder}/draft")
    sheet = draft.orderBy("post_key").select(F.col("post").alias("Nome_EasyApp"), F.col("contract").alias("CONTRATO"))
    sheet.write.option("header", True).option("escape", '"').csv(f"{folder}/sheet")
    return draft


def records_compaction(spark: SparkSession, data_dir: str, n_batches: int = 3) -> DataFrame:
    """Apply all deliveries in batches, compacting the store after each; return the records it then holds by file."""
    run = RN.run_folder(spark, "records-compaction")
    store = os.path.join(run, "store-0")
    for number, batch in enumerate(U.delivery_batches(T.sheet_rows(spark, data_dir), n_batches), 1):
        U.apply_batch(spark, batch, store)
        compacted = os.path.join(run, f"store-{number}")
        U.compact(spark, store, compacted)
        store = compacted
    return spark.read.parquet(f"{store}/records").groupBy("file_id", "report_id").agg(F.count("*").alias("n_records"))


def tax_id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax IDs that people with a missing or wrong-length one have elsewhere."""
    return L.tax_id_corrections(R.clean_records(ReportContext(spark, data_dir).classified, "tax_cell"))


def monthly_archives(spark: SparkSession, data_dir: str, mapping_id: int | None = None, max_lines: int = C.MAX_SHEET_ROWS) -> DataFrame:
    """Write one archive per report month, a workbook per contract over all companies; where each record went."""
    return MO.run_monthly_archives(spark, data_dir, RN.run_folder(spark, "monthly-archives"), mapping_id, max_lines)
