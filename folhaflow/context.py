"""Shared intermediate tables of one run, built lazily.

Queries of the same run reuse the same logical plans (sheet rows → current
deliveries → layout → classified rows → records → assigned records), so a
job that needs several outputs can persist one intermediate and read it
many times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.operators import mapping as M
from folhaflow.operators import reports as R
from folhaflow.sources import deliveries as D
from folhaflow.sources import tables as T


class ReportContext:
    """Lazily built tables over one data directory.

    ``mapping_id`` picks the mapping version applied to the records; the
    default is the version published last.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None, mapping_id: int | None = None,
                 sheet_rows: DataFrame | None = None, mapping_rows: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.mapping_id = mapping_id
        self._sheet_rows = sheet_rows
        self._mapping_rows = mapping_rows

    # ---- landed tables -------------------------------------------------
    @cached_property
    def rows(self) -> DataFrame:
        if self._sheet_rows is not None:
            return self._sheet_rows
        return T.sheet_rows(self.spark, self.data_dir)

    @cached_property
    def mapping_rows(self) -> DataFrame:
        if self._mapping_rows is not None:
            return self._mapping_rows
        return T.mapping_rows(self.spark, self.data_dir)

    # ---- deliveries ----------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return D.current_deliveries(self.rows)

    @cached_property
    def body(self) -> DataFrame:
        return D.file_sheet_rows(self.rows, self.current)

    # ---- cleaning ------------------------------------------------------
    @cached_property
    def layout(self) -> DataFrame:
        """Layout of every current report, NULL positions when it has no header."""
        return R.report_layout(self.body, self.current)

    @cached_property
    def classified(self) -> DataFrame:
        return R.classify_rows(self.body)

    @cached_property
    def records_with_file(self) -> DataFrame:
        return R.clean_records(self.classified, "file_id")

    @cached_property
    def records(self) -> DataFrame:
        return R.clean_records(self.classified)

    @cached_property
    def errors(self) -> DataFrame:
        return R.report_errors(self.layout, self.records_with_file)

    @cached_property
    def meta(self) -> DataFrame:
        return R.report_meta(self.classified)

    @cached_property
    def report_months(self) -> DataFrame:
        """``report_id, company, month`` of every current report with a full layout (month may be NULL)."""
        return self.meta.select("report_id", "company", R.period_month(F.col("period")).alias("month"))

    # ---- mapping -------------------------------------------------------
    @cached_property
    def mapping_table(self) -> DataFrame:
        return M.mapping_table(self.mapping_rows)

    @cached_property
    def lookup(self) -> DataFrame:
        return M.lookup_for(self.mapping_table, self.mapping_id, self.mapping_rows)

    @cached_property
    def assigned(self) -> DataFrame:
        return M.assign_contracts(self.records, self.lookup)

    @cached_property
    def assigned_with_month(self) -> DataFrame:
        """Assigned records with the ``company`` and ``month`` of their report (month may be NULL)."""
        month = R.period_month(F.col("period")).alias("month")
        return M.assign_contracts(R.clean_records(self.classified, "company", month), self.lookup)

    @cached_property
    def unmapped(self) -> DataFrame:
        return self.assigned.filter(F.col("contract") == F.lit("SEM_CONTRATO"))
