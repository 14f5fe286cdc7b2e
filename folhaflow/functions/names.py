"""Names of exported files: safe file names, sheet titles, month suffixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folhaflow.config import (
    ARCHIVE_PREFIX,
    ENTRY_GAP,
    MAX_YEAR,
    MIN_YEAR,
    NO_NAME,
    SHEET_TITLE_MAX,
)
from folhaflow.functions.text import collapse_ws, ustrip


def safe_file_name(col: Column) -> Column:
    """File-system safe name of a contract.

    Strip; each run of ``\\ / : * ? " < > |`` becomes one ``_``; whitespace
    runs collapse to one space and the ends are stripped; empty gives
    ``SEM_NOME``.  Accents and case are kept.
    """
    s = F.regexp_replace(ustrip(col), '[\\\\/:*?"<>|]+', "_")
    s = ustrip(collapse_ws(s))
    return F.coalesce(F.nullif(s, F.lit("")), F.lit(NO_NAME))


def sheet_title(file_name: Column) -> Column:
    """Worksheet title: brackets are not allowed there, and 31 characters at most."""
    return F.substring(F.translate(file_name, "[]", "__"), 1, SHEET_TITLE_MAX)


def reference_month(run_date: Column, ref_month: Column, ref_year: Column) -> Column:
    """Resolve ``struct(month, year)`` of an export.

    Default: the month after ``run_date``'s month (December rolls into
    January of the next year).  A month override in 1..12 and a year
    override in 2020..2099 replace their part independently; an override
    out of range makes both NULL.
    """
    nxt = F.add_months(F.trunc(run_date, "MM"), 1)
    month_ok = ref_month.isNull() | ref_month.between(1, 12)
    year_ok = ref_year.isNull() | ref_year.between(MIN_YEAR, MAX_YEAR)
    ok = month_ok & year_ok
    month = F.when(ok, F.coalesce(ref_month, F.month(nxt)))
    year = F.when(ok, F.coalesce(ref_year, F.year(nxt)))
    return F.struct(month.cast("int").alias("month"), year.cast("int").alias("year"))


def month_suffix(month: Column, year: Column) -> Column:
    """``MM-YYYY``; NULL when the month is NULL."""
    return F.when(month.isNotNull(), F.format_string("%02d-%04d", month, year))


def archive_name(suffix: Column) -> Column:
    return F.concat(F.lit(ARCHIVE_PREFIX), suffix, F.lit(".zip"))


def entry_name(file_name: Column, suffix: Column) -> Column:
    """Archive entry: file name, six spaces, suffix, ``.xlsx``."""
    return F.concat(file_name, F.lit(ENTRY_GAP), suffix, F.lit(".xlsx"))


def cell_ref(col_no: Column, row_no: Column) -> Column:
    """A1-style reference for columns A..Z (the exports have at most four)."""
    letter = F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), col_no, 1)
    return F.concat(letter, row_no.cast("string"))
