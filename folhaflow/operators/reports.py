"""Cleaning of print-style VA reports, expressed as DataFrame transformations.

A report sheet arrives as rows ``(file_id, report_id, company, row_idx,
cells)``.  Cleaning finds the header, resolves the column positions, marks the
footer, classifies each row and projects the employee records.  Everything is
keyed by delivery (``file_id``) so the same code cleans the current delivery of
every report, a superseded delivery, or a freshly decoded upload.

Plan shape: one shuffle brings each delivery's sheet together, which has a
bounded number of rows.  Landed copies, the header, the footer cutoff and the
period are then found by windows over that one arrangement, so the sheet rows
are read and moved once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.text import match_key, null_tokens, ustrip
from folhaflow.functions.values import TOTAL_TYPE, amount, tax_id

ROW_KINDS = ("preamble", "header", "footer", "separator", "subtotal", "blank", "record")


def _position(keys: Column, label: str) -> Column:
    """0-based position of the leftmost key equal to ``label``; NULL if absent."""
    return (F.nullif(F.array_position(keys, F.lit(label)), F.lit(0)) - 1).cast("int")


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def _header_positions() -> Column:
    """``row_idx`` and column positions of a header row; NULL for any other row.

    Expects the row's match keys in ``keys`` (NULL below the rows where a
    header may lie).
    """
    keys = F.col("keys")
    is_header = F.array_contains(keys, C.NAME_LABEL) & F.array_contains(keys, C.TAX_ID_LABEL)
    return F.when(is_header, F.struct(
        F.col("row_idx").alias("header_idx"),
        _position(keys, C.NAME_LABEL).alias("name_pos"),
        _position(keys, C.TAX_ID_LABEL).alias("tax_id_pos"),
        F.coalesce(*[_position(keys, label) for label in C.POST_LABELS]).alias("post_pos"),
        _position(keys, C.BATCH_LABEL).alias("batch_pos"),
        _position(keys, C.AMOUNT_LABEL).alias("amount_pos"),
    ))


def report_layout(body: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Header row and column positions of each of the ``deliveries`` (``file_id, report_id``).

    ``body``: sheet rows ``file_id, row_idx, cells``, copies allowed.  A
    delivery without a header (or without sheet rows) gets NULL positions.

    Columns: ``file_id, report_id, header_idx, name_pos, tax_id_pos,
    post_pos, batch_pos, amount_pos``.
    """
    top = body.filter(F.col("row_idx") < C.HEADER_SEARCH_ROWS).select(
        "file_id", "row_idx", F.transform(null_tokens(F.col("cells")), match_key).alias("keys"))
    headers = top.groupBy("file_id").agg(F.min(_header_positions()).alias("h"))
    return deliveries.select("file_id", "report_id").join(headers, "file_id", "left").select("file_id", "report_id", "h.*")


def has_full_layout() -> Column:
    """Name, tax ID, post and amount were all found (the batch column is optional)."""
    return (
        F.col("header_idx").isNotNull()
        & F.col("name_pos").isNotNull()
        & F.col("tax_id_pos").isNotNull()
        & F.col("post_pos").isNotNull()
        & F.col("amount_pos").isNotNull()
    )


def footer_marker(c0: Column, lote: Column) -> Column:
    """A footer line: cell 0 starts with a footer label, or the batch cell holds the grand total."""
    by_c0 = [c0.startswith(p) for p in C.FOOTER_PREFIXES]
    by_lote = [lote.contains(m) for m in C.GRAND_TOTAL_MARKERS]
    return _any(by_c0 + by_lote)


def classify_rows(body: DataFrame) -> DataFrame:
    """Classify every row of every delivery with a full layout.

    ``body``: sheet rows ``file_id, report_id, company, row_idx, cells``;
    copies of a row count once.  Adds the layout (see :func:`report_layout`),
    the raw cells at its positions (``name_cell``, ``tax_cell``,
    ``post_cell``, ``batch_cell``, ``amount_cell``; missing tokens are NULL),
    ``cutoff_idx`` (first footer marker below the header), ``period`` and
    ``map_code`` of the delivery, and ``row_kind``.  Rules are tested in
    order: preamble, header, footer (the cutoff row and all after it),
    separator, subtotal, blank, record.
    """
    sheet = Window.partitionBy("file_id")
    above = lambda name: F.lag(name).over(sheet.orderBy("row_idx", "cells"))
    # Whole columns are looked up: a struct of them would be shuffled and sorted beside them.
    rows = body.filter("file_id is not null").withColumns(
        {"file_above": above("file_id"), "idx_above": above("row_idx"), "cells_above": above("cells")})
    is_copy = F.col("file_above").isNotNull() & F.col("idx_above").eqNullSafe(F.col("row_idx")) & F.col("cells_above").eqNullSafe(F.col("cells"))
    rows = rows.filter(~is_copy).select(*body.columns).withColumn("cells", null_tokens(F.col("cells")))
    rows = rows.withColumn("keys", F.when(F.col("row_idx") < C.HEADER_SEARCH_ROWS, F.transform("cells", match_key)))
    rows = rows.withColumn("h", F.min(_header_positions()).over(sheet)).select(*body.columns, "h.*").filter(has_full_layout())
    cells = F.col("cells")
    rows = rows.select(
        "*",
        F.get(cells, F.col("name_pos")).alias("name_cell"),
        F.get(cells, F.col("tax_id_pos")).alias("tax_cell"),
        F.get(cells, F.col("post_pos")).alias("post_cell"),
        F.get(cells, F.col("batch_pos")).alias("batch_cell"),
        F.get(cells, F.col("amount_pos")).alias("amount_cell"),
        F.coalesce(F.lower(F.get(cells, 0)), F.lit("")).alias("c0"),
    )
    lote = F.coalesce(F.lower(F.col("batch_cell")), F.lit(""))
    below = F.col("row_idx") > F.col("header_idx")
    rows = rows.withColumn("is_marker", below & footer_marker(F.col("c0"), lote))
    is_period = _any([F.col("c0").startswith(p) for p in C.PERIOD_PREFIXES])
    is_code = _any([F.col("c0").startswith(p) for p in C.MAP_CODE_PREFIXES]) & ~is_period
    line = F.struct("row_idx", ustrip(F.regexp_replace(F.get(cells, 0), "^[^:]*:", "")).alias("v"))
    rows = rows.withColumns({
        "cutoff_idx": F.min(F.when(F.col("is_marker"), F.col("row_idx"))).over(sheet),
        "period": F.max(F.when(below & is_period, line)).over(sheet)["v"],
        "map_code": F.max(F.when(below & is_code, line)).over(sheet)["v"],
    })
    row_idx = F.col("row_idx")
    separator = F.lower(F.left(ustrip(F.col("name_cell")), F.lit(len(C.SEPARATOR_PREFIX)))).startswith(C.SEPARATOR_PREFIX)
    subtotal = F.lower(F.col("batch_cell")).contains(C.SUBTOTAL_MARKER)
    kind = (
        F.when(row_idx < F.col("header_idx"), "preamble")
        .when(row_idx == F.col("header_idx"), "header")
        .when(F.col("cutoff_idx").isNotNull() & (row_idx >= F.col("cutoff_idx")), "footer")
        .when(F.coalesce(separator, F.lit(False)), "separator")
        .when(F.coalesce(subtotal, F.lit(False)), "subtotal")
        .when(F.col("name_cell").isNull() & F.col("tax_cell").isNull(), "blank")
        .otherwise("record")
    )
    return rows.withColumn("row_kind", kind)


def record_columns() -> list[Column]:
    """Clean record values computed from the raw cells."""
    return [
        F.coalesce(ustrip(F.col("name_cell")), F.lit("")).alias("name"),
        tax_id(F.col("tax_cell")).alias("tax_id"),
        F.coalesce(ustrip(F.col("post_cell")), F.lit("")).alias("post"),
        amount(F.col("amount_cell")).alias("amount"),
    ]


def clean_records(classified: DataFrame, *extra: str | Column) -> DataFrame:
    """Employee records: ``report_id, row_idx, name, tax_id, post, amount`` (no NULLs), after them any ``extra`` columns."""
    return classified.filter(F.col("row_kind") == "record").select("report_id", "row_idx", *record_columns(), *extra)


def report_meta(classified: DataFrame) -> DataFrame:
    """Period and map code from the footer lines; the last such line wins.

    All rows below the header count, including those past the cutoff.
    Columns: ``file_id, report_id, company, period, map_code``.
    """
    header = classified.filter("row_kind = 'header'")
    return header.select("file_id", "report_id", "company", "period", "map_code")


def period_month(period: Column) -> Column:
    """Report month ``YYYY-MM`` from the last ``MM/YYYY`` in the period text; NULL if none."""
    found = F.regexp_extract_all(period, F.lit("(?<![0-9])((?:0[1-9]|1[0-2])/[0-9]{4})(?![0-9])"), 1)
    last = F.element_at(F.when(F.size(found) > 0, found), -1)
    return F.when(last.isNotNull(), F.concat(F.substring(last, 4, 4), F.lit("-"), F.substring(last, 1, 2)))


def report_errors(layout: DataFrame, records: DataFrame) -> DataFrame:
    """Deliveries that cannot be processed.

    ``BAD_HEADER`` (detail: the missing fields among NOME, CPF, POSTO, VALOR)
    or ``NO_RECORDS`` (detail ''), one row per delivery with a problem.
    Columns: ``file_id, report_id, code, detail``.
    """
    missing = F.concat_ws(
        ",",
        *[
            F.when(F.col(pos).isNull(), F.lit(name))
            for pos, name in zip(
                ("name_pos", "tax_id_pos", "post_pos", "amount_pos"), C.REQUIRED_FIELDS
            )
        ],
    )
    counts = records.groupBy("file_id").agg(F.count("*").alias("n"))
    with_counts = layout.join(counts, "file_id", "left")
    code = F.when(~has_full_layout(), F.lit("BAD_HEADER")).when(F.col("n").isNull(), F.lit("NO_RECORDS"))
    detail = F.when(~has_full_layout(), missing).otherwise(F.lit(""))
    return with_counts.select(
        "file_id", "report_id", code.alias("code"), detail.alias("detail")
    ).filter(F.col("code").isNotNull())


def row_kind_counts(classified: DataFrame) -> DataFrame:
    """Rows of each kind per report (full layouts only)."""
    return classified.groupBy("report_id", "row_kind").agg(F.count("*").alias("n_rows"))


def footer_dropped_records(classified: DataFrame) -> DataFrame:
    """Employee-looking rows lost below the first footer marker.

    Footer rows that are not markers themselves and would be records under
    the separator, subtotal and blank tests.
    """
    separator = F.coalesce(
        F.lower(ustrip(F.col("name_cell"))).startswith(C.SEPARATOR_PREFIX), F.lit(False)
    )
    subtotal = F.coalesce(F.lower(ustrip(F.col("batch_cell"))).contains(C.SUBTOTAL_MARKER), F.lit(False))
    blank = F.col("name_cell").isNull() & F.col("tax_cell").isNull()
    lost = (F.col("row_kind") == "footer") & ~F.col("is_marker") & ~separator & ~subtotal & ~blank
    return classified.filter(lost).select("report_id", "row_idx", "cutoff_idx", *record_columns())


def printed_total_check(classified: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the printed grand total with the sum of the clean records.

    Only deliveries with a batch column.  The printed total is the amount
    cell of the first row below the header whose batch cell holds the
    grand-total label.
    """
    with_batch = classified.filter(F.col("batch_pos").isNotNull())
    lote = F.lower(F.col("batch_cell"))
    is_total = (F.col("row_idx") > F.col("header_idx")) & F.coalesce(
        _any([lote.contains(m) for m in C.GRAND_TOTAL_MARKERS]), F.lit(False)
    )
    files = with_batch.select("file_id", "report_id").distinct()
    totals = (
        with_batch.filter(is_total)
        .groupBy("file_id")
        .agg(F.min(F.struct("row_idx", "amount_cell")).alias("t"))
    )
    printed = (
        files.join(totals, "file_id", "left")
        .select(
            "file_id",
            "report_id",
            F.when(F.col("t").isNotNull(), amount(F.col("t.amount_cell"))).alias("printed_total"),
        )
    )
    sums = records.groupBy("file_id").agg(F.sum("amount").cast(TOTAL_TYPE).alias("records_total"))
    out = printed.join(sums, "file_id", "left").select(
        "report_id",
        "printed_total",
        F.coalesce("records_total", F.lit(0).cast(TOTAL_TYPE)).alias("records_total"),
    )
    diff = (F.col("records_total") - F.col("printed_total")).cast(TOTAL_TYPE)
    return out.select(
        "report_id", "printed_total", "records_total", diff.alias("difference"),
        (diff == 0).alias("matches"),
    )


def subtotal_check(classified: DataFrame) -> DataFrame:
    """Compare each printed subtotal with the records of its block.

    A block is the records after the previous separator or subtotal (or the
    header) and before the subtotal row.  Block ids come from a running
    count of boundaries in row order within each delivery.
    """
    boundary = F.col("row_kind").isin("separator", "subtotal", "header")
    w = Window.partitionBy("file_id").orderBy("row_idx")
    body = classified.filter(F.col("row_kind").isin("header", "separator", "subtotal", "record"))
    # A subtotal closes the block opened by the latest boundary before it.
    body = body.withColumn(
        "block", F.sum(F.when(boundary, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    rec_amount = F.when(F.col("row_kind") == "record", amount(F.col("amount_cell")))
    blocks = body.groupBy("file_id", "block").agg(
        F.sum(rec_amount).cast(TOTAL_TYPE).alias("block_total"),
        F.count(rec_amount).alias("n_records"),
    )
    subs = body.filter(F.col("row_kind") == "subtotal").select(
        "file_id", "report_id", "row_idx", "block", amount(F.col("amount_cell")).alias("printed")
    )
    out = subs.join(blocks, ["file_id", "block"], "left").select(
        "report_id",
        "row_idx",
        "printed",
        F.coalesce("block_total", F.lit(0).cast(TOTAL_TYPE)).alias("block_total"),
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
    )
    return out.withColumn("matches", F.col("printed") == F.col("block_total"))


__all__ = [
    "ROW_KINDS",
    "classify_rows",
    "clean_records",
    "footer_dropped_records",
    "has_full_layout",
    "period_month",
    "printed_total_check",
    "report_errors",
    "report_layout",
    "report_meta",
    "row_kind_counts",
    "subtotal_check",
]


def block_post_hints(classified: DataFrame) -> DataFrame:
    """Records printed without a post, with the post named by their block's separator line.

    Posts are not filled down from separator lines during cleaning, so such
    records fall into the unmapped bucket; this lists the separator's post
    (text after the first colon, stripped) as a suggestion.  The latest
    separator above each row is found with a running ``last`` over one
    delivery's rows in sheet order.
    """
    def starts_block(c):
        return F.coalesce(F.lower(ustrip(c)).startswith(C.SEPARATOR_PREFIX), F.lit(False))

    # The separator text sits in the name cell, or in cell 0 when the name
    # column is not the first one (such lines classify as blank).
    sep_cell = F.when(starts_block(F.col("name_cell")), F.col("name_cell")).when(
        starts_block(F.get(F.col("cells"), 0)), F.get(F.col("cells"), 0)
    )
    sep_post = ustrip(F.regexp_replace(sep_cell, "^[^:]*:", ""))
    w = Window.partitionBy("file_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    rows = classified.filter(F.col("row_kind").isin("separator", "blank", "record")).withColumn(
        "suggested_post", F.last(sep_post, ignorenulls=True).over(w)
    )
    recs = rows.filter(
        (F.col("row_kind") == "record") & (F.coalesce(ustrip(F.col("post_cell")), F.lit("")) == "")
    )
    return recs.select(
        "report_id", "row_idx", *record_columns()[:2], "suggested_post",
        match_key(F.col("suggested_post")).alias("suggested_key"),
    )
