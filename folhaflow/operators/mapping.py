"""Post-to-contract mapping: load, validate, de-duplicate and apply.

A mapping version is the ``POSTOS`` sheet of a mapping workbook: row 0 is
the header with the ``Nome_EasyApp`` (work post) and ``CONTRATO`` columns;
each later row maps a post to a contract.  The lookup key is the post's
match key; the first surviving row of a key wins.

The mapping is a DataFrame, never a driver-side dict; Spark picks the join
that applies it from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.text import match_key, null_tokens, ustrip


def _header_position(cells: Column, label: str) -> Column:
    """Position of the header cell that reads ``label``, ignoring case and padding; NULL when absent.

    A spreadsheet reader renames a repeated identical header (``X``, ``X.1``),
    so only the first occurrence of each exact text can match; among the
    matches that differ only in case or padding, the rightmost wins.
    """
    places = F.transform(cells, lambda cell, i: F.when(
        (F.lower(ustrip(cell)) == label) & (F.array_position(cells, cell) == i + 1), i))
    return F.array_max(places).cast("int")


def mapping_headers(rows: DataFrame, group: str = "mapping_id") -> DataFrame:
    """Name and contract column positions per version; NULL when absent.

    Columns: ``<group>, name_pos, contract_pos, valid``.
    """
    header = rows.groupBy(group).agg(F.max(F.when(F.col("row_idx") == 0, F.col("cells"))).alias("cells"))
    return header.select(group, _header_position(F.col("cells"), C.MAPPING_NAME_LABEL).alias("name_pos"),
                         _header_position(F.col("cells"), C.MAPPING_CONTRACT_LABEL).alias("contract_pos")).withColumn(
        "valid", F.col("name_pos").isNotNull() & F.col("contract_pos").isNotNull())


def mapping_entries(rows: DataFrame, group: str = "mapping_id") -> DataFrame:
    """Data rows of valid versions that survive the filters, with their key.

    Kept: name and contract not NULL (missing tokens are NULL) and a
    non-empty key.  Columns: ``<group>, row_idx, post_key, post, contract``
    (post and contract stripped, case kept).
    """
    # Rows equal in (version, row_idx) are identical copies: a hash distinct is exact.
    heads = mapping_headers(rows, group).filter("valid")
    data = rows.filter(F.col("row_idx") > 0).select(group, "row_idx", "cells").distinct().join(heads, group)
    cells = null_tokens(F.col("cells"))
    name = F.get(cells, F.col("name_pos"))
    contract = F.get(cells, F.col("contract_pos"))
    data = data.select(
        group, "row_idx", match_key(name).alias("post_key"), ustrip(name).alias("post"),
        ustrip(contract).alias("contract"),
    )
    return data.filter(
        F.col("post").isNotNull() & F.col("contract").isNotNull() & (F.col("post_key") != "")
    )


def mapping_table(rows: DataFrame, group: str = "mapping_id") -> DataFrame:
    """One row per ``(<group>, post_key)``: winning contract, its row and the kept-row count."""
    win = F.min(F.struct("row_idx", "contract"))
    return (
        mapping_entries(rows, group)
        .groupBy(group, "post_key")
        .agg(win.alias("w"), F.count("*").alias("n_rows"))
        .select(group, "post_key", F.col("w.contract").alias("contract"),
                F.col("w.row_idx").alias("row_idx"), "n_rows")
    )


def mapping_errors(rows: DataFrame, group: str = "mapping_id") -> DataFrame:
    """Versions whose header lacks the name or contract column: ``BAD_MAPPING``."""
    missing = F.concat_ws(
        ",",
        F.when(F.col("name_pos").isNull(), F.lit("Nome_EasyApp")),
        F.when(F.col("contract_pos").isNull(), F.lit("CONTRATO")),
    )
    return mapping_headers(rows, group).filter(~F.col("valid")).select(
        group, F.lit("BAD_MAPPING").alias("code"), missing.alias("detail")
    )


def mapping_conflicts(rows: DataFrame) -> DataFrame:
    """Keys a version lists with two or more distinct contracts, and the winner."""
    entries = mapping_entries(rows)
    return (
        entries.groupBy("mapping_id", "post_key")
        .agg(
            F.min(F.struct("row_idx", "contract")).getField("contract").alias("winner"),
            F.array_sort(F.collect_set("contract")).alias("contracts"),
        )
        .withColumn("n_contracts", F.size("contracts").cast("long"))
        .filter(F.col("n_contracts") >= 2)
        .select("mapping_id", "post_key", "winner", "n_contracts", "contracts")
    )


def versions(rows: DataFrame) -> DataFrame:
    """``mapping_id, published_at, valid`` of every version."""
    pub = rows.groupBy("mapping_id").agg(F.max("published_at").alias("published_at"))
    return pub.join(mapping_headers(rows).select("mapping_id", "valid"), "mapping_id")


def latest_mapping_id(rows: DataFrame) -> DataFrame:
    """One-row DataFrame with the version published last (ties: larger id)."""
    latest = F.max(F.struct("published_at", "mapping_id"))
    pub = rows.groupBy("mapping_id").agg(F.max("published_at").alias("published_at"))
    return pub.agg(latest.getField("mapping_id").alias("mapping_id"))


def mapping_version_diff(rows: DataFrame) -> DataFrame:
    """Posts added, removed or moved between consecutive valid versions."""
    vs = versions(rows).filter("valid")
    order = Window.orderBy("published_at", "mapping_id")
    # The version list is tiny (one row per published version).
    pairs = vs.select(
        "mapping_id", F.lag("mapping_id").over(order).alias("prev_mapping_id")
    ).filter(F.col("prev_mapping_id").isNotNull())
    table = mapping_table(rows).select("mapping_id", "post_key", "contract")
    new = pairs.join(table, "mapping_id").select(
        "mapping_id", "prev_mapping_id", "post_key", F.col("contract").alias("new_contract")
    )
    old = pairs.join(table.withColumnRenamed("mapping_id", "prev_mapping_id"), "prev_mapping_id").select(
        "mapping_id", "prev_mapping_id", "post_key", F.col("contract").alias("old_contract")
    )
    both = new.join(old, ["mapping_id", "prev_mapping_id", "post_key"], "full_outer")
    change = (
        F.when(F.col("old_contract").isNull(), "added")
        .when(F.col("new_contract").isNull(), "removed")
        .when(F.col("old_contract") != F.col("new_contract"), "changed")
    )
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "mapping_id", "prev_mapping_id", "post_key", "change", "old_contract", "new_contract"
    )


def next_draft(rows: DataFrame, records: DataFrame) -> DataFrame:
    """The latest valid version, and every post in use that it lacks.

    Columns: ``post_key, post`` (as the latest version spells it, else the
    most frequent spelling in ``records``), ``contract`` (from the latest
    version that has the key; NULL: to be filled in), ``from_mapping_id`` and
    ``n_records``.
    """
    issued = F.struct("published_at", "mapping_id")
    # The version list has one row per published version.
    valid = versions(rows).filter("valid").withColumn("latest", issued == F.max(issued).over(Window.partitionBy()))
    entries = mapping_entries(rows).groupBy("mapping_id", "post_key").agg(F.min(F.struct("row_idx", "contract", "post")).alias("entry"))
    known = entries.join(valid, "mapping_id").groupBy("post_key").agg(
        F.max(F.struct("published_at", "mapping_id", "latest", "entry")).alias("known"))
    spellings = records.groupBy(match_key(F.col("post")).alias("post_key"), "post").agg(F.count("*").alias("n"))
    used = spellings.filter("post_key <> ''").groupBy("post_key").agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "post"))["post"].alias("spelling"))
    latest = F.coalesce("known.latest", F.lit(False))
    return known.join(used, "post_key", "full_outer").filter(latest | F.col("n").isNotNull()).select(
        "post_key", F.when(latest, F.col("known.entry.post")).otherwise(F.col("spelling")).alias("post"),
        F.col("known.entry.contract").alias("contract"), F.col("known.mapping_id").alias("from_mapping_id"),
        F.coalesce("n", F.lit(0)).alias("n_records"))


def lookup_for(table: DataFrame, mapping_id: int | None, rows: DataFrame | None = None) -> DataFrame:
    """``post_key, contract`` of one version (default: the latest published)."""
    if mapping_id is None:
        if rows is None:
            raise ValueError("rows are needed to find the latest version")
        chosen = latest_mapping_id(rows)
        return table.join(chosen, "mapping_id", "left_semi").select("post_key", "contract")
    return table.filter(F.col("mapping_id") == F.lit(mapping_id)).select("post_key", "contract")


def assign_contracts(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``post_key`` and ``contract`` to every record; a miss gives ``SEM_CONTRATO``.

    A many-to-one left lookup: the row count never changes.  Spark picks the
    join from the sizes it measures.
    """
    keyed = records.withColumn("post_key", match_key(F.col("post")))
    out = keyed.join(lookup.select("post_key", "contract"), "post_key", "left")
    cols = [c for c in keyed.columns if c != "post_key"]
    return out.select(*cols, "post_key", F.coalesce("contract", F.lit(C.UNMAPPED)).alias("contract"))


def is_mapped(contract: Column) -> Column:
    return contract != F.lit(C.UNMAPPED)
