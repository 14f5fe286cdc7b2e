"""Linking records of the same person, and approximate figures at scale."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.text import match_key
from folhaflow.llm.components import connected_components
from folhaflow.session import checkpoint_dir

QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def _landed(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder below the shared checkpoint folder, in far less room than a checkpoint takes."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/people/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def identity_groups(records: DataFrame) -> DataFrame:
    """Connected components of records linked by tax ID or by (name key, post key).

    Every tax ID and every (name, post) stands for its smallest record.  A
    record thus links two of these, mostly one and the same; only links between
    different ones are followed (see :func:`connected_components`), so the
    repeated part works on people whose details vary and not on all records.
    The result is exact whatever the chain length.  Grouping is by aggregates
    and joins, so a value shared by a huge number of records never lands in
    one task whole.

    Columns: ``report_id, row_idx, group_id`` (``report_id#row_idx`` of the
    smallest record of the component), ``group_size``.
    """
    nodes = _landed(records.select(F.struct("report_id", "row_idx").alias("node"), "tax_id",
                                   match_key(F.col("name")).alias("nk"), match_key(F.col("post")).alias("pk")))
    by_tax = nodes.filter("tax_id <> ''").groupBy("tax_id").agg(F.min("node").alias("by_tax"))
    by_post = nodes.filter("nk <> '' and pk <> ''").groupBy("nk", "pk").agg(F.min("node").alias("by_post"))
    found = _landed(nodes.join(by_tax, "tax_id", "left").join(by_post, ["nk", "pk"], "left").select(
        "node", F.coalesce("by_tax", "by_post", "node").alias("a"), F.coalesce("by_post", "by_tax", "node").alias("b")))
    once = found.groupBy("node").agg(F.min("a").alias("first"), F.count("*").alias("n"))
    # Rows given for the same record belong together as well.
    repeated = found.join(once.filter("n > 1").select("node", "first"), "node").select(F.col("first").alias("a"), F.col("a").alias("b"))
    groups = connected_components(found.select("a", "b").union(repeated))
    labels = once.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "node", F.coalesce("component_id", "first").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("node.report_id").alias("report_id"),
        F.col("node.row_idx").alias("row_idx"),
        F.concat(F.col("label.report_id"), F.lit("#"), F.col("label.row_idx").cast("string")).alias("group_id"),
        "group_size",
    )


def _segments(length: Column) -> Column:
    """The four segments of a key of ``length`` characters: ``no, start`` (from 0) and ``size``."""
    edge = lambda i: F.floor(length * i / 4).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.struct(i.alias("no"), edge(i).alias("start"), (edge(i + 1) - edge(i)).alias("size")))


def nearest_keys(unmapped_keys: DataFrame, mapped: DataFrame, max_distance: int = 3) -> DataFrame:
    """For each unmapped key, the mapped key with the smallest edit distance (ties: smallest key).

    ``max_distance`` is 3 at most.  Up to three edits leave one of a mapped key's
    four segments whole, moved by no more than the edits before it.  So mapped
    keys are stored by their segments, unmapped ones look up their own text
    around each segment's place, and only pairs that share one are compared.

    ``unmapped_keys``: ``post_key, n_records``; ``mapped``: ``post_key, contract``.
    """
    length = F.char_length("post_key")
    stored = mapped.select(F.col("post_key").alias("nearest_key"), length.alias("length"), F.explode(_segments(length)).alias("s"))
    stored = stored.select("nearest_key", "length", "s.no", F.expr("substring(nearest_key, s.start + 1, s.size)").alias("text"))
    around = F.sequence(F.lit(-max_distance), F.lit(max_distance))
    looked = unmapped_keys.select("post_key", length.alias("own"), F.explode(around).alias("longer")).withColumn("length", F.col("own") + F.col("longer"))
    looked = looked.filter("length > 0").select("*", F.explode(_segments(F.col("length"))).alias("s")).select("*", F.explode(around).alias("moved"))
    start = F.col("s.start") - F.col("moved")
    looked = looked.filter((F.abs("moved") + F.abs(F.col("longer") - F.col("moved")) <= max_distance)
                           & (start >= 0) & (start + F.col("s.size") <= F.col("own")))
    looked = looked.select("post_key", "length", "s.no", F.expr("substring(post_key, s.start - moved + 1, s.size)").alias("text"))
    pairs = looked.join(stored, ["length", "no", "text"]).select("post_key", "nearest_key").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("post_key", "nearest_key", max_distance)).filter("distance >= 0")
    best = scored.groupBy("post_key").agg(F.min(F.struct("distance", "nearest_key")).alias("b")).select("post_key", "b.*")
    return best.join(mapped.select(F.col("post_key").alias("nearest_key"), "contract"), "nearest_key").join(unmapped_keys, "post_key").select(
        "post_key", "nearest_key", "distance", "contract", "n_records")


def approx_distinct_people(assigned_with_month: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct non-empty tax IDs per ``(month, contract)``, estimated with HyperLogLog++.

    Groups whose estimate is small (below ``exact_below``) are recounted
    exactly from their distinct ``(month, contract, tax_id)`` rows, so small
    counts are exact and large ones are within a few standard errors.
    """
    recs = assigned_with_month.filter(F.col("tax_id") != "").select("month", "contract", "tax_id")
    est = recs.groupBy("month", "contract").agg(F.approx_count_distinct("tax_id", rsd).alias("approx_people"))
    small = est.filter(F.col("approx_people") < exact_below).select(F.col("month").alias("m"), F.col("contract").alias("c"))
    same = F.col("month").eqNullSafe(F.col("m")) & (F.col("contract") == F.col("c"))
    exact = (
        recs.join(small, same, "left_semi").distinct()
        .groupBy(F.col("month").alias("m"), F.col("contract").alias("c")).agg(F.count("*").alias("exact"))
    )
    return est.join(exact, same, "left").select(
        "month", "contract", F.coalesce("exact", "approx_people").cast("long").alias("approx_people")
    )


def approx_amount_quantiles(assigned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Amount percentiles per contract from a Greenwald-Khanna summary (``percentile_approx``).

    The rank error is at most ``1/accuracy`` of the contract's records.  The
    summary works in double precision, so each estimate is turned back into
    the smallest of the contract's amounts that rounds to it.
    """
    qs = list(QUANTILES)
    amounts = assigned.select("contract", "amount", F.col("amount").cast("double").alias("rounded")).distinct()
    per = assigned.groupBy("contract").agg(F.percentile_approx(F.col("amount").cast("double"), qs, accuracy).alias("vals"))
    found = per.select("contract", F.posexplode("vals").alias("i", "rounded"))
    return found.join(amounts, ["contract", "rounded"]).groupBy("contract", "i").agg(F.min("amount").alias("amount")).select(
        "contract", F.element_at(F.lit(qs), F.col("i") + 1).alias("q"), F.col("amount").cast("decimal(28,6)").alias("amount"))


def frequent_unmapped_posts(assigned: DataFrame, threshold: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Unmapped post keys carrying about ``threshold`` of the unmapped records or more, with estimated counts.

    Each task keeps a frequent-items sketch of ``tracked`` keys at most, and only
    the sketches are merged, so rare keys are never counted one by one.  A
    count is off by less than four records in ``tracked``.
    """
    unmapped = assigned.filter(F.col("contract") == F.lit(C.UNMAPPED))
    most = int(1 / threshold) + 1
    found = unmapped.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(post_key, {2 * most}, {tracked})").alias("top"))
    return found.select("n", F.inline("top").alias("post_key", "est_records")).filter(F.col("est_records") >= F.col("n") * threshold).select(
        "post_key", "est_records")


def tax_id_corrections(records: DataFrame) -> DataFrame:
    """The tax ID that a person with a missing or wrong-length one has elsewhere.

    ``records``: clean records with ``tax_cell``, the printed text.  A cell with 11
    digits is sound.  Records show one person when their name and post keys are
    equal and not empty.  The suggestion is the tax ID that most of the
    person's sound records carry (ties: smallest); records whose own tax ID is
    already that one are left out.

    Sound records are counted per person and tax ID first, so a name that many
    records share meets the suspect ones as one row.
    """
    digits = F.length(F.regexp_replace(F.coalesce("tax_cell", F.lit("")), r"\P{Nd}", ""))
    keyed = records.withColumns({"name_key": match_key(F.col("name")), "post_key": match_key(F.col("post")), "sound": digits == C.TAX_ID_WIDTH})
    keyed = keyed.filter("name_key <> '' and post_key <> ''")
    person = ["name_key", "post_key"]
    carried = keyed.filter("sound").groupBy(*person, F.col("tax_id").alias("suggested")).agg(F.count("*").alias("n"))
    best = carried.groupBy(*person).agg(F.min(F.struct(-F.col("n"), "suggested")).alias("best"), F.count("*").alias("n_candidates"))
    best = best.select(*person, F.col("best.suggested").alias("suggested_tax_id"), (-F.col("best.col1")).alias("n_records"), "n_candidates")
    return keyed.filter("not sound").join(best, person).filter("suggested_tax_id <> tax_id").select(
        "report_id", "row_idx", "name", "tax_id", "suggested_tax_id", "n_records", "n_candidates")
