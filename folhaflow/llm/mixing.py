"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.llm.common import WORD, table
from folhaflow.session import checkpoint_dir

#: Slices of the key range; one source's documents are sorted and summed slice by slice.
SLICES = 4096


def source_targets(totals: DataFrame, cap: float = 3.0) -> DataFrame:
    """Words each source should give: shares by weight, none above ``cap`` times its size.

    ``totals`` has one row per source: ``source_size`` and ``weight`` (> 0).
    The targets add up to the size of all sources; what a capped source leaves
    is shared again by weight.  With the sources ordered by size per weight,
    the capped ones come first, so running sums give the common level directly.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    free = F.when(cap * F.col("source_size") >= level * F.col("weight"), level)
    return (totals.withColumn("free", free).withColumn("level", F.max("free").over(every))
            .withColumn("target", F.least(cap * F.col("source_size"),
                                          F.coalesce(F.col("level") * F.col("weight"), cap * F.col("source_size"))))
            .drop("free", "level"))


def cyclic_weights(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def word_count() -> Column:
    """Words of a text; 0 for a null one."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 7, size: Column | None = None) -> DataFrame:
    """How often the mix takes each document: ``copies``, beside sizes and targets.

    ``docs`` has ``doc_id``, ``source`` and ``text``; a document's size is its
    number of words (null text: 0), or ``size`` if given, and then no text is needed.  A source whose target is more than its
    size gives whole epochs first.  The rest is chosen by exponential keys
    divided by the document's quality (default 1): documents are taken in key
    order while the middle of a document lies within the remaining budget, so
    a source misses its target by half a document at most.  Keys come from
    ``doc_id``, so reruns agree.

    Returns ``doc_id, source, size, source_size, target, copies``.  A document
    without words gets no partial copy.  Keys are cut into slices, and sums
    over slices give each slice its start: a source with most of the rows is
    spread over many tasks.
    """
    checkpoint_dir(docs.sparkSession)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        (word_count() if size is None else size).alias("size"),
        (-F.log(uniform) / (F.lit(1.0) if quality is None else quality)).alias("key"))
    sized = sized.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES)).checkpoint()
    slices = sized.groupBy("source_key", "slice").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    totals = slices.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(cyclic_weights(totals)).select("source_key", "source_size", "target")
    run = Window.partitionBy("source_key").orderBy("slice")
    starts = (slices.withColumn("start", F.sum("words").over(run) - F.col("words"))
              .select("source_key", "slice", "start").join(targets, "source_key"))
    inside = Window.partitionBy("source_key", "slice").orderBy("key", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = sized.join(starts, ["source_key", "slice"]).withColumn(
        "middle", F.col("start") + F.sum("size").over(inside) - F.col("size") / 2)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    partly = (F.col("size") > 0) & (F.col("middle") <= rest)
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (epochs + F.when(partly, 1).otherwise(0)).cast("long").alias("copies"))


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_weight``: 2 for documents labelled good, 0.5 for bad, 1 for the others."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality_label"))
    weight = F.when(F.col("quality_label") == 1, 2.0).when(F.col("quality_label") == 0, 0.5).otherwise(1.0)
    return docs.join(known, "doc_id", "left").withColumn("quality_weight", weight).drop("quality_label")


def mix_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`mix_sources` by labelled quality; words are counted first, so the labels never meet whole texts."""
    sized = with_quality(docs.select("doc_id", "source", word_count().alias("words")), labels)
    return mix_sources(sized, F.col("quality_weight"), size=F.col("words"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the data folder, good documents first."""
    mixed = mix_by_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
