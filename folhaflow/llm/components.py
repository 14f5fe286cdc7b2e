"""Connected components of a link table, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``(id, component_id)``, the smallest id reachable.

    ``links`` has the columns ``a`` and ``b`` (undirected; repeats, self links
    and either order are fine; rows with a null end are ignored).  An empty
    table gives an empty result.  Each pass takes the smallest label among the
    neighbours and then follows that label one step further, so long chains
    shorten quickly; passes repeat until no label changes.  Labels stay in
    tables, cut from their lineage by a checkpoint.
    """
    links = links.filter("a is not null and b is not null and a <> b").select("a", "b")
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
    labels = labels.select("id", F.least("id", "m").alias("label")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        moved = labels.join(near, "id").select("id", F.col("label").alias("old"),
                                               F.least("label", "near").alias("label"))
        further = labels.select(F.col("id").alias("label"), F.col("label").alias("root"))
        moved = (moved.join(further, "label")
                 .select("id", "old", F.least("label", "root").alias("label")).checkpoint())
        labels = moved.select("id", "label")
        if moved.filter("label < old").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
