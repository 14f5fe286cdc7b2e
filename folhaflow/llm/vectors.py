"""Packing of embedding tables into blocks that tasks compare with matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, *needed: str) -> DataFrame:
    """Rows with an id, a vector without null or non-finite components, and the ``needed`` columns."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.dropna(subset=["vec_id", *needed]).filter(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` of the vectors that have a direction.

    Left out: null, empty or zero vectors, and those with a null or non-finite component.
    """
    return finite_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")


def block_counts(vectors: DataFrame, column: str, most: int) -> dict[int, int]:
    """For each vector length that occurs, the number of blocks of about ``most`` vectors."""
    return {r["size"]: -(-r["count"] // most) for r in vectors.groupBy(F.size(column).alias("size")).count().collect()}


def looked_up(counts: dict[int, int], key: Column) -> Column:
    """The count of a key as a long; null for a key that has none."""
    pairs = [F.lit(v).cast("long") for item in counts.items() for v in item]
    return F.create_map(*pairs)[key.cast("long")] if pairs else F.lit(None).cast("long")


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))
