"""Nearest neighbours by inner product, with randomly rotated one-bit codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.llm.common import prepare, table
from folhaflow.llm.vectors import block_counts, looked_up, matrix, usable_vectors

#: Vectors in a block of the index, and queries that search it together.
INDEX_BLOCK, QUERY_BLOCK = 8192, 1024


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated directions, the norms, and each code's product with its direction."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = vectors / norms[:, None] @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), norms, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def index_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``code``, ``norm`` and ``fit`` (the correction scalar) to usable vectors."""
    prepare(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1))
            for size in sizes.unique():
                part = batch.filter(pc.equal(sizes, size))
                codes, norms, fits = one_bit_codes(matrix(part.column(1)))
                yield pa.record_batch([*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                                       pa.array(norms), pa.array(fits)],
                                      names=["vec_id", "embedding", "code", "norm", "fit"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id long, embedding {kind}, code binary, norm double, fit double")


def search_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, codes: np.ndarray,
                 norms: np.ndarray, fits: np.ndarray, k: int, sure: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place, and the ids and exact products of its ``k`` best rows of the block.

    The codes give an estimate of every product and a bound on its error
    (``sure`` standard deviations).  Only rows whose upper bound reaches the
    k-th best lower bound are compared exactly.
    """
    size = vectors.shape[1]
    signs = np.unpackbits(codes, axis=1)[:, :size].astype(np.float32) * 2 - 1
    estimate = (queries @ rotation(size)).astype(np.float32) @ (signs * (norms / fits / np.sqrt(size))[:, None].astype(np.float32)).T
    slack = norms * np.sqrt(np.maximum(0, 1 - fits ** 2)) / fits * sure / np.sqrt(max(1, size - 1))
    for q, (row, length) in enumerate(zip(estimate, np.linalg.norm(queries, axis=1))):
        error = slack * length + 1e-5 * length * norms
        row = np.where(ids == own[q], -np.inf, row)
        lower = row - error
        least = np.partition(lower, -k)[-k] if len(row) > k else -np.inf
        near = np.flatnonzero((row + error >= least) & (ids != own[q]))
        exact = np.einsum("ij,j->i", vectors[near], queries[q])
        best = np.lexsort((ids[near], -exact))[:k]
        yield q, ids[near][best], exact[best]


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, sure: float = 3.5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id, rank,
    vec_id, score``, nearest first, ties to the smaller ``vec_id``; fewer rows
    than ``k`` give them all.  Unusable vectors take no part; vectors are compared
    with those of their own length.  Every row is indexed; blocks of queries meet blocks of the index, so no task holds more
    than one of each, and each pair of blocks returns ``k`` rows a query.
    """
    prepare(vectors)
    rows = usable_vectors(vectors)
    asked = usable_vectors(queries)
    blocks, groups = block_counts(rows, "embedding", INDEX_BLOCK), block_counts(asked, "embedding", QUERY_BLOCK)
    size = F.size("embedding").alias("size")
    place = lambda counts: F.pmod(F.xxhash64("vec_id"), looked_up(counts, F.size("embedding")))
    index = index_vectors(rows).groupBy(size, place(blocks).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding", "code", "norm", "fit")).alias("rows"))
    packed = asked.groupBy(size, place(groups).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    every = F.transform(F.sequence(F.lit(1).cast("long"), looked_up(blocks, F.col("size"))), lambda b: b - 1)
    pairs = packed.withColumn("block", F.explode(every))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                asked, rows = (batch.column(c).slice(at, 1).flatten() for c in (0, 1))
                codes = np.frombuffer(b"".join(rows.field("code").to_pylist()), np.uint8).reshape(len(rows), -1)
                own = asked.field("vec_id").to_numpy()
                found = list(search_block(
                    matrix(asked.field("embedding")), own, matrix(rows.field("embedding")),
                    rows.field("vec_id").to_numpy(), codes, rows.field("norm").to_numpy(),
                    rows.field("fit").to_numpy(), k, sure))
                sizes = [len(ids) for _, ids, _ in found]
                yield pa.record_batch([pa.array(np.repeat(own, sizes)), pa.array(np.concatenate([f[1] for f in found])),
                                       pa.array(np.concatenate([f[2] for f in found]))],
                                      names=["query_id", "vec_id", "score"])

    found = pairs.join(index, ["size", "block"]).select("queries", "rows").mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all of them."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors)
