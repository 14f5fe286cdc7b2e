"""Near-duplicate embeddings: tiles compared along their principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.common import prepare, table
from folhaflow.llm.components import connected_components
from folhaflow.llm.vectors import matrix, usable_vectors

#: Vectors in a tile, dimensions added between two looks at the bound, and vectors that fix the components.
TILE, STEP, FITTED = 4096, 16, 5000


def principal_axes(vectors: DataFrame, count: int) -> np.ndarray:
    """Axes by falling variance, from a sample of about ``FITTED`` vectors; they affect speed, never results."""
    drawn = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count // FITTED))) == 0).select("embedding")
    rows = np.array([r[0] for r in drawn.collect()], np.float64)
    if not len(rows):
        return np.eye(len(vectors.first()["embedding"]))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return np.linalg.eigh(rows.T @ rows)[1][:, ::-1]


def tile_links(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places ``(i, j)`` of the vectors of two tiles with a cosine of ``threshold`` or more.

    Products grow by a few leading dimensions at a time.  What the others can
    still add is at most the product of the norms of both rests; the tile is
    left as soon as no pair can reach the threshold, and single pairs are
    compared exactly once few are left.  ``same``: both are one tile, i < j.
    """
    lengths = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    left, right = ((x / n[:, None] @ axes).astype(np.float32) for x, n in zip((a, b), lengths))
    rest = [np.sqrt(np.maximum(0, np.cumsum((x ** 2)[:, ::-1], axis=1)[:, ::-1])) for x in (left, right)]
    found = []
    for at in range(0, len(a), 512):
        part, total = left[at:at + 512], np.float32(0)
        for done in range(0, a.shape[1], STEP):
            upto = done + STEP
            total = total + part[:, done:upto] @ right[:, done:upto].T
            bound = total
            if upto < a.shape[1]:
                bound = total + np.outer(rest[0][at:at + 512, upto], rest[1][:, upto])
            alive = np.flatnonzero(bound.ravel() >= threshold - 1e-4)
            if len(alive) < 0.005 * bound.size:
                break
        i, j = np.divmod(alive, len(b))
        found.append(np.stack([i + at, j])[:, (not same) | (i + at < j)])
    i, j = np.concatenate(found, axis=1)
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]]) for k in range(0, len(i), 65536)] or [[]])
    near = exact / (lengths[0][i] * lengths[1][j]) >= threshold
    return i[near], j[near]


def spanning_links(n: int, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link to the smallest member for each other member of the groups that links form among ``n`` rows."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            moved = np.flatnonzero(label != np.arange(n))
            return moved, label[moved]


def near_pairs(unique: DataFrame, threshold: float) -> DataFrame:
    """Links among different vectors of one length: ``a, b, n``.

    A row with ``a = b`` adds ``n`` to the number of vectors linked to it;
    the others have ``n`` 0 and join what is linked, though not pair by pair.
    Linked directions are at most sqrt(2 - 2 threshold) apart, so after cutting
    the first principal axis into slabs of that width a vector only meets its
    own slab and the next.
    """
    axes = principal_axes(unique, unique.count())
    width = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    axis = F.array(*map(F.lit, axes[:, 0].tolist()))
    along = F.aggregate(F.arrays_zip(F.col("embedding").alias("x"), axis.alias("w")), F.lit(0.0),
                        lambda s, p: s + p["x"].cast("double") * p["w"])
    placed = unique.withColumn("slab", F.floor(along / length / width).cast("int"))
    sizes = {r["slab"]: -(-r["count"] // TILE) for r in placed.groupBy("slab").count().collect()}
    tiles_of = lambda slab: F.coalesce(F.create_map(*(F.lit(v) for item in sizes.items() for v in item))[slab], F.lit(0))
    tiles = (placed.withColumn("tile", F.pmod(F.xxhash64("vec_id"), tiles_of(F.col("slab"))).cast("int"))
             .groupBy("slab", "tile").agg(F.collect_list(F.struct("vec_id", "copies", "embedding")).alias("rows")))
    upto = lambda slab, first: F.filter(F.sequence(F.lit(0), tiles_of(slab)), lambda t: (t >= first) & (t < tiles_of(slab)))
    partners = F.concat(F.transform(upto(F.col("slab"), F.col("tile")), lambda t: F.struct(F.col("slab").alias("slab"), t.alias("tile"))),
                        F.transform(upto(F.col("slab") + 1, F.lit(0)), lambda t: F.struct((F.col("slab") + 1).alias("slab"), t.alias("tile"))))
    one = tiles.select(F.col("rows").alias("own"), F.col("slab").alias("s"), F.col("tile").alias("t"), F.explode(partners).alias("p"))
    pairs = one.select("own", F.col("p.slab").alias("slab"), F.col("p.tile").alias("tile"),
                       ((F.col("p.slab") == F.col("s")) & (F.col("p.tile") == F.col("t"))).alias("same"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                same = batch.column(2)[at].as_py()
                a, b = (batch.column(c).slice(at, 1).flatten() for c in (0, 1))
                b = a if same else b
                i, j = tile_links(matrix(a.field("embedding")), matrix(b.field("embedding")), axes, threshold, same)
                ids, copies = (np.concatenate([a.field(f).to_numpy(), b.field(f).to_numpy()]) for f in ("vec_id", "copies"))
                j = j if same else j + len(a)
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                low, high = spanning_links(len(ids), i, j)
                linked = np.flatnonzero(links)
                yield pa.record_batch([
                    pa.array(np.concatenate([ids[linked], ids[low]])),
                    pa.array(np.concatenate([ids[linked], ids[high]])),
                    pa.array(np.concatenate([links[linked], np.zeros(len(low))]).astype(np.int64))], names=["a", "b", "n"])

    return pairs.join(tiles, ["slab", "tile"]).select("own", "rows", "same").mapInArrow(run, "a long, b long, n long")


def embedding_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Links and near-duplicate class of every vector: ``(vec_id, n_links, component_id, kept)``.

    Two vectors link if their cosine, in double precision, is ``threshold`` or
    more.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable, ``kept`` marks that
    vector.  Unusable vectors (see :func:`usable_vectors`) link with nothing,
    others only with vectors of their own length.  Equal vectors are compared once.
    """
    prepare(vectors)
    usable = usable_vectors(vectors)
    unique = usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    lengths = [r[0] for r in unique.select(F.size("embedding")).distinct().collect()]
    found = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    for length in lengths:
        found = found.unionByName(near_pairs(unique.filter(F.size("embedding") == length), threshold))
    found = found.checkpoint()
    classes = connected_components(found)
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("links"))
    described = (unique.join(links, "vec_id", "left").join(classes.withColumnRenamed("id", "vec_id"), "vec_id", "left")
                 .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id")))
    linked = usable.join(described, "embedding").select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding of the data folder."""
    return embedding_groups(table(spark, data_dir, "embeddings"))
