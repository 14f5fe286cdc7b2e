"""Hard negatives: rows of another label that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow.llm.common import prepare
from folhaflow.llm.vectors import block_counts, finite_vectors, looked_up, matrix

#: Candidates in a block, anchors that share a list, candidates compared in one step, anchors that fix the clusters.
BLOCK, SHARED, STEP, FITTED = 16_384, 1024, 1024, 4096


def directions(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def cluster_centres(vectors: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of spherical k-means; they affect speed, never results."""
    rows = directions(vectors)
    centres = rows[np.random.default_rng(5).choice(len(rows), min(count, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(np.any(sums, axis=1, keepdims=True), directions(sums), centres)
    return centres


def upper_bounds(members: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each candidate, what its product with any member is at most, per unit of the member's length.

    The angle between a candidate and a member is at least its angle to the
    members' centre less the widest angle between a member and the centre.
    """
    centre = directions(directions(members).sum(axis=0, keepdims=True))[0]
    angle = lambda rows: np.arccos(np.clip(directions(rows) @ centre, -1, 1))
    apart = np.maximum(0, angle(candidates) - angle(members).max() - 1e-6)
    return np.linalg.norm(candidates, axis=1) * np.cos(apart)


def walk_list(members: np.ndarray, labels: np.ndarray, own: np.ndarray, asks: np.ndarray, low: np.ndarray, high: np.ndarray,
              candidates: np.ndarray, candidate_labels: np.ndarray, ids: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best candidates of each ask within its range of scores: ``(ask, place, score)``.

    ``asks`` names the member each ask is about.  All members walk one list of
    candidates, sorted once by their common upper bound.  An ask is done when no
    later candidate can enter its range or beat its k-th best.
    """
    bounds = upper_bounds(members, candidates)
    order = np.argsort(-bounds, kind="stable")
    lengths = np.linalg.norm(members, axis=1)[asks]
    exact = lengths.max() * np.linalg.norm(candidates, axis=1).max() < 2 ** 53
    least, found = low.copy(), [np.empty(0, np.int64)] * 3
    for at in range(0, len(order), STEP):
        # A little slack keeps rounding from ending a walk too early.
        reach = lengths * bounds[order[at]]
        open_asks = np.flatnonzero((reach + 1e-6 * np.abs(reach) + 1e-6 >= least) & (low <= high))
        if not len(open_asks):
            break
        part = order[at:at + STEP]
        active, row = np.unique(asks[open_asks], return_inverse=True)
        numbers = np.float64 if exact else np.int64
        scores = members[active].astype(numbers) @ candidates[part].astype(numbers).T
        wanted = (labels[active][:, None] == candidate_labels[part]) == same
        wanted &= own[active][:, None] != ids[part]
        scores = scores[row]
        ask, place = np.nonzero(wanted[row] & (scores >= least[open_asks, None]) & (scores <= high[open_asks, None]))
        new = open_asks[ask], part[place], scores[ask, place].astype(np.int64)
        found = [np.concatenate(f) for f in zip(found, new)]
        ranked = np.lexsort((ids[found[1]], -found[2], found[0]))
        found = [f[ranked] for f in found]
        rank = np.arange(len(ranked)) - np.searchsorted(found[0], found[0])
        found = [f[rank < k] for f in found]
        last = rank[rank < k] == k - 1
        least[found[0][last]] = found[2][last]
    return tuple(found)


def cluster_anchors(anchors: DataFrame) -> DataFrame:
    """Add ``size``, ``cluster`` and ``part``: anchors of one length that point about the same way, ``SHARED`` at most."""
    total = anchors.count()
    drawn = anchors.filter(F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, total // FITTED))) == 0)
    samples: dict[int, list] = {}
    for row in drawn.select("vector").collect():
        samples.setdefault(len(row[0]), []).append(row[0])
    centres = {n: cluster_centres(np.array(v, np.float64), max(1, min(256, 4 * total // SHARED))) for n, v in samples.items() if n}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int((centres[len(v)] @ v.values.to_numpy()).argmax()) if len(v) in centres else 0 for v in batch.column("vector")]
            yield batch.append_column("cluster", pa.array(found, pa.int32()))

    placed = (anchors.mapInArrow(assign, anchors.withColumn("cluster", F.lit(0)).schema)
              .withColumn("size", F.size("vector")).checkpoint())
    parts = placed.groupBy("size", "cluster").agg(F.ceil(F.count("*") / SHARED).alias("parts"))
    return placed.join(parts, ["size", "cluster"]).withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.col("parts"))).drop("parts")


def best_in_range(asks: DataFrame, rows: DataFrame, same: bool, k: int) -> DataFrame:
    """For each ask, the ``k`` rows of the same (or another) label with the highest scores from ``low`` to ``high``.

    ``asks`` has clustered anchors with ``positive_id, low, high``; the result
    ``anchor_id, positive_id, rank, vec_id, score``.  Anchors that share a list
    meet the candidates block by block, so a task holds one group of each.
    """
    counts = block_counts(rows, "vector", BLOCK)
    blocks = looked_up(counts, F.size("vector"))
    candidates = rows.groupBy(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), blocks).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "label", "vector")).alias("rows"))
    together = asks.groupBy("size", "cluster", "part").agg(
        F.collect_list(F.struct("anchor_id", "positive_id", "low", "high", "label", "vector")).alias("asks"))
    every = F.transform(F.sequence(F.lit(1).cast("long"), looked_up(counts, F.col("size"))), lambda b: b - 1)
    pairs = together.select("size", "asks", F.explode(every).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                asked, found = (batch.column(c).slice(at, 1).flatten() for c in (0, 1))
                ask, row = ({n: t.field(n).to_numpy(zero_copy_only=False) for n in names} for t, names in (
                    (asked, ("anchor_id", "positive_id", "low", "high", "label")), (found, ("vec_id", "label"))))
                own, first, member = np.unique(ask["anchor_id"], return_index=True, return_inverse=True)
                which, place, score = walk_list(
                    matrix(asked.field("vector"))[first], ask["label"][first], own, member, ask["low"], ask["high"],
                    matrix(found.field("vector")), row["label"], row["vec_id"], same, k)
                yield pa.record_batch([pa.array(a) for a in (ask["anchor_id"][which], ask["positive_id"][which], row["vec_id"][place], score)],
                                      names=["anchor_id", "positive_id", "vec_id", "score"])

    found = pairs.join(candidates, ["size", "block"]).select("asks", "rows").mapInArrow(
        run, "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high as each of an anchor's positives.

    Takes ``vec_id, label, embedding``.  Components are scaled, cut to whole
    numbers and multiplied exactly, so results never depend on the order of
    sums.  An anchor's positives are the ``positives`` rows of its label with the
    highest scores.  For each, the ``negatives`` best rows of other labels
    scoring ``least`` to 100 percent of the positive's score are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``,
    equal scores by ``vec_id``; fewer rows than asked for give them all.

    Rows with a null label, id or vector or a null or non-finite component take
    no part; vectors are compared with those of their own length.
    """
    prepare(vectors)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = finite_vectors(vectors, "label").select("vec_id", "label", is_anchor.alias("is_anchor"), whole.alias("vector")).checkpoint()
    anchors = cluster_anchors(rows.filter("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector")).checkpoint()
    rows = rows.drop("is_anchor")
    limit = F.lit(2 ** 62)
    asked = anchors.withColumns({"positive_id": F.lit(-1).cast("long"), "low": -limit, "high": limit})
    found = best_in_range(asked, rows, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("high")).checkpoint()
    low = F.ceil(F.col("high").cast("decimal(20,0)") * least / 100).cast("long")
    hard = best_in_range(anchors.join(found.withColumn("low", low), "anchor_id"), rows, False, negatives)
    return hard.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("high").alias("positive_score"),
        F.col("score").alias("negative_score"))
