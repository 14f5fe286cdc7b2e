"""Ranked lexical search: documents by the summed weight of the query's terms they hold."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.llm.common import prepare, table, text_bytes

#: Term places of one block of queries, and postings searched together in memory.
QUERY_TERMS, POSTINGS = 200_000, 1_000_000
#: Intervals looked at in one step, and postings below which an interval is scored whole.
WIDTH, SHORT = 16, 4096
#: Letters A-Z become small; ASCII signs that are neither letters nor digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a text: runs of letters, digits and all characters beyond ASCII."""
    return text.translate(FOLD).split()


def query_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)`` once for each term of an item; rows with one ``item_id`` are one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(terms_of(t)) for t in text_bytes(batch.column(1))]
            ids = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.record_batch([batch.column(0).take(pa.array(ids)), pa.array([t for f in found for t in f], pa.binary())],
                                  names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, term binary").distinct()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n`` (all terms of the text) and, for terms of the vocabulary, their numbers and counts."""
    shared = prepare(docs).sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in text_bytes(batch.column(1)):
                found = terms_of(text)
                held = Counter(found)
                known = held.keys() & numbers.keys()
                sizes.append(len(found))
                terms.append([numbers[t] for t in known])
                counts.append([held[t] for t in known])
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, terms array<int>, counts array<long>")


class Postings:
    """Posting lists of a set of documents, numbered from 0, with a range-maximum table.

    ``impacts`` are what each posting adds to a document's score.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.keys = terms[order].astype(np.int64) * n_docs + self.docs
        # best[j][i]: place of the largest impact among the 2**j postings from i.
        self.best = [np.arange(len(order), dtype=np.int32)]
        while 2 ** len(self.best) <= np.diff(self.starts).max(initial=0):
            last, half = self.best[-1], 2 ** (len(self.best) - 1)
            ahead = np.concatenate([last[half:], last[-half:]])
            self.best.append(np.where(self.impacts[ahead] > self.impacts[last], ahead, last))
        self.best = np.stack(self.best)

    def largest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and value of the largest impact of each range of postings; 0 for an empty one."""
        size = np.maximum(high - low, 1)
        level = np.frexp(size)[1] - 1
        first, second = self.best[level, np.minimum(low, len(self.docs) - 1)], self.best[level, np.maximum(high - 2 ** level, 0)]
        place = np.where(self.impacts[second] > self.impacts[first], second, first)
        return place, np.where(high > low, self.impacts[place], 0)

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and scores of the documents that can be among the ``k`` best and score ``least`` or more.

        Works through intervals of documents, most promising first.  The sum of
        each term's largest impact bounds an interval.  Long intervals are split
        at the document with the largest impact, which is scored; short ones are
        scored whole.  Intervals that cannot reach the k-th best score are left.
        """
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        low, high = self.starts[terms][None], self.starts[terms + 1][None]
        bound = self.largest(low, high)[1].sum(axis=1)
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        while True:
            alive = np.flatnonzero(bound >= least)
            if not len(alive):
                return docs, scores
            order = alive[np.argsort(-bound[alive], kind="stable")]
            now, later = order[:WIDTH], order[WIDTH:]
            short = (high[now] - low[now]).sum(axis=1) <= SHORT
            found = [self._score_all(low[now[short]], high[now[short]]), self._split(terms, low[now[~short]], high[now[~short]])]
            docs, scores = (np.concatenate([old, *(f[i] for f in found)]) for i, old in enumerate((docs, scores)))
            if len(scores) > k:
                least = max(least, np.partition(scores, -k)[-k])
                docs, scores = docs[scores >= least], scores[scores >= least]
            low, high = (np.concatenate([old[later], found[1][i]]) for i, old in ((2, low), (3, high)))
            bound = np.concatenate([bound[later], self.largest(found[1][2], found[1][3])[1].sum(axis=1)])

    def _score_all(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = (high - low).ravel()
        places = np.arange(size.sum()) + np.repeat(low.ravel() - np.cumsum(size) + size, size)
        # Sums stay below 2**53, so they are exact in double precision.
        total = np.bincount(self.docs[places], self.impacts[places], self.n_docs).astype(np.int64)
        docs = np.flatnonzero(total)
        return docs, total[docs]

    def _split(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        place, value = self.largest(low, high)
        top = self.docs[place[np.arange(len(low)), value.argmax(axis=1)]].astype(np.int64) if len(low) else np.empty(0, np.int64)
        at = np.searchsorted(self.keys, terms * self.n_docs + top[:, None])
        held = (at < high) & (self.docs[np.minimum(at, len(self.docs) - 1)] == top[:, None])
        scores = np.where(held, self.impacts[np.minimum(at, len(self.docs) - 1)], 0).sum(axis=1)
        return top, scores, np.concatenate([low, at + held]), np.concatenate([at, high])


def best_documents(counted: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score`` of the ``k`` best documents of each task.

    ``items`` has the term numbers of each query, ``weights`` each term's weight.
    """
    shared = counted.sparkSession.sparkContext.broadcast((items, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best = {}

        def search(docs: pa.Table) -> None:
            docs = docs.sort_by("doc_id").combine_chunks()
            ids, terms, counts = (docs.column(c).combine_chunks() for c in ("doc_id", "terms", "counts"))
            owner = np.repeat(np.arange(len(docs)), pc.list_value_length(terms).to_numpy())
            terms, counts = (c.flatten().to_numpy() for c in (terms, counts))
            spread = 50 + 50 * docs.column("n").to_numpy() * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * spread[owner]))
            postings = Postings(terms, owner, impacts, len(weights), len(docs))
            for item, wanted in enumerate(items):
                had = best.get(item)
                least = int(had[1][-1]) if had and len(had[1]) == k else 1
                found, scores = postings.search(wanted, k, least)
                if len(found):
                    ids_found = ids.take(pa.array(found))
                    if had:
                        ids_found, scores = pa.concat_arrays([had[0], ids_found]), np.concatenate([had[1], scores])
                    keep = pc.sort_indices(pa.table({"id": ids_found, "score": scores}), [("score", "descending"), ("id", "ascending")])[:k]
                    best[item] = ids_found.take(keep), scores[keep.to_numpy()]

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column(2).flatten())
            if size >= POSTINGS:
                search(pa.Table.from_batches(waiting))
                waiting, size = [], 0
        if size:
            search(pa.Table.from_batches(waiting))
        for item, (ids, scores) in best.items():
            yield pa.record_batch([pa.array(np.full(len(ids), item, np.int32)), ids, pa.array(scores)], names=["item", "doc_id", "score"])

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(run, f"item int, doc_id {kind}, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item: ``item_id, rank, doc_id, score``.

    Takes ``doc_id, text`` and ``item_id, text``.  A document's score grows with
    how often it holds the item's terms, more for rare terms and short texts (see
    ``weight`` and ``spread`` below); all of it is in whole numbers.  Equal
    scores go by ``doc_id``.  A null or empty text has no terms: such documents are
    never found, such items find nothing.  Repeated document rows are ranked
    each; rows with one ``item_id`` are one item.  Other columns are not read.

    Items are searched in blocks of bounded size, each against all documents.
    Documents are counted once a block and never shuffled; every task returns
    ``k`` rows an item at most.
    """
    spark = prepare(docs)
    asked = query_terms(items).checkpoint()
    blocks = max(1, -(-asked.count() // QUERY_TERMS))
    results = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        numbers = {t: i for i, t in enumerate(sorted({bytes(r["term"]) for r in rows}))}
        by_item: dict = {}
        for row in rows:
            by_item.setdefault(row["item_id"], []).append(numbers[bytes(row["term"])])
        counted = count_terms(docs, numbers).checkpoint()
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(numbers), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        found = best_documents(counted, [np.array(t, np.int64) for t in by_item.values()], weights, n_docs, n_terms, k)
        names = spark.createDataFrame(list(enumerate(by_item)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        results.append(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
