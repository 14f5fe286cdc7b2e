"""Removal of repeated passages, found with suffix arrays.

Two equal strings of ``length`` bytes hold the same smallest gram (a short
substring, ordered by hash) at the same place.  Each possible start of such a
string therefore belongs to one gram, and runs of starts with the same gram
are compared only with other runs of that gram: the shards.  Where a gram
stands in very many different surroundings, each start goes by a hash of its
whole string instead, so that no shard has to hold all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.llm.common import extend, prepare, table, text_bytes, unused_name

#: Bytes of a gram, bytes of text scanned at once, and bytes under one suffix array.
GRAM, PIECE, SHARD = 32, 1 << 17, 1 << 20
#: Bits of a gram's hash; the bits above spread rows that need not meet the others of their gram.
GRAM_BITS = 48
#: Bytes of different texts that a task holds while it looks for copies among its own documents.
HELD = 1 << 24
#: Different texts around one gram from which its starts are compared string by string, and documents drawn to find such grams.
COMMON, DRAWN = 10_000, 20_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every 32-byte substring, with the low eight bits left free."""
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n = len(data) - GRAM + 1
    total = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0xD6E8FEB86659FD93)):
        total ^= total >> np.uint64(31)
        total += words[at:at + n] * np.uint64(factor)
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total & ~np.uint64(255)


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts that share their smallest gram: first start, number of starts, gram hash.

    A sliding minimum by doubling; the low bits carry the gram's distance from
    the start, so equal grams are told apart and the first one counts.
    """
    parts = []
    for begin in range(0, len(data) - length + 1, PIECE):
        least, reach, width = gram_hashes(data[begin:begin + PIECE + length - 1]), 1, length - GRAM + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:] + np.uint64(step))
            reach += step
        place = np.arange(len(least)) + (least & np.uint64(255)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        parts.append((first + begin, np.diff(first, append=len(least)), least[first] >> np.uint64(64 - GRAM_BITS)))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(p).astype(np.int64) for p in zip(*parts))


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash, as long as a gram's, of the ``length``-byte string at each start."""
    total = np.zeros(len(starts), np.uint64)
    if len(starts):
        words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        for at in (*range(0, length - 8, 8), length - 8):
            total ^= words[starts + at]
            total *= np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        total *= np.uint64(0xD6E8FEB86659FD93)
    return (total >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def split_runs(data: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``runs``, with those of ``common`` grams (sorted) split into single starts under the hash of their string."""
    first, count, gram = runs(data, length)
    if not len(common) or not len(gram):
        return first, count, gram
    wide = common[np.minimum(np.searchsorted(common, gram), len(common) - 1)] == gram
    sizes = count[wide]
    starts = np.repeat(first[wide] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return (np.concatenate([first[~wide], starts]), np.concatenate([count[~wide], np.ones_like(starts)]),
            np.concatenate([gram[~wide], string_hashes(data, starts, length)]))


def common_grams(docs: DataFrame, length: int) -> np.ndarray:
    """Grams with about ``COMMON`` different texts around them or more, judged by a sample of the documents.

    The choice only decides how starts are grouped, not which are found.
    """
    rate = min(1.0, DRAWN / max(1, docs.count()))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                data = np.frombuffer(text, np.uint8)
                first, count, gram = runs(data, length)
                # A run is shorter than two strings, so its first and last string tell its text.
                ends = string_hashes(data, first, length) * 3 + string_hashes(data, first + count - 1, length)
                yield pa.record_batch([pa.array(gram), pa.array(ends)], names=["gram", "around"])

    drawn = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * rate).select("text")
    found = (drawn.mapInArrow(look, "gram long, around long").distinct().groupBy("gram").count()
             .filter(F.col("count") >= max(3.0, COMMON * rate)).select("gram").collect())
    return np.array(sorted(r[0] for r in found), np.int64)


def spread(grams: np.ndarray) -> np.ndarray:
    """Set the third and later places of each gram apart, so that a very common gram fills no single task.

    The first two places stay under the gram itself: they show each other, and
    any place elsewhere, that the gram is shared.  The others are known to be.
    """
    order = np.argsort(grams, kind="stable")
    more = order[2:][grams[order[2:]] == grams[order[:-2]]]
    result = grams.copy()
    result[more] |= 1 + more % 32767 << GRAM_BITS
    return result


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by Larsson-Sadakane refinement.

    Suffixes start in the order of eight bytes.  Each pass doubles the sorted
    depth by looking up the rank of what follows, for suffixes that still tie.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], key[order][1:] != key[order][:-1]])
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    done = 8
    while len(tied := np.flatnonzero(~(new & np.append(new[1:], True)))):
        rows = order[tied]
        key = rank[rows] * (n + 2) + rank[np.minimum(rows + done, n)]
        by = np.argsort(key, kind="stable")
        order[tied], key = rows[by], key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
        firsts = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order[tied]] = firsts[tied] + 1
        done *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, lanes: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, that each suffix shares with the one before it in ``order`` (Kasai).

    A suffix shares at least one byte less than the suffix one place to its
    left.  Stretches of text beginning at ``lanes`` advance side by side.
    """
    n = len(data)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data.astype(np.int16), np.arange(-1, -depth - 2, -1, dtype=np.int16)])
    shared, found = np.zeros(len(lanes), np.int64), np.zeros(n, np.int64)
    ends, at, live = np.append(lanes[1:], n), lanes.copy(), np.arange(len(lanes))
    while len(live):
        here = at[live]
        other, size = before[here], np.maximum(shared[live] - 1, 0)
        size[other == n] = 0
        going = np.flatnonzero(other < n)
        while len(going):
            a, b = here[going] + size[going], other[going] + size[going]
            going = going[(size[going] < depth) & (a < n) & (b < n) & (padded[np.minimum(a, n)] == padded[np.minimum(b, n)])]
            size[going] += 1
        found[here], shared[live] = size, size
        at[live] += 1
        live = live[at[live] < ends[live]]
    return found[order]


def equal_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of ``length``-byte strings inside the texts, and for each the first start of an equal string.

    Starts are numbered through the joined texts.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    lanes = np.cumsum(sizes) - sizes
    whole = np.arange(len(data)) < np.repeat(lanes + sizes - length + 1, sizes)
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order, lanes, length) < length)
    kept = whole[order]
    order, group = order[kept], group[kept]
    first = np.full(int(group.max(initial=0)) + 1, len(data))
    np.minimum.at(first, group, order)
    result = np.zeros(len(data), np.int64)
    result[order] = first[group]
    starts = np.flatnonzero(whole)
    return starts, result[starts]


class Shards:
    """Marks starts whose string occurred before, over any number of suffix arrays.

    Texts come in the order of their documents, gram by gram.  When the texts
    of one gram need several suffix arrays, the distinct strings of the
    earlier ones are kept sorted, and those of the next are found among them
    by binary search.
    """

    def __init__(self, length: int):
        self.length = length
        self.clear()

    def clear(self) -> None:
        self.earlier = np.zeros(0, f"S{self.length}")

    def mark(self, texts: list[bytes], merge: bool) -> list[np.ndarray]:
        """Flags of the starts of each text; ``merge``: the gram has other suffix arrays."""
        starts, first = equal_starts(texts, self.length)
        again = first < starts
        if merge:
            data = np.frombuffer(b"".join(texts), np.uint8)
            own = starts[~again]
            strings = np.lib.stride_tricks.sliding_window_view(data, self.length)[own].copy().view(f"S{self.length}").ravel()
            place = np.searchsorted(self.earlier, strings)
            known = np.zeros(len(data), bool)
            if len(self.earlier):
                known[own] = self.earlier[np.minimum(place, len(self.earlier) - 1)] == strings
            again |= known[first]
            self.earlier = np.sort(np.concatenate([self.earlier, strings[~known[own]]]))
        return np.split(again, np.cumsum([len(t) - self.length + 1 for t in texts])[:-1])


def repeated_runs(rows: Iterator[tuple[int, int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """``(doc_id, first, last)`` starts of repeated strings from ``(gram, doc_id, start, text)``.

    Rows are sorted by gram, document and start.  A text that came before
    under the same gram is repeated as a whole; the others go to suffix arrays.
    """
    shards, held, size, gram, seen, several = Shards(length), [], 0, None, {}, False

    def flush(merge: bool) -> Iterator[tuple[int, int, int]]:
        if len(held) > 1 or merge:
            for (doc, start, _), flags in zip(held, shards.mark([h[2] for h in held], merge)):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                    yield doc, start + a, start + b - 1
        held.clear()

    begun = 0
    for key, doc, start, text in rows:
        if key != gram:
            if several:
                yield from flush(True)
                shards.clear()
                size = 0
            elif len(held) - begun == 1:
                size -= len(held.pop()[2])
            if size > SHARD:
                yield from flush(False)
                size = 0
            gram, seen, several, begun = key, {}, False, len(held)
        if text in seen:
            if seen[text] != (doc, start):
                yield doc, start, start + len(text) - length
            continue
        seen[text] = doc, start
        if size > SHARD:
            if begun:
                own = held[begun:]
                del held[begun:]
                yield from flush(False)
                held.extend(own)
                size, begun = sum(len(h[2]) for h in held), 0
            if size > SHARD:
                yield from flush(True)
                size, several = 0, True
        held.append((doc, start, text))
        size += len(text)
    yield from flush(several)


def packed_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with its texts as compressed bytes, which take less room in a shuffle (null: an empty text)."""

    def pack(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([len(t).to_bytes(8, "little") + pa.compress(t, "zstd", asbytes=True)
                          for t in text_bytes(batch.column("text"))], pa.binary())]

    return extend(docs, pack, "text binary")


def unpacked(text: bytes) -> bytes:
    """The bytes of a text that ``packed_texts`` compressed."""
    size = int.from_bytes(text[:8], "little")
    return pa.decompress(text[8:], size, "zstd", asbytes=True) if size else b""


def repeated_starts(docs: DataFrame, packed: DataFrame, length: int = 100) -> DataFrame:
    """``(doc_id, first, last)``: runs of starts whose ``length``-byte string starts earlier elsewhere.

    Earlier means in a smaller ``doc_id`` or before in the same document.
    Grams that occur once in the corpus cannot belong to a repeated string and
    drop out before any text moves.  Of equal texts among a task's documents
    only the first one moves.  Grams in very many different surroundings give
    way to hashes of whole strings, to which all of this applies as well.  A
    repeated row is no repetition of itself.
    ``packed`` holds the same rows with packed texts.
    """
    common = prepare(docs).sparkContext.broadcast(common_grams(docs, length))
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs_name = unused_name(docs, "runs_of_grams")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [split_runs(np.frombuffer(t, np.uint8), length, common.value) for t in text_bytes(part.column(1))]
                owner = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                first, count, gram = (np.concatenate(x) for x in zip(*found))
                yield pa.record_batch([part.column(0).take(owner), pa.array(first << 8 | count), pa.array(spread(gram))],
                                      names=["doc_id", "run", "gram"])

    grams = docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, run long, gram long")
    beside = Window.partitionBy("gram").orderBy("gram")
    shared = grams.withColumns({"before": F.lag("gram").over(beside), "after": F.lead("gram").over(beside)})
    own = F.col("gram").bitwiseAND(F.lit((1 << GRAM_BITS) - 1)).alias("gram")
    wanted = (shared.filter(F.col("before").isNotNull() | F.col("after").isNotNull() | (F.col("gram") >= 1 << GRAM_BITS))
              .groupBy("doc_id").agg(F.collect_list(F.struct("run", own)).alias(runs_name)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, tuple[int, int, int]] = {}
        again: list[tuple[int, int, int]] = []
        size = 0

        def out() -> Iterator[pa.RecordBatch]:
            apart = [(doc, run, gram | 1 + n % 32767 << GRAM_BITS) for n, (doc, run, gram) in enumerate(again)]
            for rows, texts in ((held.values(), held.keys()), (apart, [None] * len(apart))):
                if rows:
                    doc, run, gram = zip(*rows)
                    yield pa.record_batch([pa.array(gram), pa.array(doc), pa.array(run), pa.array(texts, pa.binary())],
                                          names=["gram", "doc_id", "run", "part"])
            held.clear()
            again.clear()

        for batch in batches:
            for at in range(batch.num_rows):
                shared_runs = batch.column(runs_name).slice(at, 1)
                if shared_runs.null_count:
                    continue
                doc, text = batch.column("doc_id")[at].as_py(), unpacked(batch.column("text")[at].as_py())
                found = shared_runs.flatten()
                for run, gram in zip(*(found.field(f).to_numpy().tolist() for f in ("run", "gram"))):
                    first, until = run >> 8, (run >> 8) + (run & 255) + length - 1
                    if until > len(text):  # a run of another text with the same doc_id
                        continue
                    part, now = text[first:until], (doc, run, gram)
                    before = held.setdefault(part, now)
                    if before is now:
                        size += len(part)
                    elif before != now:
                        held[part] = min(before, now)
                        again.append(max(before, now))
                if size > HELD or len(again) > 100_000:
                    yield from out()
                    size = 0
        yield from out()

    # A left join of all columns, like the one that cuts the texts in the end, so that both share one shuffle.
    parts = packed.join(wanted, "doc_id", "left").mapInArrow(cut, f"gram long, doc_id {kind}, run long, part binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: list[pa.RecordBatch] = []

        def rows() -> Iterator[tuple[int, int, int, bytes]]:
            for batch in batches:
                gram, doc, run = (c.to_numpy() for c in batch.columns[:3])
                moved = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
                known.append(spans(doc[~moved], run[~moved] >> 8, (run[~moved] >> 8) + (run[~moved] & 255) - 1))
                # A gram with one row has nothing to be compared with; one at either end may go on in another batch.
                beside = gram[1:] == gram[:-1]
                rest = np.flatnonzero(moved & (np.append(True, beside) | np.append(beside, True)))
                yield from zip(gram[rest].tolist(), doc[rest].tolist(), (run[rest] >> 8).tolist(),
                               batch.column(3).take(pa.array(rest)).to_pylist())

        out: list[tuple[int, int, int]] = []
        for row in repeated_runs(rows(), length):
            out.append(row)
            if len(out) == 10_000:
                yield from [spans(*zip(*out)), *known]
                out.clear()
                known.clear()
        yield from [*(spans(*zip(*out)) for _ in out[:1]), *known]

    def spans(*columns: Iterable[int]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "first", "last"])

    return (parts.repartition("gram").sortWithinPartitions("gram", "doc_id", "run")
            .mapInArrow(compare, "doc_id long, first long, last long"))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add what is left of every text without the bytes of strings that occurred before.

    Texts are UTF-8 bytes (null: empty); strings are judged on the input, and
    overlapping ones count.  Adds ``n_bytes, n_removed, n_spans`` (removed
    runs) and ``kept`` (the remaining bytes, which may begin or end inside a
    character), in place of ``text``.
    """
    packed, spans_name = packed_texts(docs), unused_name(docs, "repeated_spans")
    found = (repeated_starts(docs, packed, length).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first", "last")).alias(spans_name)))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, removed, count, kept = [], [], [], []
        for text, spans in zip(map(unpacked, text_bytes(batch.column("text"))), batch.column(spans_name)):
            pieces, at, gone = [], 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans.as_py() or []):
                gone += first > at or not pieces
                pieces.append(text[at:max(at, first)])
                at = max(at, last + length)
            kept.append(b"".join([*pieces, text[at:]]))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            count.append(gone)
        return [*(pa.array(x, pa.int64()) for x in (sizes, removed, count)), pa.array(kept, pa.binary())]

    return extend(packed.join(found, "doc_id", "left"), cut, "n_bytes long, n_removed long, n_spans long, kept binary",
                  drop=("text", spans_name))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document of the data folder without repeated 100-byte strings."""
    cut = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
