"""Packing of tokenized documents into training sequences by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folhaflow.llm.byte_pairs import ByteEncoder
from folhaflow.llm.common import prepare, table, tokenizer_file

#: Tokens packed together in memory, and the share of a window that may stay empty.
TOGETHER, SLACK = 4_000_000, 1 / 64


class OpenWindows:
    """Unfilled windows by the room they have left.

    A segment tree over the room (0 to ``window``) marks where windows are
    open, so the tightest one that holds a piece is found in a few steps.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.marks, self.windows = bytearray(2 * self.size), [[] for _ in range(window + 1)]

    def _mark(self, room: int) -> None:
        node, self.marks[self.size + room] = self.size + room, bool(self.windows[room])
        while node > 1:
            node >>= 1
            self.marks[node] = self.marks[2 * node] | self.marks[2 * node + 1]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        if len(self.windows[room]) == 1:
            self._mark(room)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least ``need``; gives ``(window, room)``."""
        node = self.size + need
        if not self.marks[node]:
            # Up to the first tree on the right with an open window, then down to its leftmost one.
            while node > 1 and (node & 1 or not self.marks[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.marks[2 * node])
        room = node - self.size
        window = self.windows[room].pop()
        if not self.windows[room]:
            self._mark(room)
        return window, room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> np.ndarray:
    """Number of the window that each piece goes to: longest pieces first, each into the tightest window with room."""
    windows, places, fresh = OpenWindows(window), np.empty(len(lengths), np.int64), count()
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        places[piece], room = windows.take_tightest(need) or (next(fresh), window)
        windows.add(places[piece], room - need)
    return places


def arrange(pieces: list[tuple], window: int) -> tuple[list[list[tuple]], list[tuple]]:
    """Full sequences made of ``(document, start, ids, document length)`` pieces, and the pieces left over.

    Sequences of best-fit decreasing that would need more than a little padding
    are taken apart again; their pieces are laid end to end and cut at the
    windows' ends.  What is left over fills less than one window.
    """
    lengths = np.array([len(p[2]) // 4 for p in pieces], np.int64)
    places = best_fit_decreasing(lengths, window)
    loose = window - np.bincount(places, lengths) > window * SLACK
    full: dict[int, list[tuple]] = {}
    rest = []
    for piece, place in zip(pieces, places.tolist()):
        (rest if loose[place] else full.setdefault(place, [])).append(piece)
    sequences, current, room = list(full.values()), [], window
    for doc, start, ids, tokens in rest:
        while ids:
            part, ids = ids[:4 * room], ids[4 * room:]
            current.append((doc, start, part, tokens))
            start, room = start + len(part) // 4, room - len(part) // 4
            if not room:
                sequences.append(current)
                current, room = [], window
    return sequences, current


def pack_documents(docs: DataFrame, ranks: bytes, window: int = 1024, end: int = 0) -> DataFrame:
    """Training sequences of at most ``window`` tokens that hold every document's ids, each followed by ``end``.

    Takes ``doc_id`` and ``text``; ``ranks`` is the content of a byte-pair
    rank file (about a megabyte, broadcast).  One row per piece of a
    document: ``doc_id, start`` (its document's ids before it), ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place there).  A null or empty text is ``end`` alone; repeated
    rows are documents of their own; other columns are not read.

    Overlong documents are first cut into full windows.  The rest is packed
    inside each task, a few million tokens at a time, so nothing is shuffled and
    memory does not grow; each task leaves one sequence unfilled at most.
    """
    shared = prepare(docs).sparkContext.broadcast(ranks)
    source = docs.select("doc_id", "text")
    schema = StructType([source.schema["doc_id"], *StructType.fromDDL(
        "start long, ids binary, doc_tokens long, sequence_id long, offset long").fields])

    def rows(sequences: list[list[tuple]], numbers: Iterator[int], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        out = []
        for sequence in sequences:
            number, offset = next(numbers), 0
            for doc, start, ids, tokens in sequence:
                out.append((doc, start, ids, tokens, number, offset))
                offset += len(ids) // 4
        for at in range(0, len(out), 20_000):
            columns = list(zip(*out[at:at + 20_000]))
            yield pa.record_batch([pa.array(columns[0], key_type), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()),
                                   *(pa.array(c, pa.int64()) for c in columns[3:])], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = ByteEncoder(shared.value), np.array([end], "<u4").tobytes()
        numbers, waiting, size = count(TaskContext.get().partitionId() << 33), [], 0
        for batch in batches:
            key_type = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                doc, ids = doc.as_py(), words.encode(text.as_py() or "").tobytes() + last
                tokens = len(ids) // 4
                whole = tokens - tokens % window
                for at in range(0, whole, 1024 * window):
                    upto = min(whole, at + 1024 * window)
                    yield from rows([[(doc, i, ids[4 * i:4 * (i + window)], tokens)] for i in range(at, upto, window)], numbers, key_type)
                if whole < tokens:
                    waiting.append((doc, whole, ids[4 * whole:], tokens))
                    size += tokens - whole
                if size >= TOGETHER:
                    sequences, waiting = arrange(waiting, window)
                    size = sum(len(p[2]) // 4 for p in waiting)
                    yield from rows(sequences, numbers, key_type)
        if waiting:
            sequences, left = arrange(waiting, window)
            yield from rows(sequences + [left] * bool(left), numbers, key_type)

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum in place of each piece's ids."""
    packed = pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
