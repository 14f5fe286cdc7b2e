"""SentencePiece encoding and decoding, by merges or a Viterbi search over many words at once."""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from folhaflow.llm.common import prepare, table, text_bytes, tokenizer_file

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of distinct words that are matched at once, and words remembered by a task.
CHUNK, REMEMBERED = 1 << 18, 1 << 20
#: Words of one length from which merging them side by side is faster than one by one, and the longest such words.
BESIDE, SHORT = 12, 64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 bytes with a plain space for the word mark, and their lookup tables."""

    pieces: list[bytes]
    scores: np.ndarray
    bytes_at: np.ndarray
    keys: np.ndarray
    ids: np.ndarray
    seen: np.ndarray
    longest: int
    merges: bool


def piece_key(piece: bytes) -> int:
    """Polynomial hash of a piece; it starts from one, so that leading zero bytes count."""
    key = 1
    for byte in piece:
        key = (key * int(BASE) + byte) % (1 << 64)
    return key


def read_vocabulary(model: bytes) -> Vocabulary:
    """Read a model file that has byte pieces.

    Unigram models have log probabilities as scores.  Merge-order models have
    whole numbers in their place, the highest for the first merge.
    """
    import sentencepiece

    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = source.get_piece_size()
    scores = np.array([source.get_score(i) for i in range(size)])
    plain = np.array([not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))
                      for i in range(size)])
    bytes_at = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    pieces = [source.id_to_piece(i).replace("▁", " ").encode() if plain[i] else b"" for i in range(size)]
    for b, i in enumerate(bytes_at.tolist()):
        pieces[i] = bytes([b])
    chosen = np.flatnonzero(plain)
    keys = np.array([piece_key(pieces[i]) for i in chosen.tolist()], np.uint64)
    order = np.argsort(keys)
    seen = np.zeros(1 << 20, bool)
    seen[keys * BASE >> np.uint64(44)] = True
    return Vocabulary(pieces, scores.astype(np.float32), bytes_at, keys[order], chosen[order].astype(np.int32), seen,
                      max(len(pieces[i]) for i in chosen.tolist()), bool((scores == np.round(scores)).all()))


def match(vocabulary: Vocabulary, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece and score (-inf: none) of every substring, by width - 1 and start."""
    widths = min(vocabulary.longest, len(data))
    ids = np.zeros((widths, len(data)), np.int32)
    scores = np.full((widths, len(data)), -np.inf, np.float32)
    lowest = float(vocabulary.scores.min()) - 10
    ids[0], scores[0] = vocabulary.bytes_at[data], lowest
    wide, key = data.astype(np.uint64), np.ones(len(data), np.uint64)
    for w in range(1, widths + 1):
        key = key[: len(data) - w + 1] * BASE + wide[w - 1:]
        maybe = np.flatnonzero(vocabulary.seen[key * BASE >> np.uint64(44)])
        place = np.minimum(np.searchsorted(vocabulary.keys, key[maybe]), len(vocabulary.keys) - 1)
        hit = vocabulary.keys[place] == key[maybe]
        found = vocabulary.ids[place[hit]]
        ids[w - 1, maybe[hit]], scores[w - 1, maybe[hit]] = found, vocabulary.scores[found]
    return ids, scores


def encode_words(vocabulary: Vocabulary, words: list[bytes]) -> list[np.ndarray]:
    """Segmentation of each non-empty word into piece ids: by merges, or the best-scoring one.

    Words of equal length advance together.  A byte that no piece covers
    becomes a byte piece.
    """
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    result: list[np.ndarray] = [np.zeros(0, np.int32)] * len(words)
    ends = np.cumsum(sizes[order])
    at = 0
    while at < len(order):
        start = int(ends[at] - sizes[order[at]])
        to = max(at + 1, int(np.searchsorted(ends, start + CHUNK, side="right")))
        part = order[at:to]
        data = np.frombuffer(b"".join(words[i] for i in part.tolist()), np.uint8)
        ids, scores = match(vocabulary, data)
        firsts = ends[at:to] - sizes[part] - start
        for length in np.unique(sizes[part]).tolist():
            same = sizes[part] == length
            found_ids = (merge(ids, scores, firsts[same], length, data) if vocabulary.merges
                         else advance(ids, scores, firsts[same], length))
            for i, found in zip(part[same].tolist(), found_ids):
                result[i] = found
        at = to
    return result


def advance(ids: np.ndarray, scores: np.ndarray, firsts: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Viterbi over words of one length that start at ``firsts``; gives each word's ids.

    One byte at a time; ties go to the shorter last piece.
    """
    n = len(firsts)
    best = np.zeros((length + 1, n), np.float32)
    back = np.zeros((length + 1, n), np.int32)
    each = np.arange(n)
    for end in range(1, length + 1):
        begin = np.arange(end - 1, max(-1, end - 1 - len(scores)), -1)
        sums = best[begin] + scores[end - 1 - begin[:, None], firsts + begin[:, None]]
        pick = sums.argmax(axis=0)
        best[end], back[end] = sums[pick, each], pick + 1
    out, count, at = np.zeros((n, length), np.int32), np.zeros(n, np.int64), np.full(n, length)
    left = each
    while len(left):
        width = back[at[left], left]
        at[left] -= width
        count[left] += 1
        out[left, length - count[left]] = ids[width - 1, firsts[left] + at[left]]
        left = left[at[left] > 0]
    return (row[length - k:] for row, k in zip(out, count.tolist()))


def merge(ids: np.ndarray, scores: np.ndarray, firsts: np.ndarray, length: int, data: np.ndarray) -> Iterator[np.ndarray]:
    """Merge the characters of words of one length that start at ``firsts``; gives each word's ids.

    Of all neighbours that form a piece, those with the highest score merge
    first, the leftmost on a tie, until none are left.
    """
    n, place = len(firsts), np.arange(length)
    begins = (data[firsts[:, None] + place] & 0xC0) != 0x80
    begins[:, 0] = True
    # Where the part that begins at a place ends, and where the part before it begins.
    after = np.full((n, length + 1), length)
    after[:, :-1][:, :-1] = np.minimum.accumulate(np.where(begins, place, length)[:, :0:-1], axis=1)[:, ::-1]
    before = np.full((n, length + 1), -1)
    before[:, 1:] = np.maximum.accumulate(np.where(begins, place, 0), axis=1)

    def gains(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        width = end - start
        found = scores[np.minimum(width, len(scores)) - 1, firsts[rows] + start]
        return np.where(width > len(scores), -np.inf, found).astype(np.float32)

    gain = np.full((n, length), -np.inf, np.float32)
    rows, start = np.nonzero(begins & (after[:, :-1] < length))
    gain[rows, start] = gains(rows, start, after[rows, after[rows, start]])
    if n < BESIDE or length > SHORT:
        for row, first in enumerate(firsts.tolist()):
            begins[row], after[row] = merge_word(scores, first, begins[row], after[row], before[row], gain[row])
    rows = np.arange(n)
    while n >= BESIDE and length <= SHORT and len(rows):
        start = gain.argmax(axis=1)
        own = np.flatnonzero(gain[np.arange(len(rows)), start] > -np.inf)
        if 2 * len(own) < len(rows):
            rows, gain, start, own = rows[own], gain[own], start[own], np.arange(len(own))
        row, start = rows[own], start[own]
        middle = after[row, start]
        end = after[row, middle]
        begins[row, middle], after[row, start], before[row, end] = False, end, start
        gain[own, middle], gain[own, start] = -np.inf, -np.inf
        more = np.flatnonzero(end < length)
        gain[own[more], start[more]] = gains(row[more], start[more], after[row[more], end[more]])
        more = np.flatnonzero(start > 0)
        left = before[row[more], start[more]]
        gain[own[more], left] = gains(row[more], left, end[more])
    # A character that is no piece falls apart into bytes.
    width = after[:, :-1] - place
    lone = begins & (width > 1)
    rows, start = np.nonzero(lone)
    lone[rows, start] = gains(rows, start, after[rows, start]) == -np.inf
    if lone.any():
        apart = np.take_along_axis(lone, np.maximum.accumulate(np.where(begins, place, 0), axis=1), axis=1)
        begins, width = begins | apart, np.where(apart, 1, width)
    rows, start = np.nonzero(begins)
    flat = ids[width[rows, start] - 1, firsts[rows] + start]
    ends = np.cumsum(begins.sum(axis=1)).tolist()
    return (flat[a:b] for a, b in zip([0, *ends], ends))


def merge_word(scores: np.ndarray, first: int, *state: np.ndarray) -> tuple[list[bool], list[int]]:
    """The same merges for one word by a queue, which stays fast for very long words."""
    begins, after, before, gain = (x.tolist() for x in state)
    length, none = len(gain), -np.inf
    queue = [(-g, i, after[after[i]]) for i, g in enumerate(gain) if g > none]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = after[start]
        if not begins[start] or middle == length or after[middle] != end:
            continue
        begins[middle], after[start], before[end] = False, end, start
        for a, b in ((start, after[end] if end < length else 0), (before[start] if start else 0, end if start else 0)):
            if 0 < b - a <= len(scores) and (score := float(scores[b - a - 1, first + a])) > none:
                heapq.heappush(queue, (-score, a, b))
    return begins, after


def word_pattern(vocabulary: Vocabulary) -> re.Pattern[bytes]:
    """Where texts may be cut without changing the segmentation: before spaces, around line ends."""
    line = b"" if any(b"\n" in p for p in vocabulary.pieces if len(p) > 1) else b"\n"
    return re.compile(rb" *[^ " + line + rb"]+| +" + (rb"|\n" if line else b""))


class Encoder:
    """Encodes texts; segmentations of words already met are looked up."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.words = vocabulary, word_pattern(vocabulary)
        self.known: dict[bytes, int] = {}
        self.flat, self.starts, self.sizes = (np.zeros(0, t) for t in (np.int32, np.int64, np.int64))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids of each text; like the library, a text is given a leading space unless it is empty."""
        split = [self.words.findall(b" " + t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.__init__(self.vocabulary)
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            found = encode_words(self.vocabulary, new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            sizes = np.array([len(f) for f in found], np.int64)
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, *found])
        return [self.join(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))) for words in split]

    def join(self, words: np.ndarray) -> np.ndarray:
        return self.flat[ragged(self.starts[words], self.sizes[words])]


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start .. start + size - 1`` of every run, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Decoder:
    """Joins the bytes of pieces and takes the leading space away again."""

    def __init__(self, vocabulary: Vocabulary):
        self.sizes = np.array([len(p) for p in vocabulary.pieces], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.flat[ragged(self.starts[ids], self.sizes[ids])].tobytes()[1:]


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, pieces, n_pieces, restored)``: piece ids of every whole text, and whether they give it back.

    ``model`` is the content of a SentencePiece model file (under a megabyte,
    broadcast).  A null or empty text has no pieces.
    """
    shared = prepare(docs).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(shared.value)
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = list(text_bytes(part.column(1)))
                ids = encoder.encode(texts)
                sizes = [len(i) for i in ids]
                pieces = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                                  pa.array(np.concatenate(ids).astype(np.int32)))
                same = [decoder.decode(i) == t for i, t in zip(ids, texts)]
                yield pa.record_batch([part.column(0), pieces, pa.array(sizes, pa.int64()), pa.array(same)],
                                      names=["doc_id", "pieces", "n_pieces", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, pieces array<int>, n_pieces long, restored boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, text)`` from ``(doc_id, pieces)``; null pieces give an empty text."""
    shared = prepare(encoded).sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(read_vocabulary(shared.value))
        for batch in batches:
            texts = [decoder.decode(np.array(ids.as_py() or [], np.int64)).decode("utf-8", "replace")
                     for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document of the data folder under the 32k piece vocabulary."""
    return encode_pieces(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
