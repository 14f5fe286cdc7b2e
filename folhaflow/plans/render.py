"""Write export workbooks and archives, a piece at a time.

The XML of every sheet line is made by column expressions.  One pass then
compresses each workbook in a task of its own and hands it on in pieces of a
few megabytes; a second pass appends the finished workbooks to their archives.
Neither pass holds more than a batch of lines or a piece of a workbook, however
long a contract or an archive is.
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow import config as C
from folhaflow.functions.values import TOTAL_TYPE
from folhaflow.session import checkpoint_dir, ship_package
from folhaflow.sources import xlsx

#: Bytes of a workbook handed on at a time.
PIECE = 4_000_000
PIECES = "archive string, entry_no int, entry_name string, piece int, content binary"
PIECE_TYPES = {"archive": pa.string(), "entry_no": pa.int32(), "entry_name": pa.string(), "piece": pa.int32(), "content": pa.binary()}


def export_lines(rows: DataFrame, manifest: DataFrame, names: DataFrame, max_lines: int = C.MAX_SHEET_ROWS) -> DataFrame:
    """Export lines with their workbook's names and layout; entries too long for a sheet are left out.

    ``names`` gives the ``folder`` and ``archive_name`` of each request.
    """
    entries = manifest.filter(F.col("n_records") + 2 <= max_lines).join(names, "request_id").select(
        "request_id", "contract", "entry_no", "entry_name", "sheet_title", "n_columns",
        F.concat_ws("/", "folder", "archive_name").alias("archive"))
    return rows.join(entries, ["request_id", "contract"]).withColumn("sheet_no", F.lit(1))


def line_xml() -> Column:
    """The row element of a sheet line: a record, or the total right of the word TOTAL."""
    def escaped(text: Column) -> Column:
        text = F.regexp_replace(text, "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\\ufffe\\uffff]", "")
        for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(sign), F.lit(name))
        return text

    def text(value: Column, style: int) -> Column:
        return F.concat(F.lit(f'<c s="{style}" t="inlineStr"><is><t xml:space="preserve">'), F.coalesce(escaped(value), F.lit("")), F.lit("</t></is></c>"))

    def number(style: int) -> Column:
        # Six decimals, without the zeros at their end.
        plain = F.regexp_replace(F.coalesce("amount", F.lit(0)).cast(TOTAL_TYPE).cast("string"), r"\.?0*$", "")
        return F.concat(F.lit(f'<c s="{style}"><v>'), plain, F.lit("</v></c>"))

    shows_post = F.col("n_columns") == 4
    record = F.concat(text(F.col("name"), xlsx.ST_LEFT), text(F.col("tax_id"), xlsx.ST_TAX_ID),
                      F.when(shows_post, text(F.col("post"), xlsx.ST_LEFT)).otherwise(""), number(xlsx.ST_AMOUNT))
    empty = f'<c s="{xlsx.ST_TOTAL_FILL}"/>'
    total = F.concat(F.when(shows_post, empty * 2).otherwise(empty), text(F.lit("TOTAL"), xlsx.ST_TOTAL_LABEL), number(xlsx.ST_TOTAL_AMOUNT))
    return F.concat(F.lit('<row r="'), F.col("line").cast("string"), F.lit('">'), F.when(F.col("is_total"), total).otherwise(record), F.lit("</row>"))


class _Outbox(io.RawIOBase):
    """Takes what is written and gives it out again."""

    def __init__(self):
        self.parts, self.size = [], 0

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self.parts.append(bytes(data))
        self.size += len(data)
        return len(data)

    def take(self) -> bytes:
        data = b"".join(self.parts)
        self.parts, self.size = [], 0
        return data


def _part(name: str) -> zipfile.ZipInfo:
    # A fixed date: the same lines always give the same bytes.
    info = zipfile.ZipInfo(name)
    info.compress_type = zipfile.ZIP_DEFLATED
    return info


def _batch(pieces: list[tuple[str, int, str, int, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*pieces), PIECE_TYPES.values())], names=list(PIECE_TYPES))


def workbook_pieces(lines: DataFrame, style: C.ExportStyle | None = None) -> DataFrame:
    """The styled workbook of every ``(archive, entry_no)``, in numbered pieces.

    Takes ``archive, entry_no, entry_name, sheet_title, n_columns, sheet_no,
    line, is_total, name, tax_id, post, amount``.
    """
    style = style or C.ExportStyle()
    ship_package(lines.sparkSession)
    place = ["archive", "entry_no", "sheet_no"]
    ordered = (lines.select(*place, "entry_name", "sheet_title", (F.col("n_columns") == 4).alias("shows_post"), "line", line_xml().alias("xml"))
               .repartition("archive", "entry_no").sortWithinPartitions(*place, "line").drop("line"))

    def sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        """What each run of lines of one sheet has in common, and the XML of the lines."""
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, changes = batch.drop_columns("xml"), np.zeros(batch.num_rows - 1, bool)
            for column in keys.columns:
                changes |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
            lines_of = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), batch.column("xml"))
            for key, xml in zip(keys.take(pa.array(starts)).to_pylist(), pc.binary_join(lines_of, "")):
                yield key, xml.as_py().encode()

    def fill(book: zipfile.ZipFile, runs: Iterable[tuple[dict, bytes]], titles: list[str]) -> Iterator[None]:
        """Write the sheets of a workbook, stopping after every run of lines."""
        for key, lines_ in groupby(runs, itemgetter(0)):
            more = f" ({key['sheet_no']})" if key["sheet_no"] > 1 else ""
            titles.append(key["sheet_title"][:C.SHEET_TITLE_MAX - len(more)] + more)
            with book.open(_part(f"xl/worksheets/sheet{len(titles)}.xml"), "w", force_zip64=True) as sheet:
                sheet.write(xlsx.sheet_start(key["shows_post"], style).encode())
                for _, xml in lines_:
                    sheet.write(xml)
                    yield
                sheet.write(xlsx.SHEET_END.encode())

    def long_book(runs: Iterable[tuple[dict, bytes]]) -> Iterator[bytes]:
        outbox, titles = _Outbox(), []
        with zipfile.ZipFile(outbox, "w") as book:
            for _ in fill(book, runs, titles):
                if outbox.size > PIECE:
                    yield outbox.take()
            for name, text in xlsx.package_parts(titles, style).items():
                book.writestr(_part(name), text)
        yield outbox.take()

    def short_book(runs: list[tuple[dict, bytes]], begun: dict[int, bytes]) -> bytes:
        """A workbook added to a package that has all parts but those with its own text; ``begun`` keeps such packages by number of sheets."""
        titles, sheets_ = [], sum(1 for _ in groupby(runs, itemgetter(0)))
        if sheets_ not in begun:
            package = io.BytesIO()
            with zipfile.ZipFile(package, "w") as book:
                for name, text in xlsx.package_parts([""] * sheets_, style).items():
                    if name != xlsx.WORKBOOK_PART:
                        book.writestr(_part(name), text)
            begun[sheets_] = package.getvalue()
        package = io.BytesIO(begun[sheets_])
        with zipfile.ZipFile(package, "a") as book:
            for _ in fill(book, runs, titles):
                pass
            book.writestr(_part(xlsx.WORKBOOK_PART), xlsx.workbook_part(titles))
        return package.getvalue()

    def books(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, str, int, bytes]]:
        begun = {}
        for _, runs in groupby(sheets(batches), lambda run: (run[0]["archive"], run[0]["entry_no"])):
            held, size = [], 0
            for run in runs:
                held.append(run)
                size += len(run[1])
                if size > PIECE:
                    break
            first = held[0][0]
            for number, content in enumerate(long_book(chain(held, runs)) if size > PIECE else [short_book(held, begun)]):
                yield first["archive"], first["entry_no"], first["entry_name"], number, content

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Small workbooks are handed on together: each batch has a cost of its own.
        ready, size = [], 0
        for piece in books(batches):
            ready.append(piece)
            size += len(piece[-1])
            if size > PIECE:
                yield _batch(ready)
                ready, size = [], 0
        if ready:
            yield _batch(ready)

    return ordered.mapInArrow(write, PIECES)


def render_workbooks(lines: DataFrame, style: C.ExportStyle | None = None) -> DataFrame:
    """One styled workbook per ``(archive, entry_no)``, as a whole."""
    pieces = F.sort_array(F.collect_list(F.struct("piece", "content")))
    content = F.aggregate(pieces, F.lit(b""), lambda all_, p: F.concat(all_, p["content"]))
    return workbook_pieces(lines, style).groupBy("archive", "entry_no", "entry_name").agg(content.alias("content")).select(
        "archive", "entry_no", "entry_name", F.octet_length("content").cast("long").alias("n_bytes"), "content")


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI or a plain path."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return parsed.path if parsed.scheme else uri
    raise ValueError(f"not a path of this machine: {uri!r}")


def file_store(target: str) -> tuple[FileSystem, str]:
    """The filesystem of a path or URI (file, s3, gs, hdfs, ...), and the path there."""
    return FileSystem.from_uri(target) if "://" in target or target.startswith("file:") else (LocalFileSystem(), target)


@contextmanager
def new_file(target: str):
    """A stream to a path or URI; the file appears under its name once it is complete."""
    store, path = file_store(target)
    folder = path.rpartition("/")[0]
    store.create_dir(folder, recursive=True)
    part = f"{folder}/.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as stream:
        yield stream
    store.move(part, path)


def write_archives(lines: DataFrame, out_dir: str, style: C.ExportStyle | None = None) -> DataFrame:
    """Write one ZIP per ``archive`` (a path below ``out_dir``) with its workbooks in entry order.

    Returns ``archive, path, n_entries, n_bytes`` of every written archive.  A
    retried task writes the same file again.
    """
    pieces = workbook_pieces(lines, style).repartition("archive").sortWithinPartitions("archive", "entry_no", "piece")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Iterator[tuple[str, int, bytes]]]]:
        rows = ((archive.as_py(), entry_name.as_py(), piece.as_py(), content.as_py())
                for batch in batches for archive, _, entry_name, piece, content in zip(*batch.columns))
        waiting = next(rows, None)
        while waiting:
            name = waiting[0]

            def own() -> Iterator[tuple[str, int, bytes]]:
                nonlocal waiting
                while waiting and waiting[0] == name:
                    yield waiting[1:]
                    waiting = next(rows, None)

            yield name, own()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, parts in archives(batches):
            path, entry, entries = f"{out_dir.rstrip('/')}/{name}", None, 0
            with new_file(path) as stream:
                with zipfile.ZipFile(stream, "w") as archive:
                    for entry_name, piece, content in parts:
                        if piece == 0:
                            if entry:
                                entry.close()
                            entry, entries = archive.open(_part(entry_name), "w", force_zip64=True), entries + 1
                        entry.write(content)
                    entry.close()
                size = stream.tell()
            yield pa.record_batch([[name], [path], pa.array([entries], pa.int32()), [size]], names=["archive", "path", "n_entries", "n_bytes"])

    return pieces.mapInArrow(pack, "archive string, path string, n_entries int, n_bytes long")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs under the session's shared checkpoint folder.

    A local (``file:``) checkpoint folder gives a plain path, created here;
    any other filesystem gives a URI that Spark's writers create.
    """
    base = checkpoint_dir(spark).rstrip("/")
    run = uuid.uuid4().hex
    if urlparse(base).scheme in ("", "file"):
        path = os.path.join(local_path(base), name, run)
        os.makedirs(path, exist_ok=True)
        return path
    return f"{base}/{name}/{run}"
