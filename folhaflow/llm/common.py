"""Small helpers shared by the training-data jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folhaflow.session import checkpoint_dir, ship_package

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def prepare(df: DataFrame) -> SparkSession:
    """Make checkpoints and Python functions of this package usable by ``df``'s session."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    return spark


def held_out(key: str, folds: int) -> Column:
    """True for rows whose key, as text, has a CRC-32 divisible by ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow column; a null text is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def extend(df: DataFrame, make: Callable[[pa.RecordBatch], list[pa.Array]], added: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the columns ``added`` (as DDL) that ``make`` computes from each Arrow batch.

    Columns of ``df`` with the same names are replaced; ``drop`` leaves out
    columns that only ``make`` needs.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in {*new.names, *drop}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                yield pa.record_batch([*(part.column(c) for c in kept), *make(part)], names=[*kept, *new.names])

    return df.mapInArrow(run, StructType([df.schema[c] for c in kept] + new.fields))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name in {c.lower() for c in df.columns}:
        name += "_"
    return name


def set_aside(df: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``df`` with its columns of these names renamed, so that a step may add its own; and what gives back all of ``df``'s columns."""
    other = {c: unused_name(df, f"own_{c}") for c in df.columns if c in names}
    return df.withColumnsRenamed(other), [F.col(f"`{other.get(c, c)}`").alias(c) for c in df.columns]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` setting)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
