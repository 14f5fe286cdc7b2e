"""Token counts: one exact histogram of encoded lengths answers every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folhaflow.llm.byte_pairs import ByteEncoder
from folhaflow.llm.common import prepare, table, tokenizer_file


def token_lengths(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: the encoded length of each whole text (null or empty: 0).

    ``ranks`` is the content of a byte-pair rank file (a token in base64 and
    its rank per line), about a megabyte, which is broadcast.
    """
    shared = prepare(docs).sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(shared.value)
        for batch in batches:
            lengths = [len(encoder.encode(t.as_py() or "")) for t in batch.column(0)]
            yield pa.record_batch([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return docs.select(text).mapInArrow(encode, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Documents by encoded length, with sums from each length upwards.

    One row per distinct length ``n_tokens``: ``n_docs`` of that length,
    ``docs_at_least`` and ``tokens_at_least`` of that length or more,
    ``quantile`` (share of documents of at most that length) and
    ``truncated_total`` (tokens left when every document is cut to that
    length).  The windows run over distinct lengths only, never over documents.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    up = Window.orderBy(F.desc("n_tokens"))
    every = Window.partitionBy()
    tokens = F.col("n_docs") * F.col("n_tokens")
    sums = counts.select("n_tokens", "n_docs", F.sum("n_docs").over(up).alias("docs_at_least"),
                         F.sum(tokens).over(up).alias("tokens_at_least"),
                         F.sum("n_docs").over(every).alias("all_docs"), F.sum(tokens).over(every).alias("all_tokens"))
    return sums.select(
        "n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("quantile"),
        (F.col("all_tokens") - F.col("tokens_at_least")
         + F.col("docs_at_least") * F.col("n_tokens")).alias("truncated_total"))


def document_token_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of all documents under the 50k byte-pair vocabulary."""
    docs = table(spark, data_dir, "documents")
    return length_histogram(token_lengths(docs, tokenizer_file("byte_bpe_50k.tiktoken")))
