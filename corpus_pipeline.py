"""Cleaning and mixing of a document table, stage by stage, into training data.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written as Parquet and read again for the next one.  All stages but the last
return the columns of ``documents``; extra columns pass through.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.common import set_aside, table, tokenizer_file, unused_name
from folhaflow.llm.language import identify_languages, learn_languages
from folhaflow.llm.mixing import mix_by_quality
from folhaflow.llm.pieces import encode_pieces
from folhaflow.llm.repeats import remove_repeats
from folhaflow.llm.simhash import simhash_groups
from folhaflow.session import checkpoint_dir


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language (no text, or no letter in it); ``lang`` becomes the predicted one.

    If no document has a ``lang`` to learn from, the column stays as it is.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    plain, own = set_aside(docs, ("lang_pred", "score", "ambiguous"))
    return identify_languages(plain, model).filter("lang_pred <> 'und'").withColumn("lang", F.col("lang_pred")).select(own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    kept = simhash_groups(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document holds; texts left empty go.

    ``n_chars`` follows the text.  A character that a cut divides goes as a whole.
    """
    plain, own = set_aside(docs, ("n_bytes", "n_removed", "n_spans", "kept"))
    # U+FFFD marks divided characters; those that a text has itself are put aside first.
    mark, other = F.lit("\ufffd"), F.lit("\ufdd0\ufdd1")
    text = F.make_valid_utf8(F.replace(F.col("kept").cast("string"), mark, other))
    left = remove_repeats(plain).withColumn("text", F.replace(F.replace(text, mark, F.lit("")), other, mark)).filter(F.length("text") > 0)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(own)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares; good documents come first."""
    times, copy = unused_name(docs, "times"), unused_name(docs, "copy")
    taken = mix_by_quality(docs, table(spark, data_dir, "labels")).groupBy("doc_id").agg(F.max("copies").alias(times)).filter(F.col(times) > 0)
    return docs.join(taken, "doc_id").withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, ready for training."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder and return what the last one wrote.

    Stage results are kept in a new folder below ``spark.checkpoint.dir``.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
