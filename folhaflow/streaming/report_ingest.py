"""Keep per-report contract figures and unmapped-post figures current from a stream.

Each micro-batch of sheet rows is applied like any other batch of deliveries
(see :mod:`folhaflow.plans.upsert`); the figures are derived from the rebuilt
records of the touched reports.  Nothing is added up across batches, so a
batch that is replayed after a restart, or a file split over several
batches, changes nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folhaflow import config as C
from folhaflow.functions.values import TOTAL_TYPE
from folhaflow.operators.mapping import assign_contracts
from folhaflow.operators.summaries import with_text_and_rank
from folhaflow.plans import upsert as U


def post_figures(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Figures per report and spelling of a post, with its contract: one lookup for all records of a post."""
    figures = records.groupBy("report_id", "post").agg(
        F.count("*").alias("n_records"), F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        F.min("received_at").alias("received_at"), F.min("row_idx").alias("row_idx"))
    return assign_contracts(figures, lookup)


def summary(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Records and money per report and contract."""
    return post_figures(records, lookup).groupBy("report_id", "contract").agg(
        F.sum("n_records").alias("n_records"), F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"))


def unmapped_posts(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unmapped post keys per report, with counts, arrival and the first spelling."""
    unmapped = post_figures(records, lookup).filter(F.col("contract") == C.UNMAPPED)
    return unmapped.groupBy("report_id", "post_key").agg(
        F.sum("n_records").alias("n_records"), F.min("received_at").alias("received_at"),
        F.min(F.struct("report_id", "row_idx", "post")).alias("example"))


def start_report_ingest(rows: DataFrame, out_dir: str, checkpoint_location: str, lookup: DataFrame,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``out_dir`` receives the landed rows, records, summaries and unmapped posts.

    Every batch reads ``lookup`` anew: persist one that is costly to make.
    """
    derived = {"summary": lambda r: summary(r, lookup), "posts": lambda r: unmapped_posts(r, lookup)}

    def apply(batch: DataFrame, batch_id: int) -> None:
        U.apply_batch(batch.sparkSession, batch, out_dir, derived)

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def contract_figures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records and money per contract of every current report, in the columns of ``contract_summary``."""
    return with_text_and_rank(U.current_rows(spark, out_dir, "summary"))


def unmapped_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Post keys whose records all fall into SEM_CONTRATO, with counts and first arrival."""
    return U.current_rows(spark, out_dir, "posts").groupBy("post_key").agg(
        F.sum("n_records").alias("n_records"),
        F.count_distinct("report_id").alias("n_reports"),
        F.min("received_at").alias("first_received"),
        F.min("example").getField("post").alias("example_post"))
