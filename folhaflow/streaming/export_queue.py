"""Validate export requests as they arrive and keep the queue of exports to run.

The request stream is joined with the report and mapping tables (read
whole, as static tables); a request repeated later is dropped by the
stream's de-duplication state, so it is queued once.  The file sink with
a checkpoint keeps the queue exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from folhaflow.plans.requests import validate_requests

QUEUE_COLUMNS = ("request_id", "report_id", "mapping_id", "status", "ref_month", "ref_year", "include_unmapped")


def start_export_queue(requests: DataFrame, known_reports: DataFrame, known_mappings: DataFrame,
                       target: str, checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    validated = validate_requests(requests, known_reports, known_mappings).select(*QUEUE_COLUMNS)
    writer = (
        validated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_location)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)
