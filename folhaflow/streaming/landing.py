"""Land report sheet rows from a stream exactly once.

Copies of a row can arrive at any time later, so de-duplication cannot be
bounded by a watermark: the stream keeps the key ``(file_id, sheet_idx,
row_idx)`` of every landed row in its state store (use the RocksDB state
store provider for large volumes).  The file sink and the checkpoint make
the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ROW_KEY = ["file_id", "sheet_idx", "row_idx"]


def start_landing(rows: DataFrame, target: str, checkpoint_location: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start the landing stream: drop repeated rows, append the rest to ``target`` (Parquet)."""
    writer = (
        rows.dropDuplicates(ROW_KEY)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_location)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(target)
