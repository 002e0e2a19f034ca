"""Incremental load of end-of-day price deliveries into the current table.

Each micro-batch is merged with ``refresh_current_prices``: the batch's
years are re-derived from the stored rows plus the batch (latest
``loaded_at`` wins) and rewritten, so late and restated deliveries replace
older values, older ones are ignored, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.plans.feed_jobs import refresh_current_prices
from marketlens.streaming.common import FILES_PER_BATCH, file_stream, run_merge


def start_price_load(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    current_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream deliveries from ``source_dir`` into the current price table."""

    def merge(batch: DataFrame) -> None:
        refresh_current_prices(batch.sparkSession, batch, current_path, quarantine_path)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    return run_merge(stream, merge, checkpoint_path, "price_load", available_now)
