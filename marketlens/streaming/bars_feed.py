"""Streaming daily bars from trade prints, late prints included.

The stream keeps a store of the prints that were not cancelled, with the
columns bars need, partitioned by trade date. The bars of the dates a batch
touches are rebuilt from its own prints and those that the store holds for these
dates, where every print_id counts once; then the batch is added to the store,
which is never rewritten. A re-sent print therefore never counts twice, a print
days late updates its own day, and a replayed batch changes no bar.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import utc_date
from marketlens.operators import bars
from marketlens.sinks.tables import append_partitions, overwrite_partitions, values_of
from marketlens.streaming.common import FILES_PER_BATCH, file_stream, run_merge


PRINT_COLUMNS = [*bars.BAR_INPUTS, "is_cancel"]


def stored_prints(spark: SparkSession, store_path: str, like: DataFrame) -> DataFrame:
    """The print store with the columns of ``like``; no rows before its first batch."""
    try:
        return spark.read.schema(like.schema).parquet(store_path)
    except AnalysisException:
        return like.limit(0)


def merge_prints(spark: SparkSession, batch: DataFrame, store_path: str, bars_path: str) -> None:
    """Refresh the bars of the days a batch of prints touches and add it to the print store."""
    fresh = batch.where(~F.col("is_cancel")).select(*PRINT_COLUMNS)
    fresh = fresh.withColumn("trade_date", utc_date("trade_ts", batch.schema["trade_ts"].dataType))
    dates = values_of(fresh, "trade_date")
    if not dates:
        return
    # Prints without a time share a day of their own, which ``isin`` never finds.
    touched = F.col("trade_date").isin(dates) | F.col("trade_date").isNull()
    earlier = stored_prints(spark, store_path, fresh).where(touched)
    daily = bars.daily_bars(earlier.unionByName(fresh)).withColumn("date", F.col("trade_date"))
    overwrite_partitions(bars.spread_days(daily, "date"), bars_path, ["date"])
    append_partitions(bars.spread_days(fresh, "trade_date"), store_path, ["trade_date"])


def start_bars_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    store_path: str,
    bars_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream print files from ``source_dir`` into the print store and bars table."""

    def merge(batch: DataFrame) -> None:
        merge_prints(batch.sparkSession, batch, store_path, bars_path)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger).select(*PRINT_COLUMNS)
    return run_merge(stream, merge, checkpoint_path, "bars_feed", available_now)
