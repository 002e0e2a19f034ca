"""Each symbol's latest two-state trend label, kept current as prices stream in.

Each batch is first merged into the current price table (latest delivery
wins). The symbols the batch touches are then recomputed from their whole
current, valid series, so a late or restated row anywhere in the trailing
windows is reflected. The label table is bucketed by symbol; a batch
rewrites only the buckets of the symbols it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import trend
from marketlens.operators.partitioning import by_series, hash_bucket
from marketlens.plans.feed_jobs import refresh_current_prices
from marketlens.session import materialize
from marketlens.sinks.tables import overwrite_partitions, replace_touched_partitions, table_exists, values_of
from marketlens.streaming.common import FILES_PER_BATCH, file_stream, run_merge

BUCKETS = 64
SIGNAL_COLUMNS = ["symbol", "trade_date", "market_signal"]


def _bucket() -> F.Column:
    return hash_bucket("symbol", BUCKETS).alias("bucket")


def latest_signals(current: DataFrame) -> DataFrame:
    """Latest session and two-state label of each symbol over its valid current rows."""
    series = by_series(current.where(F.col("is_valid")).select("symbol", "trade_date", "close_price"), "symbol")
    labelled = trend.trend_signal(series)
    return trend.latest_row(labelled.select(*SIGNAL_COLUMNS))


SLOW = 200  # rows in the slow moving average: the trailing window the label depends on


def touched_series(spark: SparkSession, batch: DataFrame, current_path: str) -> DataFrame:
    """Current rows of the symbols a batch touched, as much as their labels need.

    A symbol's latest label depends only on its last ``SLOW`` valid rows. Rows
    from the year before the batch's latest year onward are read first
    (partition pruning on year); a symbol with at least ``SLOW`` valid rows
    there has its whole trailing window inside them. Only for the other touched
    symbols (new listings, sparse series) are the years before read as well.
    """
    touched = batch.select("symbol").distinct()
    since = batch.agg(F.max(F.year("trade_date"))).first()[0] - 1
    table = spark.read.parquet(current_path).where(F.col("is_valid"))
    recent = table.where(F.col("year") >= since)
    deep = recent.groupBy("symbol").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= SLOW)
    shallow = materialize(touched.join(deep, "symbol", "left_anti"))
    columns = ["symbol", "trade_date", "close_price", "is_valid"]
    series = recent.join(touched, "symbol", "left_semi").select(*columns)
    if shallow.isEmpty():
        return series
    before = table.where((F.col("year") < since) | F.col("year").isNull()).join(shallow, "symbol", "left_semi")
    return series.unionByName(before.select(*columns))


def merge_signals(spark: SparkSession, batch: DataFrame, current_path: str, quarantine_path: str, signal_path: str) -> None:
    """Fold one batch of deliveries into the current table and refresh the labels it touches."""
    refresh_current_prices(spark, batch, current_path, quarantine_path)
    touched = batch.select("symbol").distinct().withColumn("bucket", _bucket())
    # A row per symbol is left: brought together by bucket, each bucket is one file, not one per task.
    fresh = latest_signals(touched_series(spark, batch, current_path)).withColumn("bucket", _bucket()).repartition("bucket")
    if table_exists(spark, signal_path):
        buckets = values_of(touched, "bucket")
        kept = (
            spark.read.parquet(signal_path)
            .where(F.col("bucket").isin(buckets))
            .join(touched.select("symbol"), "symbol", "left_anti")
            .select(*SIGNAL_COLUMNS, "bucket")
        )
        replace_touched_partitions(spark, kept.unionByName(fresh), buckets, signal_path, "bucket")
    else:
        overwrite_partitions(fresh, signal_path, ["bucket"])


def read_signals(spark: SparkSession, signal_path: str) -> DataFrame:
    return spark.read.parquet(signal_path).select(*SIGNAL_COLUMNS)


def start_trend_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    current_path: str,
    quarantine_path: str,
    signal_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream deliveries from ``source_dir``, keeping the label table current."""

    def merge(batch: DataFrame) -> None:
        merge_signals(batch.sparkSession, batch, current_path, quarantine_path, signal_path)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    return run_merge(stream, merge, checkpoint_path, "trend_feed", available_now)
