"""Alerts on trade prints that arrive after their day's bar was published.

A day's bars are published at the next midnight UTC. The stream keeps the price range
that each batch adds to a day in time, one row per symbol, and compares late prints with
the ranges of their own days only. So what it stores and reads depends on symbols and
days, not on the number of prints, and a print may come any number of days late.

Both tables have a folder per day and batch. A batch that is replayed after a failure
replaces its own folders, so every alert is given once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import utc_date
from marketlens.operators.bars import countable_prints
from marketlens.sinks.tables import overwrite_partitions, table_exists, values_of
from marketlens.streaming.common import file_stream, run_batches

ALERTS = (
    "print_id bigint, symbol string, trade_date date, price decimal(12,2), size bigint, reported_ts timestamp_ntz, "
    "published_low decimal(12,2), published_high decimal(12,2), breaks_range boolean"
)
ALERT_COLUMNS = [column.split()[0] for column in ALERTS.split(", ")]


def alert_on_batch(batch: DataFrame, batch_id: int, ranges_path: str, alerts_path: str) -> None:
    """Add a batch's timely prints to the published ranges, and an alert for each of its late ones."""
    spark = batch.sparkSession
    prints = countable_prints(batch, ["print_id", "symbol", "trade_ts", "price", "size", "reported_ts"])
    prints = prints.withColumn("reported_date", utc_date("reported_ts", batch.schema["reported_ts"].dataType)).withColumn("batch", F.lit(batch_id))
    late = F.col("reported_date") > F.col("trade_date")

    ranges = prints.where(~late).groupBy("symbol", "trade_date", "batch").agg(F.min("price").alias("low"), F.max("price").alias("high"))
    overwrite_partitions(ranges.repartition("trade_date"), ranges_path, ["trade_date", "batch"])

    alerts = prints.where(late)
    days = values_of(alerts, "trade_date")
    if not days:
        return
    # A re-sent print repeats its time of arrival too, so only alerts of the same dates can be copies.
    if table_exists(spark, alerts_path):
        given = spark.read.parquet(alerts_path).where(F.col("reported_date").isin(values_of(alerts, "reported_date")) & (F.col("batch") < batch_id))
        alerts = alerts.join(given.select("print_id"), "print_id", "left_anti")
    published = alerts.limit(0).select("symbol", "trade_date", F.col("price").alias("low"), F.col("price").alias("high"))
    if table_exists(spark, ranges_path):
        known = spark.read.parquet(ranges_path).where(F.col("trade_date").isin(days) & (F.col("batch") <= batch_id))
        published = published.unionByName(known.select("symbol", "trade_date", "low", "high"))
    published = published.groupBy("symbol", "trade_date").agg(F.min("low").alias("published_low"), F.max("high").alias("published_high"))
    inside = F.col("price").between(F.col("published_low"), F.col("published_high"))
    found = alerts.join(published, ["symbol", "trade_date"], "left").withColumn("breaks_range", ~F.coalesce(inside, F.lit(False)))
    overwrite_partitions(found.select(*ALERT_COLUMNS, "reported_date", "batch").repartition("reported_date"), alerts_path, ["reported_date", "batch"])


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts given so far, one per late print; none if no print was late yet."""
    if not table_exists(spark, alerts_path):
        return spark.createDataFrame([], ALERTS)
    return spark.read.parquet(alerts_path).select(*ALERT_COLUMNS)


def start_late_print_alerts(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    ranges_path: str,
    alerts_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream print files from ``source_dir`` and alert on late prints.

    Files come in order of arrival; the prints within a batch may stand in any order.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        alert_on_batch(batch, batch_id, ranges_path, alerts_path)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    return run_batches(stream, each_batch, checkpoint_path, "late_prints", available_now)
