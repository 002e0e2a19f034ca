"""Streaming upsert of the fundamentals change feed.

The stream keeps a per-company summary table (the maxima described in
``operators.fundamentals``), bucketed by company so a batch rewrites only
the buckets it touches. Merging is a maximum, so late messages, batch
boundaries and replays cannot change the result. The current snapshot is
resolved from the summary and the company snapshot whenever it is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import fundamentals
from marketlens.operators.partitioning import hash_bucket
from marketlens.sinks.tables import overwrite_partitions, overwrite_table, remove_own_folder, table_exists, values_of
from marketlens.streaming.common import FILES_PER_BATCH, file_stream, run_merge

BUCKETS = 64


def _bucket() -> F.Column:
    return hash_bucket("company_id", BUCKETS).alias("bucket")


def merge_messages(spark: SparkSession, batch: DataFrame, summary_path: str) -> None:
    """Fold one batch of messages into the stored per-company summary."""
    fresh = fundamentals.summarize(fundamentals.message_events(batch)).withColumn("bucket", _bucket())
    if not table_exists(spark, summary_path):
        overwrite_partitions(fresh, summary_path, ["bucket"])
        return
    stored = spark.read.parquet(summary_path).where(F.col("bucket").isin(values_of(fresh, "bucket")))
    merged = fundamentals.merge_summaries(stored.drop("bucket").unionByName(fresh.drop("bucket"))).withColumn("bucket", _bucket())
    staging = f"{summary_path.rstrip('/')}__staging_{uuid.uuid4().hex}"
    overwrite_table(merged, staging)
    overwrite_partitions(spark.read.parquet(staging), summary_path, ["bucket"])
    remove_own_folder(spark, staging)


def current_snapshot(spark: SparkSession, companies: DataFrame, summary_path: str) -> DataFrame:
    """The company snapshot with every message merged so far applied."""
    base = fundamentals.summarize(fundamentals.snapshot_events(companies))
    if table_exists(spark, summary_path):
        stored = spark.read.parquet(summary_path).drop("bucket")
        base = fundamentals.merge_summaries(base.unionByName(stored))
    return fundamentals.resolve(base, companies)


def start_fundamentals_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    summary_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream change-feed files from ``source_dir`` into the summary table."""

    def merge(batch: DataFrame) -> None:
        merge_messages(batch.sparkSession, batch, summary_path)

    stream = file_stream(spark, source_dir, schema, max_files_per_trigger)
    return run_merge(stream, merge, checkpoint_path, "fundamentals_feed", available_now)
