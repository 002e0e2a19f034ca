"""Shared plumbing for the streaming loaders."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


# Files taken into one batch. Each merge rewrites what its batch touches, so files that
# arrive together are merged together: their number says nothing about the rows they hold.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream (fixed schema, no inference)."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def run_merge(
    stream: DataFrame,
    merge: Callable[[DataFrame], None],
    checkpoint_path: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``merge``.

    With ``available_now`` the stream processes everything present at start
    (in batches of the source's size) and stops; otherwise it keeps running.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                merge(batch)
        finally:
            batch.unpersist()

    return run_batches(stream, each_batch, checkpoint_path, name, available_now)


def run_batches(
    stream: DataFrame,
    each_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that hands each micro-batch and its number to ``each_batch``; a replayed batch keeps its number."""
    # A fresh suffix keeps names unique when several loaders run in one session.
    writer = stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
