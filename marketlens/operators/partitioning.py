"""Partitioning for per-series work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_series(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by the series keys into the session's shuffle
    partition count.

    The count is explicit on purpose: adaptive execution coalesces shuffle
    partitions by bytes, and a small table with sliding windows over it would
    otherwise collapse into one task although its work is per row, not per
    byte. Set ``spark.sql.shuffle.partitions`` for the cluster.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def hash_bucket(column: str, buckets: int) -> F.Column:
    """A stable bucket number in [0, buckets) for a key column, used to
    partition current tables so a merge rewrites only the buckets it touches."""
    return F.pmod(F.xxhash64(column), F.lit(buckets)).cast("int")
