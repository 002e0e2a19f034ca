"""Helpers that several operators share: word rules, stored tables, batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import run_dir
from marketlens.sources.tables import table_path

# White space that separates words; other Unicode spaces belong to words.
SPACE = " \t\n\x0b\x0c\r"

# Byte table for alphanumeric words: lower-cases A-Z, keeps a-z, 0-9 and every
# byte of a non-ASCII character, and turns all else into a space.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or 48 <= c <= 57 or c >= 128 else 32 for c in range(256)
)
# Lower-cases A-Z and nothing else.
LOWER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of ``text``; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass")


def alnum_words(text: str | None) -> list[bytes]:
    """Lower-case alphanumeric words of ``text``; punctuation and spaces separate them."""
    return encoded(text).translate(WORD_BYTES).split()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared working folder and read it back.

    This cuts the lineage: later jobs neither recompute ``df`` nor lose it with
    an executor, and Spark plans them with its true size.
    """
    path = os.path.join(run_dir(df.sparkSession, f"llm/{job}"), "table.parquet")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``docs``, stored with a number of its own for every row, and the name of that new column."""
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), job), name


def first_of_each(rows: DataFrame, row: str, groups: DataFrame, id_col: str, job: str) -> DataFrame:
    """The rows that stay when each group keeps one: that with the smallest id, the first of several, null ids last.

    ``rows`` are ``numbered`` in column ``row``; ``groups`` holds these numbers and a ``group`` for each.
    """
    members = stored(rows.select(row, F.col(id_col).alias("own id")).join(groups, row), f"{job}/members")
    order = F.struct(F.col("own id").isNull().alias("no id"), "own id", row)
    first = members.groupBy("group").agg(F.min(order).getField(row).alias(row))
    dropped = stored(members.join(first, row, "left_anti").select(row), f"{job}/dropped")
    return rows.join(dropped, row, "left_anti").drop(row)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, so that results for long texts stay small too."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def fold_of(id_col: str, folds: int) -> Column:
    """Fold 0 to ``folds`` - 1 of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches that are sorted by ``keys`` so that no group spans two frames."""
    carried: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(batch) - int(last[::-1].argmin()) if not last.all() else 0
        if carried and not (carried[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            yield pd.concat(carried, ignore_index=True)
            carried = []
        if cut:
            yield pd.concat([*carried, batch.iloc[:cut]], ignore_index=True)
            carried = []
        carried.append(batch.iloc[cut:])
    if carried:
        yield pd.concat(carried, ignore_index=True)
