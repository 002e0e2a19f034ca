"""Ingest of daily OHLC price files in CSV form.

The files have the header ``Date,Open,High,Low,Close`` and one session per
line, newest first; files that hold several series have ``Symbol`` before them. The date is read as text and parsed explicitly; ``repair_swapped_dates``
undoes exports that write days 1-12 as ``yyyy/dd/MM``. Nothing is inferred:
the schema is fixed and prices are read as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import parse_slash_date
from marketlens.sources.index_levels import parse_level


def level(col: str):
    return parse_level(F.col(col))

CSV_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.StringType()),
        T.StructField("High", T.StringType()),
        T.StructField("Low", T.StringType()),
        T.StructField("Close", T.StringType()),
    ]
)


def read_prices_csv(spark: SparkSession, path: str, symbol: str | None = None, repair_swapped_dates: bool = False) -> DataFrame:
    """Typed rows (symbol, trade_date, open_price, high_price, low_price,
    close_price) from CSV files at ``path``.

    ``symbol`` labels files of one series; without it the files name the series
    themselves, as ``write_prices_csv`` writes them.
    """
    columns = [] if symbol is not None else [T.StructField("Symbol", T.StringType())]
    schema = T.StructType([*columns, *CSV_SCHEMA.fields])
    raw = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return raw.select(
        (F.col("Symbol") if symbol is None else F.lit(symbol)).alias("symbol"),
        parse_slash_date(F.trim(F.col("Date")), repair_swapped_dates).alias("trade_date"),
        level("Open").alias("open_price"),
        level("High").alias("high_price"),
        level("Low").alias("low_price"),
        level("Close").alias("close_price"),
    )


def write_prices_csv(df: DataFrame, path: str, swap_small_days: bool = False) -> None:
    """Write price series in the CSV layout above, ``Symbol`` first, newest session
    first within a series. With ``swap_small_days`` days 1-12 are written
    ``yyyy/dd/MM`` (the layout some vendors export).

    Series are dealt to tasks by ranges of symbols, so the number of files
    follows the size of the data, not the number of series.
    """
    d = F.col("trade_date")
    text = F.date_format(d, "yyyy/MM/dd")
    if swap_small_days:
        text = F.when(F.dayofmonth(d) <= 12, F.date_format(d, "yyyy/dd/MM")).otherwise(text)
    ordered = df.repartitionByRange("symbol").sortWithinPartitions("symbol", d.desc())
    prices = [F.col(f"{c}_price").cast("string").alias(c.capitalize()) for c in ("open", "high", "low", "close")]
    ordered.select(F.col("symbol").alias("Symbol"), text.alias("Date"), *prices).write.mode("overwrite").option("header", True).csv(path)
