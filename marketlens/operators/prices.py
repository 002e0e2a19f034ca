"""Current end-of-day prices from raw deliveries.

Vendors re-deliver rows (exact copies) and restate sessions (a later row with
a larger ``loaded_at``). The current value of a (symbol, trade_date) is the
delivery with the largest ``loaded_at``.

Partitioning: deliveries are hash-partitioned by symbol once. De-duplication on
(symbol, trade_date), every per-symbol window that follows (lag, moving
averages, first/last of a period) and every aggregate keyed by symbol and period
reuse that partitioning. A series holds a row per calendar day and few
re-deliveries, so no single symbol makes a task large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.partitioning import by_series

PRICE_COLUMNS = [
    "symbol",
    "trade_date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "source",
    "loaded_at",
]

BENCHMARK = "XMKT"  # the broad-market tracker used as the benchmark series


def latest_deliveries(deliveries: DataFrame, partition_by_symbol: bool = True, period: str | None = None) -> DataFrame:
    """One row per (symbol, trade_date): the delivery with the largest ``loaded_at``.

    The maximum of a struct led by ``loaded_at`` picks the latest delivery and
    is deterministic even among copies. Re-deliveries and older restatements
    never change the result, whatever their order or partition. With
    ``partition_by_symbol`` the deliveries are first hash-partitioned by symbol,
    which serves this aggregate and the per-symbol windows that follow. Only the
    columns of ``deliveries`` are carried: select what the analysis needs first,
    so the scan reads and the shuffle moves nothing else. ``period`` may name a
    column that follows from ``trade_date``, such as its year. It then leads the
    keys, so the aggregate's sort also serves a table partitioned by it.
    """
    keys = ["symbol", "trade_date"] if period is None else [period, "symbol", "trade_date"]
    if partition_by_symbol:
        deliveries = by_series(deliveries, "symbol")
    others = [c for c in deliveries.columns if c not in (*keys, "loaded_at")]
    types = dict(deliveries.dtypes)
    if all(_fixed_width(types[c]) for c in others):
        # Fixed-width values: ``max_by`` keeps its buffer in Spark's hash
        # aggregation map (a struct maximum would need a sort-based
        # aggregate). Ties on loaded_at are exact copies, so every column
        # comes from the same delivery.
        out = deliveries.groupBy(*keys).agg(
            *[F.max_by(c, "loaded_at").alias(c) for c in others], F.max("loaded_at").alias("loaded_at")
        )
    else:
        latest = deliveries.groupBy(*keys).agg(F.max(F.struct("loaded_at", *others)).alias("_latest"))
        out = latest.select(
            *keys,
            *[F.col(f"_latest.{c}").alias(c) for c in others],
            F.col("_latest.loaded_at").alias("loaded_at"),
        )
    return out


def _fixed_width(dtype: str) -> bool:
    if dtype.startswith("decimal("):
        return int(dtype[len("decimal("):].split(",")[0]) <= 18
    return dtype in ("bigint", "int", "smallint", "tinyint", "double", "float", "boolean", "date", "timestamp", "timestamp_ntz")


def is_valid() -> Column:
    """A current row is valid when its close is present and positive and,
    where open, high and low are all present, low does not exceed high."""
    ohl_present = F.col("open_price").isNotNull() & F.col("high_price").isNotNull() & F.col("low_price").isNotNull()
    close_ok = F.col("close_price").isNotNull() & (F.col("close_price") > 0)
    return F.coalesce(close_ok & (~ohl_present | (F.col("low_price") <= F.col("high_price"))), F.lit(False))


def reject_reason() -> Column:
    """The first validation rule a current row breaks, or NULL when it is valid."""
    ohl_present = F.col("open_price").isNotNull() & F.col("high_price").isNotNull() & F.col("low_price").isNotNull()
    return (
        F.when(F.col("close_price").isNull(), "null_close")
        .when(F.col("close_price") <= 0, "nonpositive_close")
        .when(ohl_present & (F.col("low_price") > F.col("high_price")), "high_below_low")
    )


def current_prices(deliveries: DataFrame, partition_by_symbol: bool = True, period: str | None = None) -> DataFrame:
    """The current row of every (symbol, trade_date) with its ``is_valid`` flag.

    Pass ``partition_by_symbol=False`` when the rows go straight to a table
    writer: per-symbol windows are not run on them, so the extra shuffle by
    symbol would move the whole table for nothing. ``period`` names the column
    that the table is partitioned by, as in ``latest_deliveries``.
    """
    columns = PRICE_COLUMNS if period is None else [period, *PRICE_COLUMNS]
    latest = latest_deliveries(deliveries.select(*columns), partition_by_symbol, period)
    return latest.withColumn("is_valid", is_valid())


def rejected_prices(current: DataFrame) -> DataFrame:
    """Current rows that fail validation, with the first reason that applies."""
    return (
        current.withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select("symbol", "trade_date", "close_price", "loaded_at", "reason")
    )


def close_series(deliveries: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """The analysis series: current rows with a present, positive close,
    as (symbol, trade_date, close_price). ``symbols`` restricts the series;
    the filter reaches the Parquet scan."""
    if symbols is not None:
        deliveries = deliveries.where(F.col("symbol").isin(symbols))
    current = latest_deliveries(deliveries.select("symbol", "trade_date", "close_price", "loaded_at"))
    return current.where(F.col("close_price").isNotNull() & (F.col("close_price") > 0)).select(
        "symbol", "trade_date", "close_price"
    )


def benchmark_series(deliveries: DataFrame, symbol: str = BENCHMARK) -> DataFrame:
    """The benchmark's close series (current, valid closes of one symbol)."""
    return close_series(deliveries, [symbol])
