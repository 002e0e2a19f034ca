"""Returns, volatility, price ranges and market regimes of close series.

Input is a close series: one row per (key..., trade_date) with a positive
``close_price`` (see ``prices.close_series``). ``keys`` names the series
columns, ``("symbol",)`` by default; every window is partitioned by them, so
a thousand symbols are a thousand independent series and nothing runs on a
single partition.

Three different things are called a "monthly return" by analysts, and each has
its own function here: the sum of daily returns (``return_stats``), the
first-to-last close change (``period_return``) and the high-low range of
closes (``period_range``). They are never interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.dates import period_start
from marketlens.functions.numeric import exact_mean, pct_change

KEYS = ("symbol",)


def series_window(keys: Sequence[str] = KEYS):
    """Each series in date order."""
    return Window.partitionBy(*keys).orderBy("trade_date")


def with_daily_return(series: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``prev_close`` (the series' previous close, NULL first) and ``ret``,
    the exact decimal percent change from it. A period's first return is
    measured from the previous period's last close."""
    prev = F.lag("close_price").over(series_window(keys))
    return series.withColumn("prev_close", prev).withColumn("ret", pct_change(F.col("close_price"), F.col("prev_close")))


def return_stats(series: DataFrame, unit: str = "month", keys: Sequence[str] = KEYS, daily_digits: int | None = 2) -> DataFrame:
    """Per series and period, statistics of the daily returns.

    ``daily_digits`` rounds each daily return before aggregating (None keeps
    them exact). Periods without any return (a series' first day alone) are
    absent. Returns decimals ``ret_mean`` and ``ret_sum``, a double
    ``ret_stddev`` (sample; NULL for one return) and the count ``returns``.
    """
    daily = with_daily_return(series, keys).where(F.col("ret").isNotNull())
    r = F.round("ret", daily_digits) if daily_digits is not None else F.col("ret")
    return (
        daily.withColumn("_r", r)
        .groupBy(*keys, period_start("trade_date", unit).alias(f"{unit}_start"))
        .agg(
            exact_mean("_r").alias("ret_mean"),
            F.sum("_r").alias("ret_sum"),
            F.stddev_samp("_r").alias("ret_stddev"),
            F.count("_r").alias("returns"),
        )
    )


def period_first_last(series: DataFrame, unit: str = "month", keys: Sequence[str] = KEYS) -> DataFrame:
    """First and last close of each series in each period.

    One hash aggregate: ``min_by`` and ``max_by`` on the (unique) trade date
    pick the earliest and latest rows without sorting the period.
    """
    return series.groupBy(*keys, period_start("trade_date", unit).alias(f"{unit}_start")).agg(
        F.min_by("close_price", "trade_date").alias("first_close"),
        F.max_by("close_price", "trade_date").alias("last_close"),
    )


def period_return(series: DataFrame, unit: str = "month", keys: Sequence[str] = KEYS) -> DataFrame:
    """First-to-last close change of each period in percent (exact decimal
    ``period_return``); 0 for a one-row period."""
    fl = period_first_last(series, unit, keys)
    return fl.withColumn("period_return", pct_change(F.col("last_close"), F.col("first_close")))


def period_range(series: DataFrame, unit: str = "month", keys: Sequence[str] = KEYS) -> DataFrame:
    """Lowest and highest close of each period, the range in points and in
    percent of the low (``range_pct``, never negative), and the mean close."""
    return (
        series.groupBy(*keys, period_start("trade_date", unit).alias(f"{unit}_start"))
        .agg(
            F.min("close_price").alias("min_close"),
            F.max("close_price").alias("max_close"),
            exact_mean("close_price").alias("avg_close"),
        )
        .withColumn("range_points", F.col("max_close") - F.col("min_close"))
        .withColumn("range_pct", pct_change(F.col("max_close"), F.col("min_close")))
    )


def market_regime(
    series: DataFrame,
    threshold=2,
    labels_=("Bull Month", "Bear Month", "Flat Month"),
    basis: str = "range",
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Label each series-month by its rounded move against ``threshold``.

    ``basis='range'`` measures the high-low range of closes in percent, which
    is never negative, so the bear label cannot occur; ``basis='first_last'``
    measures the first-to-last change, so falling months are bearish. The
    rounded move is ``monthly_return`` (a decimal with two places).
    """
    if basis == "range":
        moves = period_range(series, "month", keys).select(*keys, "month_start", F.round("range_pct", 2).alias("monthly_return"))
    elif basis == "first_last":
        moves = period_return(series, "month", keys).select(*keys, "month_start", F.round("period_return", 2).alias("monthly_return"))
    else:
        raise ValueError("basis must be 'range' or 'first_last'")
    bull, bear, flat = labels_
    return moves.withColumn("market_regime", labels.regime(F.col("monthly_return"), threshold, bull, bear, flat))


def with_period_return(series: DataFrame, unit: str = "year", keys: Sequence[str] = KEYS) -> DataFrame:
    """Every row of the series with its period's first and last close.

    A window over (keys, period) with no order takes the whole period as its
    frame; it shares the series' partitioning, so it adds no shuffle.
    """
    w = Window.partitionBy(*keys, period_start("trade_date", unit))
    return (
        series.withColumn(f"{unit}_start", period_start("trade_date", unit))
        .withColumn("first_close", F.min_by("close_price", "trade_date").over(w))
        .withColumn("last_close", F.max_by("close_price", "trade_date").over(w))
    )


def rank_periods(stats: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rank each series' periods by rounded summed return and by rounded
    volatility, descending with NULL first; ties share a rank with gaps."""
    period = [c for c in stats.columns if c.endswith("_start")][0]
    ranked = stats.select(
        *keys,
        period,
        F.round("ret_sum", 2).alias("cum_ret"),
        F.round("ret_stddev", 2).alias("vol"),
    )
    w_ret = Window.partitionBy(*keys).orderBy(F.col("cum_ret").desc_nulls_first())
    w_vol = Window.partitionBy(*keys).orderBy(F.col("vol").desc_nulls_first())
    return ranked.withColumn("return_rank", F.rank().over(w_ret).cast("bigint")).withColumn(
        "volatility_rank", F.rank().over(w_vol).cast("bigint")
    )



def period_drawdown(series: DataFrame, unit: str = "year", keys: Sequence[str] = KEYS, value: str = "close_price") -> DataFrame:
    """Largest peak-to-trough fall of ``value`` within each series and period.

    Peak and trough are sessions of the same period, the peak no later than
    the trough. Returns per series and period: ``{unit}_start``, ``sessions``,
    ``peak_date``, ``trough_date`` and ``drawdown`` = trough / peak - 1
    (non-positive; 0 when the value never fell; exact for decimal values;
    NULL against a zero peak, so meant for positive values such as closes).
    Among equal falls the earliest trough wins; among equal peaks before it,
    the latest.

    The running peak is a window over one series' period, and the series are
    already partitioned by their keys, so neither step shuffles again.
    """
    period = f"{unit}_start"
    upto = (
        Window.partitionBy(*keys, period).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    peaks = series.select(*keys, "trade_date", F.col(value).alias("_v"), period_start("trade_date", unit).alias(period))
    falls = peaks.withColumn("_peak", F.max(F.struct("_v", "trade_date")).over(upto)).select(
        *keys,
        period,
        "trade_date",
        F.col("_peak.trade_date").alias("peak_date"),
        (F.try_divide(F.col("_v"), F.col("_peak._v")) - 1).alias("fall"),
    )
    worst = F.min(F.struct("fall", "trade_date", "peak_date"))
    return falls.groupBy(*keys, period).agg(F.count(F.lit(1)).alias("sessions"), worst.alias("_w")).select(
        *keys,
        period,
        "sessions",
        F.col("_w.peak_date").alias("peak_date"),
        F.col("_w.trade_date").alias("trough_date"),
        F.col("_w.fall").alias("drawdown"),
    )


def rolling_volatility(series: DataFrame, n: int = 20, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``ret`` and ``vol_<n>``: the sample deviation (double) of the
    series' last ``n`` daily returns, this session's included; NULL until
    ``n`` returns exist. The frame is ``n`` rows of one series' window, so
    each row costs ``n`` steps and nothing is shuffled again.
    """
    frame = series_window(keys).rowsBetween(-(n - 1), Window.currentRow)
    daily = with_daily_return(series, keys)
    full = F.count("ret").over(frame) == n
    return daily.withColumn(f"vol_{n}", F.when(full, F.stddev_samp(F.col("ret").cast("double")).over(frame)))
