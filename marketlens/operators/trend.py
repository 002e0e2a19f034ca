"""Moving averages and trend signals.

Frames count rows, not days, and are partial from a series' first row: the
first 49 rows average fewer than 50 closes. So the 50- and 200-row means are
equal on the first 50 rows of every series.

Two signal rules exist and can disagree:
* the three-state cross signal compares the means rounded to cents
  ('Golden Cross (Bullish)', 'Death Cross (Bearish)', 'Neutral' when equal);
* the two-state trend compares the exact means: 'Bullish' when the fast one is
  higher, otherwise 'Bearish' (equality included).
Both label every day the fast mean is above the slow one, which is a state,
not the day of a crossing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.operators.returns import KEYS, series_window, with_daily_return


def with_moving_sums(series: DataFrame, windows: Sequence[int] = (50, 200), keys: Sequence[str] = KEYS) -> DataFrame:
    """Add ``sum_N`` and ``cnt_N``: the exact decimal sum and the count of the
    closes in this row and up to N-1 preceding rows.

    A sliding frame would add up to N closes again for every row. Instead the
    running sum is taken once (a single pass per series) and the running sum
    N rows back is subtracted: exact in decimal, and linear in the rows
    whatever N is. Both window steps share one partitioning and one order,
    so Spark sorts each series once.
    """
    w = series_window(keys)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = series.withColumn("_cum", F.sum("close_price").over(running)).withColumn("_row", F.row_number().over(w))
    for n in windows:
        out = out.withColumn(f"sum_{n}", F.col("_cum") - F.coalesce(F.lag("_cum", n).over(w), F.lit(0))).withColumn(
            f"cnt_{n}", F.least(F.col("_row"), F.lit(n)).cast("bigint")
        )
    return out.drop("_cum", "_row")


def mean_col(n: int, full_window: bool = False):
    """The exact trailing mean of ``n`` rows from ``with_moving_sums``. With
    ``full_window`` the mean is NULL until the window holds ``n`` closes
    (by default the first rows average fewer)."""
    mean = F.try_divide(F.col(f"sum_{n}"), F.col(f"cnt_{n}"))
    return F.when(F.col(f"cnt_{n}") >= n, mean) if full_window else mean


def moving_average(series: DataFrame, n: int = 50, keys: Sequence[str] = KEYS, full_window: bool = False) -> DataFrame:
    """Add ``ma_N``, the exact mean close over this row and up to N-1 before it."""
    return with_moving_sums(series, (n,), keys).withColumn(f"ma_{n}", mean_col(n, full_window)).drop(f"sum_{n}", f"cnt_{n}")


def cross_signal(
    series: DataFrame, fast: int = 50, slow: int = 200, keys: Sequence[str] = KEYS, full_window: bool = False
) -> DataFrame:
    """Add the means rounded to cents (``ma_fast``, ``ma_slow`` as decimals)
    and the three-state ``signal`` comparing them. With ``full_window`` a mean
    is NULL until its window is full, so the warm-up days are 'Neutral'."""
    out = with_moving_sums(series, (fast, slow), keys)
    out = out.withColumn("ma_fast", F.round(mean_col(fast, full_window), 2)).withColumn(
        "ma_slow", F.round(mean_col(slow, full_window), 2)
    )
    return out.withColumn("signal", labels.three_state(F.col("ma_fast"), F.col("ma_slow"))).drop(
        f"sum_{fast}", f"cnt_{fast}", f"sum_{slow}", f"cnt_{slow}"
    )


def fast_above_slow(fast: int = 50, slow: int = 200):
    """Exact comparison of two trailing means by cross-multiplication:
    sum_f / cnt_f > sum_s / cnt_s  <=>  sum_f * cnt_s > sum_s * cnt_f."""
    return F.col(f"sum_{fast}") * F.col(f"cnt_{slow}") > F.col(f"sum_{slow}") * F.col(f"cnt_{fast}")


def trend_signal(series: DataFrame, fast: int = 50, slow: int = 200, keys: Sequence[str] = KEYS, with_returns: bool = False) -> DataFrame:
    """Add the two-state ``market_signal`` from the exact means. With
    ``with_returns``, also add ``prev_close`` and ``ret`` on the same window
    (one sort serves the lag and both frames)."""
    out = with_moving_sums(series, (fast, slow), keys)
    out = with_daily_return(out, keys) if with_returns else out
    label = F.when(fast_above_slow(fast, slow), labels.BULLISH).otherwise(labels.BEARISH)
    return out.withColumn("market_signal", label).drop(f"sum_{fast}", f"cnt_{fast}", f"sum_{slow}", f"cnt_{slow}")


def signal_changes(signals: DataFrame, label_col: str = "signal", keys: Sequence[str] = KEYS) -> DataFrame:
    """The sessions on which a series' label differs from its previous
    session's label, with that label as ``previous_<label_col>``. A series'
    first session has no previous label and is never a change.

    The previous label is a lag over the series window, the same ordering the
    moving sums use, so it adds no shuffle or sort.
    """
    prev = F.lag(label_col).over(series_window(keys))
    return signals.withColumn(f"previous_{label_col}", prev).where(
        F.col(f"previous_{label_col}").isNotNull() & (F.col(f"previous_{label_col}") != F.col(label_col))
    )


def latest_rows(df: DataFrame, n: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """The ``n`` most recent rows of each series. A row-number filter plans as
    a partial window group limit, so each task forwards at most ``n`` rows per
    series."""
    w = Window.partitionBy(*keys).orderBy(F.col("trade_date").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def latest_row(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The most recent row of each series, as an aggregate (no sort)."""
    cols = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.max(F.struct("trade_date", *[c for c in cols if c != "trade_date"])).alias("_l"))
    return agg.select(*keys, *[F.col(f"_l.{c}").alias(c) for c in cols])


def signal_counts(signals: DataFrame, label_col: str, count_col: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sessions per label for each series."""
    return signals.groupBy(*keys, label_col).agg(F.count(F.lit(1)).alias(count_col))
