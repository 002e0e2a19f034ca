"""Reports on daily close series: returns, monthly and yearly statistics,
ranges, regimes, moving averages and trend signals, for every symbol.

Each report starts from the current, valid closes of ``daily_prices`` (the
latest delivery per symbol and session, close present and positive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.numeric import exact_mean, pct_change, rounded
from marketlens.operators import returns, trend
from marketlens.operators.prices import close_series
from marketlens.sources.tables import read_table


def closes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current close series of every symbol."""
    return close_series(read_table(spark, base_dir, "daily_prices"))


def daily_returns_of(series: DataFrame, keys=("symbol",)) -> DataFrame:
    d = returns.with_daily_return(series, keys)
    return d.select(*keys, "trade_date", "close_price", "prev_close", rounded(F.col("ret"), 2).alias("daily_return_pct"))


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close-to-close percent return of every symbol and session."""
    return daily_returns_of(closes(spark, base_dir))


def monthly_return_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sum of the month's daily returns, each rounded to cents first."""
    s = returns.return_stats(closes(spark, base_dir), "month", daily_digits=2)
    return s.select(
        "symbol",
        "month_start",
        rounded(F.col("ret_mean"), 2).alias("avg_monthly_return_pct"),
        rounded(F.col("ret_sum"), 2).alias("cum_monthly_return_pct"),
    )


def monthly_return_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``monthly_return_stats`` plus the sample deviation of the rounded returns."""
    s = returns.return_stats(closes(spark, base_dir), "month", daily_digits=2)
    return s.select(
        "symbol",
        "month_start",
        rounded(F.col("ret_mean"), 2).alias("avg_monthly_return_pct"),
        rounded(F.col("ret_sum"), 2).alias("cum_monthly_return_pct"),
        F.round("ret_stddev", 2).alias("monthly_volatility_pct"),
    )


def monthly_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each symbol's months ranked by summed exact return and by its deviation."""
    stats = returns.return_stats(closes(spark, base_dir), "month", daily_digits=None)
    ranked = returns.rank_periods(stats)
    return ranked.select(
        "symbol",
        "month_start",
        F.col("cum_ret").cast("double").alias("cum_monthly_return_pct"),
        F.col("vol").alias("monthly_volatility_pct"),
        "return_rank",
        "volatility_rank",
    )


def monthly_returns_of(series: DataFrame, keys=("symbol",)) -> DataFrame:
    r = returns.period_return(series, "month", keys)
    return r.select(*keys, "month_start", rounded(F.col("period_return"), 2).alias("monthly_return"))


def monthly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-to-last close return of every symbol-month."""
    return monthly_returns_of(closes(spark, base_dir))


def yearly_returns_of(series: DataFrame, keys=("symbol",)) -> DataFrame:
    r = returns.period_return(series, "year", keys)
    return r.select(
        *keys,
        "year_start",
        rounded(F.col("first_close"), 2).alias("year_open"),
        rounded(F.col("last_close"), 2).alias("year_close"),
        rounded(F.col("period_return"), 2).alias("yearly_return_pct"),
    )


def yearly_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-to-last close return of every symbol-year (the year's first close, not its open)."""
    return yearly_returns_of(closes(spark, base_dir))


def yearly_returns_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly return repeated once per distinct (session, close) of the year."""
    # Current rows are unique per (symbol, trade_date), so each row is one
    # distinct (session, close) pair already; no de-duplication is needed.
    rows = returns.with_period_return(closes(spark, base_dir), "year")
    ret = pct_change(F.col("last_close"), F.col("first_close"))
    return rows.select(
        "symbol",
        "year_start",
        rounded(F.col("first_close"), 2).alias("year_open"),
        rounded(F.col("last_close"), 2).alias("year_close"),
        rounded(ret, 2).alias("yearly_return_pct"),
    )


def rolling_volatility_20(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and session, the sample deviation of the last 20 daily
    returns in percent (NULL until 20 exist)."""
    v = returns.rolling_volatility(closes(spark, base_dir), 20)
    return v.select("symbol", "trade_date", "close_price", F.col("vol_20").alias("volatility_20"))


def monthly_avg_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean close of every symbol-month."""
    r = returns.period_range(closes(spark, base_dir), "month")
    return r.select("symbol", "month_start", rounded(F.col("avg_close"), 2).alias("avg_close_price"))


def monthly_range_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-low range of closes in points for every symbol-month."""
    r = returns.period_range(closes(spark, base_dir), "month")
    return r.select("symbol", "month_start", rounded(F.col("range_points"), 2).alias("monthly_volatility"))


def monthly_range_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-low range of closes in percent of the low for every symbol-month."""
    r = returns.period_range(closes(spark, base_dir), "month")
    return r.select("symbol", "month_start", rounded(F.col("range_pct"), 2).alias("monthly_return"))


def _regime_report(series: DataFrame, threshold, names, basis: str) -> DataFrame:
    r = returns.market_regime(series, threshold, names, basis=basis)
    return r.select("symbol", "month_start", F.col("monthly_return").cast("double").alias("monthly_return"), "market_regime")


def monthly_regime_2pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bull/Bear/Flat month by the close range at 2 percent (never Bear)."""
    return _regime_report(closes(spark, base_dir), 2, ("Bull Month", "Bear Month", "Flat Month"), "range")


def monthly_regime_1pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bull/Bear/Flat by the close range at 1 percent (never Bear)."""
    return _regime_report(closes(spark, base_dir), 1, ("Bull", "Bear", "Flat"), "range")


def monthly_regime_first_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bull/Bear/Flat month by the first-to-last return at 2 percent."""
    return _regime_report(closes(spark, base_dir), 2, ("Bull Month", "Bear Month", "Flat Month"), "first_last")


def moving_average_50(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 50-session mean close of every symbol and session."""
    m = trend.moving_average(closes(spark, base_dir), 50)
    return m.select("symbol", "trade_date", "close_price", rounded(F.col("ma_50"), 2).alias("moving_avg_50"))


def cross_signals_of(series: DataFrame, keys=("symbol",)) -> DataFrame:
    s = trend.cross_signal(series, 50, 200, keys)
    return s.select(
        *keys,
        "trade_date",
        "close_price",
        F.col("ma_fast").cast("double").alias("ma_50"),
        F.col("ma_slow").cast("double").alias("ma_200"),
        "signal",
    )


def ma_cross_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-state 50/200 moving-average signal of every symbol and session."""
    return cross_signals_of(closes(spark, base_dir))


def ma_cross_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sessions on which a symbol's three-state 50/200 signal changes:
    golden and death crosses and moves to or from neutral."""
    s = trend.cross_signal(closes(spark, base_dir), 50, 200)
    return trend.signal_changes(s, "signal").select(
        "symbol",
        "trade_date",
        "close_price",
        F.col("ma_fast").cast("double").alias("ma_50"),
        F.col("ma_slow").cast("double").alias("ma_200"),
        "previous_signal",
        "signal",
    )


def ma_cross_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per three-state signal for each symbol."""
    return trend.signal_counts(ma_cross_signal(spark, base_dir), "signal", "occurrences")


def trend_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per two-state trend label for each symbol."""
    s = trend.trend_signal(closes(spark, base_dir))
    return trend.signal_counts(s, "market_signal", "days_count").withColumnRenamed("market_signal", "signal")


def trend_return_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and deviation of daily returns under each same-day trend label."""
    s = trend.trend_signal(closes(spark, base_dir), with_returns=True).where(F.col("ret").isNotNull())
    return s.groupBy("symbol", F.col("market_signal").alias("signal")).agg(
        rounded(exact_mean("ret"), 3).alias("avg_daily_return"),
        F.round(F.stddev_samp("ret"), 3).alias("volatility"),
    )


def latest_ma_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten latest sessions of each symbol with its three-state signal, newest first."""
    s = trend.cross_signal(closes(spark, base_dir))
    last = trend.latest_rows(s, 10)
    return last.select(
        "symbol",
        "trade_date",
        "close_price",
        F.col("ma_fast").cast("double").alias("ma50"),
        F.col("ma_slow").cast("double").alias("ma200"),
        labels.three_state(F.col("ma_fast"), F.col("ma_slow"), labels.BULLISH, labels.BEARISH, labels.NEUTRAL).alias(
            "market_signal"
        ),
    ).orderBy(F.col("trade_date").desc(), "symbol")


def latest_trend_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty latest sessions of each symbol with its two-state label, newest first."""
    s = trend.trend_signal(closes(spark, base_dir))
    return trend.latest_rows(s, 20).select("symbol", "trade_date", "market_signal").orderBy(
        "symbol", F.col("trade_date").desc()
    )


def yearly_max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and calendar year, the largest peak-to-trough fall of the
    close in percent, with the sessions of the peak and the trough."""
    dd = returns.period_drawdown(closes(spark, base_dir), "year")
    return dd.select(
        "symbol", "year_start", "sessions", "peak_date", "trough_date", rounded(F.col("drawdown") * 100, 4).alias("max_drawdown_pct")
    )
