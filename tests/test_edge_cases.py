"""Hand-computed cases for the rules that are easy to get wrong (all inputs made up)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

import frames
from marketlens.functions.dates import parse_slash_date
from marketlens.functions.numeric import exact_mean, rounded
from marketlens.operators import prices, returns, sectors, trend
from marketlens.plans.price_reports import cross_signals_of


def test_mean_is_rounded_once(spark):
    # 10,000 values of 0.01 and 10,001 of 0: the mean 0.0049997... rounds to 0.00.
    df = spark.range(20001).select(F.when(F.col("id") < 10000, F.lit(D("0.01"))).otherwise(F.lit(D("0"))).cast("decimal(18,6)").alias("x"))
    assert df.agg(rounded(exact_mean("x"), 2)).first()[0] == 0.0


def test_large_cap_scaling_does_not_overflow(spark):
    from marketlens.functions.numeric import scaled_round

    co = frames.companies(spark, [("big", "X", 3456785000000, 1, 1)])
    assert co.select(scaled_round(F.col("market_cap"), 9, 2)).first()[0] == 3456.79


def test_null_metrics_sector(spark):
    co = frames.companies(spark, [("a", "X", 10, None, None), ("b", "Y", 20, 12, 1), ("c", "Y", 30, 14, 2)])
    rolled = {r["sector"]: r for r in sectors.sector_rollup(co).collect()}
    assert rolled["X"]["pe_mean"] is None and rolled["X"]["yield_mean"] is None
    rel = {r["sector"]: r["relative_valuation"] for r in sectors.relative_valuation(co).collect()}
    assert rel["X"] == "Fairly Valued"


def test_rounding_stage_differs(spark):
    px = frames.closes(spark, ["1000.00", "1000.04", "1000.08", "1000.12"])
    series = prices.close_series(px)
    per_day = returns.return_stats(series, "month", daily_digits=2).first()
    exact = returns.return_stats(series, "month", daily_digits=None).first()
    assert float(round(per_day["ret_sum"], 2)) == 0.0
    assert float(round(exact["ret_sum"], 2)) == 0.01


def test_warm_up_signals(spark):
    series = prices.close_series(frames.closes(spark, list(range(1, 61))))
    cross = {r["signal"]: r["n"] for r in cross_signals_of(series).groupBy("signal").agg(F.count("*").alias("n")).collect()}
    assert cross == {"Neutral": 50, "Golden Cross (Bullish)": 10}
    two = {r["market_signal"]: r["n"] for r in trend.trend_signal(series).groupBy("market_signal").agg(F.count("*").alias("n")).collect()}
    assert two == {"Bearish": 50, "Bullish": 10}


def test_signal_rules_can_disagree(spark):
    series = prices.close_series(frames.closes(spark, ["100.00"] * 50 + ["100.01"]))
    last_cross = trend.latest_rows(trend.cross_signal(series), 1).first()
    last_two = trend.latest_rows(trend.trend_signal(series), 1).first()
    assert last_cross["signal"] == "Neutral"
    assert last_two["market_signal"] == "Bullish"


def test_month_edge_and_falling_month(spark):
    px = frames.dated_closes(spark, [(dt.date(2024, 1, 31), 100), (dt.date(2024, 2, 1), 110), (dt.date(2024, 2, 2), 121)])
    series = prices.close_series(px)
    stats = {r["month_start"].month: float(round(r["ret_sum"], 2)) for r in returns.return_stats(series).collect()}
    assert stats == {2: 20.0}
    first_last = {r["month_start"].month: float(round(r["period_return"], 2)) for r in returns.period_return(series).collect()}
    assert first_last[2] == 10.0
    rng = {r["month_start"].month: float(r["range_points"]) for r in returns.period_range(series).collect()}
    assert rng[2] == 11.0
    falling = prices.close_series(frames.closes(spark, [100, 90, 80]))
    assert float(round(returns.period_return(falling).first()["period_return"], 2)) == -20.0
    regime = returns.market_regime(falling, 2).first()
    assert float(regime["monthly_return"]) == 25.0 and regime["market_regime"] == "Bull Month"
    bear = returns.market_regime(falling, 2, basis="first_last").first()
    assert bear["market_regime"] == "Bear Month"


def test_zero_close_is_not_a_series_row(spark):
    series = prices.close_series(frames.closes(spark, [10, 0, 5]))
    rets = [r["ret"] for r in returns.with_daily_return(series).orderBy("trade_date").collect()]
    assert rets[0] is None and float(round(rets[1], 2)) == -50.0
    from marketlens.functions.numeric import pct_change

    one = spark.createDataFrame([(D("10"), D("0"))], "a decimal(12,2), b decimal(12,2)")
    assert one.select(pct_change(F.col("a"), F.col("b"))).first()[0] is None


def test_swapped_dates(spark):
    df = spark.createDataFrame([("2023/05/03",), ("2023/03/13",), ("2023/03/03",), ("junk",)], "t string")
    got = [r[0] for r in df.select(parse_slash_date(F.col("t"), True)).collect()]
    assert got == [dt.date(2023, 3, 5), dt.date(2023, 3, 13), dt.date(2023, 3, 3), None]


def test_results_do_not_depend_on_partitioning(spark):
    px = frames.closes(spark, [100 + (i * 7) % 13 for i in range(300)])
    a = sorted(cross_signals_of(prices.close_series(px)).collect())
    b = sorted(cross_signals_of(prices.close_series(px.repartition(7))).collect())
    assert a == b


def test_keyed_run_equals_single_series_runs(spark):
    a = frames.closes(spark, [100 + (i * 7) % 13 for i in range(250)], symbol="AAA")
    b = frames.closes(spark, [50 + (i * 5) % 11 for i in range(250)], symbol="BBB")
    both = sorted(trend.trend_signal(prices.close_series(a.unionByName(b))).collect())
    single = sorted(trend.trend_signal(prices.close_series(a)).collect() + trend.trend_signal(prices.close_series(b)).collect())
    assert both == single


def test_utc_date_of_instants_and_naive_times(spark):
    from marketlens.functions.dates import utc_date

    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 23:30 UTC on 2 March is 18:30 in New York: still 2 March in UTC.
        df = spark.sql(
            "SELECT TIMESTAMP_LTZ'2024-03-02 23:30:00Z' AS ltz, TIMESTAMP_NTZ'2024-03-02 23:30:00' AS ntz, "
            "TIMESTAMP_LTZ'2024-03-03 02:30:00Z' AS late, TIMESTAMP_LTZ'1969-12-31 23:30:00Z' AS early"
        )
        row = df.select(
            utc_date("ltz", df.schema["ltz"].dataType).alias("a"),
            utc_date("ntz", df.schema["ntz"].dataType).alias("b"),
            utc_date("late", df.schema["late"].dataType).alias("c"),
            utc_date("early", df.schema["early"].dataType).alias("d"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert (row["a"], row["b"], row["c"]) == (dt.date(2024, 3, 2), dt.date(2024, 3, 2), dt.date(2024, 3, 3))
    assert row["d"] == dt.date(1969, 12, 31)


def test_market_mean_pe_is_rounded_once(spark):
    from marketlens.operators.sectors import relative_valuation

    # Market mean P/E = 30.014999 / 3 = 10.0049996...: 10.00 when rounded once,
    # 10.01 if it were first cut to six places (10.005000).
    co = frames.companies(spark, [
        ("A1", "A", 1, "10.004999", None),
        ("B1", "B", 1, "10.005000", None),
        ("B2", "B", 1, "10.005000", None),
    ])
    got = {r["sector"]: (r["avg_pe"], r["market_pe"], r["relative_valuation"]) for r in relative_valuation(co).collect()}
    assert got == {"A": (10.0, 10.0, "Fairly Valued"), "B": (10.01, 10.0, "Overvalued")}
