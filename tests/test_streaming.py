"""Streaming merges on made-up deliveries: files that arrive together are merged
once, stored prints are not written again, and the trend label refresh reads only
the history it needs and still equals a full recomputation."""

import datetime as dt
import pathlib
import tempfile
from decimal import Decimal as D

import frames
from pyspark.sql import functions as F

from marketlens.operators import prices
from marketlens.streaming import bars_feed, fundamentals_feed, price_loader, trend_feed


def _rows(symbol, start, n, step_days, base):
    t = frames.BASE_TIME
    return [
        (symbol, start + dt.timedelta(days=i * step_days), None, None, None, D(base + (i * 7) % 11), 1, "eod_vendor_a", t)
        for i in range(n)
    ]


def test_sessions_without_a_date_or_symbol_keep_their_part_in_labels(spark):
    """Made-up deliveries with null dates and symbols, merged in two batches."""
    out, at = tempfile.mkdtemp(prefix="trend-"), frames.BASE_TIME
    first = [("AAA", None, None, None, None, D(900), 1, "x", at), (None, dt.date(2024, 1, 3), None, None, None, D(5), 1, "x", at)]
    first += _rows("AAA", dt.date(2021, 1, 1), 120, 10, 50)
    for rows in (first, _rows("AAA", dt.date(2024, 5, 1), 3, 1, 60)):
        batch = spark.createDataFrame(rows, frames.PRICE_SCHEMA)
        trend_feed.merge_signals(spark, batch, f"{out}/current", f"{out}/quarantine", f"{out}/signals")
    series = trend_feed.touched_series(spark, batch, f"{out}/current")
    assert series.count() == 124 and series.where("trade_date is null").count() == 1
    got = trend_feed.read_signals(spark, f"{out}/signals").collect()
    assert [(r.symbol, r.trade_date) for r in got] == [("AAA", dt.date(2024, 5, 3))]


def test_prices_kept_by_year_are_not_sorted_again_for_their_table(spark):
    rows = spark.createDataFrame([], frames.PRICE_SCHEMA).withColumn("year", F.year("trade_date"))
    current = prices.current_prices(rows, partition_by_symbol=False, period="year")
    sorts = [df._jdf.queryExecution().executedPlan().toString().count("Sort [") for df in (current, current.sortWithinPartitions("year"))]
    assert sorts[0] == sorts[1]


def _prints(spark, ids, day=4):
    """Made-up prints of one day, the price of each its id."""
    at = dt.datetime(2024, 3, day, 15)
    return spark.createDataFrame([(i, "AAA", at + dt.timedelta(minutes=i), D(i), 1, "X", None, False, at) for i in ids], frames.PRINT_SCHEMA)


def _batches_of_five_files(rows, start):
    """Number of batches in which a loader merges five files that arrive together."""
    out = tempfile.mkdtemp(prefix="stream-")
    rows.repartition(5).write.parquet(f"{out}/feed")
    assert len(list(pathlib.Path(f"{out}/feed").glob("*.parquet"))) == 5
    start(f"{out}/feed", rows.schema, out).awaitTermination()
    return len(list(pathlib.Path(f"{out}/checkpoint/commits").glob("[0-9]*")))


def test_prints_that_arrive_together_are_merged_once(spark):
    def start(feed, schema, out):
        return bars_feed.start_bars_stream(spark, feed, schema, f"{out}/store", f"{out}/bars", f"{out}/checkpoint")

    assert _batches_of_five_files(_prints(spark, range(1, 41)), start) == 1


def test_labels_of_prices_that_arrive_together_are_refreshed_once(spark):
    def start(feed, schema, out):
        return trend_feed.start_trend_stream(spark, feed, schema, f"{out}/current", f"{out}/rejects", f"{out}/signals", f"{out}/checkpoint")

    assert _batches_of_five_files(frames.closes(spark, range(10, 50)), start) == 1


def test_prices_that_arrive_together_are_merged_once(spark):
    def start(feed, schema, out):
        return price_loader.start_price_load(spark, feed, schema, f"{out}/current", f"{out}/rejects", f"{out}/checkpoint")

    assert _batches_of_five_files(frames.closes(spark, range(10, 50)), start) == 1


def test_messages_that_arrive_together_are_merged_once(spark):
    def start(feed, schema, out):
        return fundamentals_feed.start_fundamentals_stream(spark, feed, schema, f"{out}/summary", f"{out}/checkpoint")

    at = dt.datetime(2024, 3, 4)
    messages = [(i, i % 7, "upsert", "Energy", D(i), None, None, at, at) for i in range(40)]
    assert _batches_of_five_files(spark.createDataFrame(messages, frames.UPDATE_SCHEMA), start) == 1
