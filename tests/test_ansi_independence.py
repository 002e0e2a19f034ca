"""Results do not depend on the session's ANSI arithmetic setting: divisions,
casts, text parsing and statistics give NULL rather than errors either way."""

import os

import pytest

from compare import diff, rows_of_spark
from marketlens.plans import company_reports as co
from marketlens.plans import price_reports as px

QUERIES = [
    co.sector_cap_share, co.sector_relative_valuation, co.sector_summary, px.monthly_return_volatility,
    px.trend_return_stats, px.yearly_max_drawdown,
    
    px.ma_cross_events, px.rolling_volatility_20,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_with_and_without_ansi(spark, data_root, query):
    base = os.path.join(data_root, "odd")
    original = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = rows_of_spark(query(spark, base))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = rows_of_spark(query(spark, base))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", original)
    assert diff(strict, lenient) == ([], [])
