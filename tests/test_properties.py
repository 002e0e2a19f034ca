"""Laws the reports must obey, checked on the given tables, and exact
rounding checked against rational arithmetic."""

import math
import os
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.numeric import exact_mean, pct_change, rounded
from marketlens.operators import  sectors
from marketlens.plans import company_reports as co
from marketlens.plans import price_reports as px

FOLDERS = ["sf0.01", "odd"]


def _base(data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"{folder} not present")
    return base


@pytest.mark.parametrize("folder", FOLDERS)
def test_bucket_and_sector_counts_sum_to_company_count(spark, data_root, folder):
    base = _base(data_root, folder)
    total = co.company_count(spark, base).first()["count"]
    assert co.pe_histogram(spark, base).agg(F.sum("companies_count")).first()[0] == total
    assert co.sector_counts(spark, base).agg(F.sum("company_count")).first()[0] == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_signal_counts_sum_to_current_rows(spark, data_root, folder):
    base = _base(data_root, folder)
    rows = {r["symbol"]: r["n"] for r in px.closes(spark, base).groupBy("symbol").agg(F.count("*").alias("n")).collect()}
    counts = px.ma_cross_counts(spark, base).groupBy("symbol").agg(F.sum("occurrences").alias("n")).collect()
    assert {r["symbol"]: r["n"] for r in counts} == rows
    by_day = px.yearly_returns_by_day(spark, base).groupBy("symbol").agg(F.count("*").alias("n")).collect()
    assert {r["symbol"]: r["n"] for r in by_day} == rows


def _r2(x: Fraction) -> Decimal:
    """x rounded half away from zero to two places."""
    scaled = abs(x) * 100
    whole = scaled.numerator // scaled.denominator
    if (scaled - whole) * 2 >= 1:
        whole += 1
    return Decimal(whole if x >= 0 else -whole) / 100


cents = st.integers(min_value=-10**9, max_value=10**9)


@settings(max_examples=25, deadline=None)
@given(st.lists(cents, min_size=1, max_size=40))
def test_exact_mean_rounds_like_rational_arithmetic(spark, values):
    df = spark.createDataFrame([(Decimal(v).scaleb(-6),) for v in values], "x decimal(18,6)")
    got = df.agg(rounded(exact_mean("x"), 2)).first()[0]
    want = _r2(Fraction(sum(values), 10**6 * len(values)))
    assert Decimal(str(got)) == want


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=1, max_value=10**9), st.integers(min_value=1, max_value=10**9))
def test_percent_change_rounds_like_rational_arithmetic(spark, old, new):
    df = spark.createDataFrame([(Decimal(new).scaleb(-2), Decimal(old).scaleb(-2))], "n decimal(12,2), o decimal(12,2)")
    got = df.select(rounded(pct_change(F.col("n"), F.col("o")), 2)).first()[0]
    want = _r2(Fraction((new - old) * 100, old))
    assert Decimal(str(got)) == want


def test_cap_share_of_everything_is_a_hundred(spark):
    df = spark.createDataFrame([("Information Technology", Decimal("10.00")), ("Information Technology", None)],
                               "sector string, market_cap decimal(20,2)")
    assert sectors.cap_share(df).first()["share_pct"] == 100
