"""Physical plans of the reports: built-in operators only, filters at the
scan, top-k limited before shuffles, one shuffle of prices per analysis."""

import contextlib
import io
import os
import re

import pytest

from marketlens.plans import company_reports as co
from marketlens.plans import price_reports as px


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_benchmark_filter_reaches_the_scan(spark, base):
    from marketlens.operators.prices import benchmark_series
    from marketlens.sources.tables import read_table

    plan = plan_text(benchmark_series(read_table(spark, base, "daily_prices")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(symbol,XMKT\)", plan)


def test_columns_are_pruned_at_the_scan(spark, base):
    plan = plan_text(px.monthly_avg_close(spark, base))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("volume" not in s and "source" not in s for s in schemas)


@pytest.mark.parametrize("report", [co.top3_per_sector, co.sector_leaders, px.latest_trend_signals])
def test_per_group_top_k_is_limited_before_the_shuffle(spark, base, report):
    assert "WindowGroupLimit" in plan_text(report(spark, base))


def test_price_analysis_shuffles_prices_once(spark, base):
    # De-duplication, the lag and the monthly aggregate share one partitioning by symbol.
    plan = plan_text(px.monthly_ranks(spark, base))
    hashes = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert len([h for h in hashes if "trade_date" in h or h.startswith("symbol")]) == 1, hashes
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
