"""Screens, sector picks and the latest signals on built tables with rows on every bound."""

import datetime as dt

import frames
import pytest
from marketlens.plans import company_reports, price_reports

BILLION = 10**9


def names(df):
    return [r["name"] for r in df.collect()]


@pytest.fixture
def base(spark, tmp_path):
    """Writes built companies and, as the benchmark, closes that end above or below their mean."""

    def write(companies, closes=()):
        frames.companies(spark, companies).write.parquet(str(tmp_path / "companies.parquet"))
        if closes:
            frames.closes(spark, closes, symbol="XMKT").write.parquet(str(tmp_path / "daily_prices.parquet"))
        return str(tmp_path)

    return write


def test_sector_dividend_screen(spark, base):
    tech = "Information Technology"
    folder = base([("small", tech, 1, 5, 2.01), ("bound", tech, 9, 5, 2), ("none", tech, 9, 5, None), ("other", "Energy", 9, 5, 5), ("large", tech, 7, None, 3), ("no cap", tech, None, 1, 9)])
    assert names(company_reports.screen_sector_dividend(spark, folder)) == ["no cap", "large", "small"]


def test_large_cap_value_screen(spark, base):
    cap, fin = 50 * BILLION, "Financials"
    folder = base([("high", fin, cap + 1, 20, 1), ("low", fin, cap + 1, 10, 1), ("bound", fin, cap, 15, 1), ("above", fin, cap + 1, 20.01, 1), ("no pe", fin, cap + 1, None, 1), ("no cap", fin, None, 15, 1), ("other", "Energy", cap + 1, 15, 1)])
    assert names(company_reports.screen_large_cap_value(spark, folder)) == ["low", "high"]


# Two sectors lead by size, one by yield; the first two tie.
SECTORS = [(f"a{i}", "A", 100 - i, 10 + i, 1) for i in range(25)] + [(f"b{i}", "B", 100 - i, 7, 1) for i in range(25)] + [("c0", "C", 5, 1, 9), ("c1", "C", 4, 3, 9), ("c2", "C", 3, None, 9)]


def test_latest_signals_come_newest_first(spark, tmp_path):
    later = frames.closes(spark, range(1, 15), symbol="BBB", start=dt.date(2024, 1, 3))
    frames.closes(spark, range(1, 15), symbol="AAA").union(later).write.parquet(str(tmp_path / "daily_prices.parquet"))
    rows = [(r["trade_date"], r["symbol"]) for r in price_reports.latest_ma_signals(spark, str(tmp_path)).collect()]
    assert len(rows) == 20
    assert rows == sorted(rows, key=lambda r: (-r[0].toordinal(), r[1]))
