"""Yearly drawdowns against a brute-force pass over every peak and trough."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest

from compare import current_closes
from marketlens.operators.returns import period_drawdown
from marketlens.plans.price_reports import yearly_max_drawdown


def brute_drawdowns(rows):
    """rows: (symbol, date, value). For every symbol-year, every session as a
    trough against the best earlier-or-same session of that year as its peak:
    the smallest trough / peak - 1, the earliest trough among equal falls and
    the latest peak among equal peaks."""
    groups = {}
    for symbol, day, value in sorted(rows):
        groups.setdefault((symbol, day.year), []).append((day, value))
    out = {}
    for key, days in groups.items():
        best = None
        for j, (trough_day, trough) in enumerate(days):
            peak, peak_day = max((v, d) for d, v in days[: j + 1])
            fall = trough / peak - 1
            if best is None or fall < best[0]:
                best = (fall, peak_day, trough_day)
        out[key] = (len(days), best[1], best[2], best[0])
    return out


def test_period_drawdown_matches_brute_force(spark):
    d = dt.date
    rows = [
        # falls twice within a year; the deeper fall wins
        ("AAA", d(2023, 1, 2), D("10.00")), ("AAA", d(2023, 1, 3), D("12.00")), ("AAA", d(2023, 1, 4), D("11.00")),
        ("AAA", d(2023, 1, 5), D("15.00")), ("AAA", d(2023, 1, 6), D("9.00")), ("AAA", d(2023, 1, 9), D("16.00")),
        # the year's peak comes after its trough: only later falls count
        ("AAA", d(2024, 1, 2), D("5.00")), ("AAA", d(2024, 1, 3), D("4.00")), ("AAA", d(2024, 6, 3), D("20.00")),
        # a high at the end of one year and a low at the start of the next do not pair
        ("BBB", d(2023, 12, 29), D("50.00")), ("BBB", d(2024, 1, 2), D("25.00")), ("BBB", d(2024, 1, 3), D("26.00")),
        # equal peaks and equal troughs
        ("CCC", d(2024, 3, 1), D("8.00")), ("CCC", d(2024, 3, 4), D("6.00")), ("CCC", d(2024, 3, 5), D("8.00")),
        ("CCC", d(2024, 3, 6), D("6.00")),
        # one session; a rising series; a flat series
        ("DDD", d(2024, 5, 1), D("3.00")),
        ("EEE", d(2024, 5, 1), D("1.00")), ("EEE", d(2024, 5, 2), D("1.01")), ("EEE", d(2024, 5, 3), D("1.02")),
        ("FFF", d(2024, 5, 1), D("7.00")), ("FFF", d(2024, 5, 2), D("7.00")),
    ]
    df = spark.createDataFrame(rows, "symbol string, trade_date date, close_price decimal(12,2)")
    got = {
        (r["symbol"], r["year_start"].year): (r["sessions"], r["peak_date"], r["trough_date"], r["drawdown"])
        for r in period_drawdown(df, "year").collect()
    }
    want = brute_drawdowns(rows)
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert g[:3] == w[:3], key
        assert float(g[3]) == pytest.approx(float(w[3]), abs=1e-12), key
    assert got[("BBB", 2024)][3] == 0 and got[("EEE", 2024)][3] == 0 and got[("FFF", 2024)][3] == 0
    assert got[("CCC", 2024)][1:3] == (d(2024, 3, 1), d(2024, 3, 4))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_yearly_max_drawdown_matches_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = brute_drawdowns(current_closes(base))
    got = {(r["symbol"], r["year_start"].year): r for r in yearly_max_drawdown(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, (sessions, peak_day, trough_day, fall) in want.items():
        g = got[key]
        assert (g["sessions"], g["peak_date"], g["trough_date"]) == (sessions, peak_day, trough_day), key
        assert g["max_drawdown_pct"] == float((fall * 100).quantize(D("0.0001"), rounding=ROUND_HALF_UP)), key
