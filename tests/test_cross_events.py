"""Moving-average cross events against a direct computation of the signals."""

import os
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest

import frames
from compare import current_closes
from marketlens.operators import trend
from marketlens.operators.prices import close_series
from marketlens.plans.price_reports import ma_cross_events

GOLDEN, DEATH, NEUTRAL = "Golden Cross (Bullish)", "Death Cross (Bearish)", "Neutral"


def brute_events(rows, fast=50, slow=200):
    """rows: (symbol, date, close). Trailing means over up to n sessions,
    rounded half away from zero to cents, compared into three states; an
    event is a session whose state differs from the previous session's."""
    by_symbol = {}
    for symbol, day, close in sorted(rows):
        by_symbol.setdefault(symbol, []).append((day, D(close)))
    out = {}
    for symbol, days in by_symbol.items():
        prev = None
        for i, (day, _) in enumerate(days):
            means = []
            for n in (fast, slow):
                window = [c for _, c in days[max(0, i - n + 1): i + 1]]
                means.append((sum(window) / len(window)).quantize(D("0.01"), rounding=ROUND_HALF_UP))
            state = GOLDEN if means[0] > means[1] else DEATH if means[0] < means[1] else NEUTRAL
            if prev is not None and state != prev:
                out[(symbol, day)] = (prev, state)
            prev = state
    return out


def test_events_on_a_built_series(spark):
    # Falls, then rises, then falls again: with short windows every turn is a cross.
    values = [10, 9, 8, 7, 8, 9, 10, 11, 10, 9, 8, 8, 8]
    series = close_series(frames.closes(spark, values))
    got = {(r["symbol"], r["trade_date"]): (r["previous_signal"], r["signal"])
           for r in trend.signal_changes(trend.cross_signal(series, 2, 4)).collect()}
    days = sorted(r["trade_date"] for r in series.collect())
    want = brute_events([("AAA", d, v) for d, v in zip(days, values)], fast=2, slow=4)
    assert got == want and len(want) >= 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_events_match_brute_force(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = brute_events(current_closes(base))
    got = {(r["symbol"], r["trade_date"]): (r["previous_signal"], r["signal"]) for r in ma_cross_events(spark, base).collect()}
    assert got == want
