"""Rolling volatility against numpy over each series' returns."""

import os

import numpy as np
import pytest

import frames
from compare import current_closes
from marketlens.operators.prices import close_series
from marketlens.operators.returns import rolling_volatility
from marketlens.plans.price_reports import rolling_volatility_20


def brute_volatility(rows, n=20):
    """rows: (symbol, date, close). Returns per (symbol, date) the sample
    deviation of the last n returns, or None while fewer than n exist."""
    by_symbol = {}
    for symbol, day, close in sorted(rows):
        by_symbol.setdefault(symbol, []).append((day, float(close)))
    out = {}
    for symbol, days in by_symbol.items():
        closes = np.array([c for _, c in days])
        rets = (closes[1:] - closes[:-1]) * 100 / closes[:-1]
        for i, (day, _) in enumerate(days):
            out[(symbol, day)] = float(np.std(rets[i - n: i], ddof=1)) if i >= n else None
    return out


def test_short_constant_and_moving_series(spark):
    deliveries = (
        frames.closes(spark, [10, 11, 12], symbol="SHORT")
        .unionByName(frames.closes(spark, [5] * 8, symbol="FLAT"))
        .unionByName(frames.closes(spark, [10, 11, 10.5, 12, 11, 11.5, 13], symbol="MOVE"))
    )
    series = close_series(deliveries)
    got = {(r["symbol"], r["trade_date"]): r["vol_4"] for r in rolling_volatility(series, 4).collect()}
    want = brute_volatility([(r["symbol"], r["trade_date"], r["close_price"]) for r in series.collect()], 4)
    assert got.keys() == want.keys()
    for key, w in want.items():
        assert (got[key] is None) == (w is None), key
        if w is not None:
            assert got[key] == pytest.approx(w, rel=1e-9, abs=1e-12), key
    assert all(v is None for (s, _), v in got.items() if s == "SHORT")
    assert [v for (s, _), v in sorted(got.items()) if s == "FLAT"][4:] == [0.0] * 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_volatility_matches_numpy(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = brute_volatility(current_closes(base))
    got = {(r["symbol"], r["trade_date"]): r["volatility_20"] for r in rolling_volatility_20(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        assert (got[key] is None) == (w is None), key
        if w is not None:
            assert got[key] == pytest.approx(w, rel=1e-9, abs=1e-9), key
