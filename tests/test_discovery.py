"""Peers, shortlists, double listings, bursts and turning points against plain statements, and on built rows."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest

import frames
from compare import diff
from marketlens.operators.prices import close_series
from marketlens.plans import discovery_sql as sql
from marketlens.streaming import late_prints


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_up_prints(spark, rows):
    """rows: (print_id, symbol, seconds after noon on 1 January, price, size, cancelled, days until it arrives)"""
    noon = dt.datetime(2024, 1, 1, 12)
    at = lambda s, days=0: noon + dt.timedelta(days=days, seconds=s)
    return spark.createDataFrame([(i, s, at(t), D(p), n, "V", None, c, at(t, days)) for i, s, t, p, n, c, days in rows], frames.PRINT_SCHEMA)


def test_late_prints_are_alerted_on_once(spark, tmp_path):
    ranges, alerts = f"{tmp_path}/ranges", f"{tmp_path}/alerts"
    assert late_prints.read_alerts(spark, alerts).collect() == []
    first = [(1, "A", 0, 10, 1, False, 0), (2, "A", 1, 20, 1, False, 0), (3, "A", 2, 21, 1, False, 1), (4, "B", 3, 5, 1, False, 2), (5, "A", 3, 99, 1, True, 0)]
    second = [(3, "A", 2, 21, 1, False, 1), (6, "A", 4, 15, 1, False, 40), (7, "A", 5, 9, 1, True, 40)]
    for batch_id, rows in enumerate([first, second, [(8, "A", 90_000, 7, 1, False, 0)]]):
        for _ in range(2):  # each batch is replayed once
            late_prints.alert_on_batch(made_up_prints(spark, rows), batch_id, ranges, alerts)
    got = sorted((r.print_id, r.published_low, r.published_high, r.breaks_range) for r in late_prints.read_alerts(spark, alerts).collect())
    assert got == [(3, 10, 20, True), (4, None, None, True), (6, 10, 20, False)]
