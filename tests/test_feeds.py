"""Feed jobs: change-feed upsert and history against a brute-force replay,
index export ingest, price refresh idempotency, bars and the CSV round trip.
All rows here are made up for the tests."""

import datetime as dt
import pathlib
import random
import tempfile
from decimal import Decimal as D

import frames
from marketlens.operators import  prices
from marketlens.sources.prices_csv import read_prices_csv, write_prices_csv

FIELDS = ["sector", "market_cap", "price_earnings", "dividend_yield"]


def _random_feed(seed, n_companies=6, n_messages=80):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 10)
    companies = [
        (cid, f"S{cid}", f"name{cid}", rnd.choice(["A", "B", None]), D(rnd.randint(1, 9) * 10), None, D("1.5"),
         base + dt.timedelta(days=rnd.randint(0, 5)))
        for cid in range(1, n_companies + 1)
    ]
    msgs = []
    for uid in range(1, n_messages + 1):
        cid = rnd.randint(1, n_companies + 1)  # n_companies + 1 is unknown to the snapshot
        eff = base + dt.timedelta(days=rnd.randint(0, 12), hours=rnd.choice([0, 0, 5]))
        rec = eff + dt.timedelta(hours=rnd.randint(0, 400))
        kind = "delete" if rnd.random() < 0.15 else "upsert"
        vals = [rnd.choice([None, "A", "C"]), rnd.choice([None, D(rnd.randint(1, 99))]), rnd.choice([None, D("12.5"), D("-3")]),
                rnd.choice([None, D("0.25")])]
        msgs.append((uid, cid, kind, *vals, eff, rec))
    msgs += rnd.sample(msgs, 8)  # re-sent messages
    return companies, msgs


def _replay(companies, msgs):
    """Apply messages one by one in (effective_at, received_at, update_id) order."""
    snap = {c[0]: c for c in companies}
    state, history = {}, {}
    for c in companies:
        state[c[0]] = dict(zip(FIELDS, c[3:7]), updated_at=c[7], alive=True)
        history[c[0]] = [(None, dict(zip(FIELDS, c[3:7])))]
    ends = {}
    uniq = {m[0]: m for m in msgs}.values()
    applied = sorted((m for m in uniq if m[1] in snap and m[7] > snap[m[1]][7]), key=lambda m: (m[7], m[8], m[0]))
    by_step = {}
    for m in applied:
        by_step.setdefault((m[1], m[7]), []).append(m)
    for (cid, eff), group in sorted(by_step.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        s = state[cid]
        for m in group:
            if m[2] == "delete":
                s.update({f: None for f in FIELDS}, alive=False)
            else:
                for f, v in zip(FIELDS, m[3:7]):
                    if v is not None:
                        s[f] = v
                s["alive"] = True
            s["updated_at"] = m[7]
        if s["alive"]:
            history[cid].append((eff, {f: s[f] for f in FIELDS}))
        else:
            history[cid].append((eff, None))
    current = {
        cid: (cid, snap[cid][1], snap[cid][2], *[s[f] for f in FIELDS], s["updated_at"])
        for cid, s in state.items() if s["alive"]
    }
    rows = []
    for cid, steps in history.items():
        for i, (start, vals) in enumerate(steps):
            if vals is None:
                continue
            nxt = steps[i + 1][0] if i + 1 < len(steps) else None
            rows.append((cid, start, nxt, *[vals[f] for f in FIELDS], nxt is None))
    return current, sorted(rows, key=lambda r: (r[0], r[1] or dt.datetime.min))


def _spoil(folder):
    """Make the data files of a partition unreadable."""
    files = list(pathlib.Path(folder).glob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoiled for the test")


def test_csv_round_trip_with_swapped_dates(spark):
    two = frames.closes(spark, [100 + i for i in range(40)], start=dt.date(2024, 1, 1)).unionByName(
        frames.closes(spark, [50 + i for i in range(30)], symbol="BBB", start=dt.date(2024, 2, 1))
    )
    series = two.select("symbol", "trade_date", "open_price", "high_price", "low_price", "close_price")
    series = series.fillna(0, ["open_price", "high_price", "low_price"])
    for swap in (False, True):
        path = tempfile.mkdtemp(prefix="csv-") + "/prices"
        write_prices_csv(series, path, swap_small_days=swap)
        back = read_prices_csv(spark, path, repair_swapped_dates=swap)
        assert sorted(back.collect()) == sorted(series.collect())
    literal = read_prices_csv(spark, path, repair_swapped_dates=False)
    assert sorted(literal.collect()) != sorted(series.collect())


def test_current_prices_keep_latest_delivery(spark):
    t = frames.BASE_TIME
    rows = [("AAA", dt.date(2024, 1, 2), None, None, None, D(str(v)), 1, "eod_vendor_a", t + dt.timedelta(hours=h))
            for v, h in [(10, 0), (12, 5), (11, 2), (12, 5)]]
    cur = prices.current_prices(spark.createDataFrame(rows, frames.PRICE_SCHEMA)).collect()
    assert len(cur) == 1 and cur[0]["close_price"] == D("12.00")
