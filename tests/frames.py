"""Small input frames built by the tests (all values are made up)."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

COMPANY_SCHEMA = (
    "company_id bigint, symbol string, name string, sector string, market_cap decimal(20,2), "
    "price_earnings decimal(18,6), dividend_yield decimal(18,6), updated_at timestamp_ntz"
)
PRICE_SCHEMA = (
    "symbol string, trade_date date, open_price decimal(12,2), high_price decimal(12,2), low_price decimal(12,2), "
    "close_price decimal(12,2), volume bigint, source string, loaded_at timestamp_ntz"
)
UPDATE_SCHEMA = (
    "update_id bigint, company_id bigint, change_kind string, sector string, market_cap decimal(20,2), "
    "price_earnings decimal(18,6), dividend_yield decimal(18,6), effective_at timestamp_ntz, received_at timestamp_ntz"
)
PRINT_SCHEMA = (
    "print_id bigint, symbol string, trade_ts timestamp_ntz, price decimal(12,2), size bigint, venue string, "
    "sale_condition string, is_cancel boolean, reported_ts timestamp_ntz"
)
INDEX_SCHEMA = "index_code string, export_format string, date_text string, open_text string, high_text string, low_text string, close_text string"

BASE_TIME = dt.datetime(2024, 1, 1, 12, 0, 0)


def companies(spark, rows):
    """rows: (name, sector, cap, pe, yield); ids and symbols are generated."""
    data = [
        (i + 1, f"S{i:04d}", name, sector, _d(cap), _d(pe), _d(yld), BASE_TIME)
        for i, (name, sector, cap, pe, yld) in enumerate(rows)
    ]
    return spark.createDataFrame(data, COMPANY_SCHEMA)


def closes(spark, values, symbol="AAA", start=dt.date(2024, 1, 1)):
    """One delivery per consecutive day with the given closes."""
    data = [
        (symbol, start + dt.timedelta(days=i), None, None, None, _d(v), 100, "eod_vendor_a", BASE_TIME)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(data, PRICE_SCHEMA)


def dated_closes(spark, pairs, symbol="AAA"):
    data = [(symbol, d, None, None, None, _d(v), 100, "eod_vendor_a", BASE_TIME) for d, v in pairs]
    return spark.createDataFrame(data, PRICE_SCHEMA)


def _d(v):
    if v is None:
        return None
    return D(str(v))


def col_list(df, col):
    return [r[0] for r in df.select(F.col(col)).collect()]
