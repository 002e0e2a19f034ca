"""Typed access to the input tables.

Parquet files carry their own schema, so nothing is inferred from the data.
``read_table`` checks that every column an analysis relies on is present with
the expected type and returns the columns in canonical order. Timestamps may
be stored either as naive UTC wall-clock (``timestamp_ntz``) or as instants
(``timestamp``); both are accepted and kept as stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = "timestamp"  # either timestamp flavour is accepted

# Canonical column names and types of each input table, in table order.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "sector_codes": [("sector_code", "int"), ("sector_name", "string")],
    "companies": [
        ("company_id", "bigint"),
        ("symbol", "string"),
        ("name", "string"),
        ("sector", "string"),
        ("market_cap", "decimal(20,2)"),
        ("price_earnings", "decimal(18,6)"),
        ("dividend_yield", "decimal(18,6)"),
        ("updated_at", TS),
    ],
    "daily_prices": [
        ("symbol", "string"),
        ("trade_date", "date"),
        ("open_price", "decimal(12,2)"),
        ("high_price", "decimal(12,2)"),
        ("low_price", "decimal(12,2)"),
        ("close_price", "decimal(12,2)"),
        ("volume", "bigint"),
        ("source", "string"),
        ("loaded_at", TS),
    ],
    "trade_prints": [
        ("print_id", "bigint"),
        ("symbol", "string"),
        ("trade_ts", TS),
        ("price", "decimal(12,2)"),
        ("size", "bigint"),
        ("venue", "string"),
        ("sale_condition", "string"),
        ("is_cancel", "boolean"),
        ("reported_ts", TS),
    ],
    "index_levels": [
        ("index_code", "string"),
        ("export_format", "string"),
        ("date_text", "string"),
        ("open_text", "string"),
        ("high_text", "string"),
        ("low_text", "string"),
        ("close_text", "string"),
    ],
    "fundamental_updates": [
        ("update_id", "bigint"),
        ("company_id", "bigint"),
        ("change_kind", "string"),
        ("sector", "string"),
        ("market_cap", "decimal(20,2)"),
        ("price_earnings", "decimal(18,6)"),
        ("dividend_yield", "decimal(18,6)"),
        ("effective_at", TS),
        ("received_at", TS),
    ],
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset each)."""
    return os.path.join(base_dir, f"{name}.parquet")


def _type_ok(actual: T.DataType, expected: str) -> bool:
    if expected == TS:
        return isinstance(actual, (T.TimestampType, T.TimestampNTZType))
    return actual.simpleString() == expected


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the canonical columns of table ``name`` and select them in order."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col, expected in TABLE_COLUMNS[name]:
        if col not in fields:
            problems.append(f"missing {col}")
        elif not _type_ok(fields[col], expected):
            problems.append(f"{col} is {fields[col].simpleString()}, expected {expected}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))
    return df.select([c for c, _ in TABLE_COLUMNS[name]])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its canonical columns."""
    return conform(spark.read.parquet(table_path(base_dir, name)), name)
