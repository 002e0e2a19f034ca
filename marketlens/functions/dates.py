"""Calendar helpers: period starts, UTC dates and the swapped-date repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD_UNITS = ("month", "year")


def period_start(date_col: Column | str, unit: str) -> Column:
    """First day of the date's month or year, as a DateType (never a timestamp)."""
    if unit not in PERIOD_UNITS:
        raise ValueError(f"unit must be one of {PERIOD_UNITS}, got {unit!r}")
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, unit)


def utc_date(ts_col: str, dtype: T.DataType) -> Column:
    """The UTC calendar date of a timestamp column, independent of session time zone.

    Naive timestamps (``timestamp_ntz``) already hold UTC wall-clock time, so their
    date is taken as is. Instants (``timestamp``) are converted through epoch
    microseconds so the session time zone cannot shift the day.
    """
    c = F.col(ts_col)
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    if isinstance(dtype, T.TimestampType):
        # Floor division (DIV alone rounds toward zero, which would move
        # instants before 1970 to the next day).
        micros = f"unix_micros(`{ts_col}`)"
        return F.date_from_unix_date(F.expr(f"CAST(({micros} - pmod({micros}, 86400000000)) DIV 86400000000 AS INT)"))
    if isinstance(dtype, T.DateType):
        return c
    raise TypeError(f"{ts_col} is {dtype.simpleString()}, not a timestamp")


def utc_micros(ts_col: str, dtype: T.DataType) -> Column:
    """Microseconds since 1970 of a timestamp column, independent of session time zone."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(ts_col)
    c = F.col(ts_col)
    minutes = (F.unix_date(F.to_date(c)).cast("bigint") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def parse_slash_date(text: Column, day_month_swapped_when_day_le_12: Column | bool) -> Column:
    """Parse ``yyyy/MM/dd`` text, undoing exports that swap day and month.

    Some exports write every date whose day is 12 or less as ``yyyy/dd/MM``
    (the day and month fields exchanged). When ``day_month_swapped_when_day_le_12``
    holds and the last field is at most 12, the text is read as ``yyyy/dd/MM``;
    otherwise as ``yyyy/MM/dd``. Unparseable text gives NULL. The repair must
    be opt-in: applied to a healthy file it would corrupt it.
    """
    swapped = day_month_swapped_when_day_le_12
    if isinstance(swapped, bool):
        swapped = F.lit(swapped)
    last_field = F.element_at(F.split(text, "/"), -1).try_cast("int")
    return (
        F.when(swapped & (last_field <= 12), F.try_to_date(text, "yyyy/dd/MM"))
        .otherwise(F.try_to_date(text, "yyyy/MM/dd"))
    )
