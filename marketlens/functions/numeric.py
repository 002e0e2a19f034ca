"""Exact decimal arithmetic and rounding.

Money and prices are decimals. Every ratio and mean is computed in decimal
with enough scale that rounding it afterwards gives the same result as
rounding the exact rational value, and sums of decimals are exact, so results
do not depend on partitioning or row order. Rounding is half away from zero
(``F.round`` on a decimal), never banker's rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F



def rounded(col: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` places and return a double."""
    return F.round(col, digits).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Aggregate: exact mean of the non-NULL values of a decimal column.

    ``F.avg`` on a decimal keeps only four digits beyond the input scale, so
    rounding its result again can round twice. A decimal sum divided by the
    count keeps sixteen or more digits, enough for exact two-place rounding.
    NULL when there is no value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c), F.count(c))


def pct_change(new: Column, old: Column) -> Column:
    """(new - old) / old * 100 in exact decimal; NULL when old is NULL or 0."""
    return F.try_divide(new - old, old) * F.lit(Decimal("100"))


def scaled_round(amount: Column, power_of_ten: int, digits: int) -> Column:
    """r``digits``(amount / 10**power_of_ten) as a double, rounded exactly.

    Rounding the amount at ``-(power_of_ten - digits)`` places first keeps the
    division exact however wide the amount's decimal type is.
    """
    unit = F.lit(Decimal(10) ** power_of_ten)
    return (F.round(amount, digits - power_of_ten) / unit).cast("double")


def ratio_pct(part: Column, whole: Column) -> Column:
    """part / whole * 100 in decimal; NULL when whole is NULL or 0.

    Both sides are narrowed to decimal(22,2) so that the quotient keeps
    sixteen digits (a wider type would leave Spark only six).
    """
    return F.try_divide(part.cast("decimal(22,2)"), whole.cast("decimal(22,2)")) * F.lit(Decimal("100"))
