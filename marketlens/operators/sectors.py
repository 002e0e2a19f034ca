"""Sector roll-ups of the company snapshot.

Sectors are grouped exactly as stored: case and padding count, and NULL is a
group of its own. Every roll-up is a grouped aggregate, which Spark computes
partially in each task before the shuffle, so a sector holding a third of all
companies costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.numeric import exact_mean, ratio_pct, rounded


def sector_rollup(companies: DataFrame) -> DataFrame:
    """Per sector: ``companies`` (rows), exact means ``pe_mean`` and
    ``yield_mean`` of non-NULL values, and ``cap_total`` (exact decimal sum of
    non-NULL caps). Means and total are NULL when there is no value."""
    return companies.groupBy("sector").agg(
        F.count(F.lit(1)).alias("companies"),
        exact_mean("price_earnings").alias("pe_mean"),
        exact_mean("dividend_yield").alias("yield_mean"),
        F.sum("market_cap").alias("cap_total"),
    )


def cap_share(companies: DataFrame, sector: str = "Information Technology") -> DataFrame:
    """One row: the sector's share of the total cap in percent (exact decimal
    ``share_pct``). A single scan with a conditional sum; NULL when the sector
    has no cap or the total is NULL or 0."""
    part = F.sum(F.when(F.col("sector") == F.lit(sector), F.col("market_cap")))
    return companies.agg(ratio_pct(part, F.sum("market_cap")).alias("share_pct"))


def relative_valuation(companies: DataFrame) -> DataFrame:
    """Each sector's rounded mean P/E against the market-wide rounded mean
    (over all companies, not over sectors): lower is 'Undervalued', higher
    'Overvalued', equal or unknown 'Fairly Valued'.

    One scan: the market-wide mean is the sum of the sectors' P/E sums over
    the sum of their counts, taken by a window over the roll-up, which holds
    one row per sector.
    """
    sectors = companies.groupBy("sector").agg(
        F.sum("price_earnings").alias("_pe_sum"), F.count("price_earnings").alias("_pe_n")
    )
    # The total over the sectors is the total over all companies, so it keeps
    # the sector sums' type: a wider decimal would leave the quotient only six
    # digits and round twice.
    everyone = Window.partitionBy()
    total = F.sum("_pe_sum").over(everyone).cast(sectors.schema["_pe_sum"].dataType)
    market = F.try_divide(total, F.sum("_pe_n").over(everyone))
    return sectors.select(
        "sector",
        rounded(F.try_divide(F.col("_pe_sum"), F.col("_pe_n")), 2).alias("avg_pe"),
        rounded(market, 2).alias("market_pe"),
    ).withColumn("relative_valuation", labels.relative_label(F.col("avg_pe"), F.col("market_pe")))
