"""Label rules: valuation bands, P/E buckets, trend signals and market regimes.

Every rule is an ordered ``when`` chain: the first branch that holds wins, and
a NULL input falls through to the final ``otherwise``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valuation band labels, from cheapest to dearest.
UNDERVALUED, FAIRLY_VALUED, OVERVALUED = "Undervalued", "Fairly Valued", "Overvalued"

# P/E histogram bucket labels, in bucket order.
PE_LOW, PE_MID, PE_HIGH, PE_VERY_HIGH = (
    "Low P/E (<10)",
    "Mid P/E (10-20)",
    "High P/E (20-40)",
    "Very High P/E (>40)",
)

# Three-state moving-average cross labels (long form and short form).
GOLDEN_CROSS, DEATH_CROSS, NEUTRAL = "Golden Cross (Bullish)", "Death Cross (Bearish)", "Neutral"
BULLISH, BEARISH = "Bullish", "Bearish"


def valuation_band(pe: Column, cheap_below=15, dear_above=25) -> Column:
    """'Undervalued' below ``cheap_below``, 'Fairly Valued' within the closed
    band, 'Overvalued' above ``dear_above``. Negative P/E counts as cheap."""
    return (
        F.when(pe < cheap_below, UNDERVALUED)
        .when(pe <= dear_above, FAIRLY_VALUED)
        .otherwise(OVERVALUED)
    )


def pe_bucket(pe: Column, low=10, mid=20, high=40, null_label: str | None = None) -> Column:
    """Histogram bucket of a P/E. NULL lands in the last bucket unless
    ``null_label`` names a bucket of its own."""
    bucket = F.when(pe < low, PE_LOW).when(pe <= mid, PE_MID).when(pe <= high, PE_HIGH).otherwise(PE_VERY_HIGH)
    if null_label is None:
        return bucket
    return F.when(pe.isNull(), F.lit(null_label)).otherwise(bucket)


def three_state(fast: Column, slow: Column, up=GOLDEN_CROSS, down=DEATH_CROSS, flat=NEUTRAL) -> Column:
    """Compare two moving averages: up, down, or flat when equal or NULL."""
    return F.when(fast > slow, up).when(fast < slow, down).otherwise(flat)


def regime(value: Column, threshold, bull: str, bear: str, flat: str) -> Column:
    """Bull above +threshold, bear below -threshold, otherwise flat (NULL too)."""
    return F.when(value > threshold, bull).when(value < -threshold, bear).otherwise(flat)


def relative_label(value: Column, benchmark: Column) -> Column:
    """Cheaper than the benchmark is 'Undervalued', dearer 'Overvalued',
    equal or unknown 'Fairly Valued'."""
    return F.when(value < benchmark, UNDERVALUED).when(value > benchmark, OVERVALUED).otherwise(FAIRLY_VALUED)
