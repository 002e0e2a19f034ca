"""Connected components of a link table, by alternating star contractions.

Each round hangs the larger neighbours of a node, then its smaller ones, from
the smallest node that it knows. Links stay at most as many as they were, and
the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` to the smallest node around ``a``."""
    least = stored(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "components/least")
    hung = pairs.join(least, "a")
    if larger:
        links = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        links = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return links.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of ids, in any direction, repeats allowed. Returns
    ``node`` and ``component`` for all nodes but those that are the smallest of
    their component. Links with a null side or from a node to itself are void.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now = stored(now.where("a <> b").distinct(), "components/links")
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        now = stored(_hang(both, larger=True), "components/links")
        now = stored(_hang(now, larger=False), "components/links")
        # The same links again: nothing is left to contract.
        seen = tuple(now.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
