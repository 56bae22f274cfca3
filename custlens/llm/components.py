"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node is connected to.

    ``links`` has columns ``a`` and ``b``. Alternates two steps until nothing changes: each
    node's larger neighbours are linked to its smallest one, then its smaller neighbours
    are. The number of rounds grows with the logarithm of the longest chain. Smallest
    neighbours are found by aggregation and joined back, so a node with very many links
    is never gathered in one task. Nodes without a link to another node have no row.
    """

    def towards_smallest(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b), b a neighbour of a: link each b, and a itself, to the smallest."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()

    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = stored(ordered(links), "links"), None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = stored(towards_smallest(large.where("a > b").distinct()), "links")
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
