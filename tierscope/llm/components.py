"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.tables import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For links (u, v), every neighbour v of u and u itself beside the least of them."""
    least = links.groupBy(F.col("u").alias("of")).agg(F.least(F.min("v"), F.col("of")).alias("least"))
    return links.join(least, F.col("u") == F.col("of")).select("u", "v", "least")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots; a root is its component's smallest node.

    Links are redrawn in turns to the least neighbour, first from larger
    neighbours and then from smaller ones, until every node hangs on its root.
    The number of turns grows with the logarithm of a component's size, and no
    task holds a component.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _least_neighbour(large)
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v")).where("u <> v").distinct()
        now = stored(small, "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        mark = seen
