"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradecast.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest ones.

    ``links`` has the columns ``a`` and ``b``. Every round ties all neighbours
    of a node to the smallest of them, first the larger ones, then the smaller
    ones, until each component is a star. The number of rounds grows with the
    logarithm of the longest path, and no node's neighbours are gathered.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = saved(edges.where("node > component").distinct(), "edges")
    before = None
    while before != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component") % (1 << 31))).first()):
        before = now
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        edges = (both.where("component > node").join(least, "node")
                 .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = edges.groupBy("node").agg(F.min("component").alias("least"))
        tied = edges.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("component")),
            F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("edge"))
        edges = saved(tied.select("edge.*").where("node > component").distinct(), "edges")
    return edges
