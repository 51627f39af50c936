"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelake.llm.work import stored


def _minimum(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the least node among each a and its b's as ``low``."""
    lows = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(lows, "a")


def _settled(edges: DataFrame) -> bool:
    """Whether each node ``a`` has one ``b``, which points nowhere itself."""
    ends = edges.select("a", F.lit(1).alias("out"), F.lit(0).alias("into")).union(edges.select("b", F.lit(0), F.lit(1)))
    unsettled = ends.groupBy("a").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out > 1 OR out = 1 AND into = 1")
    return unsettled.isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that it is connected with, for all nodes in ``links`` (a, b).

    Every round points the greater neighbours of each node to its least
    neighbour, then the lesser ones, until all point to their root. Rounds grow with
    the logarithm of the longest chain. Nodes with countless links are handled
    by partial minima and joins that Spark can split.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = _minimum(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lesser = _minimum(greater)
        edges = stored(lesser.select("b", "low").union(lesser.select("a", "low")).toDF("a", "b").where("a > b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
