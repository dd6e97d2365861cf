"""Connected components of a link table, by minimum neighbours, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Links have no direction; loops, repeats and nulls are ignored. Each round hangs the larger
    neighbours of a node on its smallest one, then the smaller ones, until every node hangs directly
    on its component's smallest. The number of rounds grows with the logarithm of the longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    # a finished component is a star: no node that others hang on hangs on one itself, or on two
    while not (edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty()):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # stored, so that the join can split a node with very many neighbours
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")), "minimum")
        down = stored(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "larger")
        hung = down.join(down.groupBy("a").agg(F.min("b").alias("low")), "a")
        edges = stored(hung.select("a", F.col("low").alias("b")).union(hung.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
