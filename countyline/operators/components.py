"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node of the edges (``a``, ``b``) by the least node that it is connected to.

    Returns one row (``node``, ``component``) per node that has an edge to another one.  Every
    round links each node's larger neighbours, then its smaller ones, to the least node around it,
    so that paths shrink by a factor per round however long they are.  It is done when every node
    has one edge to a node that has none to a smaller one.  Rounds are written to the shared folder.
    """
    edges = edges.filter("a is not null and b is not null and a != b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "components")
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up"))
        ends = ends.unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
        open_nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter("down > 1 or (down = 1 and up = 1)")
        if open_nodes.agg(F.count("*")).first()[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
