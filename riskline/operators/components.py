"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.sources.tables import shuffled, stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to by a chain of edges.

    ``edges`` has columns ``a`` and ``b``; nodes without an edge to another
    node are left out. Each round hangs larger neighbours, then smaller ones,
    on the smallest neighbour (star contraction), so rounds grow with the
    logarithm of the longest chain. Minima are pre-aggregated and no task
    holds a node's neighbours.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        for larger in (True, False):
            low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
            if larger:
                edges = edges.join(shuffled(low), F.col("b") == F.col("node"), "left").select(
                    "a", F.coalesce("low", "b").alias("b")).distinct()
            else:
                edges = (edges.join(shuffled(low), F.col("a") == F.col("node")).where("b <> low")
                         .select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .union(low.select("node", "low")).distinct())
            edges = stored(edges, "edges")
