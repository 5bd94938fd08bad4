"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import new_folder, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) from rows of ``a`` and ``b``; only nodes with an edge.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node
    around it.  Edges never grow in number, and stars take the place of chains, so that the rounds
    needed grow with the logarithm of the longest path.  Neighbourhoods are reduced to a minimum
    inside each task first.  Every round is stored in the shared folder.
    """
    spark = edges.sparkSession
    folder = new_folder(spark, "components")
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{folder}/0")
    turn, before = 0, None
    while True:
        turn += 1
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        edges = stored(
            small.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(low.select("a", F.col("low").alias("b"))).distinct(), f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return roots.unionAll(roots.select(F.col("component").alias("node"), "component").distinct())
