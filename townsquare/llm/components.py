"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from townsquare.llm import texts


def _pointed(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller id, once each."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest id around that node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return _pointed(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(edges.join(least, "a").select("a", F.col("least").alias("b"))))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return _pointed(edges.join(least, "a").select("b", F.col("least").alias("a")).unionByName(least.select("a", F.col("least").alias("b"))))


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """(id, component) for every node of `edges` (a, b), where component is the smallest id reachable.

    Each round is written to the shared checkpoint folder, so a lost executor costs one round at
    most. The number of rounds grows with the logarithm of the longest path. No node's neighbours
    are gathered in one place; adaptive execution splits the joins of nodes with many.
    """
    spark = edges.sparkSession
    state = lambda frame: frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    current = texts.stored(spark, _pointed(edges), label)
    before = state(current)
    while True:
        current = texts.stored(spark, _small_star(_large_star(current)), label)
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
