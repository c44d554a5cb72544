"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.sources.workspace import Workspace


def components(work: Workspace, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``edges`` (longs ``a``, ``b``).

    Each round hangs every node's larger neighbours, then its smaller ones, under the smallest
    node it knows, until all edges are stars; that takes about log2 of the longest path.
    Minima are combined before the shuffle, so a node with many edges is no hot spot. Only
    node numbers move, and each round is written, so nothing is recomputed after a loss.
    """

    def sign(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = work.keep(edges.where("a <> b").select(larger, smaller).distinct())
    state = sign(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outer = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        outer = work.keep(outer)
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = work.keep(inner.unionByName(least.withColumnRenamed("m", "b")).distinct())
        state, before = sign(stars), state
        if state == before:
            break
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
