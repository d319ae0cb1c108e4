"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): ``component`` is the least node that the links ``a``, ``b`` reach.

    Alternates two local contractions until nothing changes.  The first links each node's larger
    neighbours to its least neighbour, the second its smaller ones; both keep the components and
    turn each into a star around its least node, in few steps even for long chains.
    """
    def contracted(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("a"), F.least("a", "m").alias("m"))
        moved = both.join(least, "a")
        if larger:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                least.select("a", F.col("m").alias("b")))
        return moved.where(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    stars = written(links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(stars)
    while now != before:
        stars = written(contracted(contracted(stars, larger=True), larger=False), "links")
        before, now = now, state(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
