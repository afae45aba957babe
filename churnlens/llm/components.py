"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.store import written


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node (``node``) that has an edge, with the smallest node it can reach (``component``).

    Both steps link neighbours to the smallest node they share; they need about
    log^2 n rounds, however long the chains. Every round is written, so a lost
    executor repeats one round at most.
    """
    pair = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links = written(edges.where(F.col(a) != F.col(b)).select(*pair).distinct(), "component-links")
    before = None
    while (state := _state(links)) != before:
        before = state
        links = written(_small_star(_large_star(links)), "component-links")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
