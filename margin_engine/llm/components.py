"""Connected components of a link table, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margin_engine.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("least"))
    moved = links.join(least, "b").filter("a > least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    return moved.union(least.select("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b with a < b); component is its smallest node.

    Large-star and small-star steps alternate until each component is a star.
    Their number grows with the logarithm of the longest path, and each result
    is stored, so no step repeats earlier ones.
    """
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    links, before = stored(links.select("a", "b"), "links"), None
    while (now := links.agg(*mark).first()) != before:
        links, before = stored(_small_star(_large_star(links)), "links"), now
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(links.select("a", "a").distinct())
