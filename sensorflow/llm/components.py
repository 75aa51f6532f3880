"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.settings import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b`` longs),
    where ``component`` is the smallest node connected to it.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    every node's neighbours are re-linked to the smallest of them, which never
    adds links and ends in one star per component.  Smallest neighbours are
    found by partial aggregation and joined back, so a node with very many
    links is not gathered in one task.  Each pass is checkpointed.  Links of a
    node to itself and null ends are ignored.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    stars = materialize(links.where("a != b").select(larger.alias("a"), smaller.alias("b")).distinct())
    state = None
    while (after := _signature(stars)) != state:
        state = after
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = materialize(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
