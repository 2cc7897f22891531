"""Connected components of a graph given by its links, in few rounds and without hot tasks' growth.

Alternating star contraction: each node's neighbours are hooked to its least
neighbour, first those above the node, then those below it.  The distance to
the least node of a component shrinks by a constant factor in every round, so
even one long chain ends after a number of rounds that grows with the
logarithm of its length.  Every step is a partial ``min`` and an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the least node it reaches) for every node with a link to another.

    ``a`` and ``b`` name the ends of a link, in either direction; links with a
    null end and links of a node to itself say nothing and are left out, so a
    node without other links has no row.  Repeated links are harmless.
    Each round is written below ``spark.checkpoint.dir``.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    state, number = None, 0
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
    edges = edges.distinct()
    while True:
        path = f"{folder}/{number}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state, number = now, number + 1
        edges = _hook_lower(_hook_higher(edges))


def _hook_higher(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the least node next to it, itself included."""
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (edges.withColumnRenamed("low", "node").join(least, "node", "left")
            .select("high", F.coalesce("least", "node").alias("low")).distinct())


def _hook_lower(edges: DataFrame) -> DataFrame:
    """Link every node, and its neighbours below, to the least of those neighbours."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    below = (edges.join(least, "high").where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return below.unionByName(least.withColumnRenamed("least", "low")).distinct()
