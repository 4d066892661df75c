"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.storage import stored


def _hung_on_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_joined(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a")
    return (
        joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").union(least.select("a", F.col("least").alias("b")))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of node ids; direction, repeats and self-links
    do not matter. Returns ``node`` and ``component`` for every node with a
    link to another one. The two steps alternate until every component is a
    star around its smallest node, which takes a number of rounds that grows
    with the logarithm of the longest chain. Every group is reduced by
    partial aggregation, so a node with very many links is no single task's
    work.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    )
    edges = stored(edges, "links")
    state = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = tuple(row)
        edges = stored(_smaller_joined(_hung_on_smallest(edges).distinct()).distinct(), "links")
