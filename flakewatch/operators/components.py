"""Connected components of a link table, as repeated joins and minimum aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flakewatch.session import checkpoint_dir


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``(u, v)`` with the smallest node next to or equal to ``u``."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Every linked node with the smallest node reachable from it: columns ``node``, ``component``.

    Alternates two star steps until the edges no longer change: first every node hands its
    larger neighbours to its smallest neighbour, then its smaller ones. The number of rounds
    grows with the logarithm of the longest chain. No node's neighbours are ever gathered:
    a node with very many links is pre-aggregated before the shuffle and its rows can be split.
    Null ends and self-links are ignored.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u <> v").distinct()
        small = _with_smallest(down)
        edges = (
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        after = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if after == before:
            break
        before = after
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
