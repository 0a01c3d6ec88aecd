"""Connected components of a link table, by distributed label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (``a``, ``b``: long) can reach: ``node``, ``label``.

    Every round points the nodes at the smallest neighbour of the nodes they
    touch, so paths shrink by half or more and the rounds grow with the
    logarithm of a component's width.  Each round ends in a checkpoint.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = edges.checkpoint(), None
    while True:
        # Large star: the larger neighbours of a node point at its smallest one.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (both.join(low, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small star: a node and its smaller neighbours point at the smallest of them.
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(low, "a")
        edges = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(low.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        before = now
