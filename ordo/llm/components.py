"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordo.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a``, ``b``) with the smallest node it can reach.

    Alternates two steps until the edges no longer change: every node passes
    its larger neighbours to its smallest neighbour, then its smaller ones.
    The edges end as stars around the smallest node of each component. The
    number of rounds grows with the logarithm of the longest chain, and no
    step gathers the neighbours of a node in one place: each is an aggregate
    joined back on a struct key, which Spark may split when a node is hot.

    Returns ``node, component``, one row per node other than the component's
    smallest. Null ends and loops are ignored. The edges of each round are
    written to the session's checkpoint folder.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        edges = _to_smaller(_to_larger(edges)).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).select(F.struct("a").alias("k"), "m")
    moved = both.where("b > a").withColumn("k", F.struct("a")).join(smallest, "k")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.withColumn("k", F.struct("a")).join(smallest.select(F.struct("a").alias("k"), "m"), "k")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest).where("a <> b").distinct()
