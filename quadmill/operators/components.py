"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadmill.session import materialize, run_folder


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    around = down.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return around.union(least).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) as rows (node, root): the smallest node each can reach; the root itself has no row.

    Self links are ignored and repeated links count once.  The number of rounds
    grows with the logarithm of the longest chain, and every round is stored, so
    a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    current = materialize(small_star(edges.toDF("a", "b")), f"{folder}/0")
    state, turn = None, 0
    while True:
        found = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if found == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, turn = found, turn + 1
        current = materialize(small_star(large_star(current)), f"{folder}/{turn}")
