"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _link_to_least_of_all(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    linked = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    return linked.distinct()


def _link_to_least_of_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return linked.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest node (b) of the component of each node (a), for all nodes but the smallest ones.

    ``edges`` has two columns a and b; loops and repeats are fine.  Each round links every
    node closer to the smallest of its component, and is written under ``folder``.
    """
    spark = edges.sparkSession
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        edges.write.mode("errorifexists").parquet(f"{folder}/round-{turn}")
        edges = spark.read.parquet(f"{folder}/round-{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges
        before, turn = state, turn + 1
        edges = _link_to_least_of_smaller(_link_to_least_of_all(edges))
