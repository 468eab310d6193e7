"""Connected components of a large, sparse graph, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomesim.session import materialize


def _rank(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("id"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (columns ``a`` and ``b``): ``node`` and ``component``, the smallest node reachable.

    In each round every node merges into the neighbour that comes first in a fresh
    random order, so the graph shrinks by a constant part however long its chains are.
    """
    spark = links.sparkSession
    edges = materialize(spark, links.where("a <> b").select("a", "b").distinct(), "links")
    names = materialize(spark, edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("name", F.col("node")), "names")
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(_rank("b", turn)).alias("near"))
        first = materialize(spark, first.select(F.col("a").alias("old"), F.least("near", _rank("a", turn))["id"].alias("new")), "merges")
        names = names.join(first, F.col("name") == F.col("old"), "left").select("node", F.coalesce("new", "name").alias("name"))
        names = materialize(spark, names, "names")
        left = first.select(F.col("old").alias("a"), F.col("new").alias("a_new"))
        right = first.select(F.col("old").alias("b"), F.col("new").alias("b_new"))
        edges = edges.join(left, "a").join(right, "b").where("a_new <> b_new")
        edges = materialize(spark, edges.select(F.least("a_new", "b_new").alias("a"), F.greatest("a_new", "b_new").alias("b")).distinct(), "links")
        turn += 1
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return names.join(smallest, "name").select("node", "component")
