"""The shared terms that bring two books near each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomesim.operators.skew import salted_join
from tomesim.session import materialize


def shared_terms(pairs: DataFrame, weights: DataFrame, k: int = 5) -> DataFrame:
    """``(doc_id, neighbor_id, term, share, rank)``: the ``k`` terms that take most off the distance of each pair.

    The distance counts the terms of the pair's first book, the one with the
    smaller key.  A term's share is what it takes off the squared length of that
    book, as a part of it; shares that round to 0 or less are left out.  A pair
    listed in both directions is compared once.
    """
    listed = F.collect_set(F.struct("doc_id", "neighbor_id")).alias("listed")
    once = pairs.groupBy(F.least("doc_id", "neighbor_id").alias("first"), F.greatest("doc_id", "neighbor_id").alias("second")).agg(listed)
    once = materialize(pairs.sparkSession, once, "pairs")
    length = weights.groupBy(F.col("doc_id").alias("first")).agg(F.sum(F.col("weight") * F.col("weight")).alias("length"))
    x = weights.select(F.col("doc_id").alias("first"), "term", F.col("weight").alias("x"))
    y = weights.select(F.struct(F.col("doc_id").alias("second"), "term").alias("entry"), F.col("weight").alias("y"))
    ours = salted_join(once.select("first", "second"), x, "first", salt_by="second")
    both = salted_join(ours.select("first", "x", F.struct("second", "term").alias("entry")), y, "entry", salt_by="first").join(length, "first")
    x, y = F.col("x"), F.col("y")
    share = F.round((x * x - (x - y) * (x - y)) / F.col("length"), 6)
    shares = both.select("first", "entry.second", "entry.term", share.alias("share")).where("share > 0")
    order = Window.partitionBy("first", "second").orderBy(F.desc("share"), "term")
    top = shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(once, ["first", "second"]).select(F.explode("listed").alias("pair"), "term", "share", "rank").select("pair.*", "term", "share", "rank")
