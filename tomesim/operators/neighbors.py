"""The distance matrix and what the lookup console does with it.

``matrix`` is ``(doc_id, neighbor_id, distance)`` with both directions of
every pair.  Nearest neighbours are chosen by distance (rounded, ties by
``neighbor_id``) but listed by key, as the console prints them, so a
listing position is not a rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomesim.functions.numeric import DISTANCE_DIGITS, round_distance


def symmetric_matrix(distances: DataFrame) -> DataFrame:
    """Mirror ``(doc_a, doc_b, distance)`` into both directions; a diagonal row stays single.

    The input is read once: each row becomes one or two rows through ``inline``.
    """
    a, b, d = F.col("doc_a"), F.col("doc_b"), F.col("distance")
    forward = F.struct(a.alias("doc_id"), b.alias("neighbor_id"), d.alias("distance"))
    backward = F.struct(b.alias("doc_id"), a.alias("neighbor_id"), d.alias("distance"))
    both = F.when(a == b, F.array(forward)).otherwise(F.array(forward, backward))
    return distances.select(F.inline(both))


def nearest_neighbors(matrix: DataFrame, k: int = 30, digits: int | None = DISTANCE_DIGITS) -> DataFrame:
    """``(doc_id, neighbor_id, distance, rank)``: the ``k`` closest other documents of each document.

    Order: distance rounded to ``digits`` (as it is for None), then ``neighbor_id``.  The filter
    on ``row_number`` lets Spark keep only ``k`` rows per key before the sort.
    """
    order = Window.partitionBy("doc_id").orderBy("distance", "neighbor_id")
    distance = F.col("distance") if digits is None else round_distance(F.col("distance"), digits)
    return (
        matrix.where(F.col("doc_id") != F.col("neighbor_id"))
        .select("doc_id", "neighbor_id", distance.alias("distance"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def neighbor_listing(neighbours: DataFrame) -> DataFrame:
    """``(doc_id, position, neighbor_id)``: chosen neighbours numbered by key, from 1."""
    order = Window.partitionBy("doc_id").orderBy("neighbor_id")
    return neighbours.select(
        "doc_id", F.row_number().over(order).cast("int").alias("position"), "neighbor_id"
    )


def changed_neighbors(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(doc_id, neighbor_id, change)``: pairs ``dropped`` from the old lists and ``added`` by the new ones.

    Each list names a pair once.  Pairs in both give no row, whatever their
    distances and ranks.  Both lists go through one shuffle.
    """
    pair = ["doc_id", "neighbor_id"]
    sides = old.select(*pair, F.lit(1).alias("side")).unionByName(new.select(*pair, F.lit(2).alias("side")))
    change = F.when(F.col("sides") == 1, "dropped").when(F.col("sides") == 2, "added")
    return sides.groupBy(*pair).agg(F.sum("side").alias("sides")).where("sides < 3").select(*pair, change.alias("change"))


def distance_lookup(matrix: DataFrame, query_ids: DataFrame) -> DataFrame:
    """Matrix rows of the requested documents (``query_ids.doc_id``), without the self row."""
    wanted = query_ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    return matrix.join(wanted, "doc_id", "left_semi").where(F.col("doc_id") != F.col("neighbor_id"))


def missing_documents(matrix: DataFrame, query_ids: DataFrame) -> DataFrame:
    """Distinct requested keys, nulls excluded, that name no document of ``matrix`` (or of any list of ``doc_id``)."""
    wanted = query_ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
    return wanted.join(matrix.select("doc_id"), "doc_id", "left_anti")


def document_catalog(matrix: DataFrame) -> DataFrame:
    """``(doc_id, n_docs)``: the distinct keys of ``matrix`` (or of any list of ``doc_id``) and their number, on every row."""
    keys = matrix.select("doc_id").distinct()
    return keys.withColumn("n_docs", keys.agg(F.count(F.lit(1))).scalar())
