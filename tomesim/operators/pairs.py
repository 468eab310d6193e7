"""Pair lists and term alignment between documents."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesim.operators.distance import block_count, stored_blocks
from tomesim.operators.tiles import aligned_terms
from tomesim.session import materialize

# Documents per block when pairs are enumerated tile by tile.
PAIR_BLOCK_DOCS = 2000
# Blocks of documents whose terms are lined up together: at least so many, and of so many weights at most on average.
ALIGN_BLOCKS = 8
ALIGN_WEIGHTS = 1_000_000


def document_pairs(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """``(doc_a, doc_b)`` for every ``doc_a <= doc_b``: each unordered pair once, plus self-pairs.

    Documents are hashed into blocks and each pair of blocks is one equi-join
    key, so every join group is bounded by two blocks rather than the corpus.
    """
    if blocks is None:
        blocks = block_count(docs.count(), PAIR_BLOCK_DOCS)
    ids = docs.select("doc_id").distinct().withColumn(
        "blk", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    )
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = ids.select(F.col("doc_id").alias("x"), "blk", others.alias("other")).select(
        "x", F.least("blk", "other").alias("ti"), F.greatest("blk", "other").alias("tj"), F.col("blk").alias("bx")
    )
    right = left.select(F.col("x").alias("y"), "ti", "tj", F.col("bx").alias("by"))
    # In tile (i, j) with i < j a pair meets once with x from block i and y
    # from block j; in tile (i, i) both come from block i.
    joined = left.join(right, ["ti", "tj"]).where(
        ((F.col("ti") == F.col("tj")) | ((F.col("bx") == F.col("ti")) & (F.col("by") == F.col("tj"))))
    )
    return joined.where(
        (F.col("ti") != F.col("tj")) | (F.col("x") <= F.col("y"))
    ).select(F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"))


def align_terms(pairs: DataFrame, weights: DataFrame, metric: str = "one_sided") -> DataFrame:
    """``(doc_a, doc_b, term, weight_a, weight_b)`` for every pair ``doc_a < doc_b``.

    ``one_sided`` lines up the terms of ``doc_a`` with ``doc_b``'s weights;
    ``euclidean`` uses the union of both documents' terms.  A missing weight
    is 0.0.

    The pairs of two blocks of documents meet the vectors of those blocks, and
    the terms are lined up there, so the many rows of the result are never shuffled.
    """
    if metric not in ("one_sided", "euclidean"):
        raise ValueError(f"unknown metric {metric!r}")
    weights = materialize(weights.sparkSession, weights, "weights")
    n_weights = weights.count()
    blocks = max(ALIGN_BLOCKS, math.ceil(n_weights / ALIGN_WEIGHTS))
    stored = stored_blocks(weights, weights.select("doc_id").distinct(), blocks, n_weights, False).drop("file")
    a, b = (stored.select([F.col(c).alias(f"{name}_{c}") for c in stored.columns]) for name in "ab")
    block_a, block_b = (F.pmod(F.xxhash64(c), F.lit(blocks)).cast("int").alias(f"{c[-1]}_blk") for c in ("doc_a", "doc_b"))
    listed = pairs.where(F.col("doc_a") < F.col("doc_b")).select(block_a, block_b, F.struct("doc_a", "doc_b").alias("pair"))
    listed = listed.groupBy("a_blk", "b_blk").agg(F.collect_list("pair").alias("pairs"))
    listed = listed.select("a_blk", "b_blk", F.col("pairs.doc_a").alias("first"), F.col("pairs.doc_b").alias("second"))
    tiles = listed.join(a, "a_blk", "left").join(b, "b_blk", "left")
    key = pairs.schema["doc_a"].dataType.simpleString()
    schema = f"doc_a {key}, doc_b {key}, term string, weight_a double, weight_b double"
    return tiles.mapInArrow(lambda batches: aligned_terms(batches, metric == "euclidean"), schema)
