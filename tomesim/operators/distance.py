"""Pairwise distances between document vectors, and nearest documents.

Two metrics:

* ``"one_sided"`` (default): for ``doc_a < doc_b`` in key order,
  ``sqrt(sum over the terms of doc_a of (w(a) - w(b))^2)``; terms found only
  in ``doc_b`` are ignored, and a ``doc_a`` with an empty vector has no
  distance as first member.  Not symmetric in its arguments.
* ``"euclidean"``: the plain Euclidean distance over the terms of both.

Two strategies give the same numbers:

* ``"tiled"`` (default): documents are hashed into blocks, stored as one row
  each, and every pair of blocks is one tile for a NumPy kernel (dense products
  for common terms, pair expansion for rare ones).  The tiles come from a
  Cartesian product that reads the stored blocks, so no vector is copied
  through a shuffle.  A block is bounded in documents and in weights, whatever
  the term distribution, and a common term never forms a skewed join key.
* ``"join"``: a Spark self-join of the weights on term, aggregated per pair
  and left-joined to the full pair list.  Simple and fully declarative; its
  cost grows with the square of each term's document frequency, so it suits
  small corpora and cross-checks.

Exact all-pairs work is quadratic in the number of documents under either
strategy; for much larger corpora restrict the query side or use
:mod:`tomesim.operators.approx`.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomesim.functions import numeric as _numeric
from tomesim.functions.numeric import DISTANCE_DIGITS, round_distance
from tomesim.operators import tiles as _tiles
from tomesim.operators.tiles import run_tiles
from tomesim.session import materialize

# The kernel travels to the Python workers by value, so executors need
# NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(_tiles)
cloudpickle.register_pickle_by_value(_numeric)

METRICS = ("one_sided", "euclidean")
STRATEGIES = ("tiled", "join")
# Documents per block of the tiled strategy: a tile holds two blocks, and its
# three pair matrices take 24 bytes per pair, about 50 MB at this size.
DEFAULT_BLOCK_DOCS = 1500
# Long documents make smaller blocks: the kernel takes about 100 bytes per weight.
BLOCK_WEIGHTS = 1_500_000
# Blocks are stored in so many files, or more where a file would hold more than
# so many weights.  A task meets two files, and merges what it finds in them.
BLOCK_FILES = 16
FILE_WEIGHTS = 4_000_000
# Tasks for each core when blocks meet, and the most partitions of blocks that a
# task takes from either side, which bounds the neighbours it keeps in memory.
TASKS_PER_CORE = 4
GROUPED_PARTITIONS = 4


def _check(metric: str, strategy: str) -> None:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")


def block_count(n_docs_upper_bound: int, block_docs: int = DEFAULT_BLOCK_DOCS) -> int:
    """Number of blocks for a corpus of at most ``n_docs_upper_bound`` documents."""
    return max(1, math.ceil(max(n_docs_upper_bound, 1) / block_docs))


def term_ids_are_exact(weights: DataFrame) -> bool:
    """Whether ``xxhash64(term)`` is one-to-one over the terms of ``weights``.

    With 64-bit hashes a collision needs billions of distinct terms to become
    likely; checking costs one aggregation over the vocabulary and lets the
    tiles carry 8-byte ids instead of strings.
    """
    vocab = weights.select("term").distinct().select(F.xxhash64("term").alias("tid"))
    row = vocab.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("tid").alias("k")).first()
    return row["n"] == row["k"]


def _vectors(weights: DataFrame, docs: DataFrame, hashed_terms: bool) -> DataFrame:
    """``(doc_id, terms, weights)``: each document's sparse vector as two aligned lists, empty ones kept.

    The vector travels as two lists (term ids, weights), so a tile is a few
    thousand rows however many terms its documents hold, and the kernel
    reads the lists from Arrow buffers without per-term objects.
    """
    term = F.xxhash64("term") if hashed_terms else F.col("term")
    entries = weights.groupBy("doc_id").agg(F.collect_list(F.struct(term.alias("t"), F.col("weight").alias("w"))).alias("e"))
    term_type = "array<bigint>" if hashed_terms else "array<string>"
    return docs.select("doc_id").join(entries, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.col("e.t"), F.array().cast(term_type)).alias("terms"),
        F.coalesce(F.col("e.w"), F.array().cast("array<double>")).alias("weights"),
    )


def stored_vectors(weights: DataFrame, docs: DataFrame) -> DataFrame:
    """The vectors of :func:`_vectors`, stored."""
    return materialize(weights.sparkSession, _vectors(weights, docs, term_ids_are_exact(weights)), "vectors")


def stored_blocks(weights: DataFrame, docs: DataFrame, blocks: int, n_weights: int, hashed_terms: bool) -> DataFrame:
    """``(file, blk, keys, sizes, terms, weights)``: one stored row per block of documents.

    The vectors of a block follow one another in ``terms`` and ``weights``, and
    ``sizes`` tells their lengths.  The weights are shuffled once, to the file of their block.
    """
    files = min(blocks, max(BLOCK_FILES, math.ceil(n_weights / FILE_WEIGHTS)))
    term = F.xxhash64("term") if hashed_terms else F.col("term")
    listed = docs.select("doc_id", F.lit(None).cast("bigint" if hashed_terms else "string").alias("t"), F.lit(None).cast("double").alias("w"))
    entries = weights.select("doc_id", term.alias("t"), F.col("weight").alias("w")).union(listed)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    dealt = entries.select("*", block.alias("blk")).withColumn("file", F.col("blk") % files).repartitionById(files, F.col("file"))
    entry = F.when(F.col("t").isNotNull(), F.struct("t", "w"))
    vectors = dealt.groupBy("file", "blk", "doc_id").agg(F.collect_list(entry).alias("v"))
    packed = vectors.groupBy("file", "blk").agg(F.collect_list(F.struct("doc_id", "v")).alias("m")).select(
        "file",
        "blk",
        F.col("m.doc_id").alias("keys"),
        F.transform("m.v", F.size).alias("sizes"),
        F.flatten(F.transform("m.v", lambda v: v["t"])).alias("terms"),
        F.flatten(F.transform("m.v", lambda v: v["w"])).alias("weights"),
    )
    return materialize(weights.sparkSession, packed, "blocks")


def block_pairs(left: DataFrame, right: DataFrame, once: bool = False) -> DataFrame:
    """Every stored block of ``left`` beside every one of ``right``, as ``a_*`` and ``b_*``.

    With ``once``, both are the same blocks and each unordered pair comes once,
    all pairs of two files in the same task.  A task meets many files of both
    sides: each document then has its nearest found by a few tasks, however many
    files there are, and what is shuffled to merge them grows with the documents only.
    """
    cores = left.sparkSession.sparkContext.defaultParallelism
    most = max(side.rdd.getNumPartitions() for side in (left, right))
    groups = max(math.ceil(math.sqrt(TASKS_PER_CORE * cores)), math.ceil(most / GROUPED_PARTITIONS))
    a, b = (side.select([F.col(c).alias(f"{name}_{c}") for c in side.columns]) for side, name in ((left, "a"), (right, "b")))
    a = a.coalesce(groups).hint("shuffle_replicate_nl")
    if not once:
        return a.crossJoin(b).coalesce(groups * groups)
    i, j = F.col("a_file"), F.col("b_file")
    met = a.join(b, F.when(i == j, F.col("a_blk") <= F.col("b_blk")).otherwise(((i + j) % 2 == 0) == (i < j)))
    return met.coalesce(groups * groups)


def _run_tiles(tiles, metric, mode, k, digits, first_type, key_type, new_texts=False):
    names = ("doc_a", "doc_b") if mode == "pairs" else ("doc_id", "neighbor_id")
    measure = T.StructField("units", T.LongType()) if mode.endswith("top_k") else T.StructField("distance", T.DoubleType())
    schema = T.StructType([*(T.StructField(n, t) for n, t in zip(names, (first_type, key_type))), measure])
    return tiles.mapInArrow(lambda batches: run_tiles(batches, metric, mode, k, digits, new_texts), schema)


def _tiled(weights, docs, metric, mode, k, blocks, digits):
    weights = materialize(weights.sparkSession, weights, "weights", together="term")
    n_weights = weights.count()
    blocks = max(blocks, math.ceil(n_weights / BLOCK_WEIGHTS))
    stored = stored_blocks(weights, docs, blocks, n_weights, term_ids_are_exact(weights))
    key_type = docs.schema["doc_id"].dataType
    return _run_tiles(block_pairs(stored, stored, once=True), metric, mode, k, digits, key_type, key_type)


def _query_tiles(asked: tuple, corpus: tuple, blocks: int | None, block_docs: int, hashed_terms: bool) -> DataFrame:
    """Tiles of a block of queries with a block of the corpus; each side has its stored weights and its documents.

    The cost is the queries times the corpus, and a tile is bounded however many queries there are.
    """
    sides = []
    for (weights, docs), least in ((asked, None), (corpus, blocks)):
        n_weights = weights.count()
        count = max(least or block_count(docs.count(), block_docs), math.ceil(n_weights / BLOCK_WEIGHTS))
        sides.append(stored_blocks(weights, docs, count, n_weights, hashed_terms))
    return block_pairs(*sides)


def _tiled_queries(weights, docs, queries, metric, mode, k, blocks, digits, block_docs):
    """Tiles of the corpus with its own documents named in ``queries.doc_id``."""
    spark = weights.sparkSession
    weights = materialize(spark, weights, "weights", together="term")
    asked = materialize(spark, docs.join(queries.select("doc_id").distinct(), "doc_id", "left_semi"), "asked")
    own = weights.join(asked, "doc_id", "left_semi")
    tiles = _query_tiles((own, asked), (weights, docs), blocks, block_docs, term_ids_are_exact(weights))
    key_type = docs.schema["doc_id"].dataType
    return _run_tiles(tiles, metric, mode, k, digits, key_type, key_type)


def _overlaps(weights: DataFrame) -> DataFrame:
    """Per pair ``doc_a < doc_b`` sharing a term: ``dot``, ``shared_sq_a``, ``shared_sq_b``."""
    a = weights.select(F.col("doc_id").alias("doc_a"), "term", F.col("weight").alias("w_a"))
    b = weights.select(F.col("doc_id").alias("doc_b"), "term", F.col("weight").alias("w_b"))
    return (
        a.join(b, "term")
        .where(F.col("doc_a") < F.col("doc_b"))
        .groupBy("doc_a", "doc_b")
        .agg(
            F.sum(F.col("w_a") * F.col("w_b")).alias("dot"),
            F.sum(F.col("w_a") * F.col("w_a")).alias("shared_sq_a"),
            F.sum(F.col("w_b") * F.col("w_b")).alias("shared_sq_b"),
        )
    )


def _joined_pairs(weights: DataFrame, docs: DataFrame, metric: str) -> DataFrame:
    from tomesim.operators.pairs import document_pairs
    from tomesim.operators.weights import document_norms

    norms = document_norms(weights, docs)
    na = norms.select(F.col("doc_id").alias("doc_a"), F.col("sq_norm").alias("sq_a"), F.col("nnz").alias("nnz_a"))
    nb = norms.select(F.col("doc_id").alias("doc_b"), F.col("sq_norm").alias("sq_b"))
    pairs = document_pairs(docs).where(F.col("doc_a") < F.col("doc_b"))
    joined = pairs.join(na, "doc_a").join(nb, "doc_b").join(_overlaps(weights), ["doc_a", "doc_b"], "left")
    dot = F.coalesce(F.col("dot"), F.lit(0.0))
    if metric == "one_sided":
        joined = joined.where(F.col("nnz_a") > 0)
        sq = F.col("sq_a") + F.coalesce(F.col("shared_sq_b"), F.lit(0.0)) - 2.0 * dot
    else:
        sq = F.col("sq_a") + F.col("sq_b") - 2.0 * dot
    return joined.select("doc_a", "doc_b", F.sqrt(F.greatest(sq, F.lit(0.0))).alias("distance"))


def pairwise_distances(
    weights: DataFrame,
    docs: DataFrame,
    metric: str = "one_sided",
    strategy: str = "tiled",
    blocks: int | None = None,
) -> DataFrame:
    """``(doc_a, doc_b, distance)``: the upper triangle plus a zero diagonal.

    ``docs`` lists every document (``doc_id``), including empty vectors.
    ``blocks`` sets the tiling; by default it comes from a count of ``docs``.
    """
    _check(metric, strategy)
    diagonal = docs.select(F.col("doc_id").alias("doc_a"), F.col("doc_id").alias("doc_b"), F.lit(0.0).alias("distance"))
    if strategy == "join":
        off = _joined_pairs(weights, docs, metric)
    else:
        if blocks is None:
            blocks = block_count(docs.count())
        off = _tiled(weights, docs, metric, "pairs", 0, blocks, DISTANCE_DIGITS)
    return diagonal.unionByName(off)


def rank_neighbors(candidates: DataFrame, k: int, digits: int = DISTANCE_DIGITS) -> DataFrame:
    """Per ``doc_id``, the ``k`` best candidates by rounded distance then ``neighbor_id``, ranked from 1."""
    order = Window.partitionBy("doc_id").orderBy("distance", "neighbor_id")
    return (
        candidates.select("doc_id", "neighbor_id", round_distance(F.col("distance"), digits).alias("distance"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )


def nearest_documents(
    weights: DataFrame,
    docs: DataFrame,
    k: int = 30,
    metric: str = "one_sided",
    strategy: str = "tiled",
    blocks: int | None = None,
    digits: int = DISTANCE_DIGITS,
) -> DataFrame:
    """``(doc_id, neighbor_id, distance, rank)``: each document's ``k`` nearest others.

    The tiled strategy keeps each document's best ``k`` per task under the
    final order (rounded distance, then ``neighbor_id``) and merges the tasks
    with one ranking window, which is exact.  Pairs without a distance (under
    ``one_sided``, an empty first member) never appear.
    """
    _check(metric, strategy)
    if strategy == "join":
        from tomesim.operators.neighbors import nearest_neighbors, symmetric_matrix

        distances = pairwise_distances(weights, docs, metric, "join")
        return nearest_neighbors(symmetric_matrix(distances), k, digits)
    if blocks is None:
        blocks = block_count(docs.count())
    candidates = _tiled(weights, docs, metric, "top_k", k, blocks, digits)
    return _ranked(candidates, k, digits)


def _ranked(candidates: DataFrame, k: int, digits: int) -> DataFrame:
    """The ``k`` best of the candidates of all tasks, whose distances come in units of the last decimal."""
    order = Window.partitionBy("doc_id").orderBy("units", "neighbor_id")
    best = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("doc_id", "neighbor_id", (F.col("units") / F.lit(float(10**digits))).alias("distance"), "rank")


def nearest_for_queries(
    weights: DataFrame,
    docs: DataFrame,
    queries: DataFrame,
    k: int = 30,
    metric: str = "one_sided",
    blocks: int | None = None,
    digits: int = DISTANCE_DIGITS,
    block_docs: int = DEFAULT_BLOCK_DOCS,
) -> DataFrame:
    """``(doc_id, neighbor_id, distance, rank)`` for the documents listed in ``queries.doc_id`` only.

    Equal to the rows of :func:`nearest_documents` for those documents, at
    the cost of the queries times the corpus: both are cut into blocks, and
    each block of queries meets each block of the corpus in one tile.
    """
    _check(metric, "tiled")
    return _ranked(_tiled_queries(weights, docs, queries, metric, "query_top_k", k, blocks, digits, block_docs), k, digits)


def distances_for_queries(
    weights: DataFrame, docs: DataFrame, queries: DataFrame, metric: str = "one_sided", block_docs: int = DEFAULT_BLOCK_DOCS
) -> DataFrame:
    """``(doc_id, neighbor_id, distance)``: the rows of the mirrored distance matrix for ``queries.doc_id``, without the diagonal."""
    _check(metric, "tiled")
    return _tiled_queries(weights, docs, queries, metric, "query_pairs", 0, None, DISTANCE_DIGITS, block_docs)


def nearest_for_new_texts(
    new_weights: DataFrame,
    weights: DataFrame,
    docs: DataFrame,
    k: int = 30,
    digits: int = DISTANCE_DIGITS,
    block_docs: int = DEFAULT_BLOCK_DOCS,
) -> DataFrame:
    """``(query_id, doc_id, distance, rank)``: the ``k`` documents nearest to each text from outside the corpus.

    ``new_weights`` has ``(query_id, term, weight)`` with the corpus's own
    term weights.  The distance sums over the terms of the new text, so it is
    the one-sided distance with that text first; the corpus stays as it is.
    """
    spark = weights.sparkSession
    new_weights, weights = materialize(spark, new_weights, "new-weights", together="term"), materialize(spark, weights, "weights", together="term")
    hashed = term_ids_are_exact(weights.select("term").union(new_weights.select("term")))
    asked = new_weights.withColumnRenamed("query_id", "doc_id")
    tiles = _query_tiles((asked, asked.select("doc_id").distinct()), (weights, docs), None, block_docs, hashed)
    types = (new_weights.schema["query_id"].dataType, docs.schema["doc_id"].dataType)
    near = _run_tiles(tiles, "one_sided", "query_top_k", k, digits, *types, new_texts=True)
    return _ranked(near, k, digits).select(F.col("doc_id").alias("query_id"), F.col("neighbor_id").alias("doc_id"), "distance", "rank")
