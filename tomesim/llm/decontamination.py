"""Documents that hold benchmark items, found by their shingles and compared in item-sized windows.

An exact join on shingles finds the candidates: a window is laid over a document
where enough of its shingles line up with those of an item.  Window and item also
get SimHash fingerprints, and pairs whose fingerprints differ in more bits than the
radius are left out.  The rest is verified by the exact similarity of the shingles,
each weighted by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 20, 3
RADIUS = BLOCKS - 1
#: Up to so many item shingles (24 bytes each) are sent to every executor; more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased words between ASCII white space; a blank text has one empty word."""
    return F.split(F.trim(F.translate(F.lower(text), "\t\n\x0b\f\r", "     ")), " +")


def _runs(tokens: Column) -> Column:
    """The ``SHINGLE`` words from each position on, with nulls past the end."""
    return F.arrays_zip(*[F.slice(tokens, k + 1, F.greatest(F.size(tokens), F.lit(1))) for k in range(SHINGLE)])


def _positioned_shingles(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per shingle of ``rows.words``: the kept columns, ``at`` and ``shingle``."""
    runs = rows.select(*keep, F.posexplode(_runs(F.col("words"))).alias("at", "run"))
    parts = [F.col("run").getField(str(k)) for k in range(SHINGLE)]
    return runs.where(parts[-1].isNotNull()).select(*keep, "at", F.xxhash64(*parts).alias("shingle"))


def _with_weighted_set(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the shingles of ``words`` as column ``name``, repeats told apart by number, so that sets of them compare weighted."""
    runs = F.filter(_runs(F.col("words")), lambda r: r.getField(str(SHINGLE - 1)).isNotNull())
    hashed = rows.withColumn("words", F.transform(runs, lambda r: F.xxhash64(r)))
    earlier = lambda h, i: F.size(F.filter(F.slice("words", 1, i), lambda x: x == h))
    return hashed.withColumn("words", F.transform("words", lambda h, i: F.xxhash64(h, earlier(h, i)))).withColumnRenamed("words", name)


def _fingerprint(shingles: Column) -> Column:
    """SimHash of a set of shingles, as ``BLOCKS`` numbers of ``BLOCK_BITS`` bits."""

    def bit(b: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, h: n + 1 - 2 * F.getbit(h, b).cast("int"))
        return (votes < 0).cast("int")

    return F.transform(
        F.sequence(F.lit(0), F.lit(BLOCKS - 1)),
        lambda k: sum((bit(k * BLOCK_BITS + j) * (1 << j) for j in range(1, BLOCK_BITS)), bit(k * BLOCK_BITS)),
    )


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it: id, item, ``similarity`` and ``start_word``.

    Items of fewer than five words are too short to prove anything and are never
    found, nor is anything in null or blank texts.  Rows of ``docs`` that share an
    id (or have none) count as one document.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("words")).where(F.size("words") >= SHINGLE)
    wanted = wanted.withColumn("text_key", F.xxhash64("words")).distinct()
    anchors = _positioned_shingles(wanted.withColumn("size", F.size("words")), "item", "text_key", "size")
    anchors = materialize(spark, anchors.withColumnRenamed("at", "item_at"), "item-shingles")
    small = anchors.count() <= BROADCAST_SHINGLES
    texts = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    met = _positioned_shingles(texts, "id").join(F.broadcast(anchors) if small else anchors, "shingle")
    windows = met.groupBy("id", "item", "text_key", "size", (F.col("at") - F.col("item_at")).alias("start")).agg(F.count("*").alias("aligned"))
    # A similar window lacks at most `lost` of the item's shingles, and each gap among them costs four or more.
    full = F.col("size") - SHINGLE + 1
    lost = full * (1 - similarity) / (1 + similarity)
    windows = materialize(spark, windows.where(F.col("aligned") >= F.floor((full - lost) / (lost / (SHINGLE - 1) + 1))), "windows")

    cut = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("size") + F.least("start", F.lit(0)))
    # Only texts with a window are split into words again, each once.
    raw = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    raw = materialize(spark, raw.join(windows.select("id").distinct(), F.col("doc").eqNullSafe(F.col("id")), "left_semi"), "texts-met")
    window = raw.select("doc", words(F.col("text")).alias("words")).join(windows, F.col("doc").eqNullSafe(F.col("id")))
    window = window.select("id", "item", "text_key", "start", cut.alias("words"))
    window = materialize(spark, window.where(F.size("words") >= SHINGLE), "windows")
    window = materialize(spark, _with_weighted_set(window, "found"), "window-shingles")
    sought = materialize(spark, _with_weighted_set(wanted.select("text_key", "words").distinct(), "sought"), "item-sets")
    left = window.withColumn("found_print", _fingerprint(F.col("found"))).select("*", F.posexplode("found_print").alias("block", "value"))
    right = sought.withColumn("sought_print", _fingerprint(F.col("sought")))
    pairs = left.join(right.select("*", F.posexplode("sought_print").alias("block", "value")), ["text_key", "block", "value"])
    differing = F.aggregate(F.zip_with("found_print", "sought_print", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    alike = F.size(F.array_intersect("found", "sought")) / F.size(F.array_union("found", "sought"))
    near = pairs.where(differing <= RADIUS).select("id", "item", "start", alike.alias("similarity")).where(F.col("similarity") >= similarity)
    best = near.groupBy("id", "item").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", F.greatest(-F.col("best.back"), F.lit(0)).alias("start_word"))


def drop_contaminated(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``, all columns, without the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, items, similarity, id_col, text_col).select(F.col(id_col).alias("found_id")).distinct()
    found = materialize(docs.sparkSession, found, "contaminated")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(found, F.col("doc")[id_col].eqNullSafe(F.col("found_id")), "left_anti").select("doc.*")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how similar the passage is."""
    return find_benchmark_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
