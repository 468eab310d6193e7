"""Removal of boilerplate lines: those that a large share of a site's pages hold.

A line's share is the number of the site's pages that hold it over the pages of
the site.  Only hashes of lines are grouped, once per page; a site has at most
(lines per page / ratio) lines above the ratio, so the list that each site
gets stays short, whatever the size of the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.session import materialize

RATIO = 0.1
#: Different texts that must hold a line; fewer may be edited copies of one page.
MIN_TEXTS = 5


def line_keys(text: Column) -> Column:
    """Hashes of a text's lines without surrounding white space; null for blank lines."""
    return F.transform(F.split(text, "\n"), _line_key)


def _line_key(line: Column) -> Column:
    bare = F.trim(F.translate(line, "\t\r\x0b\x0c", "    "))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, host_col: str, text_col: str, ratio: float = RATIO, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Per site (``host``, null for pages without one), the hashes of its lines above the ratio."""
    pages = docs.select(F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    lines = pages.select("host", F.xxhash64("text").alias("page"), F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line")).where("line IS NOT NULL")
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.count_distinct("page").alias("texts")).where(F.col("texts") >= min_texts)
    sites = pages.groupBy(F.col("host").alias("site")).agg(F.count("*").alias("pages"))
    common = counts.join(sites, F.col("host").eqNullSafe(F.col("site"))).where(F.col("n") > ratio * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate_lines(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = RATIO, min_texts: int = MIN_TEXTS, count_col: str | None = None
) -> DataFrame:
    """``docs`` with the boilerplate lines of each page's site cut from its text.

    A line goes if more than ``ratio`` of the site's pages hold it, among them at
    least ``min_texts`` different texts; so a site of fewer pages keeps its lines.  Every row and column stays; other lines keep
    their text and order, blank lines too; a null text stays null, and pages
    without a host form one site.  ``count_col`` names an extra column for the
    number of lines cut.
    """
    # Stored, the short lists have a known size, by which Spark chooses between broadcast and shuffle.
    sites = materialize(docs.sparkSession, boilerplate_lines(docs, host_col, text_col, ratio, min_texts), "site-lines")
    page = docs.select(F.struct("*").alias("page"))
    joined = page.join(sites, F.col("page")[host_col].eqNullSafe(F.col("host")), "left")
    text = F.col("page")[text_col]
    split = F.split(text, "\n")
    kept = F.filter(split, lambda line: ~F.coalesce(F.array_contains(F.col("lines"), _line_key(line)), F.lit(False)))
    joined = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    cut = F.when(F.col("kept").isNull(), text).otherwise(F.array_join("kept", "\n"))
    columns = [cut.alias(c) if c == text_col else F.col("page")[c].alias(c) for c in docs.columns]
    if count_col:
        columns.append(F.when(F.col("kept").isNull(), 0).otherwise(F.size(split) - F.size("kept")).cast("long").alias(count_col))
    return joined.select(columns)


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than a tenth of its documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, count_col="n_removed_lines").select("doc_id", "n_removed_lines", "text")
