"""Term statistics and TF-IDF weights.

Definitions (default options):

* ``tf(t, d) = freq(t, d) / M`` with ``M`` the largest count of any term in
  any document (``tf_scope="corpus"``) or in ``d`` itself (``"document"``);
* ``idf(t) = log2(N / df(t))``, unsmoothed, with ``N`` the documents that
  have at least one term;
* ``w(t, d) = tf * idf``; zero weights (terms found in every document) are
  dropped, and vectors are not length-normalised.

Corpus-wide values (``M``, ``N``) enter as scalar subqueries, so they are
computed once and never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TF_SCOPES = ("corpus", "document")


def _check_scope(tf_scope: str) -> None:
    if tf_scope not in TF_SCOPES:
        raise ValueError(f"tf_scope must be one of {TF_SCOPES}, not {tf_scope!r}")


def max_frequency(counts: DataFrame, tf_scope: str = "corpus") -> DataFrame:
    """The TF denominator: one row ``(max_freq)``, or ``(doc_id, max_freq)`` per document."""
    _check_scope(tf_scope)
    if tf_scope == "corpus":
        return counts.agg(F.max("freq").alias("max_freq"))
    return counts.groupBy("doc_id").agg(F.max("freq").alias("max_freq"))


def term_frequency(counts: DataFrame, tf_scope: str = "corpus") -> DataFrame:
    """Counts plus ``max_freq`` and ``tf = freq / max_freq``."""
    _check_scope(tf_scope)
    if tf_scope == "corpus":
        with_max = counts.withColumn("max_freq", max_frequency(counts).scalar())
    else:
        # Aggregate then join, so a document holding a large share of all rows
        # is combined map-side and its join partition can be split by AQE.
        with_max = counts.join(max_frequency(counts, "document"), "doc_id")
    return with_max.select(
        "doc_id",
        "term",
        "freq",
        "max_freq",
        (F.col("freq").cast("double") / F.col("max_freq")).alias("tf"),
    )


# The statistics below count rows of ``counts`` through its ``freq`` column
# (never null, at least 1).  Referring to ``freq`` keeps the counting
# aggregate of every branch identical, so Spark computes the counts once and
# reuses its shuffle output for the maximum, the document frequencies and
# the corpus size instead of re-tokenising the text for each.


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(term, df)``: documents containing each term (one counts row per document and term)."""
    return counts.groupBy("term").agg(F.count("freq").alias("df"))


def corpus_size(counts: DataFrame) -> DataFrame:
    """One row ``(n_docs)``: distinct documents with at least one term; 0 for an empty corpus."""
    per_doc = counts.groupBy("doc_id").agg(F.max("freq").alias("top"))
    return per_doc.agg(F.count("top").alias("n_docs"))


def inverse_document_frequency(counts: DataFrame) -> DataFrame:
    """``(term, df, idf)`` with ``idf = log2(n_docs / df)``."""
    n_docs = corpus_size(counts).scalar()
    return document_frequency(counts).select(
        "term", "df", F.log2(n_docs.cast("double") / F.col("df")).alias("idf")
    )


def tfidf(tf: DataFrame, term_stats: DataFrame) -> DataFrame:
    """``(doc_id, term, weight)``: ``tf * idf``, zero weights dropped.

    The zero-weight terms are removed from the statistics side before the
    join, so they never reach the shuffle of the large side.  The statistics
    grow with the vocabulary, so neither side is broadcast: both are
    partitioned by term and each task builds a hash table from its share of
    the statistics.  A term in very many documents makes one large partition
    of ``tf``, which adaptive execution splits.
    """
    stats = term_stats.where(F.col("idf") != 0).select("term", "idf").hint("shuffle_hash")
    return tf.join(stats, "term").select("doc_id", "term", (F.col("tf") * F.col("idf")).alias("weight"))


def tfidf_weights(counts: DataFrame, tf_scope: str = "corpus") -> DataFrame:
    """Weights straight from counts: :func:`term_frequency`, :func:`inverse_document_frequency`, :func:`tfidf`."""
    return tfidf(term_frequency(counts, tf_scope), inverse_document_frequency(counts))


def document_list(counts: DataFrame) -> DataFrame:
    """``(doc_id)``: every document with a term, including those whose vector is empty."""
    return counts.groupBy("doc_id").agg(F.max("freq").alias("top")).where(F.col("top") > 0).select("doc_id")


def document_vectors(weights: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, vector map<term, weight>)`` for every document of ``docs``; empty vectors kept as ``{}``."""
    vectors = weights.groupBy("doc_id").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("term", "weight")))).alias("vector")
    )
    empty = F.create_map().cast(vectors.schema["vector"].dataType)
    return docs.select("doc_id").join(vectors, "doc_id", "left").select(
        "doc_id", F.coalesce(F.col("vector"), empty).alias("vector")
    )


def inverted_index(tf: DataFrame) -> DataFrame:
    """``(term, postings)``: per term the sorted array of ``(doc_id, freq, max_freq)``."""
    return tf.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "freq", "max_freq"))).alias("postings")
    )


def document_norms(weights: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, sq_norm, nnz)``: squared vector length and number of weighted terms."""
    norms = weights.groupBy("doc_id").agg(
        F.sum(F.col("weight") * F.col("weight")).alias("sq_norm"), F.count(F.lit(1)).alias("nnz")
    )
    return docs.select("doc_id").join(norms, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.col("sq_norm"), F.lit(0.0)).alias("sq_norm"),
        F.coalesce(F.col("nnz"), F.lit(0)).cast("bigint").alias("nnz"),
    )


def weights_from_vectors(vectors: DataFrame) -> DataFrame:
    """``(doc_id, term, weight)`` from stored vectors; empty vectors give no rows."""
    return vectors.select("doc_id", F.explode("vector").alias("term", "weight"))
