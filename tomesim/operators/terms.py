"""From text to term counts: tokenize, normalise and count.

Input is any DataFrame with ``doc_id`` and ``text`` (one or more rows per
document).  The key type of ``doc_id`` is the caller's: a normalised title
for book files, or the table's own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesim.functions.text import STRIP_PATTERN, normalize_token, terms_of, tokens_of


def tokenize(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc_id, token)``: one row per non-empty whitespace-delimited piece."""
    return docs.select("doc_id", F.explode(tokens_of(F.col(text_col))).alias("token"))


def normalize_terms(raw: DataFrame, strip_pattern: str = STRIP_PATTERN) -> DataFrame:
    """``(doc_id, term)``: tokens stripped by ``strip_pattern`` and lower-cased; empty ones dropped."""
    return raw.select("doc_id", normalize_token(F.col("token"), strip_pattern).alias("term")).where(
        F.col("term") != ""
    )


def document_terms(docs: DataFrame, strip_pattern: str = STRIP_PATTERN, text_col: str = "text") -> DataFrame:
    """``(doc_id, term)`` straight from text: :func:`tokenize` then :func:`normalize_terms`, fused."""
    return docs.select("doc_id", F.explode(terms_of(F.col(text_col), strip_pattern)).alias("term"))


def term_counts(terms: DataFrame) -> DataFrame:
    """``(doc_id, term, freq)``: occurrences of each term per document.

    A partial count runs before the shuffle, so a document or term that holds
    a large share of all tokens is combined map-side.
    """
    return terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("freq"))


def count_document_terms(docs: DataFrame, strip_pattern: str = STRIP_PATTERN, text_col: str = "text") -> DataFrame:
    """Term counts of a keyed text table: :func:`document_terms` then :func:`term_counts`."""
    return term_counts(document_terms(docs, strip_pattern, text_col))
