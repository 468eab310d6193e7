"""Jobs over the shelf of plain-text book files (the ``book_files`` fetch log).

Every job starts from the current files (the latest fetch of each path),
splits them into lines, applies the header rules to find titles and bodies,
and counts normalised terms per title.  Document keys are normalised titles
and compare in binary string order.  The weighting is corpus-scaled TF times
unsmoothed IDF, and the default distance is the one-sided sum over the first
book's terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.operators import weights as W
from tomesim.operators.corpus import assign_titles, extract_body
from tomesim.operators.distance import block_count, distances_for_queries, nearest_documents, nearest_for_queries, pairwise_distances
from tomesim.operators.explain import shared_terms
from tomesim.operators.grouping import group_documents
from tomesim.operators.neighbors import (
    document_catalog,
    missing_documents,
    neighbor_listing,
    symmetric_matrix,
)
from tomesim.operators.pairs import align_terms, document_pairs
from tomesim.operators.terms import document_terms, normalize_terms, term_counts, tokenize
from tomesim.session import materialize
from tomesim.sources.shelf import corpus_lines, current_book_files, fetch_log_from_files
from tomesim.sources.tables import read_table


class Shelf:
    """The derived relations of one shelf snapshot, built lazily and shared by the jobs.

    ``counts`` is written once to the checkpoint folder the first time it is
    needed, because it feeds the maximum, the document frequencies, the
    corpus size and the weights.
    """

    def __init__(self, spark: SparkSession, fetches: DataFrame):
        self.spark = spark
        self.fetches = fetches
        self._counts = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "Shelf":
        return cls(spark, read_table(spark, tables_dir, "book_files"))

    @classmethod
    def from_text_files(cls, spark: SparkSession, path: str) -> "Shelf":
        """A shelf over a folder of plain-text book files instead of a fetch log."""
        return cls(spark, fetch_log_from_files(spark, path))

    def files(self) -> DataFrame:
        return current_book_files(self.fetches)

    def lines(self) -> DataFrame:
        return corpus_lines(self.files())

    def titled(self) -> DataFrame:
        return assign_titles(self.lines())

    def body(self) -> DataFrame:
        return extract_body(self.titled())

    def counts(self) -> DataFrame:
        if self._counts is None:
            self._counts = materialize(self.spark, term_counts(document_terms(self.body())), "shelf-counts", together="term")
        return self._counts

    def docs(self) -> DataFrame:
        return W.document_list(self.counts())

    def weights(self, tf_scope: str = "corpus") -> DataFrame:
        return W.tfidf_weights(self.counts(), tf_scope)

    def blocks(self) -> int:
        # One file may hold many books, so the books themselves are counted.
        return block_count(self.docs().count())

    def distances(self, metric: str = "one_sided") -> DataFrame:
        return pairwise_distances(self.weights(), self.docs(), metric, blocks=self.blocks())

    def neighbours(self, k: int = 30, metric: str = "one_sided") -> DataFrame:
        return nearest_documents(self.weights(), self.docs(), k, metric, blocks=self.blocks())

    def named_in(self, asked: DataFrame) -> DataFrame:
        """The books of the shelf among the keys in ``asked.doc_id``."""
        return self.docs().join(asked.where("doc_id IS NOT NULL").distinct(), "doc_id", "left_semi")

    def neighbours_of(self, asked: DataFrame, k: int = 30) -> DataFrame:
        """The ``k`` nearest books of the books named in ``asked.doc_id`` only."""
        return nearest_for_queries(self.weights(), self.docs(), self.named_in(asked), k, blocks=self.blocks())

    def distances_of(self, asked: DataFrame) -> DataFrame:
        """The distances of the books named in ``asked.doc_id`` to all others."""
        return distances_for_queries(self.weights(), self.docs(), self.named_in(asked))


def _shelf(spark: SparkSession, tables_dir: str) -> Shelf:
    return Shelf.from_tables(spark, tables_dir)


# Snapshot, lines, titles, bodies, tokens and counts.


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, line)`` of every current file."""
    return _shelf(spark, tables_dir).lines()


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, line, doc_id, in_body)``: the title in force at each line."""
    return _shelf(spark, tables_dir).titled()


def body_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, line_no, doc_id, text)``: body lines under their normalised title."""
    return _shelf(spark, tables_dir).body()


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, token)``: raw whitespace-delimited tokens of the body text."""
    return tokenize(_shelf(spark, tables_dir).body())


def normalized_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, term)``: tokens after the character filter and lower-casing."""
    return normalize_terms(tokenize(_shelf(spark, tables_dir).body()))


def shelf_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, term, freq)`` per title across the current shelf."""
    return _shelf(spark, tables_dir).counts()


# Term statistics and weights.


def max_frequency_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.max_frequency(_shelf(spark, tables_dir).counts(), "corpus")


def max_frequency_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.max_frequency(_shelf(spark, tables_dir).counts(), "document")


def term_frequency_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_frequency(_shelf(spark, tables_dir).counts(), "corpus")


def term_frequency_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.term_frequency(_shelf(spark, tables_dir).counts(), "document")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.document_frequency(_shelf(spark, tables_dir).counts())


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.corpus_size(_shelf(spark, tables_dir).counts())


def inverse_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.inverse_document_frequency(_shelf(spark, tables_dir).counts())


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _shelf(spark, tables_dir).weights()


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    shelf = _shelf(spark, tables_dir)
    return W.document_vectors(shelf.weights(), shelf.docs())


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.inverted_index(W.term_frequency(_shelf(spark, tables_dir).counts(), "corpus"))


def document_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    shelf = _shelf(spark, tables_dir)
    return W.document_norms(shelf.weights(), shelf.docs())


# Pairs, distances and neighbours.


def shelf_document_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return document_pairs(_shelf(spark, tables_dir).docs())


def align_terms_one_sided(spark: SparkSession, tables_dir: str) -> DataFrame:
    shelf = _shelf(spark, tables_dir)
    return align_terms(document_pairs(shelf.docs()), shelf.weights(), "one_sided")


def align_terms_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    shelf = _shelf(spark, tables_dir)
    return align_terms(document_pairs(shelf.docs()), shelf.weights(), "euclidean")


def pairwise_distances_one_sided(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _shelf(spark, tables_dir).distances("one_sided")


def pairwise_distances_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _shelf(spark, tables_dir).distances("euclidean")


def shelf_symmetric_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return symmetric_matrix(_shelf(spark, tables_dir).distances())


def shelf_nearest_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 nearest books of every book: the best of each tile, merged."""
    return _shelf(spark, tables_dir).neighbours(30)


def shelf_neighbor_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbor_listing(_shelf(spark, tables_dir).neighbours(30))


def shelf_document_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed key; the matrix has a diagonal row for each book, so the book list holds them all."""
    return document_catalog(_shelf(spark, tables_dir).docs())


def _typed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_lookups").select(F.col("typed").alias("doc_id"))


def shelf_distance_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix rows of the books users asked for; only those books are compared with the shelf."""
    return _shelf(spark, tables_dir).distances_of(_typed_keys(spark, tables_dir))


def shelf_missing_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_documents(_shelf(spark, tables_dir).docs(), _typed_keys(spark, tables_dir))


def similar_books_for_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 nearest books, ranked, of every shelf book whose key was typed at the console.

    Only the asked books are compared with the shelf (the distinct typed
    keys, a partial distinct before the shuffle), at the cost of those books
    times the shelf instead of all pairs.
    """
    return _shelf(spark, tables_dir).neighbours_of(_typed_keys(spark, tables_dir))


def similar_books_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every book, its 30 nearest books under the default weighting and distance."""
    return _shelf(spark, tables_dir).neighbours(30)


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every recommended book, the five shared terms that bring it nearest to the book asked about."""
    shelf = _shelf(spark, tables_dir)
    return shared_terms(shelf.neighbours(30).select("doc_id", "neighbor_id"), materialize(spark, shelf.weights(), "weights"))


def group_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, group_id)``: the shelf in 12 groups of books with similar content, to browse without knowing a title."""
    return group_documents(_shelf(spark, tables_dir).counts())


# DuckDB reference SQL over a view ``book_files``.  The first part derives
# the current files, their lines, the title in force and the body text; the
# queries below extend it.
SHELF_BODY_SQL = r"""
WITH cur AS (
  SELECT * FROM book_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, file_id DESC) = 1),
split AS (
  SELECT path, string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS arr
  FROM cur WHERE content IS NOT NULL AND content <> ''),
lines AS (SELECT path, generate_subscripts(arr, 1)::INTEGER AS line_no, unnest(arr) AS line FROM split),
marked AS (
  SELECT *, CASE WHEN contains(line, '*** START OF') THEN true
                 WHEN contains(line, '*** END OF') THEN false END AS marker
  FROM lines),
flagged AS (
  SELECT *, coalesce(last_value(marker IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS flag
  FROM marked),
headed AS (
  SELECT *, CASE WHEN marker IS NULL AND NOT flag AND contains(line, 'Title:')
            THEN nullif(lower(regexp_replace(split_part(line, 'Title:', 2), '[ \t\n\x0B\f\r]', '', 'g')), '')
            END AS title
  FROM flagged),
titled AS (
  SELECT path, line_no, line,
         coalesce(last_value(title IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'UNKNOWN') AS doc_id,
         marker IS NULL AND flag AS in_body
  FROM headed),
body AS (SELECT path, line_no, doc_id, line AS text FROM titled WHERE in_body AND line <> ''),
tok AS (
  SELECT doc_id, lower(regexp_replace(unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]')),
                                      '[^a-zA-Z1-9]', '', 'g')) AS term
  FROM body),
tc AS (SELECT doc_id, term, count(*)::BIGINT AS freq FROM tok WHERE term <> '' GROUP BY 1, 2),
docs AS (SELECT DISTINCT doc_id FROM tc),
idf AS (SELECT term, count(*)::BIGINT AS df,
               log2((SELECT count(*) FROM docs)::DOUBLE / count(*)) AS idf FROM tc GROUP BY 1),
w AS (SELECT doc_id, term, freq::DOUBLE / (SELECT max(freq) FROM tc) * idf AS weight
      FROM tc JOIN idf USING (term) WHERE idf <> 0),
nrm AS (SELECT doc_id, coalesce(sum(weight * weight), 0) AS sq, count(weight)::BIGINT AS nnz
        FROM docs LEFT JOIN w USING (doc_id) GROUP BY 1),
ov AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.weight * b.weight) AS dot,
              sum(b.weight * b.weight) AS shared_sq_b
       FROM w a JOIN w b ON a.term = b.term AND a.doc_id < b.doc_id GROUP BY 1, 2),
d0 AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, a.sq + coalesce(shared_sq_b - 2 * dot, 0) AS sq, a.sq + b.sq AS scale
  FROM nrm a JOIN nrm b ON a.doc_id < b.doc_id AND a.nnz > 0
  LEFT JOIN ov ON ov.doc_a = a.doc_id AND ov.doc_b = b.doc_id),
near AS (SELECT doc_a, doc_b FROM d0 WHERE sq <= 1e-6 * scale),
fwd AS (SELECT n.doc_a, n.doc_b, x.weight - coalesce(y.weight, 0) AS diff
        FROM near n JOIN w x ON x.doc_id = n.doc_a
        LEFT JOIN w y ON y.doc_id = n.doc_b AND y.term = x.term),
ex AS (SELECT doc_a, doc_b, sum(diff * diff) AS sq FROM fwd GROUP BY 1, 2),
dist AS (
  SELECT doc_id AS doc_a, doc_id AS doc_b, 0.0::DOUBLE AS distance FROM docs
  UNION ALL
  SELECT d0.doc_a, d0.doc_b, sqrt(greatest(coalesce(ex.sq, d0.sq), 0))
  FROM d0 LEFT JOIN ex ON ex.doc_a = d0.doc_a AND ex.doc_b = d0.doc_b),
sym AS (SELECT doc_a AS doc_id, doc_b AS neighbor_id, distance FROM dist
        UNION ALL SELECT doc_b, doc_a, distance FROM dist WHERE doc_a <> doc_b),
nn AS (SELECT doc_id, neighbor_id, round(distance, 6) AS distance,
              row_number() OVER (PARTITION BY doc_id ORDER BY round(distance, 6), neighbor_id)::INTEGER AS rank
       FROM sym WHERE doc_id <> neighbor_id QUALIFY rank <= 30)
"""

TERM_COUNTS_SQL = SHELF_BODY_SQL + "SELECT doc_id, term, freq FROM tc"
EXTRACT_BODY_SQL = SHELF_BODY_SQL + "SELECT path, line_no, doc_id, text FROM body"
ASSIGN_TITLES_SQL = SHELF_BODY_SQL + "SELECT path, line_no, line, doc_id, in_body FROM titled"
READ_CORPUS_LINES_SQL = SHELF_BODY_SQL + "SELECT path, line_no, line FROM lines"
CURRENT_BOOK_FILES_SQL = SHELF_BODY_SQL + (
    "SELECT file_id, path, fetched_at AT TIME ZONE 'UTC' AS fetched_at, content FROM cur"
)
TFIDF_WEIGHTS_SQL = SHELF_BODY_SQL + "SELECT doc_id, term, weight FROM w"
INVERSE_DOCUMENT_FREQUENCY_SQL = SHELF_BODY_SQL + "SELECT term, df, idf FROM idf"
DOCUMENT_FREQUENCY_SQL = SHELF_BODY_SQL + "SELECT term, df FROM idf"
CORPUS_SIZE_SQL = SHELF_BODY_SQL + "SELECT count(*)::BIGINT AS n_docs FROM docs"
MAX_FREQUENCY_CORPUS_SQL = SHELF_BODY_SQL + "SELECT max(freq)::BIGINT AS max_freq FROM tc"
MAX_FREQUENCY_DOCUMENT_SQL = SHELF_BODY_SQL + "SELECT doc_id, max(freq)::BIGINT AS max_freq FROM tc GROUP BY 1"
TERM_FREQUENCY_CORPUS_SQL = SHELF_BODY_SQL + (
    "SELECT doc_id, term, freq, (SELECT max(freq) FROM tc)::BIGINT AS max_freq,"
    " freq::DOUBLE / (SELECT max(freq) FROM tc) AS tf FROM tc"
)
TERM_FREQUENCY_DOCUMENT_SQL = SHELF_BODY_SQL + (
    "SELECT doc_id, term, freq, max(freq) OVER (PARTITION BY doc_id)::BIGINT AS max_freq,"
    " freq::DOUBLE / max(freq) OVER (PARTITION BY doc_id) AS tf FROM tc"
)
DOCUMENT_NORMS_SQL = SHELF_BODY_SQL + "SELECT doc_id, sq AS sq_norm, nnz FROM nrm"
PAIRWISE_DISTANCES_ONE_SIDED_SQL = SHELF_BODY_SQL + "SELECT doc_a, doc_b, distance FROM dist"
SYMMETRIC_MATRIX_SQL = SHELF_BODY_SQL + "SELECT doc_id, neighbor_id, distance FROM sym"
NEAREST_NEIGHBORS_SQL = SHELF_BODY_SQL + "SELECT doc_id, neighbor_id, distance, rank FROM nn"
SIMILAR_BOOKS_FOR_LOOKUPS_SQL = NEAREST_NEIGHBORS_SQL + (
    " WHERE doc_id IN (SELECT typed FROM title_lookups WHERE typed IS NOT NULL)"
)
SIMILAR_BOOKS_FROM_FILES_SQL = NEAREST_NEIGHBORS_SQL
EXPLAIN_RECOMMENDATIONS_SQL = SHELF_BODY_SQL + """
, shares AS (
  SELECT nn.doc_id, nn.neighbor_id, x.term, round((x.weight ** 2 - (x.weight - y.weight) ** 2) / nrm.sq, 6) AS share
  FROM nn JOIN w x ON x.doc_id = least(nn.doc_id, nn.neighbor_id)
  JOIN w y ON y.doc_id = greatest(nn.doc_id, nn.neighbor_id) AND y.term = x.term
  JOIN nrm ON nrm.doc_id = x.doc_id)
SELECT *, row_number() OVER (PARTITION BY doc_id, neighbor_id ORDER BY share DESC, term)::INTEGER AS rank
FROM shares WHERE share > 0 QUALIFY rank <= 5
"""
NEIGHBOR_LISTING_SQL = SHELF_BODY_SQL + (
    "SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY neighbor_id)::INTEGER AS position,"
    " neighbor_id FROM nn"
)
DOCUMENT_PAIRS_SQL = SHELF_BODY_SQL + (
    "SELECT a.doc_id AS doc_a, b.doc_id AS doc_b FROM docs a JOIN docs b ON a.doc_id <= b.doc_id"
)
DOCUMENT_CATALOG_SQL = SHELF_BODY_SQL + (
    "SELECT doc_id, (SELECT count(*) FROM docs)::BIGINT AS n_docs FROM docs"
)
PAIRWISE_DISTANCES_EUCLIDEAN_SQL = SHELF_BODY_SQL + """
, e0 AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, a.sq + b.sq - 2 * coalesce(dot, 0) AS sq, a.sq + b.sq AS scale
         FROM nrm a JOIN nrm b ON a.doc_id < b.doc_id
         LEFT JOIN ov ON ov.doc_a = a.doc_id AND ov.doc_b = b.doc_id),
enear AS (SELECT doc_a, doc_b FROM e0 WHERE sq <= 1e-6 * scale),
eterms AS (
  SELECT n.doc_a, n.doc_b, x.weight - coalesce(y.weight, 0) AS diff
  FROM enear n JOIN w x ON x.doc_id = n.doc_a LEFT JOIN w y ON y.doc_id = n.doc_b AND y.term = x.term
  UNION ALL
  SELECT n.doc_a, n.doc_b, y.weight
  FROM enear n JOIN w y ON y.doc_id = n.doc_b
  WHERE NOT EXISTS (SELECT 1 FROM w x WHERE x.doc_id = n.doc_a AND x.term = y.term)),
eex AS (SELECT doc_a, doc_b, sum(diff * diff) AS sq FROM eterms GROUP BY 1, 2)
SELECT doc_id AS doc_a, doc_id AS doc_b, 0.0::DOUBLE AS distance FROM docs
UNION ALL
SELECT e0.doc_a, e0.doc_b, sqrt(greatest(coalesce(eex.sq, e0.sq), 0))
FROM e0 LEFT JOIN eex ON eex.doc_a = e0.doc_a AND eex.doc_b = e0.doc_b
"""
DISTANCE_LOOKUP_SQL = SHELF_BODY_SQL + (
    "SELECT doc_id, neighbor_id, distance FROM sym"
    " WHERE doc_id IN (SELECT typed FROM title_lookups WHERE typed IS NOT NULL) AND doc_id <> neighbor_id"
)
MISSING_DOCUMENTS_SQL = SHELF_BODY_SQL + (
    "SELECT DISTINCT typed AS doc_id FROM title_lookups"
    " WHERE typed IS NOT NULL AND typed NOT IN (SELECT doc_id FROM docs)"
)
