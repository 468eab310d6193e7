"""Jobs of the lookup console: load the stored distance file and answer logged lookups.

The console prints, for a typed book key, the 30 books nearest to it,
numbered alphabetically.  Here every logged lookup is answered at once:
the matrix is loaded and validated, each key's listing is computed once,
and the deduplicated lookups are joined to the listings on the exact key.
The join key is skewed (one title takes a tenth of all lookups), so hot
keys are salted: their lookups spread over several tasks and their listing
rows (at most 30 per key) are copied to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.functions.text import normalize_title
from tomesim.operators.followed import followed_lookups
from tomesim.operators.neighbors import changed_neighbors, document_catalog, nearest_neighbors, neighbor_listing
from tomesim.operators.sessions import session_recommendations
from tomesim.operators.skew import salted_join
from tomesim.operators.spelling import nearest_spellings
from tomesim.plans.shelf import SIMILAR_BOOKS_FROM_FILES_SQL, Shelf
from tomesim.session import materialize
from tomesim.sources.lookups import distinct_lookups
from tomesim.sources.matrix_file import load_matrix_file, matrix_file_quarantine
from tomesim.sources.tables import read_table


def answers_of_hits(hits: DataFrame, listing: DataFrame) -> DataFrame:
    """``(lookup_id, typed, position, neighbor_id)`` for deduplicated ``(lookup_id, typed)`` rows.

    The listing rows of each key are attached with hot keys salted.
    """
    listed = listing.select(F.col("doc_id").alias("typed"), "position", "neighbor_id")
    return salted_join(hits, listed, "typed", salt_by="lookup_id").select("lookup_id", "typed", "position", "neighbor_id")


def answers(lookups: DataFrame, listing: DataFrame) -> DataFrame:
    """``(lookup_id, typed, position, neighbor_id)`` for every lookup that names a listed key."""
    hits = distinct_lookups(lookups).where(F.col("typed").isNotNull()).select("lookup_id", "typed")
    return answers_of_hits(hits, listing)


def misses(lookups: DataFrame, matrix: DataFrame) -> DataFrame:
    """``(lookup_id, typed, asked_at)`` for lookups whose key is null or names no book of the matrix."""
    keys = matrix.select(F.col("doc_id").alias("typed")).distinct()
    unique = distinct_lookups(lookups).select("lookup_id", "typed", "asked_at")
    return salted_join(unique, keys, "typed", "left_anti", salt_by="lookup_id").select("lookup_id", "typed", "asked_at")


def loaded_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_matrix_file(read_table(spark, tables_dir, "matrix_lines"))


def matrix_listing(matrix: DataFrame, k: int = 30) -> DataFrame:
    """Per key, its ``k`` nearest by the distance as stored, numbered by key as the console prints them."""
    return neighbor_listing(nearest_neighbors(matrix, k, digits=None))


def load_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console's load step over the stored file."""
    return loaded_matrix(spark, tables_dir)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the stored file that cannot be loaded, with a reason."""
    return matrix_file_quarantine(read_table(spark, tables_dir, "matrix_lines"))


def matrix_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The console's start-up report: loaded keys and their number."""
    return document_catalog(loaded_matrix(spark, tables_dir))


def answer_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup answered from the loaded distance file."""
    listing = matrix_listing(loaded_matrix(spark, tables_dir))
    return answers(read_table(spark, tables_dir, "title_lookups"), listing)


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged lookups that name no book of the loaded distance file."""
    return misses(read_table(spark, tables_dir, "title_lookups"), loaded_matrix(spark, tables_dir))


def answer_lookups_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged lookup answered from distances computed on the shelf itself, for the typed books only."""
    lookups = read_table(spark, tables_dir, "title_lookups")
    asked = lookups.select(F.col("typed").alias("doc_id"))
    return answers(lookups, neighbor_listing(Shelf.from_tables(spark, tables_dir).neighbours_of(asked)))


def suggest_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(typed, suggestion, edits)``: for every typed title that names no loaded book, the key spelled most like it.

    Titles are compared as keys are written, without white space and case.
    Values of white space alone get no suggestion.
    """
    matrix = materialize(spark, loaded_matrix(spark, tables_dir).select("doc_id").distinct(), "keys")
    missed = misses(read_table(spark, tables_dir, "title_lookups"), matrix).where("typed IS NOT NULL").select("typed").distinct()
    typed = materialize(spark, missed.withColumn("form", normalize_title(F.col("typed"))).where("form <> ''"), "misses")
    keys = matrix.select(normalize_title(F.col("doc_id")).alias("form"), F.col("doc_id").alias("key"))
    return typed.join(nearest_spellings(typed, keys), "form").select("typed", F.col("key").alias("suggestion"), "edits")


def recommend_for_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 30 further books for every console session, from all the books that it looked up."""
    matrix = materialize(spark, loaded_matrix(spark, tables_dir), "matrix")
    return session_recommendations(read_table(spark, tables_dir, "title_lookups"), matrix)


def followed_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, n_lookups, n_followed)``: how often users went on to a book recommended for the one they asked about."""
    matrix = materialize(spark, loaded_matrix(spark, tables_dir), "matrix")
    return followed_lookups(distinct_lookups(read_table(spark, tables_dir, "title_lookups")), matrix, matrix_listing(matrix))


def changed_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, neighbor_id, change)``: recommendations dropped and added if the shelf replaced the stored distance file."""
    stored = nearest_neighbors(loaded_matrix(spark, tables_dir), 30, digits=None)
    return changed_neighbors(stored, Shelf.from_tables(spark, tables_dir).neighbours(30))


MICROS_PER_DAY = 86_400_000_000


def lookup_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ``asked_at``: lookups, hits, misses and distinct console sessions.

    Lookups count once per ``lookup_id``; a hit names a key of the loaded
    distance file exactly.  The day comes from epoch microseconds, so it does
    not depend on the session time zone.  Hot keys are salted in the hit test.
    """
    lookups = distinct_lookups(read_table(spark, tables_dir, "title_lookups")).select(
        "lookup_id",
        "session_id",
        "typed",
        _lookup_day().alias("day"),
    )
    keys = loaded_matrix(spark, tables_dir).select(F.col("doc_id").alias("typed")).distinct().withColumn("hit", F.lit(1))
    flagged = salted_join(lookups, keys, "typed", "left", salt_by="lookup_id")
    return (
        flagged.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_lookups"),
            F.count("hit").alias("n_hits"),
            F.count_distinct("session_id").alias("n_sessions"),
        )
        .select("day", "n_lookups", "n_hits", (F.col("n_lookups") - F.col("n_hits")).alias("n_misses"), "n_sessions")
    )


def _lookup_day() -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros("asked_at") / F.lit(MICROS_PER_DAY)).cast("int"))


def lookup_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and typed key (nulls excluded): lookups, distinct sessions, and whether the key names a loaded book.

    The counts are partial sums before the shuffle, so the hot title costs
    one row per task and day; after it a key has at most one row per day,
    so the key test is a plain join.
    """
    lookups = distinct_lookups(read_table(spark, tables_dir, "title_lookups")).where(F.col("typed").isNotNull())
    per_key = lookups.groupBy(_lookup_day().alias("day"), "typed").agg(
        F.count(F.lit(1)).alias("n_lookups"), F.count_distinct("session_id").alias("n_sessions")
    )
    keys = loaded_matrix(spark, tables_dir).select(F.col("doc_id").alias("typed")).distinct().withColumn("hit", F.lit(True))
    return per_key.join(keys, "typed", "left").select(
        "day", "typed", "n_lookups", "n_sessions", F.coalesce(F.col("hit"), F.lit(False)).alias("is_key")
    )


# DuckDB reference SQL over views ``matrix_lines`` and ``title_lookups``.
LOADED_MATRIX_SQL = r"""
WITH parsed AS (
  SELECT line_id,
         regexp_extract(line, '^([^_ \t\n\x0B\f\r]+)_([^_ \t\n\x0B\f\r]+)[ \t\n\x0B\f\r]+((?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$', ['a', 'b', 'd']) AS m
  FROM matrix_lines),
valid AS (
  SELECT line_id, m.a AS a, m.b AS b, TRY_CAST(m.d AS DOUBLE) AS d FROM parsed
  WHERE m.a <> '' AND isfinite(TRY_CAST(m.d AS DOUBLE))),
latest AS (
  SELECT least(a, b) AS lo, greatest(a, b) AS hi, arg_max(d, line_id) AS distance
  FROM valid GROUP BY 1, 2),
matrix AS (
  SELECT lo AS doc_id, hi AS neighbor_id, distance FROM latest
  UNION ALL SELECT hi, lo, distance FROM latest WHERE lo <> hi),
nn AS (
  SELECT doc_id, neighbor_id,
         row_number() OVER (PARTITION BY doc_id ORDER BY distance, neighbor_id) AS rank
  FROM matrix WHERE doc_id <> neighbor_id QUALIFY rank <= 30),
listing AS (
  SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY neighbor_id)::INTEGER AS position, neighbor_id
  FROM nn),
lookups AS (SELECT DISTINCT lookup_id, typed, asked_at FROM title_lookups)
"""

LOAD_MATRIX_FILE_SQL = LOADED_MATRIX_SQL + "SELECT doc_id, neighbor_id, distance FROM matrix"
MATRIX_CATALOG_SQL = LOADED_MATRIX_SQL + (
    "SELECT DISTINCT doc_id, (SELECT count(DISTINCT doc_id) FROM matrix)::BIGINT AS n_docs FROM matrix"
)
MATRIX_FILE_QUARANTINE_SQL = LOADED_MATRIX_SQL + (
    "SELECT line_id, line FROM matrix_lines WHERE line_id NOT IN (SELECT line_id FROM valid)"
)
ANSWER_LOOKUPS_SQL = LOADED_MATRIX_SQL + (
    "SELECT l.lookup_id, l.typed, s.position, s.neighbor_id FROM lookups l JOIN listing s ON l.typed = s.doc_id"
)
LOOKUP_MISSES_SQL = LOADED_MATRIX_SQL + (
    "SELECT lookup_id, typed, asked_at AT TIME ZONE 'UTC' AS asked_at FROM lookups"
    " WHERE typed IS NULL OR typed NOT IN (SELECT doc_id FROM matrix)"
)
LOOKUP_DAILY_SUMMARY_SQL = LOADED_MATRIX_SQL + """
, daily AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(l.asked_at) // 86400000000 AS INTEGER) AS day,
         l.lookup_id, l.session_id, l.typed IN (SELECT doc_id FROM matrix) AS hit
  FROM (SELECT DISTINCT lookup_id, session_id, typed, asked_at FROM title_lookups) l)
SELECT day, count(*)::BIGINT AS n_lookups, count(*) FILTER (WHERE hit)::BIGINT AS n_hits,
       count(*) FILTER (WHERE hit IS NOT TRUE)::BIGINT AS n_misses, count(DISTINCT session_id)::BIGINT AS n_sessions
FROM daily GROUP BY day
"""
LOOKUP_POPULARITY_SQL = LOADED_MATRIX_SQL + """
SELECT DATE '1970-01-01' + CAST(epoch_us(asked_at) // 86400000000 AS INTEGER) AS day, typed,
       count(*)::BIGINT AS n_lookups, count(DISTINCT session_id)::BIGINT AS n_sessions,
       typed IN (SELECT doc_id FROM matrix) AS is_key
FROM (SELECT DISTINCT lookup_id, session_id, typed, asked_at FROM title_lookups)
WHERE typed IS NOT NULL
GROUP BY 1, 2
"""

FOLLOWED_RECOMMENDATIONS_SQL = LOADED_MATRIX_SQL + """
, asked AS (
  SELECT DISTINCT lookup_id, session_id, typed, asked_at FROM title_lookups
  WHERE typed IN (SELECT doc_id FROM matrix))
SELECT a.typed AS doc_id, count(*)::BIGINT AS n_lookups,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM asked b JOIN nn ON nn.doc_id = a.typed AND nn.neighbor_id = b.typed
         WHERE b.session_id = a.session_id AND (b.asked_at, b.lookup_id) > (a.asked_at, a.lookup_id)))::BIGINT AS n_followed
FROM asked a GROUP BY 1
"""
RECOMMEND_FOR_SESSIONS_SQL = LOADED_MATRIX_SQL + """
, own AS (SELECT DISTINCT session_id, typed FROM title_lookups WHERE typed IN (SELECT doc_id FROM matrix)),
candidates AS (
  SELECT session_id, neighbor_id, distance, typed AS because_of FROM own JOIN matrix ON typed = doc_id
  WHERE (session_id, neighbor_id) NOT IN (SELECT (session_id, typed) FROM own)
  QUALIFY row_number() OVER (PARTITION BY session_id, neighbor_id ORDER BY distance, typed) = 1)
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY distance, neighbor_id)::INTEGER AS rank
FROM candidates QUALIFY rank <= 30
"""
CHANGED_RECOMMENDATIONS_SQL = f"""
WITH old_lists AS ({LOADED_MATRIX_SQL} SELECT doc_id, neighbor_id FROM nn),
new_lists AS (SELECT doc_id, neighbor_id FROM ({SIMILAR_BOOKS_FROM_FILES_SQL}))
SELECT *, 'dropped' AS change FROM (SELECT * FROM old_lists EXCEPT SELECT * FROM new_lists)
UNION ALL SELECT *, 'added' FROM (SELECT * FROM new_lists EXCEPT SELECT * FROM old_lists)
"""
