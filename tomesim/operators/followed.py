"""Which console lookups were followed by a look at a book that they recommended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesim.operators.skew import salted_join
from tomesim.session import materialize


def followed_lookups(lookups: DataFrame, keys: DataFrame, listing: DataFrame) -> DataFrame:
    """``(doc_id, n_lookups, n_followed)`` for every key of ``keys.doc_id`` that was looked up.

    ``lookups`` has one row per lookup; ``listing`` names the books recommended
    for a key.  A lookup is followed if a later one of its session, by time and
    then id, typed a book on its list.

    No two lookups are ever paired.  Only the last lookup of each book in a
    session matters to the lookups before it, so the latest of those of all
    recommended books is found once per session and book, and every lookup is
    compared with that.  The work is the log times the length of a list, also
    where one session holds a large part of the log.
    """
    known = keys.select(F.col("doc_id").alias("typed")).distinct()
    asked = lookups.select("session_id", "typed", F.struct("asked_at", "lookup_id").alias("moment"))
    hits = materialize(lookups.sparkSession, salted_join(asked, known, "typed", "left_semi", salt_by="moment"), "hits")
    last = materialize(lookups.sparkSession, hits.groupBy("session_id", "typed").agg(F.max("moment").alias("last")), "last-lookups")
    listed = listing.select(F.col("doc_id").alias("typed"), "neighbor_id")
    wanted = salted_join(last.select("session_id", "typed"), listed, "typed", salt_by="session_id")
    seen = last.withColumnRenamed("typed", "neighbor_id")
    until = wanted.join(seen, ["session_id", "neighbor_id"]).groupBy("session_id", "typed").agg(F.max("last").alias("until"))
    visit = F.struct("session_id", "typed").alias("visit")
    compared = salted_join(hits.select(visit, "moment"), until.select(visit, "until"), "visit", "left", salt_by="moment")
    return compared.groupBy(F.col("visit.typed").alias("doc_id")).agg(
        F.count(F.lit(1)).alias("n_lookups"), F.count_if(F.col("moment") < F.col("until")).alias("n_followed")
    )
