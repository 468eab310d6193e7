"""Answer console lookups continuously as the lookup log arrives.

The log arrives roughly, not strictly, in ``logged_at`` order, and a lookup
may be logged twice as an exact copy, possibly far apart in the stream.
Every lookup must be answered however late it arrives, so no watermark is
used: repeats are dropped on ``lookup_id`` with state that keeps every id
seen (eight bytes and overhead per lookup, partitioned by key across the
state store; the session default is the RocksDB store, which keeps it on
local disk and in the checkpoint rather than in executor memory).

Each micro-batch of new lookups is answered with the batch salted join of
:mod:`tomesim.plans.console` against the per-key listing of the loaded
distance file, which is stored once when the stream starts.  The hot title
takes a large share of every batch, and salting spreads it over several
tasks, which a plain stream-static join cannot do.  A batch writes its
answers as a new version of its own folder (``<sink>/batch_id=<n>``) and
readers take each batch's latest committed version, so a replayed batch
supersedes what a failed attempt left without deleting anything, and with
the checkpoint the output is exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tomesim.session import materialize
from tomesim.sources.versions import read_batches, write_batch

LOG_SCHEMA = "lookup_id bigint, session_id bigint, typed string, asked_at timestamp, logged_at timestamp"
ANSWER_COLUMNS = ("lookup_id", "typed", "position", "neighbor_id")


def new_lookups(log_stream: DataFrame) -> DataFrame:
    """Streaming ``(lookup_id, typed)``: each lookup once, however late, nulls dropped."""
    unique = log_stream.dropDuplicates(["lookup_id"])
    return unique.where(F.col("typed").isNotNull()).select("lookup_id", "typed")


def read_answers(spark, sink: str) -> DataFrame:
    """The answers written so far, as ``(lookup_id, typed, position, neighbor_id)``."""
    return read_batches(spark, sink).select(*ANSWER_COLUMNS)


def run_lookup_answers(log_stream: DataFrame, listing: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Process everything available now into ``sink``; rerun with the same checkpoint to continue.

    ``listing`` is ``(doc_id, position, neighbor_id)``; it is stored under
    the checkpoint folder once per start, so batches read it instead of
    recomputing it.
    """
    from tomesim.plans.console import answers_of_hits

    spark = log_stream.sparkSession
    stored = materialize(spark, listing.select("doc_id", "position", "neighbor_id"), "listing")

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(answers_of_hits(batch, stored), spark, sink, batch_id)
        finally:
            batch.unpersist()

    query = (
        new_lookups(log_stream)
        .writeStream.foreachBatch(answer_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
