"""Removal of every byte that lies in a long string seen earlier in the corpus.

Every window of ``length`` bytes has an anchor: the position in it whose next few
bytes have the smallest hash.  Neighbouring windows share anchors, so a text falls
into short runs of windows, and equal text falls into equal runs wherever it
stands.  A run whose bytes occur earlier is removed as a whole.  Where a match
begins or ends inside a run, only the first run of each kind is compared window by
window.  So the rows to shuffle number about three in a hundred bytes, a passage
that fills a third of the corpus is counted before it is joined, and no pairs of
occurrences are ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.llm import wordhash
from tomesim.llm.windows import runs, sliding_argmin
from tomesim.session import materialize

LENGTH = 100
ANCHOR = 36
SEGMENT = 1 << 19
#: Runs whose windows are hashed at a time.
RUNS = 4096


class _Hasher:
    """Hashes of any byte range of one block."""

    def __init__(self, data: np.ndarray):
        up, self.down = wordhash._powers(len(data))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(wordhash._CODES[data] * up[: len(data)], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return wordhash.mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def _text_runs(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Anchor hash, hash of all bytes, first window and number of windows of each run of one text."""
    parts = []
    for a in range(0, max(0, len(data) - length + 1), SEGMENT):
        block = data[a : a + SEGMENT + length - 1]
        hashed, at = _Hasher(block), np.arange(len(block) - ANCHOR + 1)
        grams = hashed(at, at + ANCHOR)
        anchors = sliding_argmin(grams, length - ANCHOR + 1)
        first, last = runs(anchors, np.ones(len(anchors), bool), np.zeros(len(anchors), np.int8))
        parts.append((grams[anchors[first]].view(np.int64), hashed(first, last + length).view(np.int64), first + a, last - first + 1))
    return [np.concatenate(p) for p in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 4


def _run_rows(batches, length: int):
    for batch in batches:
        for i, j, data, offsets in wordhash.text_slices(batch.column(1)):
            found = [_text_runs(data[a:b], length) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            doc = np.repeat(np.arange(i, j), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(doc)), *map(pa.array, columns)], names=["id", "anchor", "bytes", "start", "n"])


def _window_rows(batches, length: int):
    """Hash and start of every window in the listed runs of each text."""
    for batch in batches:
        for i, j, data, offsets in wordhash.text_slices(batch.column(1)):
            listed = batch.column(2).slice(i, j - i)
            row, fields = np.repeat(np.arange(j - i), listed.value_lengths().to_numpy()), listed.flatten()
            start, n = (fields.field(c).to_numpy() for c in ("start", "n"))
            for a in range(0, len(row), RUNS):
                of, at, most = row[a : a + RUNS], start[a : a + RUNS], n[a : a + RUNS]
                # The bytes of these runs side by side, so that one pass hashes all their windows.
                size = most + length - 1
                begin = np.cumsum(size) - size
                run, window = np.repeat(np.arange(len(of)), most), np.arange(most.sum()) - np.repeat(np.cumsum(most) - most, most)
                block = data[np.arange(size.sum()) + np.repeat(offsets[of] + at - begin, size)]
                hashes = _Hasher(block)(begin[run] + window, begin[run] + window + length)
                columns = [batch.column(0).take(pa.array(of[run] + i)), pa.array(hashes.view(np.int64)), pa.array(at[run] + window)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "window", "start"])


def cut_windows(text: str | None, start: np.ndarray, n: np.ndarray, length: int) -> tuple[int, int, int, bytes]:
    """Bytes, bytes removed, runs removed, and the bytes left when the windows ``start`` to ``start + n`` are cut."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if not len(start):
        return len(data), 0, 0, data.tobytes()
    size = len(data) + 1
    edge = np.bincount(np.minimum(start, len(data)), minlength=size) - np.bincount(np.minimum(start + n + length - 1, len(data)), minlength=size)
    gone = np.cumsum(edge[:-1]) > 0
    spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
    return len(data), int(gone.sum()), spans, data[~gone].tobytes()


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``start`` and ``n``: windows of ``docs`` (``id``, ``text``) whose bytes also start earlier."""
    spark = docs.sparkSession
    docs = docs.where("id IS NOT NULL")
    every = docs.mapInArrow(lambda b: _run_rows(b, length), "id long, anchor long, bytes long, start long, n long")
    common = materialize(spark, every.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "anchors")
    shared = materialize(spark, every.join(common, "anchor", "left_semi"), "shared-runs")
    place = F.struct("id", "start")
    firsts = materialize(spark, shared.groupBy("anchor", "bytes").agg(F.min(F.struct("id", "start", "n")).alias("first")), "first-runs")
    whole = shared.join(firsts, ["anchor", "bytes"]).where(place > F.struct("first.id", "first.start")).select("id", "start", "n")

    several = firsts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    listed = firsts.join(several, "anchor", "left_semi").groupBy("first.id").agg(F.collect_list(F.struct("first.start", "first.n")).alias("runs"))
    edges = docs.join(materialize(spark, listed, "edge-runs"), "id").select("id", F.coalesce("text", F.lit("")).alias("text"), "runs")
    windows = materialize(spark, edges.mapInArrow(lambda b: _window_rows(b, length), "id long, window long, start long"), "windows")
    again = materialize(spark, windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window"), "repeated-windows")
    windows = materialize(spark, windows.join(again, "window", "left_semi"), "shared-windows")
    earliest = windows.groupBy("window").agg(F.min(place).alias("first"))
    single = windows.join(earliest, "window").where(place > F.col("first")).select("id", "start", F.lit(1).cast("long").alias("n"))
    return whole.union(single)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``.

    Earlier means in a document with a smaller id, or before in the same one.  The
    bytes left need not be valid UTF-8.  A null text is empty.  Ids are integers; a
    row without one is neither compared nor cut.  Rows that share an id are taken as
    copies of one document.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gone = repeated_windows(texts, length).groupBy(F.col("id").alias("in")).agg(F.collect_list(F.struct("start", "n")).alias("ranges"))
    gone = materialize(docs.sparkSession, gone, "repeated")

    def cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
        fields, ends = ranges.flatten(), np.cumsum(ranges.value_lengths().fill_null(0).to_numpy())
        start, n = (np.split(fields.field(c).to_numpy(), ends[:-1]) for c in ("start", "n"))
        rows = [cut_windows(t.as_py(), s, m, length) for t, s, m in zip(text, start, n, strict=True)]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["n_bytes", "n_removed", "n_spans", "kept"])

    result = F.arrow_udf(cut, "struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")(F.col("text"), F.col("ranges"))
    return texts.join(gone, F.col("id") == F.col("in"), "left").select(F.col("id").alias(id_col), result.alias("r")).select(id_col, "r.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document when strings of 100 bytes seen earlier are cut."""
    left = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
