"""Log-probabilities of whole texts under a backoff automaton learned from the corpus.

The states of the automaton are the one- and two-word contexts seen in training.
A state has an arc for every word that followed it there, once or often, and a
failure arc to the state one word shorter, whose weight is what smoothing leaves
to words not seen after it.  A text is read once from left to right.

The automaton grows with the corpus and is never held whole.  Documents are dealt
to buckets of a bounded size.  Each bucket asks once for the corpus-wide counts of
its own distinct n-grams, sorted by hash, and gets bare counts back in that order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.llm import wordhash

#: How many occurrences the failure arc of a one-word and of a two-word context weighs.
FAILURE_COUNTS = (500.0, 2.0)
#: Text whose n-grams one task looks at together, and text per range of n-gram hashes.
BUCKET_BYTES = 12 << 20
RANGE_BYTES = 16 << 20
#: The token at the end of every text, which is also the context of its first word.
END = np.uint64(0x5BD1E9955BD1E995)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the first token of each text (and the end)."""
    tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, j, data, offsets in wordhash.text_slices(texts):
        words, bounds = wordhash.word_hashes(data, offsets) if len(data) else (np.zeros(0, np.uint64), np.zeros(j - i + 1, np.int64))
        tokens.append(np.insert(words, bounds[1:], END))
        sizes.append(np.diff(bounds) + 1)
    return np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _places(starts: np.ndarray) -> np.ndarray:
    """The number of each token within its text."""
    return np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))


def _grams(tokens: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the one, then two, then three tokens that end at each place; ``END`` stands before a text.

    56 bits tell n-grams apart: among a trillion of them, one in 70,000 shares its hash.
    """
    place, total = _places(starts), np.zeros(len(tokens), np.uint64)
    for k in range(len(FAILURE_COUNTS) + 1):
        total += np.where(place < k, END, np.roll(tokens, k)) * wordhash._GRAM[k]
        yield wordhash.mix(total + np.uint64(k)) >> np.uint64(8)


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, the bytes of equal weight together."""
    return pa.compress(np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _ranges(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash ranges that sorted keys fall into, and where each begins (and the end)."""
    number = ((keys >> np.uint64(24)) * np.uint64(ranges)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    return number[first].astype(np.int64), np.append(first, len(keys))


def _parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch by bucket, each bucket's as one compressed table."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        order = np.argsort(bucket := batch.column(0).to_numpy(), kind="stable")
        numbers, first = np.unique(bucket[order], return_index=True)
        for number, rows in zip(numbers.tolist(), np.split(order, first[1:]), strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.take(pa.array(rows)))
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["bucket", "rows"])


def _opened(parcels: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in parcels["rows"])


def _questions(parcels: pa.Table, ranges: int) -> pa.Table:
    """The distinct n-grams of a bucket with their number in its training texts, one row per length and range of hashes."""
    texts = _opened(parcels)
    tokens, starts = _tokens(texts["text"])
    train = np.repeat(texts["train"].to_numpy(), np.diff(starts))
    parts = []
    for k, grams in enumerate(_grams(tokens, starts)):
        keys, at = np.unique(grams, return_inverse=True)
        counts = np.bincount(at[train], minlength=len(keys))
        number, cuts = _ranges(keys, ranges)
        spans = list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
        parts.append(pa.table({
            "range": number + k * ranges,
            "bucket": np.full(len(number), parcels["bucket"][0].as_py(), np.int64),
            "n": np.diff(cuts),
            "keys": pa.array([_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "counts": pa.array([_pack(counts[a:b]) for a, b in spans], pa.binary()),
        }))
    return pa.concat_tables(parts)


def _answers(asked: pa.Table) -> pa.Table:
    """The same rows with the counts of all buckets together."""
    sizes = asked["n"].to_pylist()
    unpacked = lambda column: [_unpack(p.as_py(), n) for p, n in zip(asked[column], sizes, strict=True)]
    _, at = np.unique(np.concatenate([np.cumsum(d, dtype=np.uint64) for d in unpacked("keys")]), return_inverse=True)
    totals = np.bincount(at, np.concatenate(unpacked("counts")))[at].astype(np.uint64)
    parts = np.split(totals, np.cumsum(sizes)[:-1])
    return pa.table({"range": asked["range"], "bucket": asked["bucket"], "n": asked["n"], "counts": pa.array([_pack(p) for p in parts], pa.binary())})


def traverse(counts: Iterator[np.ndarray], starts: np.ndarray, total: int, distinct: int) -> list[np.ndarray]:
    """Tokens, known tokens, base score and model score of each text.

    ``counts`` yields how often training texts hold the n-grams of ``_grams``, length by length.
    """
    place, add = _places(starts), lambda x: np.add.reduceat(x, starts[:-1])
    seen = next(counts)
    chance = (seen + 1) / (total + distinct + 1)
    results = [np.diff(starts), add((seen > 0).astype(np.int64)), add(np.log10(chance))]
    for k, failure in enumerate(FAILURE_COUNTS):
        state, seen = np.roll(seen, 1), next(counts)  # the context of k + 1 tokens before each place, and the arc from it
        chance = np.where(place >= k, (seen + failure * chance) / (state + failure), chance)
    return [*results, add(np.log10(chance))]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes with their number, once per few megabytes of text."""
    for batch in batches:
        for i, j, *_ in wordhash.text_slices(batch.column(0), BUCKET_BYTES):
            keys, n = np.unique(_tokens(batch.column(0).slice(i, j - i))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])


def score_documents(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = BUCKET_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the rows where ``training`` is true; the others are held
    out.  Scores are log10 probabilities of the whole lower-cased text and its end
    token: ``base_score`` by add-one word frequencies, ``score`` by the automaton.
    A null or blank text consists of the end token.  Repeated rows are learned
    from and scored each.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("train"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = rows.where("train").select("text").mapInArrow(_distinct_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    seen = words.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    total, distinct = int(seen.n or 0), int(seen.v)
    size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    ranges = int(size // range_bytes) + 1
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64("id", F.xxhash64("text")), F.lit(int(size // bucket_bytes) + 1)))
    dealt = dealt.select("bucket", "id", "train", "text").mapInArrow(_parcels, "bucket long, rows binary")

    asked = dealt.groupBy("bucket").applyInArrow(lambda parcels: _questions(parcels, ranges), "range long, bucket long, n long, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(_answers, "range long, bucket long, n long, counts binary")

    def score(parcels: pa.Table, answered: pa.Table) -> pa.Table:
        texts, answered = _opened(parcels), answered.sort_by("range")
        tokens, starts = _tokens(texts["text"])

        def counts() -> Iterator[np.ndarray]:
            for k, grams in enumerate(_grams(tokens, starts)):
                mine = answered.filter(pc.equal(pc.divide(answered["range"], ranges), k))
                known = np.concatenate([_unpack(p.as_py(), n) for p, n in zip(mine["counts"], mine["n"].to_pylist(), strict=True)])
                yield known[np.unique(grams, return_inverse=True)[1]].astype(np.float64)

        results = traverse(counts(), starts, total, distinct)
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        scores = [pa.array(c, kind) for c, kind in zip(results, kinds, strict=True)]
        return pa.table([texts["id"], texts["train"], *scores], names=["id", "train", "n_tokens", "n_known", "base_score", "score"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = dealt.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(score, f"id {id_type}, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), (~F.col("train")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from six sevenths of them, dealt by a checksum of the id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
