"""Packing documents into fixed windows, related documents together.

Documents are cut into shards of a few megabytes, in stored order.  Each shard
gets a BM25 inverted index.  A seed document asks it for its nearest unused
documents, which fill the seed's window, best first.  The document that crosses
the window's end continues in the next window as its seed, so every window is
full.  What is left at the end of a shard is cut into sequences whose lengths
are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomesim.llm import wordhash
from tomesim.llm.token_counts import load_tokenizer

SHARD_BYTES = 8 << 20
QUERY_TERMS = 16
K1, B = 1.2, 0.75
#: Words whose ids are kept between blocks of text, and words encoded in one call.
WORD_CACHE = 3_000_000
ENCODED_AT_ONCE = 100_000


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins words across white space.

    Each distinct word is encoded once; a text's ids are its words' ids in order.
    The words known so far are kept as sorted hashes with the place of their ids in
    one flat array, about 30 bytes a word.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.size, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encode words that are not known yet."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum()))
        first = np.cumsum(size) - size + len(self.flat)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.first, self.size = np.insert(self.hashes, at, hashes), np.insert(self.first, at, first), np.insert(self.size, at, size)
        self.flat = np.concatenate([self.flat, flat])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with ``end_id`` after each, where each text's ids begin, the word numbers, and words before each text."""
        starts, bounds = wordhash.word_starts(data, offsets)
        hashes, first, word = np.unique(wordhash.segment_hashes(data, starts, wordhash.RAW), return_index=True, return_inverse=True)
        if len(self.hashes) > WORD_CACHE:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        raw, begin = data.tobytes(), starts[first[new]]
        for a in range(0, len(new), ENCODED_AT_ONCE):
            some = begin[a : a + ENCODED_AT_ONCE]
            ends = wordhash.word_ends(data, offsets, some)
            self._learn(hashes[new[a : a + ENCODED_AT_ONCE]], [raw[i:j].decode() for i, j in zip(some.tolist(), ends.tolist(), strict=True)])
        at = np.searchsorted(self.hashes, hashes)[word]
        each = self.size[at]
        before = np.concatenate([[0], np.cumsum(each)])
        lengths = np.diff(before[bounds])
        out = np.full(int(before[-1]) + len(lengths), end_id, np.int32)
        source = np.repeat(self.first[at] - before[:-1], each) + np.arange(before[-1])
        out[np.arange(before[-1]) + np.repeat(np.arange(len(lengths)), lengths)] = self.flat[source]
        return out, np.concatenate([[0], np.cumsum(lengths + 1)]), word, bounds


def word_encoder(path: str, encoders: dict[str, WordEncoder] = {}) -> WordEncoder:
    """The encoder of a tokenizer file, kept between the tasks of one Python process."""
    if path not in encoders:
        encoders[path] = WordEncoder(path)
    return encoders[path]


class Bm25Index:
    """Inverted index over the documents of one shard."""

    def __init__(self, word: np.ndarray, bounds: np.ndarray):
        n = len(bounds) - 1
        length = np.diff(bounds)
        pair, tf = np.unique(word * n + np.repeat(np.arange(n), length), return_counts=True)
        term, doc = np.divmod(pair, max(n, 1))
        df = np.bincount(term, minlength=1)
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        norm = K1 * (1 - B + B * length / max(length.mean(), 1)) if n else length
        self.n, self.doc = n, doc
        self.weight = idf[term] * tf * (K1 + 1) / (tf + norm[doc])
        self.post = np.concatenate([[0], np.cumsum(df)])
        shared = np.flatnonzero(df[term] > 1)
        order = shared[np.lexsort((term[shared], -self.weight[shared], doc[shared]))]
        self.terms, self.first = term[order], np.searchsorted(doc[order], np.arange(n + 1))

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share the seed's heaviest terms, best first."""
        terms = self.terms[self.first[seed] : min(self.first[seed + 1], self.first[seed] + QUERY_TERMS)]
        if not len(terms):
            return terms
        parts = [slice(self.post[t], self.post[t + 1]) for t in terms.tolist()]
        docs = np.concatenate([self.doc[p] for p in parts])
        score = np.bincount(docs, np.concatenate([self.weight[p] for p in parts]), self.n) * unused
        found = np.flatnonzero(score)
        return found[np.argsort(-score[found], kind="stable")]


def packing_order(index: Bm25Index, sizes: np.ndarray, window: int) -> list[int]:
    """All documents in the order in which they fill consecutive windows."""
    unused, order, filled, cursor = np.ones(len(sizes), bool), [], 0, 0
    seed = None
    while len(order) < len(sizes):
        if seed is None:
            while not unused[cursor]:
                cursor += 1
            seed = cursor
            unused[seed] = False
            order.append(seed)
            filled += int(sizes[seed])
        room, last = -filled % window, None
        for doc in index.neighbours(seed, unused).tolist() if room else ():
            unused[doc] = False
            order.append(doc)
            filled += int(sizes[doc])
            room -= int(sizes[doc])
            if room <= 0:
                last = doc if room else None
                break
        seed = last
    return order


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Starts of full windows, then of sequences of falling powers of two, up to ``total``."""
    starts, at = list(range(0, total - total % window, window)), total - total % window
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.array(starts, np.int64)


def _pack(batches: Iterator[pa.RecordBatch], path: str, window: int, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    encoder, context = word_encoder(path), TaskContext.get()
    sequence = (context.partitionId() if context else 0) << 36
    for batch in batches:
        for i, j, data, offsets in wordhash.text_slices(batch.column(1), SHARD_BYTES):
            ids, begins, word, bounds = encoder.encode(data, offsets, end_id)
            sizes = np.diff(begins)
            order = np.array(packing_order(Bm25Index(word, bounds), sizes, window))
            placed = np.concatenate([[0], np.cumsum(sizes[order])])  # where each document begins in the row of windows
            cuts = sequence_starts(int(placed[-1]), window)
            piece = np.union1d(placed[:-1], cuts)
            length = np.diff(np.append(piece, placed[-1]))
            slot = np.searchsorted(placed, piece, "right") - 1
            doc, start = order[slot], piece - placed[slot]
            number = np.searchsorted(cuts, piece, "right") - 1
            at = begins[doc] + start
            crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            columns = [batch.column(0).slice(i, j - i).take(pa.array(doc)), start, length, crc, sizes[doc], sequence + number, piece - cuts[number]]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], schema=schema)
            sequence += len(cuts)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which sequence.

    ``start`` and ``length`` count the document's ids (its tokens and ``end_id``),
    ``ids_crc32`` is the checksum of the piece's ids, ``offset`` its place in the
    sequence.  Every id lies in exactly one piece.  A null text is empty and
    consists of ``end_id``; repeated rows are packed each; other columns are left
    out.  The tokenizer must treat words between white space separately.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    out = f"`{id_col}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
            schema = pa.schema([pa.field(id_col, first.schema.field(0).type), *[pa.field(c, pa.int64()) for c in numbers]])
            yield from _pack(chain([first], batches), tokenizer_path, window, end_id, schema)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, out)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
