"""Periodic runs of words in texts, and texts with the repetition cut to one period.

A run of ``times`` periods or more covers that many neighbouring points of the
grid 0, q, 2q, ... of its period q.  So for every q only those grids are looked at,
a harmonic sum of places in all, and only where the words at the points agree is
the run measured: by how far the words from there, and the words before, agree with
those one period on.

Such common extensions are answered for a batch of places at once.  Only the
suffixes that begin at positions of a difference cover are sorted.  For any two
places, fewer than 13 steps on both fall into the cover, where a range minimum over
the sorted suffixes tells how many blocks of 13 words they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomesim.llm import wordhash

TIMES = 4
LEAST_WORDS = 6
#: Grid places and extensions handled at once.
CHUNK = 1 << 20

CYCLE = 13
#: A difference cover: every difference modulo 13 lies between two of these.
COVER = np.array([0, 1, 3, 9])
#: Steps after which places with residues a and b both lie in the cover.
_STEPS = np.array([[next(s for s in range(CYCLE) if {(a + s) % CYCLE, (b + s) % CYCLE} <= set(COVER.tolist())) for b in range(CYCLE)] for a in range(CYCLE)])
_SLOT = np.searchsorted(COVER, np.arange(CYCLE))

RUN_TYPE = "struct<start: long, length: long, period: long>"


class CommonExtensions:
    """How many words agree from two places of a word sequence on."""

    def __init__(self, words: np.ndarray, longest: int):
        """``longest`` bounds the answers that anyone asks for, such as the length of the longest text."""
        self.n = len(words)
        self.words = np.append(words, np.zeros(2 * CYCLE, np.uint64))
        places = (np.arange(0, self.n, CYCLE)[:, None] + COVER).ravel()
        blocks = wordhash.gram_hashes(np.append(self.words, np.zeros(CYCLE, np.uint64)), CYCLE)[places]
        levels = [np.unique(blocks, return_inverse=True)[1]]
        step = len(COVER)
        while step // len(COVER) * CYCLE < longest and levels[-1].max(initial=0) + 1 < len(places):
            after = np.zeros(len(places), np.int64)
            after[:-step] = levels[-1][step:] + 1
            levels.append(np.unique(levels[-1] * (len(places) + 1) + after, return_inverse=True)[1])
            step *= 2
        order = np.argsort(levels[-1], kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [self._shared_blocks(levels, order)]
        while 2 ** len(self.minima) <= len(order):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _shared_blocks(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Blocks shared by each sorted suffix and the one before it."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int32)
        for k in reversed(range(len(levels))):
            inside = np.maximum(a, b) < len(order)
            same = np.zeros(len(a), bool)
            same[inside] = levels[k][a[inside]] == levels[k][b[inside]]
            shared[same] += 2**k
            a[same] += len(COVER) * 2**k
            b[same] += len(COVER) * 2**k
        return np.append(np.int32(0), shared)

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Agreeing words from two places on, at most ``most`` of them, word by word."""
        count, on = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(int(most.max(initial=0))):
            on = on[most[on] > k]
            on = on[self.words[np.minimum(a[on] + k, self.n)] == self.words[np.minimum(b[on] + k, self.n)]]
            if not len(on):
                break
            count[on] += 1
        return count

    def __call__(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Agreeing words from each ``a`` and the later ``b`` on, at most ``most``, which ends within the sequence."""
        steps = _STEPS[a % CYCLE, b % CYCLE]
        found = self._compare(a, b, np.minimum(steps, most))
        far = np.flatnonzero((found == steps) & (steps < most))
        x, y = a[far] + steps[far], b[far] + steps[far]
        first, last = (self.rank[p // CYCLE * len(COVER) + _SLOT[p % CYCLE]] for p in (x, y))
        first, last = np.minimum(first, last) + 1, np.maximum(first, last)
        level = np.log2(last - first + 1).astype(np.int64)
        blocks = np.empty(len(far), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            blocks[at] = np.minimum(self.minima[k][first[at]], self.minima[k][last[at] - 2**k + 1])
        found[far] += CYCLE * blocks
        rest = np.minimum(most[far] - found[far], CYCLE)
        open_ = np.flatnonzero(rest > 0)
        found[far[open_]] += self._compare(x[open_] + CYCLE * blocks[open_], y[open_] + CYCLE * blocks[open_], rest[open_])
        return np.minimum(found, most)


def _grid_places(words: np.ndarray, bounds: np.ndarray, times: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period wherever ``times`` neighbouring points of a period's grid hold one word."""
    sizes = np.diff(bounds)
    periods = np.maximum(sizes // times, 0)
    row = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(row)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (sizes[row] - 1) // period - times + 2
    ends = np.cumsum(points)
    i = 0
    while i < len(row):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] - points[i] + CHUNK)))
        part = np.repeat(np.arange(i, j), points[i:j])
        q = period[part]
        at = bounds[row[part]] + (np.arange(len(part)) - (ends[part] - points[part] - ends[i] + points[i])) * q
        for k in range(1, times):
            same = words[at] == words[at + k * q]
            part, at, q = part[same], at[same], q[same]
        yield row[part], at, q
        i = j


def find_runs(words: np.ndarray, bounds: np.ndarray, times: int = TIMES, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    ``words`` are the word hashes of all texts in a row and ``bounds`` the words
    before each text and in all.  A run is a longest stretch of a text that repeats
    with its smallest period, at least ``times`` times and over ``least`` words.
    """
    texts = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(row) for row, _, _ in _grid_places(words, bounds, times))]))
    found = [np.zeros((0, 4), np.int64)]
    if len(texts):  # the others have no run
        sizes = np.diff(bounds)[texts]
        inner_bounds = np.append(0, np.cumsum(sizes))
        kept = np.concatenate([words[bounds[t] : bounds[t + 1]] for t in texts])
        ahead, behind = CommonExtensions(kept, int(sizes.max())), CommonExtensions(kept[::-1], int(sizes.max()))
        for row, at, q in _grid_places(kept, inner_bounds, times):
            begin, end = inner_bounds[row], inner_bounds[row + 1]
            after = ahead(at, at + q, end - at - q)
            back = np.zeros(len(at), np.int64)
            inner = np.flatnonzero(at > begin)
            back[inner] = behind(len(kept) - at[inner] - q[inner], len(kept) - at[inner], at[inner] - begin[inner])
            runs = np.column_stack([texts[row], at - back - begin, back + after + q, q])
            found.append(np.unique(runs[runs[:, 2] >= np.maximum(times * q, least)], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    new = np.ones(len(runs), bool)  # multiples of a period give the same stretch again
    new[1:] = (np.diff(runs[:, :3], axis=0) != 0).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, bounds: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text ends of the words outside the repeats, joined by one space."""
    edge = np.zeros(len(starts) + 1, np.int64)
    first = bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(edge, first + runs[:, 3], 1)
    np.add.at(edge, first + runs[:, 2], -1)
    kept = np.cumsum(edge[:-1]) == 0
    word = np.cumsum(np.bincount(starts, minlength=len(data))) - 1
    keep = ~wordhash.SPACE[data]
    keep[keep] = kept[word[keep]]
    joined = np.flatnonzero(kept)
    text = np.searchsorted(bounds, joined, "right")
    spaces = starts[joined[1:][text[1:] == text[:-1]]] - 1
    data = data.copy()
    data[spaces], keep[spaces] = 0x20, True
    return data[keep], np.append(0, np.cumsum(keep))[offsets[1:]]


def text_runs(texts: pa.Array, times: int = TIMES, least: int = LEAST_WORDS) -> pa.StructArray:
    """Runs and collapsed form of each text; a null text counts as empty."""
    runs, sizes, pieces, ends = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)], [], [np.zeros(1, np.int64)]
    for i, j, data, offsets in wordhash.text_slices(texts):
        if len(data):
            starts, bounds = wordhash.word_starts(data, offsets)
            found = find_runs(wordhash.segment_hashes(data, starts, wordhash.RAW), bounds, times, least)
            left, stops = _collapsed(data, offsets, starts, bounds, found)
        else:
            found, left, stops = runs[0], data, np.zeros(j - i, np.int64)
        runs.append(found)
        sizes.append(np.bincount(found[:, 0], minlength=j - i))
        pieces.append(left)
        ends.append(ends[-1][-1] + stops)
    fields = np.concatenate(runs)[:, 1:].T
    listed = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], names=["start", "length", "period"])
    offsets = np.append(0, np.cumsum(np.concatenate(sizes)))
    text = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(np.concatenate(ends).astype(np.int64)), pa.py_buffer(np.concatenate([*pieces, np.zeros(0, np.uint8)]))])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), listed), text.cast(pa.string())], names=["runs", "collapsed"])


def periodic_runs(text: Column, times: int = TIMES, least: int = LEAST_WORDS) -> Column:
    """``runs`` of a text, by start and then period, and the text with each run ``collapsed`` to its first period.

    Words are what white space separates and count from 0.  A word goes if any run
    holds it after that run's first period; the others are joined by one space.  A
    null text counts as empty and has no runs.
    """
    return F.arrow_udf(lambda texts: text_runs(texts, times, least), f"struct<runs: array<{RUN_TYPE}>, collapsed: string>")(text)


def run_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run has the smallest start and period among equals; a text without
    runs has nulls there.  ``exponent_milli`` is its length in thousandths of its
    period.  Repeated rows and null ids stay as they are; other columns are left out.
    """
    found = docs.select(F.col(id_col), periodic_runs(F.col(text_col)).alias("found")).select(id_col, "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("top", longest).select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.col2")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.col3")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.col3")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
