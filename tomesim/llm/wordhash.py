"""Vectorised word, n-gram and line hashes of whole texts, shared by the text operators.

Words are the runs of bytes other than ASCII white space (0x20, 0x09-0x0D) of the
UTF-8 text.  A word's hash is a polynomial over random 64-bit byte codes, so a
batch of texts is hashed with a few passes of NumPy and no per-word Python.
Work is done in blocks of about ``BLOCK`` bytes, so memory does not depend on
the length of a text beyond a few bytes per byte of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RNG = np.random.default_rng(20260109)
_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_GRAM = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

#: Byte codes by flavour: as written, ASCII letters folded, and folded with everything but letters ignored.
RAW = np.where(SPACE, np.uint64(0), _CODES)
FOLDED = RAW.copy()
FOLDED[65:91] = RAW[97:123]
LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) < 123)) | ((np.arange(256) >= 65) & (np.arange(256) < 91)), FOLDED, np.uint64(0))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(n: int, cache={}) -> tuple[np.ndarray, np.ndarray]:
    size = max(n, BLOCK)
    if cache.get("n", 0) < size:
        up, down = np.full(size, _STEP), np.full(size, _STEP_INVERSE)
        up[0] = down[0] = 1
        cache.update(n=size, up=np.cumprod(up, dtype=np.uint64), down=np.cumprod(down, dtype=np.uint64))
    return cache["up"], cache["down"]


def segment_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of each segment ``[starts[i], starts[i + 1])`` of ``data``; the last runs to the end."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + BLOCK)))
        if j >= len(starts) and len(data) - starts[i] > BLOCK and j > i + 1:
            j = len(starts) - 1
        a, b = int(starts[i]), int(starts[j]) if j < len(starts) else len(data)
        up, down = _powers(b - a)
        at = starts[i:j] - a
        out[i:j] = np.add.reduceat(codes[data[a:b]] * up[: b - a], at) * down[at]
        i = j
    return mix(out)


def text_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``most_bytes``, whole texts each.

    Yields (first row, row after the last, UTF-8 bytes, byte offset of every row
    and the end).  A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, "right")) - 1)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words begin, and the number of words before each text (and in all)."""
    word = ~SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, offsets)


def word_ends(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Where the words that begin at the given positions end: at white space or with their text."""
    space = np.append(np.flatnonzero(SPACE[data]), len(data))
    return np.minimum(space[np.searchsorted(space, begin)], offsets[np.searchsorted(offsets, begin, "right")])


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text (and in all)."""
    starts, bounds = word_starts(data, offsets)
    return segment_hashes(data, starts, codes), bounds


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position; the last ``n - 1`` positions have none."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = words[:size] * _GRAM[0]
    for k in range(1, n):
        total += words[k : k + size] * _GRAM[k]
    return mix(total)


def gram_positions(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose ``n`` words lie in one text, with the text each lies in."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return bounds[:-1][row] + np.arange(len(row)) - first[row], row
