"""NumPy kernel for the edit distances between many short strings at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A key's code points are the bits of one integer.
LONGEST_KEY = 64
#: Values compared with all keys of a tile at once.
VALUES = 16


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All code points in a row, with the text and the place of each."""
    sizes = np.array([len(t) for t in texts], np.int64)
    row = np.repeat(np.arange(len(texts)), sizes)
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]


def edit_distances(values: list[str], keys: list[str]) -> np.ndarray:
    """Insertions, deletions and replacements of a code point between each value and each key of 1 to 64 code points.

    A column of the usual table of distances is kept as the signs of its steps, one bit
    each, so a code point of a value takes a few operations whatever the key's length.
    """
    one = np.uint64(1)
    code, row, at = _code_points(keys)
    alphabet, code = np.unique(code, return_inverse=True)
    places = np.zeros((len(alphabet) + 1, len(keys)), np.uint64)  # the last row is for code points of no key
    np.bitwise_or.at(places, (code, row), one << at.astype(np.uint64))
    sizes = np.array([len(k) for k in keys], np.int64)
    last = one << (sizes - 1).astype(np.uint64)
    out = np.empty((len(values), len(keys)), np.int64)
    for begin in range(0, len(values), VALUES):
        some = values[begin : begin + VALUES]
        code, row, at = _code_points(some)
        found = np.minimum(np.searchsorted(alphabet, code), len(alphabet) - 1)
        found = np.where(alphabet[found] == code, found, len(alphabet))
        score = np.tile(sizes, (len(some), 1))
        up, down = np.full(score.shape, ~np.uint64(0)), np.zeros(score.shape, np.uint64)
        order = np.argsort(at, kind="stable")
        for here in np.split(order, np.flatnonzero(np.diff(at[order])) + 1) if len(order) else ():
            live = row[here]
            same, p, m = places[found[here]], up[live], down[live]
            across = (((same & p) + p) ^ p) | same
            right, left = m | ~(across | p), p & across
            score[live] += ((right & last) != 0).astype(np.int64) - ((left & last) != 0)
            right, left, same = (right << one) | one, left << one, same | m
            up[live], down[live] = left | ~(same | right), right & same
        out[begin : begin + VALUES] = score
    return out


def nearest_in_tile(values: pa.Table, keys: pa.Table) -> pa.Table:
    """``(form, key, edits)``: for each value of a tile its nearest key, ties to the smallest."""
    keys = keys.take(pc.sort_indices(keys, [("key", "ascending")], null_placement="at_start"))
    if not len(keys) or not len(values):
        best = edits = np.zeros(0, np.int64)
        values = values.slice(0, 0)
    else:
        distances = edit_distances(values["form"].to_pylist(), keys["key_form"].to_pylist())
        best = distances.argmin(axis=1)
        edits = distances[np.arange(len(best)), best]
    return pa.table({"form": values["form"], "key": keys["key"].take(pa.array(best)), "edits": pa.array(edits, pa.int32())})
