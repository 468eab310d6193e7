"""Smallest hashes of sliding windows, the anchors by which equal passages meet."""

from __future__ import annotations

import numpy as np


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest value in every window of ``width`` values."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    value, at, size = values, np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        right = value[step:] < value[:-step]
        at = np.where(right, at[step:], at[:-step])
        value = np.where(right, value[step:], value[:-step])
        size += step
    return at


def runs(anchors: np.ndarray, valid: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each run of valid windows that share an anchor and a row."""
    at = np.flatnonzero(valid)
    if not len(at):
        return at, at
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(anchors[at]) != 0) | (np.diff(row[at]) != 0)
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1]
