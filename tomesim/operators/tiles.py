"""NumPy kernel for one tile of the all-pairs distance computation.

A tile holds the weights of two blocks of documents (or of one block with
itself).  For every pair of documents in the tile it computes, from sums over
shared terms only:

* ``dot``  = sum of ``w(t,a) * w(t,b)``,
* ``sh_b`` = sum of ``w(t,b)^2`` over the terms ``a`` and ``b`` share,
* ``sh_a`` = sum of ``w(t,a)^2`` over the shared terms,

and then ``one_sided(a -> b)^2 = sq(a) + sh_b - 2 dot`` and
``euclidean^2 = sq(a) + sq(b) - 2 dot``.

Terms that pair up many documents of the tile go through a dense matrix
product; the rest are expanded pair by pair and summed with ``bincount``.
The split is only a cost choice: both paths add the same terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tomesim.functions.numeric import DISTANCE_DIGITS, rounded_units_np

# A term is multiplied densely when it pairs at least this share of the
# tile's document pairs; a dense term costs one multiply-add per pair, an
# expanded one about 30 times more per pair it actually forms.
DENSE_SHARE = 1.0 / 48.0
# Upper bound on dense columns, and how many of them are multiplied at once.
MAX_DENSE_TERMS = 3072
DENSE_COLUMNS = 512
# Pair contributions expanded at once, or as many as the tile has pairs.
EXPANSION_CHUNK = 1 << 18
# The norm identity loses precision when a distance is tiny next to the
# vector lengths.  Pairs whose squared distance falls below this share of the
# first member's squared length are recomputed term by term, and pairs of
# identical vectors are set to exactly zero.
REFINE_SHARE = 1e-9
# Pairs in one batch of output.
OUTPUT_ROWS = 1 << 17


class _Side:
    """Documents and weights of one block of a tile."""

    def __init__(self, keys: np.ndarray, doc_idx: np.ndarray, term_idx: np.ndarray, weight: np.ndarray):
        self.keys = keys
        self.n = len(keys)
        self.sq = np.bincount(doc_idx, weights=weight * weight, minlength=self.n)
        self.nnz = np.bincount(doc_idx, minlength=self.n)
        order = np.argsort(doc_idx * (term_idx.max(initial=0) + 1) + term_idx)
        self.doc, self.term, self.w = doc_idx[order], term_idx[order], weight[order]
        self.start = np.cumsum(self.nnz) - self.nnz

    def signatures(self, book: dict) -> np.ndarray:
        """Per document, an id shared exactly by documents with identical vectors."""
        out = np.empty(self.n, dtype=np.int64)
        for d in range(self.n):
            lo, hi = self.start[d], self.start[d] + self.nnz[d]
            key = blake2b(self.term[lo:hi], digest_size=32)
            key.update(self.w[lo:hi])
            out[d] = book.setdefault(key.digest(), len(book))
        return out


def _sides(tile: dict, same_block: bool):
    """The two sides of a tile, with term codes shared between them, and the number of terms."""
    names = ("a",) if same_block else ("a", "b")
    codes, uniques = pd.factorize(np.concatenate([tile[f"{n}_terms"].to_numpy(zero_copy_only=False) for n in names]))
    sides = []
    for n in names:
        keys = tile[f"{n}_keys"].to_numpy(zero_copy_only=False)
        sizes = tile[f"{n}_sizes"].to_numpy(zero_copy_only=False)
        own, codes = codes[: sizes.sum()], codes[sizes.sum() :]
        weights = tile[f"{n}_weights"].to_numpy(zero_copy_only=False)
        sides.append(_Side(keys, np.repeat(np.arange(len(keys), dtype=np.int64), sizes), own.astype(np.int64), weights))
    return sides[0], sides[-1], len(uniques)


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as a dictionary: the numbers of its two blocks, and their lists as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {name: value.values if isinstance(value, pa.ListScalar) else value.as_py() for name, value in row.items()}


def _expand(a: _Side, b: _Side, terms: np.ndarray, n_terms: int, want_sh: bool):
    """Sums over the terms in ``terms`` by explicit pair expansion."""
    size = a.n * b.n
    dot = np.zeros(size)
    sh_a = np.zeros(size) if want_sh else None
    sh_b = np.zeros(size) if want_sh else None
    sel_a = np.isin(a.term, terms)
    sel_b = np.isin(b.term, terms)
    if not sel_a.any() or not sel_b.any():
        return dot, sh_a, sh_b
    a_doc, a_term, a_w = a.doc[sel_a], a.term[sel_a], a.w[sel_a]
    order = np.argsort(b.term[sel_b], kind="stable")
    b_doc, b_term, b_w = b.doc[sel_b][order], b.term[sel_b][order], b.w[sel_b][order]
    count_b = np.bincount(b_term, minlength=n_terms)
    start_b = np.cumsum(count_b) - count_b
    reps = count_b[a_term]
    keep = reps > 0
    a_doc, a_term, a_w, reps = a_doc[keep], a_term[keep], a_w[keep], reps[keep]
    if len(reps) == 0:
        return dot, sh_a, sh_b
    ends = np.cumsum(reps)
    first_pair, first_entry = a_doc * b.n, start_b[a_term] - ends + reps
    chunk, begin = max(EXPANSION_CHUNK, size), 0
    while begin < len(reps):
        base = int(ends[begin - 1]) if begin else 0
        stop = max(int(np.searchsorted(ends, base + chunk, side="right")), begin + 1)
        r = reps[begin:stop]
        cols = np.repeat(first_entry[begin:stop], r)
        cols += np.arange(base, int(ends[stop - 1]))
        pair = np.repeat(first_pair[begin:stop], r)
        pair += b_doc[cols]
        wa, wb = np.repeat(a_w[begin:stop], r), b_w[cols]
        dot += np.bincount(pair, weights=wa * wb, minlength=size)
        if want_sh:
            sh_a += np.bincount(pair, weights=np.square(wa, out=wa), minlength=size)
            sh_b += np.bincount(pair, weights=np.square(wb, out=wb), minlength=size)
        begin = stop
    return dot, sh_a, sh_b


def pair_sums(a: _Side, b: _Side, n_terms: int, want_sh: bool):
    """``dot``, ``sh_a``, ``sh_b`` as ``(a.n, b.n)`` matrices (``sh_*`` None unless wanted)."""
    count_a = np.bincount(a.term, minlength=n_terms).astype(np.float64)
    count_b = np.bincount(b.term, minlength=n_terms).astype(np.float64)
    load = count_a * count_b
    shared = np.nonzero(load > 0)[0]
    threshold = max(1.0, DENSE_SHARE * a.n * b.n)
    heavy = shared[load[shared] >= threshold]
    if len(heavy) > MAX_DENSE_TERMS:
        heavy = heavy[np.argsort(-load[heavy], kind="stable")[:MAX_DENSE_TERMS]]
    light = np.setdiff1d(shared, heavy, assume_unique=True)

    dot, sh_a, sh_b = _expand(a, b, light, n_terms, want_sh)
    dot = dot.reshape(a.n, b.n)
    if want_sh:
        sh_a = sh_a.reshape(a.n, b.n)
        sh_b = sh_b.reshape(a.n, b.n)
    for begin in range(0, len(heavy), DENSE_COLUMNS):
        some = heavy[begin : begin + DENSE_COLUMNS]
        column = np.full(n_terms, -1, dtype=np.int64)
        column[some] = np.arange(len(some))
        dense_a, dense_b = (np.zeros((side.n, len(some))) for side in (a, b))
        for side, dense in ((a, dense_a), (b, dense_b)):
            at = column[side.term]
            held = np.flatnonzero(at >= 0)
            dense[side.doc[held], at[held]] = side.w[held]
        dot += dense_a @ dense_b.T
        if want_sh:
            sh_a += (dense_a * dense_a) @ (dense_b != 0).T.astype(np.float64)
            sh_b += (dense_a != 0).astype(np.float64) @ (dense_b * dense_b).T
    return dot, sh_a, sh_b


def tile_distances(a: _Side, b: _Side, n_terms: int, metric: str, new_texts: bool = False):
    """Distance matrix of the tile (NaN where the pair has no distance) and key ranks.

    Returns ``(dist, rank_a, rank_b)``; ranks order the keys of both sides
    together so that ``rank_a[i] < rank_b[j]`` means ``a.keys[i] < b.keys[j]``.
    With ``new_texts``, the first side holds texts from outside the corpus,
    whose keys are not comparable and come first.
    """
    one_sided = metric == "one_sided"
    dot, sh_a, sh_b = pair_sums(a, b, n_terms, want_sh=one_sided)
    all_keys = np.unique(b.keys if new_texts else np.concatenate([a.keys, b.keys]))
    rank_a = np.full(a.n, -1) if new_texts else np.searchsorted(all_keys, a.keys)
    rank_b = np.searchsorted(all_keys, b.keys)
    if one_sided:
        a_first = rank_a[:, None] < rank_b[None, :]
        sq = np.where(a_first, a.sq[:, None] + sh_b, b.sq[None, :] + sh_a) - 2.0 * dot
        valid = np.where(a_first, (a.nnz > 0)[:, None], (b.nnz > 0)[None, :])
    else:
        sq = a.sq[:, None] + b.sq[None, :] - 2.0 * dot
        valid = np.ones(dot.shape, dtype=bool)
    valid &= rank_a[:, None] != rank_b[None, :]
    book: dict = {}
    sig_a = a.signatures(book)
    sig_b = sig_a if b is a else b.signatures(book)
    identical = sig_a[:, None] == sig_b[None, :]
    sq = np.where(identical, 0.0, np.maximum(sq, 0.0))
    if one_sided:
        scale = np.where(a_first, a.sq[:, None], b.sq[None, :])
    else:
        scale = a.sq[:, None] + b.sq[None, :]
    rows, cols = np.nonzero(valid & ~identical & (sq <= REFINE_SHARE * scale))
    if len(rows):
        first_is_a = a_first[rows, cols] if one_sided else np.ones(len(rows), dtype=bool)
        sq[rows, cols] = _direct(a, b, rows, cols, n_terms, one_sided, first_is_a)
    dist = np.sqrt(sq)
    dist[~valid] = np.nan
    return dist, rank_a, rank_b


def _lookup(side: _Side, docs: np.ndarray, terms: np.ndarray, n_terms: int) -> np.ndarray:
    """Weights of ``(docs[i], terms[i])`` in ``side``, 0.0 where absent."""
    if len(side.doc) == 0:
        return np.zeros(len(docs))
    keys = side.doc * n_terms + side.term
    probe = docs * n_terms + terms
    pos = np.minimum(np.searchsorted(keys, probe), len(keys) - 1)
    return np.where(keys[pos] == probe, side.w[pos], 0.0)


def _ranges(starts: np.ndarray, counts: np.ndarray):
    """The positions of several ranges in a row, and the range each belongs to."""
    which = np.repeat(np.arange(len(starts)), counts)
    return np.arange(len(which)) + (starts - np.cumsum(counts) + counts)[which], which


def _spread(side: _Side, docs: np.ndarray):
    """All entries of the given documents: ``(pair index, term, weight)``."""
    entry, pair = _ranges(side.start[docs], side.nnz[docs])
    return pair, side.term[entry], side.w[entry]


def _direct(a: _Side, b: _Side, rows, cols, n_terms, one_sided, first_is_a) -> np.ndarray:
    """Squared distances of the listed pairs, summed term by term."""
    n = len(rows)
    first = np.where(first_is_a, rows, cols)
    second = np.where(first_is_a, cols, rows)
    out = np.zeros(n)
    for is_a in (True, False):
        sel = np.nonzero(first_is_a == is_a)[0]
        if len(sel) == 0:
            continue
        f_side, s_side = (a, b) if is_a else (b, a)
        pair, term, w = _spread(f_side, first[sel])
        other = _lookup(s_side, second[sel][pair], term, n_terms)
        out[sel] += np.bincount(pair, weights=(w - other) ** 2, minlength=len(sel))
        if not one_sided:
            pair, term, w = _spread(s_side, second[sel])
            other = _lookup(f_side, first[sel][pair], term, n_terms)
            only_second = other == 0.0
            out[sel] += np.bincount(pair[only_second], weights=w[only_second] ** 2, minlength=len(sel))
    return out


def _row_top_k(dist: np.ndarray, col_rank: np.ndarray, k: int, digits: int):
    """Per row, the column indices of the ``k`` best entries by (rounded distance, key)."""
    n_rows, n_cols = dist.shape
    if n_rows == 0 or n_cols == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    units = np.where(np.isnan(dist), 0, rounded_units_np(np.nan_to_num(dist), digits))
    order_of_col = np.argsort(np.argsort(col_rank, kind="stable"), kind="stable")
    limit = np.iinfo(np.int64).max
    if units.max(initial=0) >= limit // max(n_cols, 1) - 1:
        raise OverflowError("distance too large for the packed ranking key")
    packed = units * n_cols + order_of_col[None, :]
    packed[np.isnan(dist)] = limit
    take = min(k, n_cols)
    if take < n_cols:
        part = np.argpartition(packed, take - 1, axis=1)[:, :take]
    else:
        part = np.broadcast_to(np.arange(n_cols), (n_rows, n_cols)).copy()
    chosen = np.take_along_axis(packed, part, axis=1)
    rows = np.repeat(np.arange(n_rows), take)
    cols = part.reshape(-1)
    ok = chosen.reshape(-1) != limit
    return rows[ok], cols[ok]


class _Nearest:
    """The best ``k`` partners of each document over several tiles, by (rounded distance, key).

    Distances are whole units of the last decimal.  Partners from further tiles
    are kept only if they can still be among the best, so a document takes room
    for about ``2 * k`` of them however many tiles there are.
    """

    def __init__(self, k: int):
        self.k = k
        self.found: dict = {}

    def add(self, block: int, keys: pa.Array, doc: np.ndarray, neighbour: np.ndarray, units: np.ndarray):
        _, parts, worst = self.found.setdefault(block, (keys, [], np.full(len(keys), np.iinfo(np.int64).max)))
        near = units <= worst[doc]
        parts.append((doc[near], neighbour[near], units[near]))
        if sum(len(p[0]) for p in parts[1:]) > len(parts[0][0]):
            parts[:] = [self._best(parts)]
            doc, _, units = parts[0]
            last = np.flatnonzero(doc[self.k - 1 :] == doc[: max(0, len(doc) - self.k + 1)]) + self.k - 1
            worst[doc[last]] = units[last]

    def _best(self, parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc, neighbour, units = (np.concatenate(p) for p in zip(*parts))
        key_order, _ = pd.factorize(neighbour, sort=True)
        order = np.lexsort((key_order, units, doc))
        ordered = doc[order]
        kept = order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < self.k]
        return doc[kept], neighbour[kept], units[kept]

    def batches(self, neighbour_type: pa.DataType | None) -> Iterator[pa.RecordBatch]:
        for keys, parts, _ in self.found.values():
            doc, neighbour, units = self._best(parts)
            columns = [keys.take(pa.array(doc)), pa.array(neighbour, type=neighbour_type), pa.array(units)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "neighbor_id", "units"])


def _pair_batches(names, dist, keep, first_keys, second_keys, swap=None) -> Iterator[pa.RecordBatch]:
    """The kept pairs of a tile in batches of bounded size; where ``swap`` holds, the second key comes first."""
    step = max(1, OUTPUT_ROWS // max(dist.shape[1], 1))
    both = None if swap is None else pa.concat_arrays([first_keys, second_keys])
    for at in range(0, len(dist), step):
        rows, cols = np.nonzero(keep[at : at + step])
        rows += at
        if swap is None:
            keys = [first_keys.take(pa.array(rows)), second_keys.take(pa.array(cols))]
        else:
            turned, other = swap[rows, cols], cols + len(first_keys)
            keys = [both.take(pa.array(np.where(turned, x, y))) for x, y in ((other, rows), (rows, other))]
        yield pa.RecordBatch.from_arrays([*keys, pa.array(dist[rows, cols])], names=names)


def run_tiles(
    batches: Iterator[pa.RecordBatch], metric: str, mode: str, k: int, digits: int = DISTANCE_DIGITS, new_texts: bool = False
) -> Iterator[pa.RecordBatch]:
    """Process the tiles of a task.

    Each row has two blocks, ``a_*`` and ``b_*``: the keys of their documents,
    the lengths of their vectors, and all term ids (exact integer ids or
    strings) and weights in a row.  ``mode`` is ``"pairs"`` (every pair
    ``doc_a < doc_b`` with its raw distance), ``"top_k"`` (each document's best
    ``k`` partners, both directions, distances in units of the last of ``digits``),
    ``"query_top_k"`` (the same for the documents of ``a`` only, which are
    then the queries) or ``"query_pairs"`` (every partner of those with its raw
    distance).  With ``new_texts``, the queries are from outside the corpus.
    """
    nearest, key_type = _Nearest(k), None
    for tile in _tiles(batches):
        same_block = mode in ("pairs", "top_k") and tile["a_blk"] == tile["b_blk"]
        a, b, n_terms = _sides(tile, same_block)
        a_keys, b_keys = tile["a_keys"], tile["b_keys"]
        key_type = b_keys.type
        dist, rank_a, rank_b = tile_distances(a, b, n_terms, metric, new_texts)
        if mode == "pairs":
            a_first = rank_a[:, None] < rank_b[None, :]
            keep = ~np.isnan(dist) & a_first if same_block else ~np.isnan(dist)
            yield from _pair_batches(["doc_a", "doc_b", "distance"], dist, keep, a_keys, b_keys, ~a_first)
        elif mode == "query_pairs":
            yield from _pair_batches(["doc_id", "neighbor_id", "distance"], dist, ~np.isnan(dist), a_keys, b_keys)
        else:
            rows, cols = _row_top_k(dist, rank_b, k, digits)
            nearest.add(tile["a_blk"], a_keys, rows, b.keys[cols], rounded_units_np(dist[rows, cols], digits))
            if mode == "top_k" and not same_block:
                rows, cols = _row_top_k(dist.T, rank_a, k, digits)
                nearest.add(tile["b_blk"], b_keys, rows, a.keys[cols], rounded_units_np(dist.T[rows, cols], digits))
    yield from nearest.batches(key_type)


def run_candidate_tiles(
    batches: Iterator[pa.RecordBatch], k: int, top_terms: int, candidates: int, digits: int = DISTANCE_DIGITS
) -> Iterator[pa.RecordBatch]:
    """Each query's ``k`` best partners among its most promising documents of every tile, by exact Euclidean distance.

    A document's promise is its squared length less twice its product with the
    ``top_terms`` heaviest terms of the query, so only the postings of those
    terms are read; documents that share none of them rank by their length.
    The ``candidates`` best are then measured over all their terms.
    """
    nearest, key_type = _Nearest(k), None
    for tile in _tiles(batches):
        key_type = tile["b_keys"].type
        a, b, n_terms = _sides(tile, False)
        rows, cols, distance = _candidates(a, b, n_terms, k, top_terms, candidates, digits)
        nearest.add(tile["a_blk"], tile["a_keys"], rows, b.keys[cols], rounded_units_np(distance, digits))
    yield from nearest.batches(key_type)


def _candidates(a: _Side, b: _Side, n_terms: int, k: int, top_terms: int, candidates: int, digits: int):
    """Query, partner and distance of the best partners in one tile."""
    order = np.argsort(b.term, kind="stable")
    posted, posted_weight = b.doc[order], b.w[order]
    first = np.searchsorted(b.term[order], np.arange(n_terms + 1))
    key_order = np.argsort(np.argsort(b.keys, kind="stable"), kind="stable")
    query = np.zeros(n_terms)
    found = [[], [], []]
    for q in range(a.n):
        own = slice(a.start[q], a.start[q] + a.nnz[q])
        terms, weight = a.term[own], a.w[own]
        heavy = np.argpartition(-weight, top_terms)[:top_terms] if len(weight) > top_terms else np.arange(len(weight))
        at, which = _ranges(first[terms[heavy]], first[terms[heavy] + 1] - first[terms[heavy]])
        promise = b.sq - 2 * np.bincount(posted[at], weights=weight[heavy][which] * posted_weight[at], minlength=b.n)
        near = np.argpartition(promise, candidates)[:candidates] if b.n > candidates else np.arange(b.n)
        near = near[b.keys[near] != a.keys[q]]
        query[terms] = weight
        entry, pair = _ranges(b.start[near], b.nnz[near])
        products = np.bincount(pair, weights=b.w[entry] * query[b.term[entry]], minlength=len(near))
        square = a.sq[q] + b.sq[near] - 2 * products
        close = np.flatnonzero(square <= REFINE_SHARE * (a.sq[q] + b.sq[near]))
        if len(close):  # summed term by term, since the norms cancel
            entry, pair = _ranges(b.start[near[close]], b.nnz[near[close]])
            other = query[b.term[entry]]
            rest = a.sq[q] - np.bincount(pair, weights=other * other, minlength=len(close))
            rest[np.bincount(pair, weights=other != 0, minlength=len(close)) == len(terms)] = 0.0
            square[close] = np.bincount(pair, weights=(b.w[entry] - other) ** 2, minlength=len(close)) + np.maximum(rest, 0.0)
        query[terms] = 0.0
        distance = np.sqrt(square)
        best = np.lexsort((key_order[near], rounded_units_np(distance, digits)))[:k]
        found[0].append(np.full(len(best), q))
        found[1].append(near[best])
        found[2].append(distance[best])
    return tuple(np.concatenate([np.zeros(0, kind), *f]) for f, kind in zip(found, (int, int, float)))


def aligned_terms(batches: Iterator[pa.RecordBatch], union: bool) -> Iterator[pa.RecordBatch]:
    """The terms of each listed pair of documents side by side, those of the first or the ``union`` of both.

    Each row has the pairs ``first`` and ``second`` of two blocks, and the blocks as ``a_*`` and ``b_*``,
    null where no document of a block has a weight.
    """
    for tile in _tiles(batches):
        names, sides = [], []
        for n in "ab":
            keys, sizes, terms, weights = (tile[f"{n}_{c}"] for c in ("keys", "sizes", "terms", "weights"))
            if keys is None:
                keys, sizes, terms, weights = tile["first"][:0], pa.array([], pa.int32()), pa.array([], pa.string()), pa.array([], pa.float64())
            # One document more, without terms, stands for all that have no vector.
            sizes = np.append(sizes.to_numpy(zero_copy_only=False), 0).astype(np.int64)
            names.append(terms)
            sides.append((keys, sizes, np.cumsum(sizes) - sizes, weights.to_numpy(zero_copy_only=False)))
        names = pa.concat_arrays(names).dictionary_encode()
        codes, names = names.indices.to_numpy(), names.dictionary
        (a_keys, a_sizes, a_start, a_w), (b_keys, b_sizes, b_start, b_w) = sides
        a_codes, b_codes = codes[: len(a_w)], codes[len(a_w) :]
        first, second = (
            pc.index_in(tile[c], value_set=keys).fill_null(len(keys)).to_numpy(zero_copy_only=False) for c, keys in (("first", a_keys), ("second", b_keys))
        )
        place, longest = np.full(len(names), -1), int(b_sizes.max())
        order = np.argsort(first, kind="stable")
        for pairs in np.split(order, np.flatnonzero(np.diff(first[order])) + 1):
            if not len(pairs):
                continue
            doc = first[pairs[0]]
            own = slice(a_start[doc], a_start[doc] + a_sizes[doc])
            n_own = int(a_sizes[doc])
            place[a_codes[own]] = np.arange(n_own)
            step = max(1, OUTPUT_ROWS // (n_own + longest + 1))
            for at in range(0, len(pairs), step):
                some = pairs[at : at + step]
                entry, pair = _ranges(b_start[second[some]], b_sizes[second[some]])
                where = place[b_codes[entry]]
                both = where >= 0
                other = np.zeros((len(some), n_own))
                other[pair[both], where[both]] = b_w[entry[both]]
                row, term = np.repeat(some, n_own), np.tile(a_codes[own], len(some))
                w_a, w_b = np.tile(a_w[own], len(some)), other.ravel()
                if union:
                    rest = entry[~both]
                    row, term = np.concatenate([row, some[pair[~both]]]), np.concatenate([term, b_codes[rest]])
                    w_a, w_b = np.concatenate([w_a, np.zeros(len(rest))]), np.concatenate([w_b, b_w[rest]])
                row = pa.array(row)
                columns = [tile["first"].take(row), tile["second"].take(row), names.take(pa.array(term)), pa.array(w_a), pa.array(w_b)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_a", "doc_b", "term", "weight_a", "weight_b"])
            place[a_codes[own]] = -1


def one_sided_pair_distances(terms_a: pa.Array, weights_a: pa.Array, terms_b: pa.Array, weights_b: pa.Array) -> pa.Array:
    """One-sided distance of each pair of sparse vectors, summed term by term over those of the first."""
    out = []
    for row in zip(terms_a, weights_a, terms_b, weights_b):
        t, w, u, v = (x.values.to_numpy(zero_copy_only=False) for x in row)
        _, i, j = np.intersect1d(t, u, assume_unique=True, return_indices=True)
        diff = w.copy()
        diff[i] -= v[j]
        out.append(float(np.sqrt(diff @ diff)))
    return pa.array(out, pa.float64())
