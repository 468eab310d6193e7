"""Whitening of embeddings along their leading principal components.

The covariance matrix is never formed.  Its leading eigenvectors come from a
Jacobi-Davidson iteration that only asks for products of the matrix with a few
vectors: every product is one distributed pass over the centred embeddings.  The
search space of all wanted components grows together.  Each round solves the
projected correction equations of the open components by a few steps of MINRES,
which share their passes; a component is locked once its residual is down to
rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomesim.session import materialize

COMPONENTS = 8
#: Bytes of one stored block of vectors.
BLOCK_BYTES = 1 << 17
INNER_STEPS = 4
#: Residual, relative to the largest eigenvalue, that counts as rounding error.
PRECISION = 1e-14

Product = Callable[[np.ndarray], np.ndarray]


def is_finite_vector(vector: Column) -> Column:
    """Whether a vector is there and every entry is a finite number."""
    return vector.isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows (id, vector) into blocks of a width, their ids and their entries."""
    for batch in batches:
        ids, vectors = batch.columns
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        width = max(int(sizes.max(initial=0)), 1)
        entries = np.zeros((len(sizes), width))
        entries[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
        step = max(1, BLOCK_BYTES // (8 * width))
        cuts = range(0, len(ids), step)
        offsets = pa.array([*cuts, len(ids)], pa.int32())
        small = entries.astype(np.float32)
        kept = small if np.array_equal(small, entries) else entries
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(offsets, ids), pa.array([width] * len(cuts), pa.int32()),
             pa.array([kept.itemsize] * len(cuts), pa.int32()), pa.array([kept[c : c + step].tobytes() for c in cuts], pa.binary())],
            names=["ids", "width", "item", "entries"],
        )


def _matrices(batch: pa.RecordBatch, dims: int | None = None) -> Iterator[np.ndarray]:
    """The vectors of every stored block, filled up with zeros to ``dims``."""
    for width, item, data in zip(*(batch.column(c).to_pylist() for c in ("width", "item")), batch.column("entries"), strict=True):
        block = np.frombuffer(data.as_buffer(), f"f{item}").reshape(-1, width)
        if dims is not None and width < dims:
            block = np.pad(block, ((0, 0), (0, dims - width)))
        yield block.astype(float)


@dataclass(frozen=True)
class VectorBlocks:
    """Embeddings stored in blocks, with their number and the sum of each dimension."""

    table: DataFrame
    n: int
    sums: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def total(self, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """Sum over all blocks of ``measure(centred vectors)``; added up by position on the cluster."""
        mean, size = self.mean, int(np.prod(shape))

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for block in _matrices(batch, len(mean)):
                    total += measure(block - mean).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], names=["at", "part"])

        return _collect_sums(self.table.select("width", "item", "entries").mapInArrow(partial, "at int, part double"), size).reshape(shape)


def _collect_sums(parts: DataFrame, size: int | None = None) -> np.ndarray:
    rows = parts.groupBy("at").agg(F.sum("part").alias("part")).toArrow()
    at = rows.column("at").to_numpy()
    total = np.zeros(int(at.max(initial=-1)) + 1 if size is None else size)
    total[at] = rows.column("part").to_numpy()
    return total


def store_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> VectorBlocks:
    """Store the finite vectors of a table in blocks.

    Vectors shorter than the longest one are filled up with zeros.  Rows whose
    vector is null or holds a null, infinite or undefined entry are left out.
    """
    kind = T.StructType([T.StructField("ids", T.ArrayType(vectors.schema[id_col].dataType)), T.StructField("width", T.IntegerType()),
                         T.StructField("item", T.IntegerType()), T.StructField("entries", T.BinaryType())])
    rows = vectors.where(is_finite_vector(F.col(vector_col))).select(F.col(id_col), F.col(vector_col).cast("array<double>"))
    table = materialize(vectors.sparkSession, rows.mapInArrow(_blocks, kind), "vector-blocks")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            for block in _matrices(batch):
                total = np.pad(total, (0, max(0, 1 + block.shape[1] - len(total))))
                total[0] += len(block)
                total[1 : 1 + block.shape[1]] += block.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "part"])

    total = _collect_sums(table.select("width", "item", "entries").mapInArrow(sums, "at int, part double"))
    return VectorBlocks(table, int(total[0]) if len(total) else 0, total[1:])


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    size = np.linalg.norm(vectors, axis=0)
    vectors = vectors[:, size > 0] / size[size > 0]
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        left, scale, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, scale > 1e-10]
    return vectors


def minres(product: Product, rhs: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Approximate solutions of ``product(x) = rhs`` for a symmetric operator, one column each.

    The columns are separate systems; they only share the calls of ``product``.
    """
    beta = np.linalg.norm(rhs, axis=0)
    goal, tiny = tolerance * beta, np.finfo(float).tiny
    v, v_old = rhs / np.maximum(beta, tiny), np.zeros_like(rhs)
    w, w_old, x = np.zeros_like(rhs), np.zeros_like(rhs), np.zeros_like(rhs)
    eta, beta = beta.copy(), np.zeros_like(beta)
    cos, cos_old, sin, sin_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        open_ = np.abs(eta) > goal
        if not open_.any():
            break
        image = product(v)
        alpha = (v * image).sum(0)
        image = image - alpha * v - beta * v_old
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_old * sin * beta
        pivot = np.maximum(np.hypot(diagonal, beta_next), tiny)
        w, w_old = (v - (sin * alpha + cos_old * cos * beta) * w - sin_old * beta * w_old) / pivot, w
        cos_old, sin_old, cos, sin = cos, sin, diagonal / pivot, beta_next / pivot
        x += np.where(open_, cos * eta, 0.0) * w
        eta = np.where(open_, -sin * eta, eta)
        v, v_old, beta = image / np.maximum(beta_next, tiny), v, beta_next
    return x


def leading_eigenpairs(product: Product, dims: int, count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues and unit eigenvectors of a symmetric matrix given by its products.

    Memory is a few times ``dims * count``: a search space beyond six vectors for
    each component is cut back to the best two.
    """
    count = min(count, dims)
    space = _orthonormal(np.random.default_rng(seed).standard_normal((dims, count)), np.zeros((dims, 0)))
    images = product(space)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    while True:
        small = space.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        wanted = min(count - len(values), len(ritz))
        largest = max([abs(ritz[0]), *values[:1]])
        residual = images[:, :wanted] - space[:, :wanted] * ritz[:wanted]
        residual -= locked @ (locked.T @ residual)
        done = np.linalg.norm(residual, axis=0) <= PRECISION * largest
        ready = wanted if done.all() or locked.shape[1] + space.shape[1] >= dims else int(np.argmin(done))
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == count:
            break
        space, images = space[:, ready:], images[:, ready:]
        ritz, residual, opened = ritz[ready:], residual[:, ready:], wanted - ready
        if space.shape[1] > 6 * count:
            space, images = space[:, : 2 * count], images[:, : 2 * count]
        fixed = np.hstack([locked, space[:, :opened]])

        def project(vectors: np.ndarray, fixed=fixed) -> np.ndarray:
            return vectors - fixed @ (fixed.T @ vectors)

        def shifted(vectors: np.ndarray, shift=ritz[:opened]) -> np.ndarray:
            vectors = project(vectors)
            return project(product(vectors) - vectors * shift)

        steps = minres(shifted, -project(residual), INNER_STEPS, 0.1)
        new = _orthonormal(np.hstack([steps, residual]), np.hstack([locked, space]))[:, : 2 * opened]
        if not new.shape[1]:  # nothing is left outside the space beyond rounding error
            locked, values = np.hstack([locked, space[:, :opened]]), np.append(values, ritz[:opened])
            break
        space, images = np.hstack([space, new]), np.hstack([images, product(new)])
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


def _whole_deviation(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Per vector of whole numbers, the sum of (n * entry - sum)^2, exact; masked where it isn't whole or too large."""
    far = ((n * (block - sums / n)) ** 2).sum(1)
    fits = (far < 9.2e18) & (block == np.floor(block)).all(1) & (np.abs(block).max(1, initial=0) * n < 2.0**62)
    parts = n * np.where(fits[:, None], block, 0).astype(np.int64) - sums.astype(np.int64)
    return np.ma.array((parts * parts).sum(1), mask=~fits)


def whiten(vectors: DataFrame, count: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per finite vector and component: how far it lies along it, in standard deviations.

    Columns: the id, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (sum over dimensions of ``(n * entry - sum)^2``, exact; null for
    fractional entries or beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (largest entry of the
    whitened covariance minus the identity).  Components without variance have no
    rows, so a table of one vector or of equal vectors gives none.  Repeated rows and
    null ids count as rows of their own; other columns are left out.
    """
    blocks = store_vectors(vectors, id_col, vector_col)
    n, dims = blocks.n, len(blocks.sums)
    spread = blocks.total(lambda x: (x * x).sum(0), (dims,)) / n if n and dims else np.zeros(1)
    values, axes = np.zeros(0), np.zeros((dims, 0))
    if spread.sum() > 0:
        values, axes = leading_eigenpairs(lambda v: blocks.total(lambda x: x.T @ (x @ v), v.shape) / n, dims, count)
        real = values > values[0] * dims * np.finfo(float).eps
        values, axes = values[real], axes[:, real]
    scaled, k = axes / np.sqrt(values), len(values)
    error = float(np.abs(blocks.total(lambda x: (x @ scaled).T @ (x @ scaled), (k, k)) / n - np.eye(k)).max()) if k else 0.0
    mean, sums, whole = blocks.mean, blocks.sums, bool((blocks.sums == np.floor(blocks.sums)).all() and np.abs(blocks.sums).max(initial=0) < 2.0**53)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column("ids"), _matrices(batch, dims), strict=True):
                far = _whole_deviation(block, n, sums) if whole else np.ma.masked_all(len(block), np.int64)
                row = np.repeat(np.arange(len(block)), k)
                far = pa.array(far.data[row], pa.int64(), mask=np.ma.getmaskarray(far)[row])
                component = np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))
                yield pa.RecordBatch.from_arrays([ids.values.take(pa.array(row)), pa.array(component), far, pa.array(((block - mean) @ scaled).ravel())], names=[id_col, "component", "deviation", "whitened"])

    kind = T.StructType([T.StructField(id_col, vectors.schema[id_col].dataType), T.StructField("component", T.IntegerType()),
                         T.StructField("deviation", T.LongType()), T.StructField("whitened", T.DoubleType())])
    shares = F.array(*[F.lit(float(v)) for v in values / spread.sum()]) if k else F.array().cast("array<double>")
    found = (blocks.table if k else blocks.table.limit(0)).select("ids", "width", "item", "entries").mapInArrow(rows, kind)
    return found.select(id_col, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, from entries cut to whole 1024ths."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(is_finite_vector(F.col("embedding")))
    whole = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    return whiten(vectors.select("vec_id", whole.alias("embedding")))
