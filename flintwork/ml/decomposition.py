"""Principal components from one distributed covariance pass.

Of a few numeric columns, the covariance matrix is accumulated by Spark in one
aggregation; only the d x d matrix reaches the driver, where it is decomposed
(what pyspark.ml's PCA does too). Components get a fixed sign: the entry of
largest magnitude is positive.

Of sparse vectors with thousands of entries, the matrix stays distributed in
stripes of rows. The driver asks for its products with a few directions at a
time and holds these directions only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flintwork.operators.matrices import fix_sign
from flintwork.operators.tiles import added
from flintwork.session import checkpoint

# Rows of a large covariance matrix that are stored together.
STRIPE = 256
# Sparse vectors that are multiplied at a time.
VECTORS = 2_048


@dataclass
class Components:
    columns: list[str]
    means: np.ndarray
    covariance: np.ndarray
    rows: int
    eigenvalues: np.ndarray       # all, largest first
    loadings: np.ndarray          # d x d, column k is component k

    def projection(self, k: int, centred: bool = True) -> list[Column]:
        """Column expressions for the scores on the first ``k`` components."""
        out = []
        for comp in range(k):
            expr = F.lit(0.0)
            for j, c in enumerate(self.columns):
                x = F.col(c) - F.lit(float(self.means[j])) if centred else F.col(c)
                expr = expr + F.lit(float(self.loadings[j, comp])) * x
            out.append(expr)
        return out


def principal_components(df: DataFrame, columns: Sequence[str]) -> Components:
    """Eigen-decomposition of the sample covariance (divisor n - 1) of ``columns``."""
    cols = list(columns)
    d = len(cols)
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    loadings = np.column_stack([fix_sign(vectors[:, k]) for k in order])
    means = np.array([row[f"m{i}"] for i in range(d)], dtype=float)
    return Components(cols, means, cov, int(row["n"]), values[order], loadings)


@dataclass
class SparseComponents:
    means: np.ndarray
    eigenvalues: np.ndarray       # the leading ones, largest first
    loadings: np.ndarray          # column k is component k
    total_variance: float

    def project(self, df: DataFrame, features: str, keep: Sequence[str]) -> DataFrame:
        """The columns ``keep`` and the centred scores of a sparse vector column, as an array ``scores``."""
        loadings, shift = self.loadings, self.means @ self.loadings

        def scores(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, VECTORS):
                    part = batch.slice(at, VECTORS)
                    lengths, indices, values = _cells(part)
                    found = np.zeros((part.num_rows, loadings.shape[1]))
                    filled = lengths > 0
                    if filled.any():
                        starts = (np.cumsum(lengths) - lengths)[filled]
                        found[filled] = np.add.reduceat(loadings[indices] * values[:, None], starts)
                    flat = pa.array((found - shift).ravel())
                    lists = pa.FixedSizeListArray.from_arrays(flat, loadings.shape[1]).cast(pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), lists], [*keep, "scores"])

        rows = df.select(*keep, *_sparse(features))
        kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)
        return rows.mapInArrow(scores, f"{kept}, scores array<double>")


def _sparse(features: str) -> list[Column]:
    parts = F.unwrap_udt(F.col(features))
    return [parts["indices"].alias("indices"), parts["values"].alias("values")]


def _cells(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells in each row, and the indices and values of all cells."""
    indices, values = batch.column("indices"), batch.column("values")
    return np.diff(indices.offsets.to_numpy()), indices.flatten().to_numpy(), values.flatten().to_numpy()


def _products(vectors: DataFrame, features: str, size: int) -> DataFrame:
    """Sum over all sparse vectors, each with a one behind its last entry, of the vector times itself, in stripes of rows.

    Each task sums all its vectors into one matrix, so there are no more tasks than run at a time.
    """

    def multiply(batches):
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS):
                lengths, indices, values = _cells(batch.slice(at, VECTORS))
                ends = np.cumsum(lengths)
                indices, values = np.insert(indices, ends, size).astype(np.int64), np.insert(values, ends, 1.0)
                # Indices rise within a vector: pair each cell with itself and those behind it.
                behind = np.repeat(ends + np.arange(1, len(ends) + 1), lengths + 1) - np.arange(len(indices))
                left = np.repeat(np.arange(len(indices)), behind)
                right = left + np.arange(len(left)) - np.repeat(np.cumsum(behind) - behind, behind)
                np.add.at(total.reshape(-1), indices[left] * (size + 1) + indices[right], values[left] * values[right])
        for at in range(0, size + 1, STRIPE):
            rows = total[at:at + STRIPE] + total[:, at:at + STRIPE].T
            own = np.arange(len(rows))
            rows[own, at + own] /= 2
            yield pa.RecordBatch.from_pydict({"ti": pa.array([at // STRIPE]), "tj": pa.array([0]), "block": pa.array([rows.tobytes()])})

    few = vectors.select(*_sparse(features)).coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
    return checkpoint(added(few.mapInArrow(multiply, "ti long, tj long, block binary")))


def leading_eigenpairs(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 20240601,
                       settled: float = 1e-7) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and eigenvectors of a symmetric matrix that is known by its products only.

    A random block and its repeated products span a growing space (block Lanczos). It is large enough when each
    wanted pair misses its equation by at most ``settled`` of the largest eigenvalue.
    """
    wanted = min(wanted, size)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, wanted)))[0]
    basis, inside = np.zeros((size, 0)), np.zeros((0, 0))
    while True:
        basis, image = np.hstack([basis, block]), times(block)
        column = basis.T @ image
        above = column[:len(inside)]
        inside = np.block([[inside, above], [above.T, column[len(inside):]]])
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1][:wanted], turn[:, ::-1][:, :wanted]
        image = image - basis @ column
        left, lengths, right = np.linalg.svd(image - basis @ (basis.T @ image), full_matrices=False)
        missed = np.linalg.norm(lengths[:, None] * (right @ turn[-block.shape[1]:]), axis=0)
        new = (lengths > 1e-12 * max(values[0], 1e-300))[:size - basis.shape[1]]
        if (missed <= settled * values[0]).all() or not new.any():
            return values, basis @ turn
        block = left[:, :len(new)][:, new]
        block = np.linalg.qr(block - basis @ (basis.T @ block))[0]


def sparse_components(vectors: DataFrame, features: str, size: int, wanted: int) -> SparseComponents:
    """The ``wanted`` leading components of the sample covariance (divisor n - 1) of a sparse vector column."""
    products = _products(vectors, features, size)

    def times(directions: np.ndarray) -> np.ndarray:
        """Stored matrix times ``directions``; only stripes of the result reach the driver."""

        def multiply(batches):
            for batch in batches:
                for row in range(batch.num_rows):
                    rows = np.frombuffer(batch.column("block")[row].as_buffer()).reshape(-1, size + 1)
                    yield pa.RecordBatch.from_pydict({"ti": batch.column("ti").slice(row, 1), "image": pa.array([(rows @ directions).tobytes()])})

        found = sorted(products.mapInArrow(multiply, "ti long, image binary").collect())
        return np.vstack([np.frombuffer(image).reshape(-1, directions.shape[1]) for _, image in found])

    def squares(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                rows = np.frombuffer(batch.column("block")[row].as_buffer()).reshape(-1, size + 1)
                first = STRIPE * batch.column("ti")[row].as_py()
                yield pa.RecordBatch.from_pydict({"sum": pa.array([float(np.trace(rows, first))])})

    sums = times(np.eye(size + 1)[:, -1:])[:, 0]
    n, means = sums[-1], sums[:-1] / max(sums[-1], 1)
    total = products.mapInArrow(squares, "sum double").agg(F.sum("sum")).first()[0] - n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        return (times(np.vstack([block, np.zeros((1, block.shape[1]))]))[:-1] - n * np.outer(means, means @ block)) / max(n - 1, 1)

    values, loadings = leading_eigenpairs(covariance_times, size, wanted)
    return SparseComponents(means, values, loadings, float(total - n * means @ means) / max(n - 1, 1))
