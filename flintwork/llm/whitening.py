"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The strongest directions of the vectors are found without their covariance matrix: each pass over
the data multiplies the centred vectors, their transpose and a few trial directions. A Chebyshev
polynomial of such passes damps the weak part of the spectrum, QR and a Rayleigh-Ritz step turn what
is left into components, and this repeats until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import stored
from flintwork.session import read_table

COMPONENTS = 8
DEGREE = 6
# Trial directions for each component wanted.
SPARE = 5
# Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-12
MOST_ROUNDS = 200
BLOCK_BYTES = 2_000_000


@dataclass
class VectorBlocks:
    """Vectors of whole numbers, many to a row: their ids and one matrix of 64-bit numbers."""

    rows: DataFrame
    n: int
    sums: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.n)

    def gram_times(self, directions: np.ndarray) -> np.ndarray:
        """Covariance times ``directions`` (a column each) in one pass; only a matrix of that shape comes back."""
        mean, shape = self.mean, directions.shape

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch.column(0):
                    centred = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean)) - mean
                    total += centred.T @ (centred @ directions)
            yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

        cells = self.rows.select("x").mapInArrow(part, "cell long, value double").groupBy("cell").agg(F.sum("value"))
        out = np.zeros(directions.size)
        for cell, value in cells.collect():  # one number per dimension and direction
            out[cell] = value
        return out.reshape(shape) / max(1, self.n)

    def variance(self) -> float:
        """The variance of all dimensions together."""
        mean = self.mean

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for block in batch.column(0):
                    total += float(((np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(mean)) - mean)**2).sum())
            yield pa.RecordBatch.from_pydict({"value": pa.array([total])})

        found = self.rows.select("x").mapInArrow(part, "value double").agg(F.sum("value")).first()[0]
        return (found or 0.0) / max(1, self.n)


def vector_blocks(vectors: DataFrame) -> VectorBlocks:
    """Store ``vec_id`` and ``vector`` (whole numbers) of every row as blocks, with the exact sum of each dimension.

    Rows without a vector are left out, and so are vectors of another length than most have.
    """
    sized = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"),
                           F.size("vector").alias("width")).filter("vector is not null and width > 0")
    usual = sized.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual.width if usual else 1
    height = max(1, BLOCK_BYTES // (8 * width))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, height):
                part = batch.slice(at, height)
                x = part.column("vector").flatten().to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([part.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                    "x": pa.array([x.tobytes()], pa.binary()),
                    "sums": pa.array([x.reshape(-1, width).sum(0)], pa.list_(pa.int64()))})

    rows = stored(sized.filter(F.col("width") == width).select("vec_id", "vector")
                  .mapInArrow(build, "ids array<long>, x binary, sums array<long>"), "vector-blocks")
    sums = np.zeros(width, np.int64)
    for at, total in rows.select(F.posexplode("sums").alias("at", "sum")).groupBy("at").agg(F.sum("sum")).collect():
        sums[at] = total
    n = rows.agg(F.sum(F.size("ids"))).first()[0] or 0
    return VectorBlocks(rows.select("ids", "x"), n, sums)


def damped(times, q: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the matrix behind ``times``, applied to ``q``.

    It stays small between ``low`` and ``high`` and grows fast above; it is scaled to stay near 1 at ``top``.
    """
    half, centre = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - centre)
    last, now = q, (times(q) - centre * q) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        last, now = now, (times(now) - centre * now) * (2 * following / half) - scale * following * last
        scale = following
    return now


def lower_end(times, width: int, steps: int = 4) -> float:
    """About the smallest eigenvalue of the matrix behind ``times``, by a short Lanczos run; never below 0."""
    basis = [np.full((width, 1), width**-0.5)]
    diagonal, beside = [], []
    for _ in range(min(steps, width)):
        following = times(basis[-1])
        diagonal.append(float((basis[-1].T @ following)[0, 0]))
        known = np.hstack(basis)
        following = following - known @ (known.T @ following)
        beside.append(float(np.linalg.norm(following)))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(following / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def leading_components(times, width: int, wanted: int, degree: int = DEGREE,
                       tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without negative ones.

    ``times`` multiplies the matrix with a few columns. Fewer come back if the matrix has a lower rank.
    """
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((width, min(width, SPARE * wanted))))[0]
    low = None
    for _ in range(MOST_ROUNDS):
        product = times(q)
        values, turn = np.linalg.eigh(q.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        top = max(values[0], 0.0)
        residuals = np.linalg.norm(product - q * values, axis=0)[:wanted]
        if (residuals <= tolerance * top).all():
            kept = np.flatnonzero(values[:wanted] > 1e-12 * top)
            return values[kept], q[:, kept]
        low = lower_end(times, width) if low is None else low
        high = max(values[-1], 1e-9 * top)
        q = np.linalg.qr(damped(times, q, min(low, 0.99 * high), high, top, degree))[0]
    raise RuntimeError(f"components not certified after {MOST_ROUNDS} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector on the strongest components of all vectors, scaled to unit variance.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers. Returns a row per vector and ``component`` (from
    1, the strongest): ``n`` vectors in all, the vector's ``deviation`` (the sum over dimensions of
    ``(n * x - sum)**2``; null where it exceeds 64 bits), the ``whitened`` value, the share of the whole
    variance that the component has ``explained``, and ``identity_error``: how far the covariance of all
    whitened values is from the identity, at most, in any entry.

    Vectors that are null or empty, or of another length than most, have no rows. Directions without
    variance are no components, so equal vectors have no rows either. Repeated vectors each have theirs;
    other columns are ignored.
    """
    blocks = vector_blocks(vectors)
    values, directions = leading_components(blocks.gram_times, len(blocks.sums), components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ blocks.gram_times(scaled) - np.eye(len(values))).max(initial=0.0))
    explained = values / (blocks.variance() or 1.0)
    n, sums, mean = blocks.n, blocks.sums, blocks.mean

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch.column("ids"), batch.column("x"), strict=True):
                x = np.frombuffer(block.as_buffer(), np.int64).reshape(-1, len(sums))
                spread = n * x - sums
                fits = (spread.astype(float)**2).sum(1) < 2.0**62
                row, component = np.divmod(np.arange(len(x) * len(values)), max(1, len(values)))
                yield pa.RecordBatch.from_pydict({
                    "vec_id": ids.values.take(pa.array(row)), "component": pa.array((component + 1).astype(np.int32)),
                    "n": pa.array(np.full(len(row), n)), "deviation": pa.array((spread**2).sum(1)[row], mask=~fits[row]),
                    "whitened": pa.array(((x - mean) @ scaled).ravel()), "explained": pa.array(explained[component]),
                    "identity_error": pa.array(np.full(len(row), error))})

    return blocks.rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, "
                                           "explained double, identity_error double")


def embeddings_whitened(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings without missing or infinite entries, as whole 1024ths, on their eight strongest components."""
    entry = F.col("embedding").cast("array<double>")
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entry, lambda c: F.floor(c * 1024) + 100_000)
    return whiten(read_table(spark, folder, "embeddings").filter(finite).select("vec_id", whole.alias("vector")))
