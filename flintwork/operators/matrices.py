"""Matrices as distributed cell tables (i, j, v) and small per-group matrix algebra.

A dense matrix held as rows becomes cells by exploding each row's array; the
combination operators join or union cell tables. Inverses and eigensystems of
many small matrices (one per group) run as grouped pandas functions, one
matrix per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells(df: DataFrame, row: Column | str, vec: Column) -> DataFrame:
    """(i, j, v) cells of a matrix stored as one array per row."""
    i = F.col(row) if isinstance(row, str) else row
    return df.select(i.alias("i"), F.posexplode(vec).alias("j", "v"))


def add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise sum; a cell missing on one side counts as zero."""
    return (a.withColumnRenamed("v", "va").join(b.withColumnRenamed("v", "vb"), ["i", "j"], "full")
            .select("i", "j", (F.coalesce("va", F.lit(0.0)) + F.coalesce("vb", F.lit(0.0))).alias("v")))


def hadamard(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise product; cells missing on either side are zero and stay absent."""
    return (a.withColumnRenamed("v", "va").join(b.withColumnRenamed("v", "vb"), ["i", "j"])
            .select("i", "j", (F.col("va") * F.col("vb")).alias("v")))


def vstack(a: DataFrame, b: DataFrame, rows_a: int) -> DataFrame:
    """``a`` above ``b``: rows of ``b`` move down by the row count of ``a``."""
    return a.unionByName(b.select((F.col("i") + rows_a).cast(a.schema["i"].dataType).alias("i"), "j", "v"))


def hstack(a: DataFrame, b: DataFrame, cols_a: int) -> DataFrame:
    """``a`` beside ``b``: columns of ``b`` move right by the column count of ``a``."""
    return a.unionByName(b.select("i", (F.col("j") + cols_a).cast(a.schema["j"].dataType).alias("j"), "v"))


def transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse matrix product: join a.j = b.i and sum a.v * b.v per (a.i, b.j)."""
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("va"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("vb"))
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("va") * F.col("vb")).alias("v"))


def gram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """transpose(M) times M for the matrix whose columns are ``columns``, in one aggregation pass."""
    n = len(columns)
    row = df.agg(*[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"g{i}_{j}")
                   for i in range(n) for j in range(i, n)])
    out = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"g{min(i, j)}_{max(i, j)}").alias("value"))
           for i in range(n) for j in range(n)]
    return row.select(F.explode(F.array(*out)).alias("c")).select("c.*")


def group_covariances(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """One row per group with its sample covariance matrix flattened row by row (``cov``) and its row count."""
    n = len(columns)
    aggs = [F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i in range(n) for j in range(i, n)]
    per = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    flat = F.array(*[F.col(f"c{min(i, j)}_{max(i, j)}") for i in range(n) for j in range(n)])
    return per.select(group, "rows", flat.alias("cov"))


def _square(flat) -> np.ndarray | None:
    values = list(flat)
    if any(v is None or (isinstance(v, float) and np.isnan(v)) for v in values):
        return None
    k = int(round(len(values) ** 0.5))
    return np.array(values, dtype=float).reshape(k, k)


def inverses(covs: DataFrame, group: str, size: int, max_condition: float = 1e12) -> DataFrame:
    """Inverse of each group's matrix, cell by cell; a singular or ill-conditioned matrix gives nulls and a flag."""

    def invert(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, flat in zip(pdf[group], pdf["cov"]):
            m = _square(flat)
            inv, singular = None, True
            if m is not None and np.all(np.isfinite(m)):
                cond = np.linalg.cond(m)
                if np.isfinite(cond) and cond <= max_condition:
                    inv, singular = np.linalg.inv(m), False
            for i in range(size):
                for j in range(size):
                    out.append((key, i, j, None if inv is None else float(inv[i, j]), singular))
        return pd.DataFrame(out, columns=[group, "i", "j", "inverse", "singular"])

    schema = f"{group} string, i int, j int, inverse double, singular boolean"
    return covs.groupBy(group).applyInPandas(invert, schema)


def fix_sign(vec: np.ndarray) -> np.ndarray:
    """Flip a vector so its entry of largest magnitude is positive."""
    return -vec if vec[np.argmax(np.abs(vec))] < 0 else vec


def symmetric_eigen(covs: DataFrame, group: str) -> DataFrame:
    """Eigenvalues (largest first) and unit eigenvectors of each group's symmetric matrix."""

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, flat in zip(pdf[group], pdf["cov"]):
            m = _square(flat)
            if m is None:
                continue
            values, vectors = np.linalg.eigh(m)
            for rank, idx in enumerate(np.argsort(values)[::-1], start=1):
                out.append((key, rank, float(values[idx]), [float(x) for x in fix_sign(vectors[:, idx])]))
        return pd.DataFrame(out, columns=[group, "rank", "eigenvalue", "eigenvector"])

    schema = f"{group} string, rank int, eigenvalue double, eigenvector array<double>"
    return covs.groupBy(group).applyInPandas(decompose, schema)


def identity(spark, n: int) -> DataFrame:
    """The n x n identity as cells."""
    return spark.range(n).select(F.col("id").alias("i"), F.col("id").alias("j"), F.lit(1.0).alias("v"))


def tabulated(spark, rows: int, cols: int, fn=None) -> DataFrame:
    """A rows x cols matrix whose cell (i, j) is ``fn(i, j)`` (zeros when ``fn`` is None)."""
    r = spark.range(rows * cols)
    i, j = (F.col("id") / cols).cast("long"), F.col("id") % cols
    v = F.lit(0.0) if fn is None else fn(i, j).cast("double")
    return r.select(i.alias("i"), j.alias("j"), v.alias("v"))


def reshape(values: DataFrame, pos: str, value: str, rows: int) -> DataFrame:
    """Fill a matrix with ``rows`` rows from flat values column by column (value k goes to (k % rows, k div rows))."""
    return values.select((F.col(pos) % rows).alias("i"), (F.col(pos) / rows).cast("long").alias("j"),
                         F.col(value).cast("double").alias("v"))


def block(m: DataFrame, row_start: int, row_stop: int, col_start: int, col_stop: int) -> DataFrame:
    """Cells in rows [row_start, row_stop) and columns [col_start, col_stop), rebased to start at 0."""
    inside = m.filter((F.col("i") >= row_start) & (F.col("i") < row_stop)
                      & (F.col("j") >= col_start) & (F.col("j") < col_stop))
    return inside.select((F.col("i") - row_start).alias("i"), (F.col("j") - col_start).alias("j"), "v")


def cast_cells(m: DataFrame, value_type: str) -> DataFrame:
    return m.withColumn("v", F.col("v").cast(value_type))


def sparse(df: DataFrame, i: str, j: str, v: str) -> DataFrame:
    """Cells summed per (i, j), keeping non-zero cells only."""
    summed = df.groupBy(F.col(i).alias("i"), F.col(j).alias("j")).agg(F.sum(v).alias("v"))
    return summed.filter(F.col("v") != 0)


def rows_of(m: DataFrame) -> DataFrame:
    """Back to one array per row, in column order (a row's cells are gathered in one place)."""
    return m.groupBy("i").agg(F.transform(F.sort_array(F.collect_list(F.struct("j", "v"))),
                                          lambda c: c["v"]).alias("values"))
