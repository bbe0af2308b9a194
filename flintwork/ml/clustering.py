"""k-means fits with pyspark.ml and exact clustering costs as aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintwork.functions.vectors import nearest


def as_vectors(df: DataFrame, columns: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol=out).transform(df)


def fit_kmeans(df: DataFrame, k: int, max_iter: int, seed: int, features: str = "features") -> list[list[float]]:
    """Centres of a k-means fit (k-means|| start); data should be cached by the caller."""
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol=features, initMode="k-means||").fit(df)
    return [[float(x) for x in c] for c in model.clusterCenters()]


def total_sum_of_squares(df: DataFrame, columns: Sequence[str]) -> float:
    """Sum of squared distances to the column means (the k = 1 cost)."""
    row = df.agg(*[F.var_pop(c).alias(c) for c in columns], F.count(F.lit(1)).alias("__n")).first()
    return float(sum((row[c] or 0.0) for c in columns) * row["__n"])


def assign(df: DataFrame, vec, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre, ties to the lower index) and ``sqdist`` to it."""
    idx, dist = nearest(vec, centres)
    return df.withColumn("cluster", idx).withColumn("sqdist", dist)


def cost(df: DataFrame, vec, centres: Sequence[Sequence[float]]) -> float:
    return float(assign(df, vec, centres).agg(F.sum("sqdist")).first()[0] or 0.0)


def elbow(df: DataFrame, columns: Sequence[str], ks: Sequence[int], max_iter: int, seed: int,
          parallelism: int = 8) -> list[tuple[int, float]]:
    """Cost for each k: the total sum of squares for k = 1, a k-means fit otherwise.

    The fits are independent, so they run as concurrent Spark jobs over the
    same (cached by the caller) rows.
    """
    vecs = as_vectors(df, columns)
    arr = F.array(*[F.col(c).cast("double") for c in columns])

    def one(k: int) -> tuple[int, float]:
        if k == 1:
            return 1, total_sum_of_squares(df, columns)
        return k, cost(df, arr, fit_kmeans(vecs, k, max_iter, seed))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(one, list(ks)))


def vector_column(vec: str) -> object:
    return vector_to_array(F.col(vec))
