"""Embedding jobs: narrower vectors that keep the distances between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.functions.random import gaussian_row
from flintwork.session import read_table

SEED = 20240701


def random_projection(vectors: DataFrame, column: str, width: int, narrow: int, seed: int = SEED) -> DataFrame:
    """Add ``projected``: each vector times one random normal matrix of ``width`` rows and ``narrow`` columns.

    Entries have the variance 1 / ``narrow``, so distances keep their length on average. The matrix follows
    from the seed alone. Vectors of another width, and those with a missing or infinite entry, give null.
    """
    drawn = vectors.sparkSession.range(width).select("id", gaussian_row("id", seed, narrow, narrow**-0.5).alias("row"))
    matrix = np.array([row["row"] for row in sorted(drawn.collect())])  # width x narrow numbers

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(np.stack(batch.to_list()) @ matrix) if len(batch) else [], dtype=object)

    entries = F.col(column).cast("array<double>")
    whole = (F.size(entries) == width) & F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    # The function runs on every row, so unusable vectors are replaced before it.
    usable = F.when(F.coalesce(whole, F.lit(False)), entries)
    filled = F.coalesce(usable, F.array_repeat(F.lit(0.0), width))
    return vectors.withColumn("projected", F.when(usable.isNotNull(), project(filled)))


def project_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of 64 numbers projected to 32."""
    return random_projection(read_table(spark, folder, "embeddings"), "embedding", 64, 32).select("vec_id", "projected")
