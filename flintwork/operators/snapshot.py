"""A keyed snapshot table on shared storage, updated by merging batches of rows.

Each merge writes a new version folder (``v=<n>``) holding, per key, the row
with the greatest version column among the previous version and the batch,
so batches can be applied in any order with the same result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.operators.relational import best_row_per_key


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    found = []
    for status in fs.listStatus(jvm_path):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete version of the snapshot, or None before the first merge."""
    versions = _versions(spark, root)
    return spark.read.parquet(f"{root}/v={versions[-1]}") if versions else None


def merge(batch: DataFrame, root: str, key: str, version: str) -> DataFrame:
    """Merge ``batch`` into the snapshot at ``root``; the greater ``version`` wins per key."""
    spark = batch.sparkSession
    versions = _versions(spark, root)
    previous = current(spark, root)
    rows = batch if previous is None else previous.unionByName(batch)
    best = best_row_per_key(rows, key, [F.col(version)]).select(*batch.columns)
    target = f"{root}/v={(versions[-1] + 1) if versions else 0}"
    best.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
