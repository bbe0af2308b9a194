"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone; there is no table of
ranges to keep. When a shard is appended, rows move only into the new one, and only the share
that it needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.llm.storage import stored
from flintwork.operators.ordering import with_positions
from flintwork.session import read_table

# Multiplier of the generator that draws each next jump.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard, from 0 to ``shards`` - 1, of each unsigned 64-bit key."""
    keys = keys.astype(np.uint64)
    shard, following = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = following[moving]
        keys[moving] = keys[moving] * MULTIPLIER + np.uint64(1)
        draw = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        following[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; null keys share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return jump(F.xxhash64(key))


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Write the rows of ``df`` to one folder per shard under ``path``, which must be new.

    Rows without a key share one shard, and so do repeated keys. A column named ``shard`` is replaced.
    """
    df.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def with_slots(sharded: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: the place of each row within its ``shard``, gapless from 0, by ``order``.

    A shard is numbered by many tasks: rows are range-sorted over all shards first. Rows that are equal
    under ``order`` take their slots in any order. A column named ``slot`` is replaced; all others stay.
    """
    sharded = sharded.drop("slot")
    sizes = dict(sharded.groupBy("shard").count().collect())  # one row per shard
    starts, before = [], 0
    for shard in sorted(sizes):
        starts.append((shard, before))
        before += sizes[shard]
    start = F.broadcast(sharded.sparkSession.createDataFrame(starts, "shard int, __first long"))
    return (with_positions(sharded, ["shard", *order], "__pos").join(start, "shard")
            .withColumn("slot", F.col("__pos") - 1 - F.col("__first")).drop("__pos", "__first"))


def documents_in_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document by its ``doc_id``, and its shard once one more is appended.

    Null text has the size of an empty one. Documents without an id share a shard; repeated rows each have a slot.
    """
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")), "shards")
    return with_slots(rows, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
