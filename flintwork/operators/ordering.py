"""Positions under a total order and top-k per group, without single-task windows.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
``with_positions`` instead range-partitions the rows on the sort keys (one
shuffle), numbers rows inside each range, and adds the row counts of all
earlier ranges, which form a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flintwork.session import checkpoint

_PART = "__range_part"
_LOCAL = "__range_local"
# Input bytes, as stored, that one key range may hold.
RANGE_BYTES = 64 << 20
MOST_RANGES = 100_000
# Sources without statistics report sizes from here on.
UNKNOWN_BYTES = 1 << 60


def input_bytes(df: DataFrame) -> int | None:
    """Bytes of the tables that ``df`` reads, by the plan's statistics; None where a source doesn't know its size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    return None if any(size >= UNKNOWN_BYTES for size in sizes) else sum(sizes)


def range_count(df: DataFrame, range_bytes: int | None = None) -> int:
    """Number of key ranges for ``df``, so that a range stays small however few files hold the rows.

    One for each ``range_bytes`` (``RANGE_BYTES`` if not given) of input; at least twice the input files and the default parallelism, as
    far as the session's shuffle partitions go. All of this comes from the plan's metadata, so nothing is
    executed to size the ranges.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    usual = max(1, min(configured, max(spark.sparkContext.defaultParallelism, 2 * len(df.inputFiles()))))
    return max(usual, min(MOST_RANGES, -(-(input_bytes(df) or 0) // (range_bytes or RANGE_BYTES))))


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "pos",
                   num_ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) so that positions
    are reproducible. The range-partitioned rows are checkpointed once, which
    fixes the partition of every row even if tasks are re-run later.
    """
    n = num_ranges or range_count(df)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()))
    ranged = checkpoint(ranged)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col(_LOCAL) - F.shiftleft(F.col(_PART).cast("long"), 33)
    offsets = (ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__rows"))
               .withColumn("__offset", F.coalesce(
                   F.sum("__rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select(_PART, "__offset"))
    # One row per range partition: its size is bounded by the partition count.
    return (ranged.join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col("__offset") + local + 1)
            .drop(_PART, _LOCAL, "__offset"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank", spread: int = 64, spread_key: Column | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order`` and number them 1..k.

    Rows of a group are first cut to ``k`` inside ``spread`` sub-groups (hashed on
    ``spread_key``), so a very large group is ranked by many tasks; the final
    ranking sees at most ``spread * k`` rows per group.
    """
    key = spread_key if spread_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    bucketed = df.withColumn("__spread", F.pmod(key, F.lit(spread)))
    first = Window.partitionBy(*group, "__spread").orderBy(*order)
    local = bucketed.withColumn("__r", F.row_number().over(first)).filter(F.col("__r") <= k).drop("__r", "__spread")
    final = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank, F.row_number().over(final)).filter(F.col(rank) <= k)


def running_max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows that come earlier under ``order``.

    ``order`` must be unique. Rows are range-partitioned on it and checkpointed;
    the maximum of every earlier range (one row per range) is combined with a
    running maximum inside the row's own range.
    """
    n = range_count(df)
    ranged = checkpoint(df.repartitionByRange(n, F.col(order)).withColumn(_PART, F.spark_partition_id()))
    per_range = (ranged.groupBy(_PART).agg(F.max(value).alias("__range_max"))
                 .withColumn("__before_range", F.max("__range_max").over(
                     Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
                 .select(_PART, "__before_range"))
    inside = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.withColumn("__before_row", F.max(value).over(inside))
            .join(F.broadcast(per_range), _PART)
            .withColumn(out, F.greatest("__before_row", "__before_range"))
            .drop(_PART, "__before_row", "__before_range"))


def top_k(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order`` (planned as a per-task top-k merged once)."""
    return df.orderBy(*order).limit(n)


def running_share(df: DataFrame, value: str, order: Sequence[Column], by: Sequence[str] = (),
                  rank: str = "rank", share: str = "share") -> DataFrame:
    """1-based rank and running sum divided by the total, within each group of ``by`` (null is a group).

    Prefix sums are built per group and key range, so a group larger than a task is summed by many. A
    range border cuts one group at most, so the sums carried over borders are a table of two rows per
    range. ``order`` must be a total order within a group; the share is null where the total is 0.
    """
    ranged = checkpoint(df.repartitionByRange(range_count(df), *[F.col(c) for c in by], *order)
                        .withColumn(_PART, F.spark_partition_id()))
    everything = Window.partitionBy(*by)
    earlier = everything.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    pieces = ranged.groupBy(_PART, *by).agg(F.sum(value).alias("__sum"), F.count(F.lit(1)).alias("__rows"))
    carried = pieces.select(
        F.col(_PART).alias("__piece"), *[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)],
        F.sum("__sum").over(earlier).alias("__sum_before"), F.sum("__rows").over(earlier).alias("__rows_before"),
        F.sum("__sum").over(everything).alias("__total"), F.count(F.lit(1)).over(everything).alias("__pieces")
    ).filter("__pieces > 1")
    same = F.col(_PART) == F.col("__piece")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"__by{i}"))
    here = Window.partitionBy(_PART, *by)
    so_far = here.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (ranged.withColumn("__rank", F.row_number().over(here.orderBy(*order)))
             .withColumn("__run", F.sum(value).over(so_far)).withColumn("__all", F.sum(value).over(here)))
    run = F.col("__run") + F.coalesce("__sum_before", F.lit(0))
    return local.join(F.broadcast(carried), same, "left").select(
        *df.columns, (F.col("__rank") + F.coalesce("__rows_before", F.lit(0))).alias(rank),
        F.try_divide(run, F.coalesce("__total", "__all")).alias(share))
