"""Joins, set comparisons and best-row-per-key reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefixed_join(a: DataFrame, b: DataFrame, on: str, how: str = "inner",
                  prefixes: tuple[str, str] = ("a_", "b_")) -> DataFrame:
    """Equi-join keeping every column of both sides, renamed with a side prefix.

    Both keys stay in the output, so unmatched rows of an outer join show
    which side they came from.
    """
    pa, pb = prefixes
    left = a.select(*[F.col(c).alias(pa + c) for c in a.columns])
    right = b.select(*[F.col(c).alias(pb + c) for c in b.columns])
    return left.join(right, F.col(pa + on) == F.col(pb + on), how)


def set_comparison_counts(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Union, intersection, difference and distinct counts of two tables as sets of rows.

    Rows are matched by position over ``cols``; nulls in the same position are
    equal, as in SQL set operations. One aggregation keyed on the whole row
    answers all four counts with a single shuffle (partial counts are combined
    on the map side).
    """
    cols = list(cols or a.columns)
    tagged = (a.select(*cols, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
              .unionAll(b.select(*[F.col(bc).alias(ac) for ac, bc in zip(cols, b.columns[:len(cols)])],
                                 F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    per_row = tagged.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"), F.max("__a").alias("__in_a"),
                                        F.max("__b").alias("__in_b"))
    return per_row.agg(
        F.sum("__n").cast("bigint").alias("union_rows"),
        F.count_if((F.col("__in_a") == 1) & (F.col("__in_b") == 1)).alias("intersect_rows"),
        F.count_if((F.col("__in_a") == 1) & (F.col("__in_b") == 0)).alias("except_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def best_row_per_key(df: DataFrame, key: str, preference: Sequence[Column]) -> DataFrame:
    """Keep one row per ``key``: the greatest under ``preference``, compared left to right.

    ``max_by`` over a struct aggregates partially on the map side, so a key
    repeated many times never gathers its rows in one task. Null fields of the
    preference compare lowest.
    """
    others = [c for c in df.columns if c != key]
    pref = F.struct(*[p.alias(f"__p{i}") for i, p in enumerate(preference)])
    best = df.groupBy(key).agg(F.max_by(F.struct(*others), pref).alias("__best"))
    return best.select(key, *[F.col("__best." + c).alias(c) for c in others])


def describe_schema(df: DataFrame) -> DataFrame:
    """Column names, types and nullability as a table (from the schema, without reading data)."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def computed_once(df: DataFrame, keep: Sequence[str], exprs: Sequence[Column]) -> DataFrame:
    """Keep ``keep`` and add the named ``exprs``, evaluated once per row.

    The new columns are produced by a generator, which a later filter on them
    cannot be pushed beneath. Without it, a filter on a validity flag would be
    rewritten in terms of the parsing expressions and parse every line again
    for each condition.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))
