"""Array-column vector operations with Spark's higher-order functions (no Python)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack(cols: Sequence[str], fill: float | None = None) -> Column:
    """Dense vector of doubles from columns; nulls replaced by ``fill`` when given."""
    items = [F.col(c).cast("double") for c in cols]
    if fill is not None:
        items = [F.coalesce(i, F.lit(float(fill))) for i in items]
    return F.array(*items)


def sparse_parts(vec: Column, size: int) -> tuple[Column, Column]:
    """(indices, values) of the non-null, non-zero entries of a dense array of length ``size``."""
    indices = F.filter(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.get(vec, i).isNotNull() & (F.get(vec, i) != 0))
    return indices, F.transform(indices, lambda i: F.get(vec, i))


def scale(vec: Column, k: float) -> Column:
    return F.transform(vec, lambda x: x * F.lit(k))


def subtract(a: Column, b: Column) -> Column:
    """Element-wise a - b; arrays of different length raise an error instead of padding with nulls."""
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x - y)).otherwise(
        F.raise_error(F.lit("vector length mismatch")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def slice0(vec: Column, start: int, stop: int) -> Column:
    """Python-style slice [start, stop) of an array."""
    return F.slice(vec, start + 1, max(stop - start, 0))


def nearest(vec: Column, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(0-based index of the nearest centre, squared distance to it); ties go to the lower index."""
    dists = F.array(*[squared_distance(vec, F.array(*[F.lit(float(x)) for x in c])) for c in centres])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def filled(n: int, value: float = 0.0) -> Column:
    """A vector of ``n`` copies of ``value`` (zeros by default)."""
    return F.array_repeat(F.lit(float(value)), n) if n > 0 else F.array().cast("array<double>")


def tabulate(n: int, fn) -> Column:
    """Vector whose element i is ``fn(i)`` for i = 0..n-1 (``fn`` maps a Column to a Column)."""
    if n <= 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: fn(i).cast("double"))


def arange(start: float, stop: float, step: float = 1.0) -> Column:
    """start, start + step, ... up to but excluding ``stop``."""
    import math
    n = max(0, math.ceil((stop - start) / step))
    return tabulate(n, lambda i: F.lit(start) + i * F.lit(step))


def linspace(lo: float, hi: float, n: int) -> Column:
    """``n`` evenly spaced values from ``lo`` to ``hi``, both ends included."""
    if n == 1:
        return F.array(F.lit(float(lo)))
    return tabulate(n, lambda i: F.lit(lo) + i * F.lit((hi - lo) / (n - 1)))


def add(a: Column, b: Column) -> Column:
    """Element-wise sum; arrays of different length raise an error."""
    return F.when(F.size(a) == F.size(b), F.zip_with(a, b, lambda x, y: x + y)).otherwise(
        F.raise_error(F.lit("vector length mismatch")))


def scalar_op(vec: Column, op: str, x: float) -> Column:
    """Add, subtract, multiply or divide every element by a scalar ('div' truncates toward zero)."""
    ops = {"+": lambda v: v + F.lit(x), "-": lambda v: v - F.lit(x), "*": lambda v: v * F.lit(x),
           "/": lambda v: F.try_divide(v, F.lit(x)), "div": lambda v: (v / F.lit(x)).cast("long")}
    return F.transform(vec, ops[op])


def cast_elements(vec: Column, element_type: str) -> Column:
    return vec.cast(f"array<{element_type}>")


def stack_columns(*vecs: Column) -> Column:
    """Rows of the matrix whose columns are the given vectors, as an array of structs (one per row)."""
    return F.arrays_zip(*vecs)
