"""Reproducible random draws keyed on a row id.

Each draw is a pure function of (seed, salt, key): the same on every run, for
any partitioning and after any task retry. ``xxhash64`` runs inside generated
code, so the draws cost no more than a hash per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def keyed_uniform(key: Column | str, seed: int, salt: str = "") -> Column:
    """Uniform draw in [0, 1) from the top 53 bits of a 64-bit hash of (seed, salt, key)."""
    key = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def keyed_uniform_range(key: Column | str, seed: int, lo: float, hi: float, salt: str = "") -> Column:
    """Uniform draw in [lo, hi)."""
    return F.lit(lo) + keyed_uniform(key, seed, salt) * F.lit(hi - lo)


def keyed_gaussian(key: Column | str, seed: int, mean: float = 0.0, sd: float = 1.0, salt: str = "") -> Column:
    """Normal draw by the Box-Muller transform of two independent keyed uniforms."""
    u1 = F.lit(1.0) - keyed_uniform(key, seed, salt + "#bm1")  # in (0, 1]
    u2 = keyed_uniform(key, seed, salt + "#bm2")
    z = F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def poisson_cdf(mean: float) -> list[float]:
    """Cumulative probabilities P(X <= k) for k = 0, 1, ... until the tail is negligible."""
    cdf, p, k, total = [], math.exp(-mean), 0, 0.0
    while True:
        total += p
        cdf.append(min(total, 1.0))
        k += 1
        p *= mean / k
        if k > mean and 1.0 - total < 1e-15:
            return cdf


def keyed_poisson(key: Column | str, seed: int, mean: float, salt: str = "") -> Column:
    """Poisson draw by inverting the CDF: the number of cumulative probabilities <= u."""
    u = keyed_uniform(key, seed, salt)
    cdf = F.array(*[F.lit(c) for c in poisson_cdf(mean)])
    return F.size(F.filter(cdf, lambda c: c <= u)).cast("int")


def gaussian_row(key: Column | str, seed: int, size: int, sd: float = 1.0) -> Column:
    """``size`` normal draws as one row of a matrix: element (key, j) follows from the seed, the key and j alone."""
    key = F.col(key) if isinstance(key, str) else key
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda j: keyed_gaussian(F.struct(key, j), seed, 0.0, sd, "row"))
