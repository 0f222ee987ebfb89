"""Rounding and statistics expressions.

Two rounding rules meet in this data.  SQL reports round half-up on the
decimal text of a value (``round``); the pandas steps round half-even on the
binary double, as NumPy does, by scaling, rounding to the nearest even integer
and scaling back (so 1.015 may give 1.01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Half-up rounding, as SQL ``ROUND(x::numeric, d)``."""
    return F.round(c, digits)


def round_half_even(c: Column, digits: int) -> Column:
    """Half-even rounding of the binary double, as NumPy ``round``."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: Column) -> Column:
    """Treat a floating NaN as a missing value."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def quantile(c: Column, q: float, exact: bool = True, accuracy: int = 10000) -> Column:
    """Quantile of a column: exact and interpolated, or approximate.

    The exact form keeps every distinct value of a group in memory; the
    approximate form keeps a bounded sketch whose rank error is 1/accuracy.
    """
    if exact:
        return F.percentile(c, F.lit(q))
    return F.percentile_approx(c, F.lit(q), F.lit(accuracy))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is NULL or 0."""
    return F.try_divide(num, F.when(den != 0, den))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    NULL when fewer than two pairs exist or either column is constant over
    them (Spark's ``corr`` would give NaN or raise there).
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    sx = F.stddev_samp(xs)
    sy = F.stddev_samp(ys)
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0),
                  F.covar_samp(xs, ys) / (sx * sy))


def sample_skewness(c: Column) -> Column:
    """Sample-adjusted skewness G1 = g1 * sqrt(n(n-1)) / (n-2).

    ``skewness`` in Spark is the population form g1; NULL when fewer than
    three values exist or all values are equal.
    """
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return F.when((n >= 3) & (F.stddev_pop(c) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))
