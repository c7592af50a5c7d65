"""Exact and approximate quantiles, and the quantile outlier cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantile(df: DataFrame, col: str, q: float = 0.75, name: str = "q") -> DataFrame:
    """One-row frame with the exact quantile (linear interpolation at position q*(n-1)).

    ``percentile`` aggregates partially: each task keeps a value -> count map of its rows, so
    memory grows with the number of distinct values, not rows. NaN is treated as null.
    """
    value = F.col(col).cast("double")
    return df.agg(F.percentile(F.nanvl(value, F.lit(None).cast("double")), F.lit(q)).alias(name))


def quantile_value(df: DataFrame, col: str, q: float = 0.75) -> Column:
    """The exact quantile as a scalar subquery, usable in any expression over other rows."""
    return exact_quantile(df, col, q).scalar()


def filter_below_quantile(df: DataFrame, col: str, q: float = 0.75, keep_as: str | None = None) -> DataFrame:
    """Keep rows strictly below the column's exact ``q`` quantile over all of ``df``.

    Values equal to the quantile go; a quantile of 0 keeps nothing for non-negative data.
    The quantile is a scalar subquery, so it is computed once over the same rows, with no join.
    """
    qv = quantile_value(df, col, q)
    out = df.filter(F.col(col) < qv)
    return out.withColumn(keep_as, qv) if keep_as else out


def grouped_quantiles(df: DataFrame, keys: Sequence[str], col: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles of ``col`` per group, plus the row count as ``stations``."""
    value = F.col(col).cast("double")
    arr = F.percentile(value, F.array(*[F.lit(q) for q in qs]))
    agg = df.groupBy(*keys).agg(F.count(value).alias("stations"), arr.alias("_qs"))
    return agg.select(*keys, "stations", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])


def grouped_approx_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, qs: Sequence[float], names: Sequence[str], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group with a fixed-size sketch per group and task.

    ``percentile_approx`` with accuracy A returns a value present in the group whose rank is
    within n/A of the exact rank, and its state does not grow with the rows.
    """
    value = F.col(col).cast("double")
    arr = F.percentile_approx(value, [float(q) for q in qs], accuracy)
    agg = df.groupBy(*keys).agg(F.count(value).alias("stations"), arr.alias("_qs"))
    return agg.select(*keys, "stations", *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
