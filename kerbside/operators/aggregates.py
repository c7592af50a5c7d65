"""Grouped counts and output ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.cleaning import require_not_null


def group_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key tuple; rows with any null key are left out. Partial aggregation per task."""
    return require_not_null(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_count_distinct(df: DataFrame, keys: Sequence[str], of: str, name: str) -> DataFrame:
    """Distinct ``of`` values per key tuple, computed as dedup then count.

    The dedup shuffles on (keys, of) so even a hot key is spread over many tasks; the count
    after it is a partial aggregation.
    """
    pairs = df.select(*keys, of).filter(F.col(of).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def order_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending key order (binary string order), used just before writing a sorted file."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
