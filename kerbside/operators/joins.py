"""Lookup joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.dedup import first_per_key


def left_lookup_join(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Many-to-one left join where null keys match each other.

    The join strategy is left to adaptive execution: the lookup is broadcast only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are
    shuffled on the key and skewed keys are split by the skew-join rule.
    """
    right = lookup.withColumnRenamed(on, "_lookup_key")
    joined = df.join(right, df[on].eqNullSafe(right["_lookup_key"]), "left")
    return joined.drop("_lookup_key")


def overwrite_from_first(
    df: DataFrame, key: str, col: str, order: Sequence[Column | str], only_nulls: bool = False
) -> DataFrame:
    """Give every row the ``col`` of the first row (by ``order``) with the same ``key``.

    The first row's value wins even when it is null. ``col`` moves to the last position.
    With ``only_nulls`` only missing values are filled.
    """
    lookup = first_per_key(df, [key], [col], order).withColumnRenamed(col, "_first_value")
    joined = left_lookup_join(df, lookup, key)
    value = F.coalesce(F.col(col), F.col("_first_value")) if only_nulls else F.col("_first_value")
    return joined.withColumn("_new_value", value).drop(col, "_first_value").withColumnRenamed("_new_value", col)
