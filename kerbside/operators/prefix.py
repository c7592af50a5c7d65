"""Running maximum over a global order, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import checkpointed


def max_before(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Adds ``out``: the greatest ``value`` among rows whose ``order`` is strictly smaller.

    Rows are first reduced to one per distinct ``order`` value (partial aggregation), then
    range-partitioned on it. Each range partition computes its own running maximum, and the
    maximum of all earlier partitions is added from a per-partition summary, which has one row
    per partition and so is broadcast. No step puts the whole order into one task. The ranges are
    checkpointed, because both steps must see the same ones. Rows without an ``order`` get null
    and count for no other row.
    """
    per = df.filter(F.col(order).isNotNull()).groupBy(order).agg(F.max(value).alias("_m"))
    ranged = checkpointed(per.repartitionByRange(order).withColumn("_pid", F.spark_partition_id()))
    within = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("_m").over(within))
    parts = ranged.groupBy("_pid").agg(F.max("_m").alias("_pm"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.select("_pid", F.max("_pm").over(earlier).alias("_carry"))
    prefix = local.join(F.broadcast(carry), "_pid").select(order, F.greatest("_local", "_carry").alias(out))
    return df.join(prefix, order, "left")
