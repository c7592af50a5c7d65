"""Stored tables that jobs add to: keyed tables built up from landed rows, and dated histories.

Both are plain Parquet folders written by Spark's own writers. A write that fails leaves the table
as it was, since Spark moves new files into place only when all are written.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import checkpointed
from kerbside.sinks import files


def _replace_partitions(rows: DataFrame, by: str, path: str) -> None:
    """Write ``rows`` in place of the partitions that they fall into; all others stay untouched."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


class KeyedTable:
    """A table with one or more rows for each key, derived from everything that has landed for it.

    ``landed`` holds all landed rows and ``current`` what ``derive`` makes of them. Both are cut into
    ``parts`` by the hash of ``keys``. A merge appends its batch and derives anew only those parts that
    it touches. ``derive`` must treat rows of different keys apart and count repeated rows once; then any
    order of batches, and a batch merged again after a stop, give the same table. ``parts`` is fixed for
    the life of a table: more parts make a small batch rewrite less.
    """

    PART = "key_part"

    def __init__(self, path: str, keys: list[str], derive: Callable[[DataFrame], DataFrame], parts: int = 16):
        self.landed, self.current = (f"{path.rstrip('/')}/{name}" for name in ("landed", "current"))
        self.keys, self.derive, self.parts = keys, derive, parts

    def _in_parts(self, rows: DataFrame) -> DataFrame:
        # Spark gathers the rows of a part for few files, but splits a part that is much larger than others.
        return rows.withColumn(self.PART, F.pmod(F.xxhash64(*self.keys), F.lit(self.parts)).cast("int")).hint("rebalance", self.PART)

    def merge(self, batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        rows = self._in_parts(batch)
        touched = [part for part, in rows.select(self.PART).distinct().collect()]
        if not touched:
            known = self.read(spark)
            return self.derive(batch) if known is None else known
        rows.write.mode("append").partitionBy(self.PART).parquet(self.landed)
        known = spark.read.parquet(self.landed).filter(F.col(self.PART).isin(touched)).drop(self.PART)
        _replace_partitions(self._in_parts(self.derive(known)), self.PART, self.current)
        return self.read(spark)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current rows, or None before the first merge."""
        return spark.read.parquet(self.current).drop(self.PART) if files.exists(spark, self.current) else None


class HistoryTable:
    """Dated snapshots in one Parquet table, partitioned by date.

    The column ``batch_id`` tells which write a row came with. A date that was replaced by nothing
    keeps one row without it, which ``read`` leaves out.
    """

    def __init__(self, path: str, date_col: str, columns: list[str]):
        self.path, self.date_col, self.columns = path.rstrip("/"), date_col, columns

    def _bound(self, df: DataFrame, batch_id: str) -> DataFrame:
        """The table's columns by name, whatever their order in ``df``."""
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"snapshot lacks columns: {', '.join(missing)}")
        return df.select(*self.columns, F.lit(batch_id).alias("batch_id"))

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        # Writing an empty snapshot makes the folder but no partition in it.
        dated = any(name.startswith(f"{self.date_col}=") for name in files.list_names(spark, self.path))
        return spark.read.parquet(self.path) if dated else None

    def append(self, spark: SparkSession, df: DataFrame, day: dt.date, batch_id: str | None = None) -> None:
        """Add a snapshot for ``day``; one whose ``batch_id`` is already there is not added again."""
        rows = self._bound(df.withColumn(self.date_col, F.lit(day)), batch_id or uuid.uuid4().hex)
        known = self._stored(spark) if batch_id else None
        if known is None or known.filter((F.col(self.date_col) == F.lit(day)) & (F.col("batch_id") == batch_id)).isEmpty():
            rows.write.mode("append").partitionBy(self.date_col).parquet(self.path)

    def replace(self, spark: SparkSession, df: DataFrame, day: dt.date) -> None:
        """Make ``df`` the only rows of ``day``."""
        self.replace_many(spark, df.withColumn(self.date_col, F.lit(day)), [day])

    def replace_many(self, spark: SparkSession, df: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Replace every date present in ``df``. Dates in ``days`` without rows in ``df`` are emptied."""
        rows = checkpointed(self._bound(df, uuid.uuid4().hex))
        named = spark.createDataFrame([(day,) for day in days], f"`{self.date_col}` date")
        emptied = named.join(rows.select(self.date_col).distinct(), self.date_col, "left_anti")
        _replace_partitions(rows.unionByName(emptied, allowMissingColumns=True), self.date_col, self.path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """All rows in the table's column order, or None if nothing was ever written."""
        known = self._stored(spark)
        if known is None:
            return None
        return known.filter("batch_id is not null").withColumn(self.date_col, F.col(self.date_col).cast("date")).select(*self.columns)
