"""Appending published aggregates to database tables through Spark's JDBC writer.

Columns are selected by name in the table's order, so the statement binds by name, not by
the DataFrame's position. Each partition writes over its own connection in batches; pass
``atomic=True`` to write from a single partition, which then commits once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kerbside.schemas import COMPLAINT_COUNT_COLUMNS, CONNECTOR_COUNT_COLUMNS


def jdbc_append(
    df: DataFrame, url: str, table: str, columns: Sequence[str], properties: Mapping[str, str] | None = None,
    batch_size: int = 10000, atomic: bool = False,
) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} rows lack columns: {', '.join(missing)}")
    rows = df.select(*columns)
    if atomic:
        rows = rows.coalesce(1)
    props = {"batchsize": str(batch_size), **(properties or {})}
    rows.write.jdbc(url, table, mode="append", properties=props)


def jdbc_append_complaints(df: DataFrame, url: str, properties: Mapping[str, str] | None = None, **kw) -> None:
    jdbc_append(df, url, "complaints", COMPLAINT_COUNT_COLUMNS, properties, **kw)


def jdbc_append_stations(df: DataFrame, url: str, properties: Mapping[str, str] | None = None, **kw) -> None:
    jdbc_append(df, url, "alternativeFuel", CONNECTOR_COUNT_COLUMNS, properties, **kw)
