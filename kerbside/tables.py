"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kerbside.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, required: Iterable[str] = ()) -> DataFrame:
    """Read one landed table with its declared schema.

    ``required`` names columns that must exist in the stored files; a missing one raises before
    any job output is written (a declared schema alone would silently fill it with nulls).
    """
    path = table_path(tables_dir, name)
    needed = list(required)
    if needed:
        present = set(spark.read.parquet(path).schema.fieldNames())
        missing = [c for c in needed if c not in present]
        if missing:
            raise ValueError(f"{name} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(TABLES[name]).parquet(path)


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise if ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
