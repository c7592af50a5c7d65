"""Row and column cleaning steps, each ``DataFrame -> DataFrame`` so they chain with ``transform``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import has_unicode_digit


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove named columns; names that are absent are ignored."""
    return df.drop(*cols)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def null_fractions(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row holding the null share of each column (empty strings and lists are not null).

    A single aggregate: every executor counts nulls of its rows and one small row is merged.
    """
    cols = list(cols) if cols is not None else df.columns
    return df.agg(*[F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(c) for c in cols])


def sparse_columns(df: DataFrame, threshold: float = 0.5, keep: Iterable[str] = ()) -> list[str]:
    """Columns whose null share is strictly above ``threshold``, except those in ``keep``.

    This is the one step whose result decides the output schema, so it runs one small action.
    Empty input gives no share and drops nothing.
    """
    keep = set(keep)
    cols = [c for c in df.columns if c not in keep]
    if not cols:
        return []
    row = null_fractions(df, cols).first()
    return [c for c in cols if row[c] is not None and row[c] > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5, keep: Iterable[str] = ()) -> DataFrame:
    return df.drop(*sparse_columns(df, threshold, keep))


def stamp_snapshot_date(df: DataFrame, name: str, as_of: dt.date | None = None) -> DataFrame:
    """Add the run date as a date column; ``as_of`` defaults to today, resolved once."""
    return df.withColumn(name, F.lit(as_of or dt.date.today()).cast("date"))


def set_where_in(df: DataFrame, target: str, value: str, col: str, values: Iterable[str]) -> DataFrame:
    """Set ``target`` to ``value`` where ``col`` is one of ``values``; other rows keep theirs."""
    return df.withColumn(
        target, F.when(F.col(col).isin(list(values)), F.lit(value)).otherwise(F.col(target))
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with a constant per column (works for date columns too)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond: Column | None = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def reject_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Drop rows whose column matches a regex; null values are dropped as well."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def reject_digit_cities(df: DataFrame, col: str = "city") -> DataFrame:
    """Drop rows whose city holds any Unicode decimal digit (a street address) or is null."""
    return df.filter(F.col(col).isNotNull() & ~has_unicode_digit(col))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Case-sensitive equalities joined by AND."""
    cond: Column | None = None
    for c, v in conditions.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)
