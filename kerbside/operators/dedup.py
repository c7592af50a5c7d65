"""Keep-first dedup and first/latest row per key, all as partial (map-side) aggregations.

Every operator here is a ``groupBy`` whose aggregate is ``min`` or ``max`` of a struct, so each
executor reduces its own rows before the shuffle and a key holding a third of the input reaches
the reducer as one row per map task. None of them sorts a whole key into one task as a window
would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return f"`{name}`"


def distinct_rows(df: DataFrame, order: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """One row per distinct record, keeping the ``order`` values of its first copy.

    Rows are compared on every column except ``order`` and ``ignore``; nulls are equal and
    lists are compared element by element in order. ``ignore`` columns take their value from
    the first copy too. Output columns keep the input order.
    """
    carried = list(order) + [c for c in ignore if c not in order]
    compare = [c for c in df.columns if c not in carried]
    first = F.min(F.struct(*[F.col(_q(c)) for c in carried])).alias("_first")
    out = df.groupBy(*[F.col(_q(c)) for c in compare]).agg(first)
    return out.select(*[F.col(f"_first.{_q(c)}").alias(c) if c in carried else F.col(_q(c)) for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """For each key, ``values`` of the row that comes first by ``order`` (nulls are kept).

    ``order`` columns are compared ascending with nulls first. A null key is a key like any
    other.
    """
    return _pick(df, keys, values, order, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """For each key, ``values`` of the row that comes last by ``order`` (null orders lowest)."""
    return _pick(df, keys, values, order, F.max)


def _pick(df, keys, values, order, agg) -> DataFrame:
    order_cols = [F.col(_q(o)) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(_q(v)).alias(v) for v in values]
    picked = df.groupBy(*[F.col(_q(k)) for k in keys]).agg(agg(F.struct(*fields)).alias("_pick"))
    return picked.select(*[F.col(_q(k)) for k in keys], *[F.col(f"_pick.{_q(v)}").alias(v) for v in values])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], extra: dict[str, Column] | None = None
) -> DataFrame:
    """The whole row that is greatest by ``order`` for each key, plus ``extra`` aggregates.

    Output columns: the input columns in order, then the ``extra`` names.
    """
    values = [c for c in df.columns if c not in keys]
    order_cols = [F.col(_q(o)) if isinstance(o, str) else o for o in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(_q(v)).alias(v) for v in values]
    aggs = [F.max(F.struct(*fields)).alias("_pick")]
    extra = extra or {}
    aggs += [e.alias(n) for n, e in extra.items()]
    picked = df.groupBy(*[F.col(_q(k)) for k in keys]).agg(*aggs)
    cols = [F.col(_q(c)) if c in keys else F.col(f"_pick.{_q(c)}").alias(c) for c in df.columns]
    return picked.select(*cols, *[F.col(_q(n)) for n in extra])
