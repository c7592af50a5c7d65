"""Numeric and flag column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_count(c: Column | str) -> Column:
    """A count landed as a double: null becomes 0 and a fraction is cut to its whole part."""
    return F.coalesce(_col(c).cast("double"), F.lit(0.0)).cast("long")


def to_number(c: Column | str, type_: str = "long") -> Column:
    return _col(c).cast(type_)


def to_flag(c: Column | str) -> Column:
    """Null becomes false, then boolean."""
    return F.coalesce(_col(c).cast("boolean"), F.lit(False))


def whole_number(c: Column | str, type_: str = "int") -> Column:
    """Text or number holding a whole number, such as '27', 27 or 27.0; anything else is null."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(text, r"\.0*$", "").try_cast(type_))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
