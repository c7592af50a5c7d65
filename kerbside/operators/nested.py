"""Operators over arrays and records: explode, flatten and component lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.text import split_to_array, strip_whitespace


def explode_keep_empty(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """One row per element, repeats kept; a null or empty array gives one row with null.

    The exploded value replaces the column in place (or is named ``out``).
    """
    out = out or col
    cols = [F.explode_outer(col).alias(out) if c == col else F.col(f"`{c}`") for c in df.columns]
    if out != col:
        cols = [F.col(f"`{c}`") for c in df.columns if c != col] + [F.explode_outer(col).alias(out)]
    return df.select(*cols)


def flatten_struct(df: DataFrame, col: str, exclude: Iterable[str] = (), sep: str = ".") -> DataFrame:
    """Replace a record column by one column per field; nested records get dotted names."""
    exclude = set(exclude)
    field_type = df.schema[col].dataType
    if not isinstance(field_type, T.StructType):
        raise TypeError(f"{col} is not a record column")

    def expand(prefix: list[str], st: T.StructType):
        for f in st.fields:
            path = prefix + [f.name]
            name = sep.join(path[1:])
            if name in exclude:
                continue
            if isinstance(f.dataType, T.StructType):
                yield from expand(path, f.dataType)
            else:
                yield F.col(".".join(f"`{p}`" for p in path)).alias(name)

    others = [F.col(f"`{c}`") for c in df.columns if c != col]
    return df.select(*others, *expand([col], field_type))


def attach_struct_fields(df: DataFrame, col: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Place a record's fields beside its parent row and drop the record (no join needed)."""
    return flatten_struct(df, col, exclude)


def component_pieces(
    df: DataFrame, col: str = "components", out: str = "component", pos: str | None = None, keep_empty: bool = True
) -> DataFrame:
    """One row per piece of a comma-separated list, each stripped of Unicode white space.

    Null lists give no row. Empty pieces (from ',,' or a trailing comma) are kept as '' unless
    ``keep_empty`` is false. ``pos`` names a 0-based piece position column.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != col]
    gen = F.posexplode(split_to_array(col)).alias("_pos", "_piece")
    exploded = df.select(*others, gen)
    exploded = exploded.withColumn(out, strip_whitespace("_piece"))
    if not keep_empty:
        exploded = exploded.filter(F.col(out) != "")
    keep = [c for c in df.columns if c != col]
    if pos:
        return exploded.select(*keep, F.col("_pos").cast("int").alias(pos), out)
    return exploded.select(*keep, out)
