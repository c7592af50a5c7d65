"""Text column functions: white space, names, URLs and phone numbers."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that count as white space when trimming: the same set as Python's str.isspace,
# i.e. ASCII space and controls, the information separators, NEL and every Unicode separator.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\p{Z}]"

# Unicode decimal digits (any script), the test for a city that is really a street address.
UNICODE_DIGIT = r"\p{Nd}"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces and case stay."""
    return F.regexp_replace(_col(c), rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def split_to_array(c: Column | str, sep: str = ",") -> Column:
    """Split at every literal ``sep``, keeping empty pieces (a trailing comma gives '')."""
    return F.split(_col(c), re.escape(sep), -1)


def strip_non_alnum(c: Column | str) -> Column:
    """Keep only ASCII letters and digits."""
    return F.regexp_replace(_col(c), "[^a-zA-Z0-9]", "")


def format_phone(c: Column | str, missing: str = "0000000000") -> Column:
    """Letters and digits only, null as ten zeros, then characters 1-3, 4-6 and 7-10 joined by '-'.

    There is no padding: '555' gives '555--' and '' gives '--'.
    """
    digits = F.coalesce(strip_non_alnum(c), F.lit(missing))
    return F.concat(
        F.substring(digits, 1, 3), F.lit("-"), F.substring(digits, 4, 3), F.lit("-"),
        F.substring(digits, 7, 4),
    )


def url_host(c: Column | str) -> Column:
    """Third '/'-separated piece of a URL (host and any port), null if there are fewer pieces."""
    return F.get(F.split(_col(c), "/", -1), 2)


def prefix_www(c: Column | str, missing: str = "N/D") -> Column:
    """Null becomes ``missing``; otherwise 'www.' is prepended unless the text holds 'www.'."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit(missing))
        .when((col == F.lit(missing)) | col.contains("www."), col)
        .otherwise(F.concat(F.lit("www."), col))
    )


def has_unicode_digit(c: Column | str) -> Column:
    return _col(c).rlike(UNICODE_DIGIT)


def vehicle_name(c: Column | str) -> Column:
    """Make or model as compared across services: trimmed of white space and upper-cased."""
    return F.upper(strip_whitespace(c))


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


def _collapse(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split())


@F.pandas_udf(T.StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def _collapse_udf(s: pd.Series) -> pd.Series:
    return s.map(_collapse, na_action="ignore")


def name_key(c: Column | str) -> Column:
    """Matching key of a free-text name: Unicode NFC, trimmed, inner white space collapsed to one
    space, case folded. Spark has no NFC normalization, so this one step runs as an Arrow-batched
    pandas UDF."""
    return _fold_udf(_col(c))


def tidy_name(c: Column | str) -> Column:
    """Display form of a name: NFC, trimmed and inner white space collapsed; case kept."""
    return _collapse_udf(_col(c))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
