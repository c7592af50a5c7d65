"""Column functions: ``Column -> Column`` expressions built from Spark built-ins."""

from kerbside.functions.dates import (
    invalid_us_date,
    iso_date_or,
    month_start,
    parse_iso_date,
    parse_us_date,
    service_time_utc,
    utc_instant,
    wall_clock,
    wall_clock_or,
    week_start,
)
from kerbside.functions.numbers import clean_count, to_flag, to_number, whole_number
from kerbside.functions.text import (
    format_phone,
    has_unicode_digit,
    name_key,
    prefix_www,
    split_to_array,
    strip_non_alnum,
    strip_whitespace,
    tidy_name,
    url_host,
    vehicle_name,
)

__all__ = [
    "clean_count", "format_phone", "has_unicode_digit", "invalid_us_date", "iso_date_or",
    "month_start", "name_key", "parse_iso_date", "parse_us_date", "prefix_www",
    "service_time_utc", "split_to_array", "strip_non_alnum", "strip_whitespace", "tidy_name",
    "to_flag", "to_number", "url_host", "utc_instant", "vehicle_name", "wall_clock",
    "wall_clock_or", "week_start", "whole_number",
]
