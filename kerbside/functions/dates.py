"""Date and time column functions for the formats the three services write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Date and clock time of an ISO timestamp, and the zone designator that may follow it.
ISO_WALL_CLOCK = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)"
ISO_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"

# Offsets from UTC, in hours, of the zone names the fuel-economy service writes.
ZONE_HOURS = {"EST": -5, "EDT": -4, "UTC": 0, "GMT": 0}


def parse_us_date(c: Column | str) -> Column:
    """month/day/year with 1-2 digit month and day and a 4-digit year; anything else is null.

    '1/5/2021' and '01/05/2021' give 2021-01-05; '02/30/2024', '2023-05-01' and text with
    surrounding spaces give null.
    """
    col = _col(c)
    return F.when(col.rlike(US_DATE), F.try_to_date(col, "M/d/yyyy"))


def invalid_us_date(c: Column | str) -> Column:
    """True where the text is present but is not a real month/day/year date."""
    col = _col(c)
    return col.isNotNull() & parse_us_date(col).isNull()


def parse_iso_date(c: Column | str) -> Column:
    """A strict YYYY-MM-DD date, null for anything else."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def iso_date_or(c: Column | str, default: str = "1900-01-01") -> Column:
    """Null becomes ``default``, then the text is read as an ISO date."""
    return parse_iso_date(F.coalesce(_col(c), F.lit(default)))


def wall_clock(c: Column | str) -> Column:
    """Date and clock time written in an ISO timestamp, zone dropped without conversion."""
    col = _col(c)
    text = F.concat_ws(" ", F.regexp_extract(col, ISO_WALL_CLOCK, 1), F.regexp_extract(col, ISO_WALL_CLOCK, 2))
    return F.when(col.rlike(ISO_WALL_CLOCK), text.try_cast("timestamp_ntz"))


def wall_clock_or(c: Column | str, default: str = "1900-01-01 00:00:00") -> Column:
    """Null becomes ``default`` (midnight 1900-01-01), else the wall-clock time written."""
    col = _col(c)
    return F.when(col.isNull(), F.lit(default).cast("timestamp_ntz")).otherwise(wall_clock(col))


def zone_minutes(c: Column | str) -> Column:
    """Minutes east of UTC of an ISO zone designator; 0 for 'Z' or no designator."""
    col = _col(c)
    zone = F.regexp_extract(col, ISO_ZONE, 1)
    digits = F.regexp_replace(zone, "[^0-9]", "")
    minutes = F.substring(digits, 1, 2).cast("int") * 60 + F.substring(digits, 3, 2).cast("int")
    return (
        F.when((zone == "") | (zone == "Z"), F.lit(0))
        .when(F.startswith(zone, F.lit("-")), -minutes)
        .otherwise(minutes)
    )


def utc_instant(c: Column | str) -> Column:
    """The instant an ISO timestamp names, in UTC without zone; text without zone is UTC.

    '2026-03-01T10:00:00-05:00' gives 2026-03-01 15:00:00. Unreadable text and null give null.
    """
    col = _col(c)
    return F.timestamp_add("MINUTE", -zone_minutes(col), wall_clock(col))


# English month abbreviations, in calendar order.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _months() -> Column:
    return F.create_map(*[F.lit(x) for i, m in enumerate(MONTH_NAMES, 1) for x in (m, i)])

# 'Tue Jan 01 00:00:00 EST 2013': weekday, month, day, clock, zone, year.
MODIFIED_ON = r"^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) ([A-Z]{3}) ([0-9]{4})$"


def service_time_utc(c: Column | str) -> Column:
    """Instant in UTC of a fuel-economy timestamp such as 'Tue Jan 01 00:00:00 EST 2013'.

    EST is UTC-5 and EDT UTC-4; text in any other shape or zone gives null.
    """
    col = _col(c)
    zone = F.regexp_extract(col, MODIFIED_ON, 4)
    hours = F.when(zone == "EST", F.lit(ZONE_HOURS["EST"]))
    for name, offset in ZONE_HOURS.items():
        if name != "EST":
            hours = hours.when(zone == name, F.lit(offset))
    month = F.element_at(_months(), F.initcap(F.regexp_extract(col, MODIFIED_ON, 1)))
    iso = F.format_string(
        "%s-%02d-%02d %s", F.regexp_extract(col, MODIFIED_ON, 5), month,
        F.regexp_extract(col, MODIFIED_ON, 2).cast("int"), F.regexp_extract(col, MODIFIED_ON, 3),
    )
    local = F.when(month.isNotNull(), iso.try_cast("timestamp_ntz"))
    return F.when(col.rlike(MODIFIED_ON), F.timestamp_add("HOUR", -hours, local))


def week_start(c: Column | str) -> Column:
    """Monday of the calendar week holding the date."""
    return F.date_trunc("week", _col(c)).cast("date")


def month_start(c: Column | str) -> Column:
    return F.trunc(_col(c), "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
