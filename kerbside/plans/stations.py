"""Stations job: landed station records to connector counts per city.

Cleaning runs in a fixed order, because three steps compute something over the whole table
and moving a filter above them would change the answer: the sparse-column profile (1), the
first-row state lookup (5) and the charger quantile (8).

1. drop the deprecated and the mostly-null columns (one small profiling action);
2. keep the first landed copy of every distinct record (partial aggregation, no window);
3. fill missing opening hours, stamp the snapshot date;
4. set country to CA for the ten provinces;
5. give every row the state of the first record with the same city (lookup join);
6. keep rows with state and access code and a city holding no digit;
7. type and normalize dates, charger count, flag, network, web host and phone;
8. keep rows strictly below the 75th percentile of the charger count (scalar subquery);
9. one row per connector type; 10. electric stations only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.dates import iso_date_or, wall_clock_or
from kerbside.functions.numbers import clean_count, to_flag
from kerbside.functions.text import format_phone, prefix_www, url_host
from kerbside.operators.aggregates import group_count
from kerbside.operators.cleaning import (
    fill_nulls,
    null_fractions,
    reject_digit_cities,
    require_not_null,
    set_where_in,
    sparse_columns,
    stamp_snapshot_date,
)
from kerbside.operators.dedup import distinct_rows, first_per_key
from kerbside.operators.joins import left_lookup_join
from kerbside.operators.quantiles import quantile_value
from kerbside.session import checkpointed
from kerbside.schemas import CONNECTOR_COUNT_COLUMNS, DEPRECATED_STATION_COLUMNS, STATION_LANDING
from kerbside.tables import read_table

# Province codes whose stations belong to Canada (territories YT, NT and NU are not listed).
CANADIAN_PROVINCES = ["ON", "QC", "NS", "NB", "MB", "BC", "PE", "SK", "AB", "NL"]

ORDER = ["request_id", "page", "rec_pos"]

# Columns the cleaning steps name; they are never dropped as sparse.
REQUIRED_COLUMNS = [
    "id", "station_name", "fuel_type_code", "status_code", "street_address", "city", "state", "zip", "country",
    "latitude", "longitude", "access_code", "access_days_time", "date_last_confirmed", "open_date", "updated_at",
    "ev_level2_evse_num", "ev_workplace_charging",
    "ev_network", "ev_network_web", "station_phone", "ev_connector_types",
]

COUNT_KEYS = CONNECTOR_COUNT_COLUMNS[:6]

SPARSE_THRESHOLD = 0.5


def profiled_columns(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in STATION_LANDING]


def sparse_column_report(feed: DataFrame) -> DataFrame:
    """Null share of every record column and whether the job drops it (deprecated or sparse).

    One aggregate over all rows, turned into one row per column with ``unpivot``.
    """
    cols = profiled_columns(feed)
    shares = null_fractions(feed, cols).unpivot([], cols, "column_name", "null_share")
    deprecated = F.col("column_name").isin(DEPRECATED_STATION_COLUMNS)
    return shares.select(
        "column_name", "null_share", deprecated.alias("deprecated"),
        (deprecated | (F.col("null_share") > SPARSE_THRESHOLD)).alias("dropped"),
    )


def columns_to_drop(feed: DataFrame) -> list[str]:
    """Deprecated columns plus those over half null, never the ones the cleaning names."""
    candidates = feed.drop(*DEPRECATED_STATION_COLUMNS).select(*[
        c for c in profiled_columns(feed) if c not in DEPRECATED_STATION_COLUMNS
    ])
    sparse = sparse_columns(candidates, SPARSE_THRESHOLD, keep=REQUIRED_COLUMNS)
    return [c for c in DEPRECATED_STATION_COLUMNS if c in feed.columns] + sparse


def distinct_station_rows(feed: DataFrame) -> DataFrame:
    """One row per distinct record (landing columns aside), with the position of its first copy."""
    return distinct_rows(feed.drop("fetched_at"), order=ORDER)


def first_state_by_city(rows: DataFrame) -> DataFrame:
    """City -> state of its first record in landing order (null state and null city included)."""
    return first_per_key(rows, ["city"], ["state"], ORDER)


def city_state_lookup(feed: DataFrame) -> DataFrame:
    """Per distinct city: the state of its first distinct record and how many records it has."""
    rows = distinct_station_rows(feed)
    first = F.min(F.struct(*[F.col(c) for c in ORDER], F.col("state"))).alias("_first")
    return rows.groupBy("city").agg(first, F.count(F.lit(1)).alias("records")).select(
        "city", F.col("_first.state").alias("state"), "records"
    )


def fix_canada(df: DataFrame) -> DataFrame:
    return set_where_in(df, "country", "CA", "state", CANADIAN_PROVINCES)


def canada_country_fix(feed: DataFrame) -> DataFrame:
    fixed = fix_canada(feed.select(*ORDER, "id", "state", F.col("country").alias("_before"), "country"))
    return fixed.select(
        "id", *ORDER, "state", "country", (~F.col("country").eqNullSafe(F.col("_before"))).alias("changed")
    )


def row_filters(df: DataFrame) -> DataFrame:
    """State and access code present and a real city name (non-null, no Unicode digit)."""
    return reject_digit_cities(require_not_null(df, ["state", "access_code"]), "city")


def station_row_filters(feed: DataFrame) -> DataFrame:
    rows = row_filters(feed).filter(F.col("fuel_type_code") == "ELEC")
    return rows.select("id", *ORDER, "city", "state", "access_code")


def normalize_fields(df: DataFrame) -> DataFrame:
    """Typed dates, whole charger count, flag, 'N/D' defaults, web host and phone format."""
    return df.withColumns({
        "date_last_confirmed": iso_date_or("date_last_confirmed"),
        "open_date": iso_date_or("open_date"),
        "updated_at": wall_clock_or("updated_at"),
        "ev_level2_evse_num": clean_count("ev_level2_evse_num"),
        "ev_workplace_charging": to_flag("ev_workplace_charging"),
        "access_days_time": F.coalesce(F.col("access_days_time"), F.lit("N/D")),
        "ev_network": F.coalesce(F.col("ev_network"), F.lit("N/D")),
        "ev_network_web": prefix_www(url_host("ev_network_web")),
        "station_phone": format_phone("station_phone"),
    })


def normalize_station_fields(feed: DataFrame) -> DataFrame:
    return normalize_fields(feed).select(
        "id", *ORDER, "date_last_confirmed", "open_date", "updated_at", "ev_level2_evse_num",
        "ev_workplace_charging", "access_days_time", "ev_network", "ev_network_web", "station_phone",
    )


def filter_below_charger_quantile(feed: DataFrame, q: float = 0.75) -> DataFrame:
    """Rows strictly below the exact ``q`` quantile of the whole-number charger count."""
    rows = feed.select("id", *ORDER, clean_count("ev_level2_evse_num").alias("ev_level2_evse_num"))
    qv = quantile_value(rows, "ev_level2_evse_num", q)
    return rows.filter(F.col("ev_level2_evse_num") < qv).withColumn("q", qv)


def explode_connectors(feed: DataFrame) -> DataFrame:
    return feed.select("id", *ORDER, F.explode_outer("ev_connector_types").alias("connector"))


def clean_stations(feed: DataFrame, as_of: dt.date | None = None, drop: list[str] | None = None,
                   materialize: bool = True) -> DataFrame:
    """Raw station feed to one row per electric station record and connector (see module doc).

    ``drop`` overrides the profiled column list (used when a caller profiles once for many runs).
    With ``materialize`` the typed rows before the quantile cut are checkpointed to the shared
    checkpoint folder: the quantile and the rows it filters then read them back instead of
    re-running the dedup and lookup shuffles, and lineage back to the feed is cut.
    """
    as_of = as_of or dt.date.today()
    drop = columns_to_drop(feed) if drop is None else drop
    rows = feed.drop(*drop)
    rows = distinct_rows(rows.drop("fetched_at"), order=ORDER)
    rows = fill_nulls(rows, {"access_days_time": "N/D"})
    rows = stamp_snapshot_date(rows, "monthYearHistory", as_of)
    rows = fix_canada(rows)
    lookup = first_state_by_city(rows).withColumnRenamed("state", "_first_state")
    rows = left_lookup_join(rows.drop("state"), lookup, "city").withColumnRenamed("_first_state", "state")
    rows = row_filters(rows)
    rows = normalize_fields(rows)
    if materialize:
        rows = checkpointed(rows)
    qv = quantile_value(rows, "ev_level2_evse_num", 0.75)
    rows = rows.filter(F.col("ev_level2_evse_num") < qv)
    rows = rows.withColumn("ev_connector_types", F.explode_outer("ev_connector_types"))
    rows = rows.filter(F.col("fuel_type_code") == "ELEC")
    return rows.drop(*ORDER)


def connector_counts(clean: DataFrame) -> DataFrame:
    """Clean rows per snapshot date, fuel, country, state, city and connector (rows, not stations)."""
    return group_count(clean, COUNT_KEYS, "numDifConnectors").select(*CONNECTOR_COUNT_COLUMNS)


def connector_counts_by_network(clean: DataFrame) -> DataFrame:
    """``connector_counts`` with the charging network as a further key; stations without one count
    under 'N/D', so the sum over networks is the count of ``connector_counts``."""
    keys = [*COUNT_KEYS[:-1], "ev_network", COUNT_KEYS[-1]]
    return group_count(clean, keys, "numDifConnectors")


# Runners over a folder of landed tables.

def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_feed", required=REQUIRED_COLUMNS + ORDER)


def run_sparse_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sparse_column_report(read_feed(spark, tables_dir))


def run_distinct_station_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_station_rows(read_feed(spark, tables_dir))


def run_city_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_state_lookup(read_feed(spark, tables_dir))


def run_canada_country_fix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canada_country_fix(read_feed(spark, tables_dir))


def run_station_row_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_row_filters(read_feed(spark, tables_dir))


def run_normalize_station_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_station_fields(read_feed(spark, tables_dir))


def run_filter_below_charger_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_below_charger_quantile(read_feed(spark, tables_dir))


def run_explode_connectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_connectors(read_feed(spark, tables_dir))


def run_clean_stations(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return clean_stations(read_feed(spark, tables_dir), as_of)


def run_connector_counts(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return connector_counts(run_clean_stations(spark, tables_dir, as_of))


def run_connector_counts_by_network(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return connector_counts_by_network(run_clean_stations(spark, tables_dir, as_of))
