"""Reports over the station registry and the station feed.

Most read the registry (one current record per station id, ``registry.station_registry``) and
aggregate it by state or network; each aggregation is partial, so the hot city or state is
reduced on every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import parse_iso_date, utc_instant
from kerbside.functions.text import name_key, tidy_name
from kerbside.operators.quantiles import grouped_approx_quantiles, grouped_quantiles
from kerbside.plans.registry import station_registry, station_versions
from kerbside.plans.stations import ORDER, distinct_station_rows
from kerbside.tables import read_table

QUARTILES = [0.25, 0.5, 0.75]
QUARTILE_NAMES = ["p25", "p50", "p75"]


def electric(df: DataFrame) -> DataFrame:
    return df.filter(F.col("fuel_type_code") == "ELEC")


def stations_per_network_state(registry: DataFrame) -> DataFrame:
    return electric(registry).groupBy("country", "state", "ev_network").agg(F.count(F.lit(1)).alias("stations"))


def charger_capacity_by_state(registry: DataFrame) -> DataFrame:
    rows = electric(registry)
    return rows.groupBy("country", "state").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count(F.when(F.col("access_code") == "public", 1)).alias("public_stations"),
        F.sum(F.coalesce("ev_level2_evse_num", F.lit(0.0))).cast("long").alias("level2_ports"),
        F.sum(F.coalesce("ev_dc_fast_num", F.lit(0.0))).cast("long").alias("dc_fast_ports"),
        F.avg(F.when(F.col("ev_dc_fast_num") > 0, 1.0).otherwise(0.0)).alias("dc_share"),
    )


def charger_quantiles_by_state(registry: DataFrame) -> DataFrame:
    rows = registry.filter(F.col("ev_level2_evse_num").isNotNull())
    return grouped_quantiles(rows, ["country", "state"], "ev_level2_evse_num", QUARTILES, QUARTILE_NAMES)


def approx_charger_quantile_by_state(registry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a bounded-size sketch per group: rank error at most n/accuracy."""
    rows = registry.filter(F.col("ev_level2_evse_num").isNotNull())
    return grouped_approx_quantiles(rows, ["country", "state"], "ev_level2_evse_num", QUARTILES, QUARTILE_NAMES, accuracy)


def fuel_type_mix_by_state(registry: DataFrame) -> DataFrame:
    counts = registry.groupBy("country", "state", "fuel_type_code").agg(F.count(F.lit(1)).alias("stations"))
    # The window runs over the small aggregate (one row per state and fuel), not the registry.
    total = F.sum("stations").over(Window.partitionBy("country", "state"))
    return counts.withColumn("share", F.col("stations") / total)


def station_open_cohorts(registry: DataFrame) -> DataFrame:
    year = F.year(parse_iso_date("open_date")).alias("open_year")
    return registry.groupBy(year, "fuel_type_code").agg(
        F.count(F.lit(1)).alias("stations"), F.count(F.when(F.col("status_code") == "E", 1)).alias("operating"),
    )


def approx_distinct_stations_by_network(feed: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct electric station ids per network (all landings), from theta sketches.

    A sketch keeps up to 2^``log_entries`` hashed ids per group and task: counts below that are
    exact, larger ones have a relative error of about 1%.
    """
    sketch = F.theta_sketch_agg("id", log_entries)
    return electric(feed).groupBy("ev_network").agg(F.theta_sketch_estimate(sketch).alias("approx_stations"))


def station_version_changes(feed: DataFrame) -> DataFrame:
    """Stations with two or more distinct records: versions, span and level-2 count movement.

    First and last are the rows with the least and greatest updated_at instant, ties to the
    earlier and the later landing; both are struct minimum/maximum, so no window is needed.
    """
    versions = station_versions(feed).groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    rows = feed.select("id", *ORDER, "ev_level2_evse_num", utc_instant("updated_at").alias("utc"))
    key = F.struct("utc", *ORDER, "ev_level2_evse_num")
    span = rows.groupBy("id").agg(
        F.min("utc").alias("first_updated"), F.max("utc").alias("last_updated"),
        F.min(key).alias("_first"), F.max(key).alias("_last"),
    )
    out = versions.filter(F.col("versions") >= 2).join(span, "id")
    return out.select(
        "id", "versions", "first_updated", "last_updated",
        F.col("_first.ev_level2_evse_num").alias("level2_first"), F.col("_last.ev_level2_evse_num").alias("level2_last"),
    )


def state_city_conflicts(feed: DataFrame) -> DataFrame:
    """City keys whose distinct records name two or more states, with the dominant state.

    The name key (NFC, case fold) is computed once per distinct (city, state) pair, after a
    partial aggregation, so the Python step sees distinct names only.
    """
    rows = distinct_station_rows(feed).filter(F.col("city").isNotNull() & F.col("state").isNotNull())
    pairs = rows.groupBy("city", "state").agg(F.count(F.lit(1)).alias("n"))
    keyed = pairs.withColumn("city_key", F.lower(name_key("city"))).groupBy("city_key", "state").agg(F.sum("n").alias("n"))
    per_key = keyed.groupBy("city_key").agg(
        F.count(F.lit(1)).cast("int").alias("states"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("state"))).alias("_top"),
        F.sum("n").alias("records"),
    )
    return per_key.filter(F.col("states") >= 2).select(
        "city_key", "states", F.col("_top.state").alias("top_state"),
        (-F.col("_top.neg") / F.col("records")).alias("top_share"), F.col("records").cast("long").alias("records"),
    )


def city_spelling_canonical(feed: DataFrame) -> DataFrame:
    """Every raw city spelling per state mapped to the most common tidy spelling of its key."""
    raw = (
        feed.filter(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("state", F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("rows"))
    )
    named = raw.withColumns({"tidy": tidy_name("raw_city"), "key": name_key("raw_city")})
    spellings = named.groupBy("state", "key", "tidy").agg(F.sum("rows").alias("n"))
    canonical = spellings.groupBy("state", "key").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("tidy"))).alias("_top")
    ).select("state", "key", F.col("_top.tidy").alias("canonical"))
    return named.join(canonical, ["state", "key"]).select("state", "raw_city", "canonical", F.col("rows").cast("long"))


def station_outage_report(feed: DataFrame) -> DataFrame:
    """How often operating electric stations went out of service by their next landing.

    A check is two successive requests that landed a station, the earlier with status 'E'. It
    found the station out if the later status is 'P' (planned) or 'T' (temporarily unavailable).
    Counted per network and state of the later record. The windows run over the landings of one
    station.
    """
    values = ["status_code", "ev_network", "state"]
    latest = F.max(F.struct(utc_instant("updated_at").alias("at"), "page", "rec_pos", *values)).alias("last")
    landings = electric(feed).groupBy("id", "request_id").agg(latest).select("id", "request_id", "last.*")
    before = F.lag("status_code").over(Window.partitionBy("id").orderBy("request_id"))
    checks = landings.withColumn("before", before).filter("before = 'E'")
    planned, unavailable = F.col("status_code") == "P", F.col("status_code") == "T"
    per_station = checks.groupBy("ev_network", "state", "id").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(planned).alias("to_planned"), F.count_if(unavailable).alias("to_unavailable")
    )
    return per_station.groupBy("ev_network", "state").agg(
        *(F.sum(c).alias(c) for c in ("checks", "to_planned", "to_unavailable")),
        F.count_if(F.col("to_planned") + F.col("to_unavailable") > 0).alias("stations"),
    )


# Runners.

def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_registry(read_table(spark, tables_dir, "station_feed"))


def run_stations_per_network_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations_per_network_state(_registry(spark, tables_dir))


def run_charger_capacity_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charger_capacity_by_state(_registry(spark, tables_dir))


def run_charger_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charger_quantiles_by_state(_registry(spark, tables_dir))


def run_approx_charger_quantile_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_charger_quantile_by_state(_registry(spark, tables_dir))


def run_fuel_type_mix_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fuel_type_mix_by_state(_registry(spark, tables_dir))


def run_station_open_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_open_cohorts(_registry(spark, tables_dir))


def run_approx_distinct_stations_by_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_stations_by_network(read_table(spark, tables_dir, "station_feed"))


def run_station_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_version_changes(read_table(spark, tables_dir, "station_feed"))


def run_state_city_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_city_conflicts(read_table(spark, tables_dir, "station_feed"))


def run_city_spelling_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_spelling_canonical(read_table(spark, tables_dir, "station_feed"))


def run_station_outage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_outage_report(read_table(spark, tables_dir, "station_feed"))
