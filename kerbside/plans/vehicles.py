"""Jobs that bring all sources together by vehicle: make, model and model year.

The services write vehicles differently, so makes and models are compared trimmed and in upper
case, years as text. Every source is first reduced to one row per vehicle; the results are then
added up in one grouping, without joins between sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import vehicle_name
from kerbside.plans.complaint_reports import listed_components
from kerbside.plans.registry import complaint_master, vehicle_latest_specs
from kerbside.session import run_folder
from kerbside.sources.requests import complaints_url
from kerbside.tables import read_table

VEHICLE = ["make", "model", "model_year"]
COUNTS = ["complaints", "crashes", "fires", "injuries", "deaths", "campaigns", "unrecalled_components", "spec_variants"]


def named_vehicles(rows: DataFrame, *others: str, year: str = "model_year") -> DataFrame:
    """The vehicle of every row that names one in full, and the columns ``others``."""
    names = [vehicle_name("make").alias("make"), vehicle_name("model").alias("model"), F.col(year).cast("string").alias("model_year")]
    return rows.select(*names, *others).dropna(subset=VEHICLE)


def complained_vehicles(feed: DataFrame, *others: str) -> DataFrame:
    """The vehicles that each landed complaint row lists, without its other products."""
    listed = feed.select(*others, F.explode("products").alias("p")).filter("p.type = 'VEHICLE'")
    names = [F.col("p.productMake").alias("make"), F.col("p.productModel").alias("model"), F.col("p.productYear").alias("model_year")]
    return named_vehicles(listed.select(*others, *names), *others)


def complaint_request_plan(
    feed: DataFrame, recalls: DataFrame, specs: DataFrame, requests: DataFrame, as_of: dt.datetime, max_age: dt.timedelta, base: str
) -> DataFrame:
    """The vehicles to ask the complaint service for next, each with its URL under ``base``.

    These are all vehicles named anywhere whose complaints were never asked for, or last more than
    ``max_age`` before ``as_of``. Requests count whether they were answered or not.
    """
    known = [complained_vehicles(feed), named_vehicles(recalls), named_vehicles(specs, year="year")]
    vehicles = named_vehicles(requests.filter("dataset = 'complaints'"), "requested_at")
    for rows in known:
        vehicles = vehicles.unionByName(rows, allowMissingColumns=True)
    asked = vehicles.groupBy(*VEHICLE).agg(F.max("requested_at").alias("last_requested"))
    oldest = F.lit((as_of - max_age).isoformat(" ")).cast("timestamp_ntz")
    due = asked.filter(F.col("last_requested").isNull() | (F.col("last_requested") < oldest))
    return due.withColumn("url", complaints_url(base))


def vehicle_safety(feed: DataFrame, recalls: DataFrame, specs: DataFrame) -> DataFrame:
    """One safety record per vehicle named in a complaint, a recall or a current fuel-economy record.

    A complaint counts once for each of its vehicles, with the details of its latest landing.
    ``unrecalled_components`` are those that complaints name and no recall of the vehicle does,
    whatever their dates. What a source doesn't know about a vehicle is 0.
    """
    details = complaint_master(feed).select("odiNumber", "crash", "fire", "numberOfInjuries", "numberOfDeaths", "components")
    reports = complained_vehicles(feed, "odiNumber").distinct().join(details, "odiNumber")
    harm = reports.groupBy(*VEHICLE).agg(
        F.count("odiNumber").alias("complaints"), F.count_if("crash").alias("crashes"), F.count_if("fire").alias("fires"),
        F.sum("numberOfInjuries").alias("injuries"), F.sum("numberOfDeaths").alias("deaths"),
    )
    recalled = named_vehicles(recalls, "campaign_number", F.col("component").alias("components"))
    campaigns = recalled.groupBy(*VEHICLE).agg(F.count_distinct("campaign_number").alias("campaigns"))
    parts = [listed_components(rows.select(*VEHICLE, "components")).distinct() for rows in (reports, recalled)]
    open_parts = parts[0].join(parts[1], [*VEHICLE, "component"], "left_anti")
    unrecalled = open_parts.groupBy(*VEHICLE).agg(F.count("component").alias("unrecalled_components"))
    variants = named_vehicles(vehicle_latest_specs(specs), year="year").groupBy(*VEHICLE).agg(F.count("make").alias("spec_variants"))
    records = harm
    for rows in (campaigns, unrecalled, variants):
        records = records.unionByName(rows, allowMissingColumns=True)
    return records.groupBy(*VEHICLE).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTS])


def vehicle_safety_job(feed: DataFrame, recalls: DataFrame, specs: DataFrame, path: str) -> DataFrame:
    """Writes the safety records to a new table at ``path`` and returns them as stored."""
    vehicle_safety(feed, recalls, specs).write.parquet(path)
    return feed.sparkSession.read.parquet(path)


def run_complaint_request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("complaint_feed", "recalls", "vehicle_specs", "fetch_requests")]
    return complaint_request_plan(
        *tables, dt.datetime(2026, 12, 31), dt.timedelta(days=90), "https://api.nhtsa.gov/complaints/complaintsByVehicle"
    )


def run_vehicle_safety_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("complaint_feed", "recalls", "vehicle_specs")]
    return vehicle_safety_job(*tables, run_folder(spark, "vehicle-safety"))
