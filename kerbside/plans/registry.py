"""Current-state tables: the station registry, the vehicle spec table and the complaint master.

Each is a "latest row per key" merge. All of them are built from partial aggregations
(``max`` of a struct holding the ordering fields and the row), so a key that holds a large
share of the input is reduced on every map task before the shuffle, and merging the same rows
again or in any order of batches gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import service_time_utc, utc_instant
from kerbside.functions.text import vehicle_name
from kerbside.operators.dedup import last_per_key
from kerbside.schemas import STATION_LANDING
from kerbside.session import run_folder
from kerbside.sinks.tables import KeyedTable
from kerbside.tables import read_table

ORDER = ["request_id", "page", "rec_pos"]


def _q(c: str) -> str:
    return f"`{c}`"


def station_versions(feed: DataFrame) -> DataFrame:
    """One row per distinct station record (landing columns aside), landed copy latest in
    input order. This is the mergeable state behind the registry."""
    content = [c for c in feed.columns if c not in STATION_LANDING]
    latest = F.max(F.struct(*[F.col(c) for c in ORDER + ["fetched_at"]])).alias("_landing")
    out = feed.groupBy(*[F.col(_q(c)) for c in content]).agg(latest)
    return out.select(
        *[F.col(f"_landing.{c}").alias(c) if c in STATION_LANDING else F.col(_q(c)) for c in feed.columns]
    )


def registry_from_versions(versions: DataFrame) -> DataFrame:
    """Per station id the version with the greatest updated_at instant (null lowest), ties to
    the latest in input order, plus ``updated_utc`` and the number of ``versions``."""
    cols = versions.columns
    values = [c for c in cols if c != "id"]
    rows = versions.withColumn("_utc", utc_instant("updated_at"))
    key = F.struct(
        F.col("_utc").alias("_k0"), *[F.col(c).alias(f"_k{i + 1}") for i, c in enumerate(ORDER)],
        *[F.col(_q(c)) for c in values], F.col("_utc").alias("updated_utc"),
    )
    picked = rows.groupBy("id").agg(F.max(key).alias("_pick"), F.count(F.lit(1)).cast("int").alias("versions"))
    return picked.select(
        *[F.col("id") if c == "id" else F.col(f"_pick.{_q(c)}").alias(c) for c in cols],
        F.col("_pick.updated_utc").alias("updated_utc"), "versions",
    )


def station_registry(feed: DataFrame) -> DataFrame:
    """The latest record of every station id (see ``registry_from_versions``)."""
    return registry_from_versions(station_versions(feed))


def latest_stations(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Id and ``columns`` of every record in the station registry. Only these are moved between tasks, not
    whole records, so this suits steps that need few of them."""
    return last_per_key(feed, ["id"], columns, [utc_instant("updated_at"), *ORDER])


def station_history(feed: DataFrame) -> DataFrame:
    """Every version of every station with the time it was valid.

    One row per station id and instant of ``updated_at``, from its latest row in input order.
    ``valid_from`` is that instant in UTC and ``valid_to`` the next one of the station, null for its last
    version. Unreadable text counts as one instant before all others. A version that lands late takes
    its place between the others.
    """
    values = [c for c in feed.columns if c != "id"]
    row = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(ORDER)], *[F.col(_q(c)) for c in values])
    versions = feed.groupBy("id", utc_instant("updated_at").alias("valid_from")).agg(F.max(row).alias("_pick"))
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from")))
    return versions.select(
        *[F.col("id") if c == "id" else F.col(f"_pick.{_q(c)}").alias(c) for c in feed.columns],
        "valid_from", following.alias("valid_to"),
    )


def station_monthly_changes(feed: DataFrame) -> DataFrame:
    """What each month's landings changed in the station registry: stations ``added``, and those
    ``changed`` with the names of the columns that differ.

    A station's record can only change in a month that landed rows of it, so its best row of each such
    month is all that is kept. The record at a month's end is the best of these up to then. The first
    month has nothing to be compared with. Landing details and ``updated_at`` are no changes.
    """
    values = sorted(c for c in feed.columns if c not in {"id", "updated_at", *STATION_LANDING})
    month = F.trunc("fetched_at", "month")
    row = F.struct(utc_instant("updated_at").alias("_utc"), *ORDER, F.struct(*[F.col(_q(c)) for c in values]).alias("record"))
    best = feed.groupBy("id", month.alias("month")).agg(F.max(row).alias("row"))
    line = Window.partitionBy("id").orderBy("month")
    best = best.withColumn("now", F.max("row").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    best = best.withColumn("before", F.lag("now").over(line))
    changed = [F.when(~F.col(f"now.record.{_q(c)}").eqNullSafe(F.col(f"before.record.{_q(c)}")), F.lit(c)) for c in values]
    added = F.col("before").isNull()
    rows = best.filter(F.col("month") > feed.agg(F.min(month)).scalar()).select(
        "month", "id", F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed_columns"),
    )
    return rows.filter((F.col("change") == "added") | (F.size("changed_columns") > 0))


# Stored tables, kept current by merging landed rows.

def registry_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["id"], station_registry)


def history_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["id"], station_history)


def vehicle_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["id"], vehicle_latest_specs)


def complaint_table(path: str) -> KeyedTable:
    return KeyedTable(path, ["odiNumber"], complaint_master)


def vehicle_latest_specs(specs: DataFrame) -> DataFrame:
    """One row per vehicle id: the record with the greatest modification instant (unreadable
    text lowest), ties to the greatest request_id, plus ``modified_utc`` and ``fetches``.

    ``fetches`` counts distinct landing requests, so merging the same rows again changes nothing.
    """
    cols = specs.columns
    values = [c for c in cols if c != "id"]
    rows = specs.withColumn("_utc", service_time_utc("modifiedOn"))
    key = F.struct(
        F.col("_utc").alias("_k0"), F.col("request_id").alias("_k1"), *[F.col(_q(c)) for c in values],
        F.col("_utc").alias("modified_utc"),
    )
    picked = rows.groupBy("id").agg(F.max(key).alias("_pick"))
    fetches = (
        specs.select("id", "request_id").distinct().groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("fetches"))
    )
    out = picked.select(
        *[F.col("id") if c == "id" else F.col(f"_pick.{_q(c)}").alias(c) for c in cols],
        F.col("_pick.modified_utc").alias("modified_utc"),
    )
    return out.join(fetches, "id")


MASTER_SCALARS = [
    "manufacturer", "crash", "fire", "numberOfInjuries", "numberOfDeaths", "dateOfIncident",
    "dateComplaintFiled", "components",
]


def complaint_master(feed: DataFrame) -> DataFrame:
    """One master row per complaint number from all its landings.

    Scalars come from the latest landing (ties to the greatest request_id); first and last
    landing times; ``landings`` = distinct (request_id, ingested_at); ``products`` = distinct
    (make, model, year) of all its rows, sorted. Three aggregations by complaint number, each
    partial, joined one-to-one.
    """
    key = F.struct(F.col("ingested_at").alias("_k0"), F.col("request_id").alias("_k1"), *MASTER_SCALARS)
    scalars = feed.groupBy("odiNumber").agg(
        F.max(key).alias("_pick"), F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    landings = (
        feed.select("odiNumber", "request_id", "ingested_at").distinct()
        .groupBy("odiNumber").agg(F.count(F.lit(1)).cast("int").alias("landings"))
    )
    product = F.explode("products").alias("p")
    products = (
        feed.select("odiNumber", product)
        .select("odiNumber", F.struct(
            F.col("p.productMake").alias("productMake"), F.col("p.productModel").alias("productModel"),
            F.col("p.productYear").alias("productYear"),
        ).alias("product"))
        .distinct()
        .groupBy("odiNumber").agg(F.array_sort(F.collect_list("product")).alias("products"))
    )
    empty = F.array().cast("array<struct<productMake:string,productModel:string,productYear:string>>")
    out = scalars.join(landings, "odiNumber").join(products, "odiNumber", "left")
    return out.select(
        "odiNumber", *[F.col(f"_pick.{c}").alias(c) for c in MASTER_SCALARS], "first_ingested_at",
        "last_ingested_at", "landings", F.coalesce("products", empty).alias("products"),
    )


def master_products(master: DataFrame) -> DataFrame:
    """One row per complaint and distinct normalized (make, model) among its products."""
    p = master.select("*", F.explode("products").alias("p"))
    p = p.withColumns({"productMake": vehicle_name("p.productMake"), "productModel": vehicle_name("p.productModel")})
    return p.drop("p", "products").filter(F.col("productMake").isNotNull() & F.col("productModel").isNotNull())


# Runners: each merges a whole landed table into a new stored table and reads that back.

def run_station_registry_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_table(run_folder(spark, "station-registry")).merge(read_table(spark, tables_dir, "station_feed"))


def run_station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history_table(run_folder(spark, "station-history")).merge(read_table(spark, tables_dir, "station_feed"))


def run_vehicle_latest_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_table(run_folder(spark, "vehicle-specs")).merge(read_table(spark, tables_dir, "vehicle_specs"))


def run_complaint_master_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_table(run_folder(spark, "complaint-master")).merge(read_table(spark, tables_dir, "complaint_feed"))


def run_station_monthly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_changes(read_table(spark, tables_dir, "station_feed"))
