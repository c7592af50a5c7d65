"""Bookkeeping over the landing: request outcomes, unanswered requests and landed copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.responses import response_validation
from kerbside.tables import read_table


def request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per logged request: attempts, last status, whether a usable body arrived, fetch span."""
    per_response = responses.select("response_id", "request_id", "status_code", "fetched_at").dropDuplicates(["response_id"])
    usable = response_validation(responses).groupBy("request_id").agg(
        F.max(F.col("status") == "ok").alias("usable")
    )
    agg = per_response.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.struct("fetched_at", "response_id", "status_code")).alias("_last"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
    )
    out = requests.select("request_id", "dataset").join(agg, "request_id", "left").join(usable, "request_id", "left")
    return out.select(
        "request_id", "dataset", F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("_last.status_code").alias("last_status"), F.coalesce("usable", F.lit(False)).alias("usable"),
        "first_fetched_at", "last_fetched_at",
    )


def unanswered_requests(
    requests: DataFrame, stations: DataFrame, complaints: DataFrame, vehicles: DataFrame, responses: DataFrame
) -> DataFrame:
    """Logged requests with no landed row in any feed and no usable response (anti joins)."""
    landed = (
        stations.select("request_id").union(complaints.select("request_id")).union(vehicles.select("request_id"))
        .distinct()
    )
    ok = response_validation(responses).filter(F.col("status") == "ok").select("request_id").distinct()
    counts = responses.select("request_id", "response_id").distinct().groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("responses")
    )
    rows = requests.join(landed, "request_id", "left_anti").join(ok, "request_id", "left_anti")
    return rows.join(counts, "request_id", "left").select(
        "request_id", "dataset", "requested_at", F.coalesce("responses", F.lit(0)).alias("responses")
    )


def copy_counts(df: DataFrame, name: str) -> DataFrame:
    """Per request_id: rows, distinct full rows and copies (every column compared)."""
    quoted = [F.col(f"`{c}`") for c in df.columns]
    distinct = df.groupBy(*quoted).agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy("request_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(name).alias("table_name"), "request_id", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("copies"),
    )


def landing_copy_report(stations: DataFrame, complaints: DataFrame) -> DataFrame:
    return copy_counts(stations, "station_feed").unionByName(copy_counts(complaints, "complaint_feed"))


def run_request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_outcomes(read_table(spark, tables_dir, "fetch_requests"), read_table(spark, tables_dir, "api_responses"))


def run_unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["fetch_requests", "station_feed", "complaint_feed", "vehicle_specs", "api_responses"]
    return unanswered_requests(*[read_table(spark, tables_dir, n) for n in names])


def run_landing_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_copy_report(read_table(spark, tables_dir, "station_feed"), read_table(spark, tables_dir, "complaint_feed"))
