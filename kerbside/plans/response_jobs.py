"""The stations and complaints jobs fed from raw responses, as they come from the services.

Of every request one response counts: the latest usable one. Failed and earlier tries and landed
copies so add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.aggregates import group_count, order_by_keys
from kerbside.operators.cleaning import stamp_snapshot_date
from kerbside.plans import complaints as complaint_plan
from kerbside.plans.jobs import connector_history, stations_job_on
from kerbside.plans.stations import COUNT_KEYS as STATION_KEYS
from kerbside.schemas import COMPLAINT_COUNT_COLUMNS, TABLES
from kerbside.session import checkpointed, run_folder
from kerbside.sinks import files
from kerbside.sinks.csv import write_csv_folder
from kerbside.sources.responses import classify_responses, json_envelope_scan_complaints, json_envelope_scan_stations
from kerbside.tables import read_table, table_path


def chosen_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """(request_id, response_id, fetched_at) of the latest usable response of each request, ties to the
    greatest response_id."""
    usable = classify_responses(responses.filter(F.col("endpoint") == endpoint)).filter("status = 'ok'")
    latest = usable.groupBy("request_id").agg(F.max(F.struct("fetched_at", "response_id")).alias("last"))
    return latest.select("request_id", "last.response_id", "last.fetched_at")


def _records(responses: DataFrame, endpoint: str, scan) -> DataFrame:
    """Records of the chosen responses with their response's request_id and fetched_at. The choice is
    written first: it is one short row per request, and bodies are read only for the chosen ones."""
    chosen = checkpointed(chosen_responses(responses, endpoint))
    return scan(responses.join(chosen.select("response_id"), "response_id", "left_semi")).join(chosen, "response_id")


def station_rows(responses: DataFrame) -> DataFrame:
    """Station feed rows from raw responses; columns that the responses don't give are null."""
    records = _records(responses, "stations", json_envelope_scan_stations).withColumn("page", F.lit(1))
    feed = responses.sparkSession.createDataFrame([], TABLES["station_feed"])
    return feed.unionByName(records.drop("response_id"), allowMissingColumns=True)


def stations_job_from_responses(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stations job on the landed raw responses. Returns the connector counts as published."""
    run_id = files.listing_digest(spark, table_path(tables_dir, "api_responses"))[:16]
    feed = checkpointed(station_rows(read_table(spark, tables_dir, "api_responses")))
    return stations_job_on(feed, out_dir, as_of or dt.date.today(), run_id)


def complaints_job_per_request(
    requests: DataFrame, responses: DataFrame, out_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """The complaints job for every vehicle asked for, in one plan: counts per component of the records
    that a request returned for its own make and model, with the request_id in front.

    Writes ``quarantine`` (records with invalid date text) and ``complaint_counts.csv`` to ``out_dir`` and
    returns the counts. A request's rows depend on its own response alone, so a complaint that two
    requests return can count for both.
    """
    records = _records(responses, "complaints", json_envelope_scan_complaints)
    feed = checkpointed(records.withColumnRenamed("fetched_at", "ingested_at").drop("response_id", "rec_pos"))
    complaint_plan.invalid_date_rows(feed).write.parquet(f"{out_dir}/quarantine")
    asked = requests.select("request_id", F.col("make").alias("productMake"), F.col("model").alias("productModel"))
    clean = complaint_plan.clean_complaints(feed, None, None).join(asked, ["request_id", "productMake", "productModel"])
    keys = ["request_id", *complaint_plan.COUNT_KEYS]
    counts = stamp_snapshot_date(group_count(clean, keys, "numComplaints"), "dateExtraction", as_of)
    counts = checkpointed(order_by_keys(counts, keys).select("request_id", *COMPLAINT_COUNT_COLUMNS))
    write_csv_folder(counts, f"{out_dir}/complaint_counts.csv")
    return counts


def run_stations_job_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stations-from-responses")
    stations_job_from_responses(spark, tables_dir, out)
    return connector_history(f"{out}/connector_history").read(spark).orderBy(*STATION_KEYS)


def run_complaints_job_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, responses = (read_table(spark, tables_dir, name) for name in ("fetch_requests", "api_responses"))
    return complaints_job_per_request(requests, responses, run_folder(spark, "complaints-per-request"))
