"""End-to-end jobs: read, clean, count, write both tables, publish the dated snapshot.

Every run has an id, by default derived from the landed input files. A step that a run has
finished is not repeated, so a run stopped midway and started again leaves no partial or doubled
rows and appends its snapshot once. A run with another id, such as one after new data has landed,
replaces the detail and aggregate tables of its date; what it replaces stays beside them under a
name that readers skip. The history gets one snapshot a run; ``republish_snapshot`` replaces those
of a date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans import complaints as complaint_plan
from kerbside.plans import stations as station_plan
from kerbside.schemas import COMPLAINT_COUNT_COLUMNS, CONNECTOR_COUNT_COLUMNS
from kerbside.session import run_folder
from kerbside.sinks import files
from kerbside.sinks.csv import read_lines, write_single_csv
from kerbside.sinks.tables import HistoryTable
from kerbside.tables import read_table, table_path


def connector_history(path: str) -> HistoryTable:
    return HistoryTable(path, "monthYearHistory", CONNECTOR_COUNT_COLUMNS)


def complaint_history(path: str) -> HistoryTable:
    return HistoryTable(path, "dateExtraction", COMPLAINT_COUNT_COLUMNS)


def history_for(dataset: str, path: str) -> HistoryTable:
    """Complaint aggregates go to the complaints history, all others to the connector history."""
    return complaint_history(path) if "complaints" in dataset else connector_history(path)


def publish_snapshot(spark: SparkSession, df: DataFrame, dataset: str, target: str, day: dt.date,
                     batch_id: str | None = None) -> None:
    """Append a dated aggregate to its history table, binding columns by name."""
    history_for(dataset, target).append(spark, df, day, batch_id)


def republish_snapshot(spark: SparkSession, df: DataFrame, dataset: str, target: str, day: dt.date) -> None:
    """Replace the rows of ``day`` in the history table; other dates stay untouched."""
    history_for(dataset, target).replace(spark, df, day)


def _batch_id(run: str, run_id: str) -> str:
    return hashlib.sha1(f"{run}|{run_id}".encode()).hexdigest()[:16]


def _once(spark: SparkSession, run: str, name: str, run_id: str, write: Callable[[str], object]) -> str:
    """Path of the output ``name``, written unless it already comes from this run. A marker beside each
    output names the run that wrote it last."""
    path, marker = f"{run}/{name}", f"{run}/_{name}-run"
    if files.read_text(spark, marker) != run_id:
        files.write_text(spark, marker, "")
        write(path)
        files.write_text(spark, marker, run_id)
    return path


def _replace_parquet(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    parent = path.rstrip("/").rsplit("/", 1)[0]
    staged = files.staging_path(parent, "parquet-")
    df.write.mode("errorifexists").parquet(staged)
    if files.exists(spark, path):
        files.rename(spark, path, files.staging_path(parent, "old-"))
    if not files.rename(spark, staged, path):
        raise RuntimeError(f"could not publish {path}")


def stations_job_on(feed: DataFrame, out_dir: str, as_of: dt.date, run_id: str, history: str | None = None) -> DataFrame:
    """Stations job on station rows: detail table (Parquet), aggregate (CSV with header) and the
    snapshot. Returns the connector counts as published."""
    spark = feed.sparkSession
    run = f"{out_dir.rstrip('/')}/stations-{as_of.isoformat()}"
    detail = _once(spark, run, "detail", run_id, lambda path: _replace_parquet(station_plan.clean_stations(feed, as_of), path))
    counts = station_plan.connector_counts(spark.read.parquet(detail))
    _once(spark, run, "connector_counts.csv", run_id, lambda path: write_single_csv(counts, path, station_plan.COUNT_KEYS))
    table = connector_history(history or f"{out_dir.rstrip('/')}/connector_history")
    table.append(spark, counts, as_of, _batch_id(run, run_id))
    return counts


def stations_job(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date | None = None,
                 history: str | None = None, run_id: str | None = None) -> DataFrame:
    """Stations job on the landed station feed; by default a run is named after the landed files."""
    run_id = run_id or files.listing_digest(spark, table_path(tables_dir, "station_feed"))[:16]
    return stations_job_on(station_plan.read_feed(spark, tables_dir), out_dir, as_of or dt.date.today(), run_id, history)


def complaints_job_on(feed: DataFrame, out_dir: str, make: str, model: str, as_of: dt.date, run_id: str,
                      history: str | None = None) -> DataFrame:
    """Complaints job on complaint rows: quarantine, detail table, aggregate CSV and the snapshot."""
    spark = feed.sparkSession
    run = f"{out_dir.rstrip('/')}/complaints-{make}-{model}-{as_of.isoformat()}"
    _once(spark, run, "quarantine", run_id, lambda path: _replace_parquet(complaint_plan.invalid_date_rows(feed), path))
    clean = complaint_plan.clean_complaints(feed, make, model)
    detail = _once(spark, run, "detail", run_id, lambda path: _replace_parquet(clean, path))
    counts = complaint_plan.complaint_counts(spark.read.parquet(detail), as_of)
    _once(spark, run, "complaint_counts.csv", run_id, lambda path: write_single_csv(counts, path, complaint_plan.COUNT_KEYS))
    table = complaint_history(history or f"{out_dir.rstrip('/')}/complaint_history")
    table.append(spark, counts, as_of, _batch_id(run, run_id))
    return counts


def complaints_job(spark: SparkSession, tables_dir: str, out_dir: str, make: str = complaint_plan.MAKE,
                   model: str = complaint_plan.MODEL, as_of: dt.date | None = None,
                   history: str | None = None, run_id: str | None = None) -> DataFrame:
    """Complaints job on the landed complaint feed; by default a run is named after the landed files."""
    run_id = run_id or files.listing_digest(spark, table_path(tables_dir, "complaint_feed"))[:16]
    return complaints_job_on(read_table(spark, tables_dir, "complaint_feed"), out_dir, make, model, as_of or dt.date.today(), run_id, history)


def same_day_rerun_job(stations: DataFrame, complaints: DataFrame, out_dir: str, cutoff: dt.datetime, as_of: dt.date | None = None,
                       make: str = complaint_plan.MAKE, model: str = complaint_plan.MODEL) -> DataFrame:
    """Both jobs twice on one day: on the rows landed before ``cutoff``, then on all of them.

    One row per written table, with the rows it held after each run. The second run replaces
    all that the first has written, also where it has nothing to write.
    """
    spark, day = stations.sparkSession, as_of or dt.date.today()
    places = {
        "stations_detail": f"stations-{day.isoformat()}/detail",
        "stations_counts": f"stations-{day.isoformat()}/connector_counts.csv",
        "complaints_detail": f"complaints-{make}-{model}-{day.isoformat()}/detail",
        "complaints_counts": f"complaints-{make}-{model}-{day.isoformat()}/complaint_counts.csv",
    }

    def held(path: str) -> int:
        if path.endswith(".csv"):
            return spark.read.options(header=True, multiLine=True, escape='"').csv(path).count()
        return spark.read.parquet(path).count()

    first = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    counts = []
    for run_id, landed in (("first", lambda rows, at: rows.filter(F.col(at) < first)), ("second", lambda rows, at: rows)):
        stations_job_on(landed(stations, "fetched_at"), out_dir, day, run_id)
        complaints_job_on(landed(complaints, "ingested_at"), out_dir, make, model, day, run_id)
        counts.append([held(f"{out_dir}/{place}") for place in places.values()])
    return spark.createDataFrame(list(zip(places, *counts, strict=True)), "output string, rows_first long, rows_now long")


# Runners: each run writes under a new folder in the shared work folder and returns what it wrote.

def run_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "stations-job")
    stations_job(spark, tables_dir, out)
    return connector_history(f"{out}/connector_history").read(spark).orderBy("monthYearHistory", *station_plan.COUNT_KEYS[1:])


def run_complaints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "complaints-job")
    complaints_job(spark, tables_dir, out)
    return complaint_history(f"{out}/complaint_history").read(spark).orderBy(*complaint_plan.COUNT_KEYS)


def run_csv_export_complaint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'csv-complaints')}/complaint_counts.csv"
    write_single_csv(complaint_plan.run_complaint_counts(spark, tables_dir), path, complaint_plan.COUNT_KEYS)
    return read_lines(spark, path)


def run_csv_export_connector_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{run_folder(spark, 'csv-connectors')}/connector_counts.csv"
    write_single_csv(station_plan.run_connector_counts(spark, tables_dir), path, station_plan.COUNT_KEYS)
    return read_lines(spark, path)


def run_publish_connector_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = connector_history(f"{run_folder(spark, 'publish-connectors')}/history")
    table.append(spark, station_plan.run_connector_counts(spark, tables_dir), dt.date.today())
    return table.read(spark)


def run_publish_complaint_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = complaint_history(f"{run_folder(spark, 'publish-complaints')}/history")
    table.append(spark, complaint_plan.run_complaint_counts(spark, tables_dir), dt.date.today())
    return table.read(spark)


def run_republish_connector_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = connector_history(f"{run_folder(spark, 'republish-connectors')}/history")
    table.replace(spark, station_plan.run_connector_counts(spark, tables_dir), dt.date.today())
    return table.read(spark)


def run_republish_complaint_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = complaint_history(f"{run_folder(spark, 'republish-complaints')}/history")
    table.replace(spark, complaint_plan.run_complaint_counts(spark, tables_dir), dt.date.today())
    return table.read(spark)



def run_same_day_rerun_job(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    feeds = station_plan.read_feed(spark, tables_dir), read_table(spark, tables_dir, "complaint_feed")
    return same_day_rerun_job(*feeds, run_folder(spark, "same-day-rerun"), cutoff)
