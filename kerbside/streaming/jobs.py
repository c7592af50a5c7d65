"""Restartable streaming jobs over landed tables.

Each job reads a landed table as a file stream, keeps its progress in a checkpoint folder and
writes through ``foreachBatch``. Every batch write is idempotent (merges of landed rows,
or one folder per epoch), so a batch replayed after a restart changes
nothing, and stopping and restarting at any point gives the same final tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.dates import parse_us_date, week_start
from kerbside.operators.prefix import max_before
from kerbside.plans.complaint_reports import listed_components, vehicle_products
from kerbside.plans.registry import registry_table
from kerbside.schemas import TABLES
from kerbside.sinks import files
from kerbside.sinks.tables import KeyedTable
from kerbside.sources.responses import classify_responses

LATE_DAYS = 120


def table_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a stream of its Parquet files: ``name.parquet``, be it one file or a folder
    of them, or all files under ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    # A stream takes a single file only from a path with a wildcard.
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _start(df: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    return df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _merged(source: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    return _start(source, lambda batch, epoch: table.merge(batch), checkpoint)


# Station registry.

def station_registry_stream(spark: SparkSession, source: DataFrame, registry_path: str, checkpoint: str) -> StreamingQuery:
    """Upsert every batch of landed station rows into the registry by station id."""
    return _merged(source, registry_table(registry_path), checkpoint)


# Distinct complaints per vehicle component.

COMPONENT_KEYS = ["productMake", "productModel", "productYear", "component"]


def complaint_component_pairs(feed: DataFrame) -> DataFrame:
    rows = vehicle_products(feed, ["odiNumber", "components"])
    return listed_components(rows).select("odiNumber", *COMPONENT_KEYS)


def distinct_complaints(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Counts the distinct complaints of each combination of ``keys``."""
    return lambda pairs: (
        pairs.select("odiNumber", *keys).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("complaints"))
    )


def component_table(path: str) -> KeyedTable:
    return KeyedTable(path, COMPONENT_KEYS, distinct_complaints(COMPONENT_KEYS))


def complaint_component_stream(spark: SparkSession, source: DataFrame, counts_path: str, checkpoint: str) -> StreamingQuery:
    """Running distinct complaints per make, model, year and component, each complaint counting once
    however often it lands."""
    return _merged(complaint_component_pairs(source), component_table(counts_path), checkpoint)


# Response quarantine.

def responses_stream_quarantine(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Validate responses as they land; usable ones go to ``accepted``, the rest (with url,
    status code and body) to ``quarantine``. Each response id is written once: streaming
    deduplication drops later copies, and each epoch lands in its own folder exactly once."""
    deduped = classify_responses(source).dropDuplicates(["response_id"])

    def route(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        for name, cond in [("accepted", F.col("status") == "ok"), ("quarantine", F.col("status") != "ok")]:
            target = f"{out_path}/{name}/epoch={epoch:010d}"
            if files.exists(s, target):
                continue
            staged = files.staging_path(f"{out_path}/{name}")
            batch.filter(cond).write.mode("errorifexists").parquet(staged)
            files.rename(s, staged, target)

    return _start(deduped, route, checkpoint)


def routed_responses(spark: SparkSession, out_path: str, name: str) -> DataFrame | None:
    path = f"{out_path}/{name}"
    if not any(n.startswith("epoch=") for n in files.list_names(spark, path)):
        return None
    return spark.read.option("basePath", path).parquet(f"{path}/epoch=*").drop("epoch")


# Weekly counts by filing date, with late records dropped.

def filed_rows(feed: DataFrame) -> DataFrame:
    rows = feed.select("odiNumber", "components", "ingested_at", parse_us_date("dateComplaintFiled").alias("filed"))
    return rows.filter(F.col("filed").isNotNull())


class Seen(NamedTuple):
    """Greatest filing dates of the rows landed so far: ``below`` of those landed before ``at``,
    the latest landing time, and ``upto`` of all."""

    at: dt.datetime | None = None
    below: dt.date | None = None
    upto: dt.date | None = None

    def carried(self) -> Column:
        """The greatest filing date that earlier batches landed strictly before a row."""
        at = F.lit(None if self.at is None else self.at.isoformat(" ")).cast("timestamp_ntz")
        later = F.col("ingested_at") > at
        return F.when(later, F.lit(self.upto).cast("date")).otherwise(F.lit(self.below).cast("date"))

    def after(self, rows: DataFrame) -> Seen:
        latest = rows.agg(F.max("ingested_at")).first()[0]
        if latest is None:
            return self
        at = max(t for t in (self.at, latest) if t is not None)
        earlier = F.col("ingested_at") < F.lit(at.isoformat(" ")).cast("timestamp_ntz")
        landed = rows.filter(F.col("ingested_at").isNotNull())
        below, upto = landed.agg(F.max(F.when(earlier, F.col("filed"))), F.max("filed")).first()
        known = self.below if self.at == at else self.upto
        return Seen(at, _latest(known, below), _latest(self.upto, upto))


def _latest(*days: dt.date | None) -> dt.date | None:
    return max((d for d in days if d is not None), default=None)


SEEN_STATE = "at timestamp_ntz, below date, upto date"


def keep_on_time(rows: DataFrame, carried: Column | None = None, late_days: int = LATE_DAYS) -> DataFrame:
    """Rows whose filing date is at most ``late_days`` before the greatest filing date among
    rows landed strictly earlier (``carried`` is that maximum from earlier batches)."""
    seen = max_before(rows, "ingested_at", "filed", "_before")
    mark = F.col("_before") if carried is None else F.greatest(F.col("_before"), carried)
    return seen.filter(mark.isNull() | (F.datediff(mark, F.col("filed")) <= late_days)).drop("_before")


def weekly_pairs(rows: DataFrame) -> DataFrame:
    pieces = listed_components(rows.select("odiNumber", "components", week_start("filed").alias("week_start")))
    return pieces.select("week_start", "component", "odiNumber").distinct()


def week_table(path: str) -> KeyedTable:
    keys = ["week_start", "component"]
    return KeyedTable(path, keys, distinct_complaints(keys))


def windowed_complaint_counts_stream(spark: SparkSession, source: DataFrame, state_path: str,
                                     checkpoint: str, late_days: int = LATE_DAYS) -> StreamingQuery:
    """Weekly distinct complaints per component by filing week, dropping late rows.

    The source must come in order of landing; rows with equal landing times may fall into several
    batches. Kept between batches are the counts and, in a folder for each epoch, the greatest filing
    dates seen up to it. A replayed epoch starts from those of the epoch before it.
    """
    counts, marks = week_table(f"{state_path}/counts"), f"{state_path}/marks"

    def step(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        known = s.read.parquet(marks).filter(F.col("epoch") < epoch) if files.exists(s, marks) else None
        last = known.orderBy(F.desc("epoch")).select(*Seen._fields).first() if known is not None else None
        before = Seen(*last) if last else Seen()
        rows = filed_rows(batch)
        counts.merge(weekly_pairs(keep_on_time(rows, before.carried(), late_days)))
        s.createDataFrame([before.after(rows)], SEEN_STATE).write.mode("overwrite").parquet(f"{marks}/epoch={epoch}")

    return _start(source, step, checkpoint)


# Runners: stream the landed table from the tables folder into a new run folder.

def _run(spark: SparkSession, name: str) -> str:
    from kerbside.session import run_folder

    return run_folder(spark, name)


def run_station_registry_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "station-registry-stream")
    q = station_registry_stream(spark, table_stream(spark, tables_dir, "station_feed"), f"{out}/registry", f"{out}/_checkpoint")
    q.awaitTermination()
    return registry_table(f"{out}/registry").read(spark)


def run_complaint_component_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "complaint-component-stream")
    q = complaint_component_stream(spark, table_stream(spark, tables_dir, "complaint_feed"), f"{out}/counts", f"{out}/_checkpoint")
    q.awaitTermination()
    return component_table(f"{out}/counts").read(spark)


def run_responses_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "responses-stream")
    q = responses_stream_quarantine(spark, table_stream(spark, tables_dir, "api_responses"), f"{out}/routed", f"{out}/_checkpoint")
    q.awaitTermination()
    parts = [p for p in (routed_responses(spark, f"{out}/routed", n) for n in ("accepted", "quarantine")) if p is not None]
    cols = ["response_id", "request_id", "endpoint", "status", "records"]
    result = parts[0].select(*cols)
    for p in parts[1:]:
        result = result.unionByName(p.select(*cols))
    return result


def run_windowed_complaint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "windowed-complaints")
    q = windowed_complaint_counts_stream(spark, table_stream(spark, tables_dir, "complaint_feed"), f"{out}/state", f"{out}/_checkpoint")
    q.awaitTermination()
    return week_table(f"{out}/state/counts").read(spark)
