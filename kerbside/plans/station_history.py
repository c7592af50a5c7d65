"""Connector history over landing months: backfill, month-over-month change, month-end trend.

The backfill cleans every landing month on that month's rows only, in one pass over the
feed: each step of the stations cleaning is keyed by month as well (the sparse profile, the
first-copy dedup, the city lookup and the quantile), so months run in parallel instead of one
job after another. Per-month side results (null shares, quantiles) have one row per month and
are broadcast: their size is bounded by the number of months, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import utc_instant
from kerbside.functions.text import has_unicode_digit
from kerbside.operators.aggregates import group_count
from kerbside.operators.dedup import first_per_key
from kerbside.plans.stations import (
    CANADIAN_PROVINCES,
    CONNECTOR_COUNT_COLUMNS,
    COUNT_KEYS,
    ORDER,
    REQUIRED_COLUMNS,
    SPARSE_THRESHOLD,
    normalize_fields,
    profiled_columns,
    read_feed,
)
from kerbside.session import checkpointed
from kerbside.schemas import DEPRECATED_STATION_COLUMNS, STATION_LANDING

MONTH = "_month"


def clean_stations_per_month(feed: DataFrame) -> DataFrame:
    """The stations cleaning run separately for every calendar month of ``fetched_at``, with
    the month's last day as snapshot date. Returns the clean rows of all months."""
    rows = feed.drop(*DEPRECATED_STATION_COLUMNS).withColumn(MONTH, F.trunc(F.to_date("fetched_at"), "month"))
    candidates = [c for c in profiled_columns(feed) if c not in DEPRECATED_STATION_COLUMNS and c not in REQUIRED_COLUMNS]
    shares = rows.groupBy(MONTH).agg(
        *[(F.avg(F.col(c).isNull().cast("double")) > SPARSE_THRESHOLD).alias(f"_sparse_{c}") for c in candidates]
    )
    rows = rows.join(F.broadcast(shares), MONTH)
    # A column dropped in a month no longer tells that month's rows apart: it is nulled there.
    rows = rows.withColumns({
        c: F.when(F.col(f"_sparse_{c}"), F.lit(None).cast(feed.schema[c].dataType)).otherwise(F.col(c)) for c in candidates
    }).drop(*[f"_sparse_{c}" for c in candidates])
    content = [c for c in rows.columns if c not in STATION_LANDING]
    first = F.min(F.struct(*[F.col(c) for c in ORDER])).alias("_first")
    rows = rows.groupBy(*[F.col(f"`{c}`") for c in content]).agg(first)
    rows = rows.select(*[F.col(f"`{c}`") for c in content], *[F.col(f"_first.{c}").alias(c) for c in ORDER])
    rows = rows.withColumns({
        "access_days_time": F.coalesce("access_days_time", F.lit("N/D")),
        "monthYearHistory": F.last_day(MONTH),
        "country": F.when(F.col("state").isin(CANADIAN_PROVINCES), F.lit("CA")).otherwise(F.col("country")),
    })
    lookup = first_per_key(rows, [MONTH, "city"], ["state"], ORDER).withColumnRenamed("city", "_city").withColumnRenamed(
        "state", "_first_state").withColumnRenamed(MONTH, "_lookup_month")
    joined = rows.drop("state").join(
        lookup, (F.col(MONTH) == F.col("_lookup_month")) & F.col("city").eqNullSafe(F.col("_city")), "left"
    )
    rows = joined.drop("_lookup_month", "_city").withColumnRenamed("_first_state", "state")
    rows = rows.filter(
        F.col("state").isNotNull() & F.col("access_code").isNotNull() & F.col("city").isNotNull()
        & ~has_unicode_digit("city")
    )
    # Checkpointed once: the per-month quantile and the rows it filters both read these rows.
    rows = checkpointed(normalize_fields(rows))
    cut = rows.groupBy(MONTH).agg(F.percentile(F.col("ev_level2_evse_num").cast("double"), F.lit(0.75)).alias("_q"))
    rows = rows.join(F.broadcast(cut), MONTH).filter(F.col("ev_level2_evse_num") < F.col("_q")).drop("_q")
    rows = rows.withColumn("ev_connector_types", F.explode_outer("ev_connector_types"))
    return rows.filter(F.col("fuel_type_code") == "ELEC").drop(MONTH, *ORDER)


def stations_backfill(feed: DataFrame) -> DataFrame:
    """Connector counts of every landing month, each cleaned on its own rows."""
    return group_count(clean_stations_per_month(feed), COUNT_KEYS, "numDifConnectors").select(*CONNECTOR_COUNT_COLUMNS)


def connector_month_over_month(history: DataFrame) -> DataFrame:
    """Change of each connector count against the latest earlier month present.

    The month -> previous-month map has one row per month (bounded) and is broadcast; the
    counts of P are re-keyed to M and full-outer-joined with the counts of M.
    """
    keys = COUNT_KEYS[1:]
    counts = history.select(F.trunc("monthYearHistory", "month").alias("month"), *keys, "numDifConnectors")
    months = counts.select("month").distinct()
    links = months.select("month", F.lag("month").over(Window.orderBy("month")).alias("prev_month")).filter(
        F.col("prev_month").isNotNull()
    )
    curr = counts.join(F.broadcast(links.select("month")), "month").withColumnRenamed("numDifConnectors", "curr")
    prev = counts.withColumnRenamed("month", "prev_month").join(F.broadcast(links), "prev_month").drop("prev_month")
    prev = prev.withColumnRenamed("numDifConnectors", "prev")
    both = curr.join(prev, ["month", *keys], "full")
    return both.select(
        "month", *keys, F.coalesce("prev", F.lit(0)).cast("long").alias("prev"),
        F.coalesce("curr", F.lit(0)).cast("long").alias("curr"),
        (F.coalesce("curr", F.lit(0)) - F.coalesce("prev", F.lit(0))).cast("long").alias("change"),
    )


def connector_trend_by_snapshot(feed: DataFrame) -> DataFrame:
    """Per landing month: operating electric stations offering each connector type in the
    registry as it stood at month end.

    Instead of rebuilding the registry for every month, each station contributes only where
    its registry record changes: the best record per station and month (partial aggregation),
    a running best per station over its months, and +1/-1 per connector type when the record
    changes. Summing the changes per connector over months gives the month-end counts.
    """
    rows = feed.withColumn("month", F.trunc(F.to_date("fetched_at"), "month"))
    key = F.struct(
        utc_instant("updated_at").alias("_k0"), *[F.col(c).alias(f"_k{i + 1}") for i, c in enumerate(ORDER)],
        F.col("fuel_type_code"), F.col("status_code"), F.col("ev_connector_types"),
    )
    monthly = rows.groupBy("id", "month").agg(F.max(key).alias("best"))
    w = Window.partitionBy("id").orderBy("month")
    running = monthly.withColumn("state", F.max("best").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("before", F.lag("state").over(w))

    def offered(state: str) -> F.Column:
        types = F.array_distinct(F.col(f"{state}.ev_connector_types"))
        listed = F.when(F.size(types) > 0, types).otherwise(F.array(F.lit(None).cast("string")))
        active = (F.col(f"{state}.fuel_type_code") == "ELEC") & (F.col(f"{state}.status_code") == "E")
        return F.when(F.col(state).isNotNull() & active, listed).otherwise(F.array().cast("array<string>"))

    changed = running.filter(~F.col("state").eqNullSafe(F.col("before")))
    plus = changed.select("month", F.explode(offered("state")).alias("connector"), F.lit(1).alias("delta"))
    minus = changed.select("month", F.explode(offered("before")).alias("connector"), F.lit(-1).alias("delta"))
    deltas = plus.unionByName(minus).groupBy("month", "connector").agg(F.sum("delta").alias("delta"))
    months = rows.select("month").distinct()
    first = deltas.groupBy("connector").agg(F.min("month").alias("first"))
    last = months.agg(F.max("month")).scalar()
    grid = first.select(
        "connector", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).join(F.broadcast(months), "month", "left_semi")
    d = deltas.withColumnRenamed("month", "_m").withColumnRenamed("connector", "_c")
    on = (F.col("month") == F.col("_m")) & F.col("connector").eqNullSafe(F.col("_c"))
    series = grid.join(d, on, "left").drop("_m", "_c").fillna(0, ["delta"])
    total = F.sum("delta").over(Window.partitionBy("connector").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    out = series.withColumn("stations", total).filter(F.col("stations") > 0)
    return out.select("month", "connector", F.col("stations").cast("long"))


# Runners.

def run_stations_job_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the connector history month by month into a new history table and read it."""
    from kerbside.plans.jobs import connector_history
    from kerbside.session import run_folder

    history = connector_history(f"{run_folder(spark, 'stations-backfill')}/history")
    feed = read_feed(spark, tables_dir)
    months = feed.filter("fetched_at is not null").select(F.last_day("fetched_at")).distinct().collect()
    history.replace_many(spark, stations_backfill(feed), [month for month, in months])
    return history.read(spark)


def run_connector_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connector_month_over_month(stations_backfill(read_feed(spark, tables_dir)))


def run_connector_trend_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connector_trend_by_snapshot(read_feed(spark, tables_dir))
