"""Streaming jobs give the batch answer for any batching, and survive a stop and restart."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.plans.registry import registry_table
from kerbside.streaming import jobs as streams
from tests.catalog import QUERIES
from tests.compare import norm, reference_rows
from tests.conftest import tables

SF = "sf0.01"


def split(spark, name, order, parts):
    """Write the table as ``parts`` files in ``order``: file i holds the i-th slice."""
    folder = tempfile.mkdtemp(prefix="kerbside-stream-")
    df = spark.read.parquet(f"{tables(SF)}/{name}.parquet")
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/in/slice-{i:03d}")
    return folder


def same_rows(df, sql_name):
    cols, ref = reference_rows(tables(SF), sql_name)
    assert list(df.columns) == list(cols)
    assert Counter(norm(tuple(r)) for r in df.collect()) == Counter(norm(tuple(r)) for r in ref)


def reader(spark, folder, name):
    return (spark.readStream.schema(streams.TABLES[name]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(f"{folder}/in"))


def test_registry_stream_in_many_batches_with_restart(spark):
    folder = split(spark, "station_feed", ["request_id", "page", "rec_pos"], 4)
    out = "file://" + folder
    q = streams.station_registry_stream(spark, reader(spark, folder, "station_feed"), f"{out}/registry", f"{out}/ck")
    q.awaitTermination()
    # Restart on the same checkpoint: nothing is lost or applied twice.
    q = streams.station_registry_stream(spark, reader(spark, folder, "station_feed"), f"{out}/registry", f"{out}/ck")
    q.awaitTermination()
    same_rows(registry_table(f"{out}/registry").read(spark), "station_registry_upsert")


def test_component_stream_counts_each_complaint_once_across_batches(spark):
    folder = split(spark, "complaint_feed", ["ingested_at", "request_id"], 5)
    out = "file://" + folder
    q = streams.complaint_component_stream(spark, reader(spark, folder, "complaint_feed"), f"{out}/counts", f"{out}/ck")
    q.awaitTermination()
    same_rows(streams.component_table(f"{out}/counts").read(spark), "complaint_component_stream")


def test_quarantine_stream_writes_each_response_once(spark):
    folder = split(spark, "api_responses", ["fetched_at", "response_id"], 3)
    out = "file://" + folder
    for _ in range(2):
        q = streams.responses_stream_quarantine(spark, reader(spark, folder, "api_responses"), f"{out}/routed", f"{out}/ck")
        q.awaitTermination()
    accepted = streams.routed_responses(spark, f"{out}/routed", "accepted")
    quarantined = streams.routed_responses(spark, f"{out}/routed", "quarantine")
    assert quarantined.filter("status = 'ok'").count() == 0
    assert {"url", "status_code", "body"} <= set(quarantined.columns)
    cols = ["response_id", "request_id", "endpoint", "status", "records"]
    both = accepted.select(*cols).unionByName(quarantined.select(*cols))
    assert both.count() == both.select("response_id").distinct().count()
    same_rows(both, "response_validation")


def test_windowed_counts_do_not_depend_on_batch_boundaries(spark):
    folder = split(spark, "complaint_feed", ["ingested_at"], 6)
    out = "file://" + folder
    q = streams.windowed_complaint_counts_stream(spark, reader(spark, folder, "complaint_feed"), f"{out}/state", f"{out}/ck")
    q.awaitTermination()
    same_rows(streams.week_table(f"{out}/state/counts").read(spark), "windowed_complaint_counts")


def test_late_rows_are_dropped(spark):
    import datetime as dt

    from tests import rows

    base = dt.datetime(2026, 1, 1)
    feed = rows.complaints(spark, [
        {"odiNumber": 1, "components": "A", "dateComplaintFiled": "06/01/2025", "ingested_at": base},
        {"odiNumber": 2, "components": "A", "dateComplaintFiled": "01/01/2025", "ingested_at": base + dt.timedelta(1)},
        {"odiNumber": 3, "components": "A", "dateComplaintFiled": "02/05/2025", "ingested_at": base + dt.timedelta(2)},
        {"odiNumber": 4, "components": "A", "dateComplaintFiled": "01/01/2025", "ingested_at": base},
    ])
    kept = {r.odiNumber for r in streams.keep_on_time(streams.filed_rows(feed)).collect()}
    # 2 is 151 days behind 1 (landed earlier) and goes; 3 is 116 days behind and stays; 4 landed
    # with 1, so 1 does not count against it.
    assert kept == {1, 3, 4}


def test_equal_landing_times_in_several_batches_give_the_one_batch_answer(spark):
    import datetime as dt

    from tests import rows

    base = dt.datetime(2026, 1, 1)
    spec = [("01/01/2025", 0), ("06/01/2025", 1), ("01/08/2025", 1), ("01/15/2025", 2), ("06/08/2025", 2)]
    feed = rows.complaints(spark, [
        {"odiNumber": i, "components": "A", "dateComplaintFiled": filed, "ingested_at": base + dt.timedelta(day)}
        for i, (filed, day) in enumerate(spec)
    ])
    folder = tempfile.mkdtemp(prefix="kerbside-stream-")
    for i in range(len(spec)):
        feed.filter(F.col("odiNumber") == i).coalesce(1).write.parquet(f"{folder}/in/slice-{i:03d}")
    out = "file://" + folder
    q = streams.windowed_complaint_counts_stream(spark, reader(spark, folder, "complaint_feed"), f"{out}/state", f"{out}/ck")
    q.awaitTermination()
    weeks = {r.week_start for r in streams.week_table(f"{out}/state/counts").read(spark).collect()}
    # The row filed on 8 January landed together with that of 1 June and stays; that of 15 January landed later and goes.
    assert weeks == {dt.date(2024, 12, 30), dt.date(2025, 5, 26), dt.date(2025, 1, 6), dt.date(2025, 6, 2)}


def in_folders(spark, name, table):
    """The table stored as a folder of several files, as Spark writes it."""
    folder = tempfile.mkdtemp(prefix="kerbside-stream-")
    spark.read.parquet(f"{tables('sf0.001')}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return QUERIES[name](spark, folder), QUERIES[name](spark, tables("sf0.001"))


@pytest.mark.parametrize("name, table", [
    ("complaint_component_stream", "complaint_feed"),
    ("responses_stream_quarantine", "api_responses"),
    ("station_registry_stream", "station_feed"),
    ("windowed_complaint_counts", "complaint_feed"),
])
def test_a_table_of_several_files_streams_like_one_file(spark, name, table):
    several, one = in_folders(spark, name, table)
    rows = Counter(norm(tuple(r)) for r in several.collect())
    assert rows and rows == Counter(norm(tuple(r)) for r in one.collect())
