"""Stored tables give the same rows for any order of batches."""

import datetime as dt
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.plans import registry
from tests.compare import norm, reference_rows
from tests.conftest import tables
from tests.rows import stations

TABLES = {
    "station_history": (registry.history_table, "station_feed"),
    "vehicle_latest_specs": (registry.vehicle_table, "vehicle_specs"),
    "complaint_master_merge": (registry.complaint_table, "complaint_feed"),
}


@pytest.mark.parametrize("name", TABLES)
def test_batches_in_any_order_and_merged_twice(spark, name):
    make, source = TABLES[name]
    feed = spark.read.parquet(f"{tables('sf0.001')}/{source}.parquet")
    table = make("file://" + tempfile.mkdtemp(prefix="kerbside-test-"))
    order = [0, 1, 2, 3]
    random.Random(7).shuffle(order)
    for k in [*order, order[0]]:
        merged = table.merge(feed.filter(F.pmod(F.xxhash64("request_id"), F.lit(4)) == k))
    cols, want = reference_rows(tables("sf0.001"), name)
    assert merged.columns == list(cols)
    assert Counter(norm(tuple(r)) for r in merged.collect()) == Counter(norm(tuple(r)) for r in want)


def test_a_late_version_takes_its_place(spark):
    rows = [("2026-03-01T10:00:00-05:00", "c"), ("2026-01-01T00:00:00Z", "a"), (None, "0"), ("2026-02-01T00:00:00", "b"), (None, "1"),
            ("2026-03-01T15:00:00Z", "d")]
    feed = stations(spark, [{"id": 1, "updated_at": at, "station_name": name} for at, name in rows])
    table = registry.history_table("file://" + tempfile.mkdtemp(prefix="kerbside-test-"))
    table.merge(feed.filter("rec_pos in (0, 1, 2)"))
    got = table.merge(feed.filter("rec_pos > 2")).orderBy(F.asc_nulls_first("valid_from")).collect()
    days = [None if r.valid_from is None else r.valid_from.month for r in got]
    assert [r.station_name for r in got] == ["1", "a", "b", "d"] and days == [None, 1, 2, 3]
    assert [r.valid_to for r in got] == [*[r.valid_from for r in got[1:]], None]


def test_monthly_changes_compare_the_registry_at_month_ends(spark):
    def row(month, minute, **values):
        return {"id": 1, "fuel_type_code": "ELEC", "fetched_at": dt.datetime(2026, month, 5), "updated_at": f"2026-01-01T00:{minute:02}:00Z",
                "request_id": month * 100 + minute, **values}

    feed = stations(spark, [
        row(1, 1, city="A"), row(1, 1, id=2),
        # Changes and is back at its former values within a month; then null becomes an empty text and list.
        row(3, 2, city="B"), row(3, 3, city="A"), row(4, 4, city="A", zip="", ev_connector_types=[]),
        # An older version that lands late is no change, and neither is a copy.
        row(5, 0, city="C"), row(5, 1, id=2), row(5, 1, id=3), row(5, 1, id=3),
    ])
    got = {tuple(r) for r in registry.station_monthly_changes(feed).selectExpr("month", "id", "change", "array_join(changed_columns, ' ')").collect()}
    assert got == {(dt.date(2026, 4, 1), 1, "changed", "ev_connector_types zip"), (dt.date(2026, 5, 1), 3, "added", "")}


def test_few_columns_of_the_registry_come_from_the_same_records(spark):
    feed = spark.read.parquet(f"{tables('sf0.001')}/station_feed.parquet")
    columns = ["station_name", "latitude", "ev_dc_fast_num"]
    got, want = registry.latest_stations(feed, columns), registry.station_registry(feed).select("id", *columns)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).isEmpty()
