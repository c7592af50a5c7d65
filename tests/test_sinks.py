"""History tables, CSV export and restart safety, on folders made for each test."""

import datetime as dt
import os
import tempfile

import pytest

from kerbside.plans import jobs
from kerbside.sinks import files
from kerbside.sinks.csv import read_lines, write_single_csv
from kerbside.sinks.tables import HistoryTable, KeyedTable
from tests.conftest import tables

COLS = ["day", "k", "n"]


def folder():
    return "file://" + tempfile.mkdtemp(prefix="kerbside-test-")


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, n bigint")


def test_history_append_twice_holds_rows_twice(spark):
    t = HistoryTable(folder() + "/h", "day", COLS)
    d1, d2 = dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    t.append(spark, frame(spark, [("a", 1), ("b", 2)]), d1)
    t.append(spark, frame(spark, [("a", 1), ("b", 2)]), d1)
    t.append(spark, frame(spark, [("a", 5)]), d2)
    got = sorted(tuple(r) for r in t.read(spark).collect())
    assert got == [(d1, "a", 1), (d1, "a", 1), (d1, "b", 2), (d1, "b", 2), (d2, "a", 5)]


def test_history_binds_by_name(spark):
    t = HistoryTable(folder() + "/h", "day", COLS)
    day = dt.date(2026, 1, 31)
    t.append(spark, spark.createDataFrame([(3, "z")], "n bigint, k string"), day)
    assert [tuple(r) for r in t.read(spark).collect()] == [(day, "z", 3)]


def test_history_append_with_same_batch_id_happens_once(spark):
    t = HistoryTable(folder() + "/h", "day", COLS)
    day = dt.date(2026, 1, 31)
    for _ in range(3):
        t.append(spark, frame(spark, [("a", 1)]), day, batch_id="run-1")
    assert t.read(spark).count() == 1


def test_history_replace_keeps_other_dates(spark):
    t = HistoryTable(folder() + "/h", "day", COLS)
    d1, d2 = dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    t.append(spark, frame(spark, [("a", 1)]), d1)
    t.append(spark, frame(spark, [("b", 2)]), d2)
    for _ in range(2):
        t.replace(spark, frame(spark, [("c", 3), ("d", 4)]), d2)
    got = sorted(tuple(r) for r in t.read(spark).collect())
    assert got == [(d1, "a", 1), (d2, "c", 3), (d2, "d", 4)]


def test_failed_append_raises_and_leaves_table(spark):
    t = HistoryTable(folder() + "/h", "day", COLS)
    day = dt.date(2026, 1, 31)
    t.append(spark, frame(spark, [("a", 1)]), day)
    with pytest.raises(ValueError):
        t.append(spark, spark.createDataFrame([("x",)], "k string"), day)
    failing = spark.createDataFrame([("q", 1)], "k string, n bigint").selectExpr(
        "k", "CAST(assert_true(n < 0) AS BIGINT) + n AS n"
    )
    with pytest.raises(Exception):
        t.append(spark, failing, day)
    assert [tuple(r) for r in t.read(spark).collect()] == [(day, "a", 1)]


def test_a_merge_rewrites_only_the_parts_it_touches(spark):
    def files_of(table):
        place = table.current.removeprefix("file://")
        return {os.path.join(d, f) for d, _, names in os.walk(place) for f in names if f.endswith(".parquet")}

    t = KeyedTable(folder() + "/k", ["k"], lambda rows: rows.groupBy("k").agg({"n": "max"}).toDF("k", "n"), parts=8)
    assert t.read(spark) is None
    assert t.merge(frame(spark, [])).count() == 0
    t.merge(frame(spark, [(f"key {i}", i) for i in range(100)]))
    before = files_of(t)
    got = {tuple(r) for r in t.merge(frame(spark, [("key 5", 500), ("key 6", 1)])).collect()}
    assert got == {(f"key {i}", 500 if i == 5 else i) for i in range(100)}
    assert 6 <= len(before & files_of(t)) < len(before) == 8


def test_single_csv_format_and_read_back(spark):
    path = folder() + "/out.csv"
    df = spark.createDataFrame(
        [("Maker (O, LLC)", "", " lead", 'say "hi"', dt.date(2026, 1, 2), 7)],
        "a string, b string, c string, d string, e date, n bigint",
    )
    write_single_csv(df, path)
    write_single_csv(df, path)
    lines = [(r.line_no, r.text) for r in read_lines(spark, path).collect()]
    assert lines == [(1, "a,b,c,d,e,n"), (2, '"Maker (O, LLC)",, lead,"say ""hi""",2026-01-02,7')]


def test_line_numbers_follow_file_order_across_partitions(spark):
    path = folder() + "/many.csv"
    df = spark.range(5000).selectExpr("CAST(id AS STRING) AS v")
    write_single_csv(df, path, ["v"])
    lines = spark.read.option("lineSep", "\n").option("maxPartitionBytes", 2048).text(path)
    from kerbside.sinks.csv import with_line_numbers

    got = sorted((r.line_no, r.value) for r in with_line_numbers(lines).collect())
    expected = [(1, "v")] + [(i + 2, v) for i, v in enumerate(sorted(str(x) for x in range(5000)))]
    assert got == expected


def test_stations_job_restart_publishes_once(spark):
    out = folder()
    day = dt.date(2026, 12, 31)
    first = jobs.stations_job(spark, tables("sf0.001"), out, day)
    # A rerun with the same output folder and date adds nothing anywhere.
    jobs.stations_job(spark, tables("sf0.001"), out, day)
    history = jobs.connector_history(f"{out}/connector_history").read(spark)
    assert history.count() == first.count() > 0
    run = f"{out}/stations-{day.isoformat()}"
    assert files.exists(spark, f"{run}/detail") and files.exists(spark, f"{run}/connector_counts.csv")
    header = read_lines(spark, f"{run}/connector_counts.csv").filter("line_no = 1").first().text
    assert header == "monthYearHistory,fuel_type_code,country,state,city,ev_connector_types,numDifConnectors"


def test_stations_job_fails_early_on_missing_column(spark, tmp_path):
    src = tables("sf0.001")
    feed = spark.read.parquet(f"{src}/station_feed.parquet").drop("city")
    broken = str(tmp_path / "tables")
    feed.write.parquet(f"{broken}/station_feed.parquet")
    out = folder()
    with pytest.raises(ValueError, match="city"):
        jobs.stations_job(spark, broken, out, dt.date(2026, 12, 31))
    assert files.list_names(spark, out) == []


def test_complaints_job_writes_quarantine_detail_and_history(spark):
    out = folder()
    day = dt.date(2026, 12, 31)
    counts = jobs.complaints_job(spark, tables("sf0.001"), out, as_of=day)
    run = f"{out}/complaints-VANTOR-RIDGEBACK-{day.isoformat()}"
    quarantine = spark.read.parquet(f"{run}/quarantine")
    detail = spark.read.parquet(f"{run}/detail")
    assert quarantine.count() > 0 and detail.count() > 0
    assert counts.agg({"numComplaints": "sum"}).first()[0] == detail.dropna(
        subset=["manufacturer", "productMake", "productModel", "productYear", "components"]).count()


def test_publish_snapshot_routes_by_dataset_name(spark):
    out = folder()
    day = dt.date(2026, 12, 31)
    complaint_row = spark.createDataFrame(
        [("M", "MK", "MD", "2021", "ENGINE", 3)],
        "manufacturer string, productMake string, productModel string, productYear string, components string, numComplaints bigint",
    )
    jobs.publish_snapshot(spark, complaint_row, "complaints by component", f"{out}/c", day)
    got = jobs.complaint_history(f"{out}/c").read(spark).collect()
    assert [tuple(r) for r in got] == [("M", "MK", "MD", "2021", "ENGINE", 3, day)]
    station_row = spark.createDataFrame(
        [("ELEC", "US", "CO", "Denver", "J1772", 2)],
        "fuel_type_code string, country string, state string, city string, ev_connector_types string, numDifConnectors bigint",
    )
    jobs.publish_snapshot(spark, station_row, "connectors by city", f"{out}/s", day)
    got = jobs.connector_history(f"{out}/s").read(spark).collect()
    assert [tuple(r) for r in got] == [(day, "ELEC", "US", "CO", "Denver", "J1772", 2)]


def test_jdbc_append_checks_columns_before_connecting(spark):
    from kerbside.sinks import jdbc

    partial = spark.createDataFrame([("M", 1)], "manufacturer string, numComplaints bigint")
    with pytest.raises(ValueError, match="productMake"):
        jdbc.jdbc_append_complaints(partial, "jdbc:unused://nowhere")


def test_history_replace_many_empties_named_dates(spark):
    t = HistoryTable(folder() + "/h", "day", COLS)
    d1, d2 = dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    dated = spark.createDataFrame([(d1, "a", 1), (d2, "b", 2)], "day date, k string, n bigint")
    t.replace_many(spark, dated, [d1, d2])
    t.replace_many(spark, dated.filter("k = 'a'"), [d1, d2])
    assert [tuple(r) for r in t.read(spark).collect()] == [(d1, "a", 1)]


def test_complaints_job_on_new_data_replaces_its_tables(spark, tmp_path):
    day = dt.date(2026, 12, 31)
    out, source = folder(), str(tmp_path / "tables")
    feed = spark.read.parquet(f"{tables('sf0.001')}/complaint_feed.parquet").coalesce(1)
    detail = f"{out}/complaints-VANTOR-RIDGEBACK-{day.isoformat()}/detail"
    feed.write.parquet(f"{source}/complaint_feed.parquet")
    jobs.complaints_job(spark, source, out, as_of=day)
    jobs.complaints_job(spark, source, out, as_of=day)
    before = spark.read.parquet(detail).count()
    history = jobs.complaint_history(f"{out}/complaint_history")
    snapshot = history.read(spark).count()
    feed.write.mode("append").parquet(f"{source}/complaint_feed.parquet")
    jobs.complaints_job(spark, source, out, as_of=day)
    assert spark.read.parquet(detail).count() == 2 * before > 0
    assert history.read(spark).count() == 2 * snapshot


def test_a_job_that_returns_to_earlier_data_returns_to_its_tables(spark):
    out, day = folder(), dt.date(2026, 12, 31)
    feed = spark.read.parquet(f"{tables('sf0.001')}/complaint_feed.parquet")
    half = feed.filter("odiNumber % 2 = 0")

    def total(rows, run_id):
        counts = jobs.complaints_job_on(rows, out, "VANTOR", "RIDGEBACK", day, run_id)
        return counts.agg({"numComplaints": "sum"}).first()[0]

    first, other = total(feed, "a"), total(half, "b")
    assert total(feed, "a") == first != other
