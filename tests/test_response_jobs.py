"""Jobs on raw responses give what the jobs give on the rows of the chosen responses."""

import datetime as dt
import tempfile
from collections import Counter

from kerbside.plans import complaints, jobs, response_jobs, stations
from kerbside.schemas import TABLES
from kerbside.sinks.csv import read_lines
from kerbside.sources.responses import json_envelope_scan_complaints, response_validation
from kerbside.tables import read_table
from tests.conftest import tables

DAY = dt.date(2026, 12, 31)


def folder():
    return "file://" + tempfile.mkdtemp(prefix="kerbside-test-")


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def chosen(spark, source, endpoint):
    """Request -> the response that counts, picked in plain Python."""
    usable = {r.response_id for r in response_validation(read_table(spark, source, "api_responses")).filter("status = 'ok'").collect()}
    best = {}
    for r in read_table(spark, source, "api_responses").select("request_id", "response_id", "fetched_at", "endpoint").collect():
        if r.endpoint == endpoint and r.response_id in usable:
            best[r.request_id] = max(best.get(r.request_id, (r.fetched_at, -1)), (r.fetched_at, r.response_id))
    return {request: pick[1] for request, pick in best.items()}


def test_stations_job_counts_each_request_once(spark):
    source, out = tables("sf0.01"), folder()
    feed = response_jobs.station_rows(read_table(spark, source, "api_responses"))
    assert feed.schema.simpleString() == spark.createDataFrame([], TABLES["station_feed"]).schema.simpleString()
    picks = chosen(spark, source, "stations")
    assert {r.request_id for r in feed.select("request_id").distinct().collect()} <= set(picks)
    assert feed.count() == feed.dropDuplicates(["request_id", "page", "rec_pos"]).count() > 0
    counts = response_jobs.stations_job_from_responses(spark, source, out, DAY)
    want = stations.connector_counts(stations.clean_stations(feed, DAY))
    assert multiset(counts) == multiset(want) == multiset(jobs.connector_history(f"{out}/connector_history").read(spark))
    assert counts.count() > 0


def test_complaints_job_gives_each_request_its_own_counts(spark):
    source, out = tables("sf0.01"), folder()
    requests, responses = (read_table(spark, source, name) for name in ("fetch_requests", "api_responses"))
    counts = response_jobs.complaints_job_per_request(requests, responses, out, DAY)
    got, picks = multiset(counts), chosen(spark, source, "complaints")
    assert read_lines(spark, f"{out}/complaint_counts.csv").filter("text like 'request_id,manufacturer,%'").count() > 0
    asked = {r.request_id: r for r in requests.collect()}
    records = json_envelope_scan_complaints(responses).selectExpr("*", "0L as request_id", "timestamp_ntz'2026-01-01' as ingested_at").cache()
    some = sorted({k[0] for k in got})[:3] + [r for r in sorted(picks) if r not in {k[0] for k in got} and r in asked][:1]
    for request in some:
        own = records.filter(f"response_id = {picks[request]}").drop("response_id", "rec_pos")
        clean = complaints.clean_complaints(own, asked[request].make or "", asked[request].model or "")
        want = {(request, *row): n for row, n in multiset(complaints.complaint_counts(clean, DAY)).items()}
        assert {k: n for k, n in got.items() if k[0] == request} == want
    assert got and max(got.values()) == 1


def test_a_second_run_on_one_day_replaces_all_tables(spark):
    source, out = tables("sf0.001"), folder()
    feeds = stations.read_feed(spark, source), read_table(spark, source, "complaint_feed")
    got = {r.output: (r.rows_first, r.rows_now) for r in jobs.same_day_rerun_job(*feeds, out, dt.datetime(2026, 7, 1), DAY).collect()}
    clean = stations.clean_stations(feeds[0], DAY), complaints.clean_complaints(feeds[1])
    assert {name: now for name, (_, now) in got.items()} == {
        "stations_detail": clean[0].count(), "stations_counts": stations.connector_counts(clean[0]).count(),
        "complaints_detail": clean[1].count(), "complaints_counts": complaints.complaint_counts(clean[1], DAY).count(),
    }
    assert all(0 < first < now for first, now in (got["stations_detail"], got["complaints_detail"]))
    none = jobs.same_day_rerun_job(*(f.limit(0) for f in feeds), f"{out}/empty", dt.datetime(2026, 7, 1), DAY)
    assert {tuple(r)[1:] for r in none.collect()} == {(0, 0)}
