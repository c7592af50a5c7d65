"""Request building, fetching through a transport, JSON and XML parsing."""

import datetime as dt
import urllib.parse

import pytest

from kerbside.sinks import files
from kerbside.sources import requests as rq
from kerbside.sources.responses import _kind, json_envelope_scan_stations, response_validation, vehicle_records
from kerbside.sources.xml import vehicle_xml_scan
from tests import rows
from tests.conftest import tables


def test_request_table_matches_percent_encoding_by_hand(spark):
    reqs = spark.read.parquet(f"{tables('odd')}/fetch_requests.parquet")
    got = {r.request_id: (r.url, r.accept) for r in rq.request_table(reqs).collect()}

    def q(v):
        return urllib.parse.quote("" if v is None else v, safe="-._~")

    for r in reqs.collect():
        u = rq.SERVICE_URLS
        if r.dataset == "stations":
            url = f"{u['stations']}?access={q(r.access)}&fuel_type={q(r.fuel_type)}&state={q(r.state)}"
        elif r.dataset == "complaints":
            url = f"{u['complaints']}?make={q(r.make)}&model={q(r.model)}&modelYear={q(r.model_year)}"
        else:
            url = f"{u['vehicle']}/{'' if r.vehicle_id is None else r.vehicle_id}"
        assert got[r.request_id] == (url, r.accept_header)


def test_percent_encoding_of_odd_values(spark):
    reqs = rows.table(spark, "fetch_requests", [
        {"request_id": 1, "dataset": "complaints", "make": "A B~*+&é", "model": None, "model_year": "2021"},
    ])
    url = rq.request_table(reqs).first().url
    assert url.endswith("?make=A%20B~%2A%2B%26%C3%A9&model=&modelYear=2021")


def test_fetch_runs_every_request_through_the_transport(spark):
    reqs = rq.request_table(spark.read.parquet(f"{tables('sf0.001')}/fetch_requests.parquet"))

    class Fake:
        def __call__(self, row):
            # A made-up answer: the request URL echoed back.
            return 200, "application/json", '{"echo": "%s"}' % row["url"], None

    landed = rq.fetch_responses(reqs, Fake(), partitions=3).collect()
    assert len(landed) == reqs.count()
    assert all(r.status_code == 200 and r.body.startswith('{"echo"') for r in landed)


def test_landed_urls_never_hold_the_key(spark):
    reqs = rows.table(spark, "fetch_requests", [
        {"request_id": 1, "dataset": "stations", "access": "all", "fuel_type": "all", "state": "OK"}])
    table = rq.request_table(reqs).withColumn("url", rq.F.concat("url", rq.F.lit("&API_KEY=made-up-key")))

    class Fake:
        def __call__(self, row):
            return 200, "application/json", "{}", None

    landed = rq.fetch_responses(table, Fake(), partitions=1).first()
    assert "made-up-key" not in landed.url and landed.url.endswith("&API_KEY=***")


def test_replayed_fetch_relands_the_recorded_bodies(spark):
    got = rq.run_fetch_api_responses(spark, tables("sf0.001"))
    reqs = spark.read.parquet(f"{tables('sf0.001')}/fetch_requests.parquet")
    assert got.count() == reqs.count()
    answered = got.filter("status_code IS NOT NULL").count()
    responded = spark.read.parquet(f"{tables('sf0.001')}/api_responses.parquet").select("request_id").distinct().count()
    assert answered == responded


def test_requests_are_tried_again_after_errors(spark):
    class Fake:
        """Made up: request 1 answers at the third try, 2 never, 3 is not found, 4 at once."""

        def __call__(self, row):
            if row["request_id"] == 2:
                return None, None, None, "no route"
            good = {1: 3, 3: 99, 4: 1}[row["request_id"]] <= row["attempt"]
            return (200 if good else 503 if row["request_id"] == 1 else 404), "t", "x" * 50, None

    asked = spark.createDataFrame([(i, "complaints", "u", None) for i in range(1, 5)], "request_id long, dataset string, url string, accept string")
    landed = {r.request_id: (r.status_code, r.attempts) for r in rq.fetch_responses(asked, Fake(), partitions=2, tries=3).collect()}
    assert landed == {1: (200, 3), 2: (None, 3), 3: (404, 3), 4: (200, 1)}


def test_nothing_lands_if_a_request_fails_for_good(spark, tmp_path):
    reqs = rows.table(spark, "fetch_requests", [{"request_id": i, "dataset": "vehicle", "vehicle_id": i} for i in (1, 2, 3)])
    answers = rows.table(spark, "api_responses", [
        {"response_id": 10 * i + k, "request_id": i, "status_code": code, "body": f"made-up body {k}",
         "fetched_at": dt.datetime(2026, 1, 1 + k)}
        for i, codes in ((1, [503, 200, 200]), (2, [429, 500])) for k, code in enumerate(codes) for _ in range(2)
    ])
    path = f"file://{tmp_path}/landed"
    with pytest.raises(rq.FetchFailed, match="1 requests"):
        rq.fetch_with_retries(reqs, answers, path, fail_on_error=True)
    assert not files.exists(spark, path)
    got = {tuple(r) for r in rq.fetch_with_retries(reqs, answers, path).collect()}
    assert got == {(1, 2, 11, 200, False), (2, 2, 21, 500, True)}
    assert {(r.request_id, r.body) for r in spark.read.parquet(path).collect()} == {(1, "made-up body 1"), (2, "made-up body 1")}
    rq.fetch_with_retries(reqs, answers.filter("request_id = 1"), f"{path}-2", fail_on_error=True)
    assert spark.read.parquet(f"{path}-2").count() == 1


@pytest.mark.parametrize("body,kind", [
    (' {"a": 1} ', "object"), ('{"a": 1} x', None), ('{"a": 1}{"b": 2}', None), ("[1]", "array"),
    ("3", "scalar"), ("NaN", None), ('{"a": [1', None), ("<vehicle/>", None),
])
def test_json_kind_is_strict(body, kind):
    assert _kind(body) == kind


def responses(spark, bodies):
    # Made-up response bodies, some deliberately broken.
    data = [
        {"response_id": i, "request_id": i, "endpoint": ep, "url": "u", "status_code": st, "content_type": "t",
         "body": b}
        for i, (ep, st, b) in enumerate(bodies)
    ]
    return rows.table(spark, "api_responses", data)


def test_response_validation_statuses(spark):
    df = responses(spark, [
        ("stations", 429, '{"error": {}}'), ("stations", 200, '{"fuel_stations": [{}, {}]}'),
        ("stations", 200, '{"fuel_stations": {}}'), ("complaints", 200, '{"results": []}'),
        ("complaints", 200, '{"count": 1, "results": [1] '), ("vehicle", 200, '{"id": "1"}'),
        ("vehicle", 200, "<vehicle><id>1</id></vehicle>"), ("vehicle", 200, "[1, 2]"),
        ("complaints", 200, '{"results": [1]} trailing'),
    ])
    got = {r.response_id: (r.status, r.records) for r in response_validation(df).collect()}
    assert got == {
        0: ("http_error", 0), 1: ("ok", 2), 2: ("no_records", 0), 3: ("ok", 0), 4: ("not_json", 0),
        5: ("ok", 1), 6: ("not_json", 0), 7: ("no_records", 0), 8: ("not_json", 0),
    }


def test_vehicle_records_numbers_and_emissions(spark):
    df = responses(spark, [
        ("vehicle", 200, '{"id": 5, "year": "2021", "make": "", "city08": 27.0, "highway08": "x", '
                         '"emissionsList": {"emissionsInfo": [{"efid": "E1", "score": "7"}, {"efid": "E2"}]}}'),
        ("vehicle", 200, '{"id": "6", "range": "", "emissionsList": {"emissionsInfo": {"efid": "E3", "score": "5"}}}'),
    ])
    got = {r.response_id: r for r in vehicle_records(df).collect()}
    assert (got[0].vehicle_id, got[0].year, got[0].make, got[0].city08, got[0].highway08) == (5, 2021, "", 27, None)
    assert (got[0].emissions_efid, got[0].emissions_score) == ("E1", "7")
    assert (got[1].vehicle_id, got[1].range, got[1].emissions_efid) == (6, None, "E3")


def test_vehicle_xml_scan_edge_cases(spark):
    df = responses(spark, [
        ("vehicle", 200, "<vehicle><id>7</id><make>A &amp; B</make><model></model><year>20.5</year></vehicle>"),
        ("vehicle", 200, "<vehicle><id>8</id>"), ("vehicle", 200, "<other><id>9</id></other>"),
        ("vehicle", 200, '{"id": 1}'),
    ])
    got = vehicle_xml_scan(df).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.vehicle_id, r.make, r.model, r.year, r.atvType) == (7, "A & B", "", None, None)


def test_very_large_body_and_repeated_keys(spark):
    # Made-up responses: one of about 140 MB, one that names its array twice, one with a record that repeats a key.
    record = '{"id": 7, "city": "Made Up", "ev_network": "' + "x" * 900 + '"}'
    rows = spark.range(3).selectExpr(
        "id as response_id", "id as request_id", "'stations' as endpoint", "200 as status_code",
        f"""case id when 0 then concat('{{"fuel_stations": [', array_join(array_repeat('{record}', 148000), ','), ']}}')
            when 1 then '{{"fuel_stations": [], "fuel_stations": [{{"id": 1}}]}}'
            else '{{"fuel_stations": [{{"id": 1, "city": "A", "city": "B"}}]}}' end as body""",
    )
    found = {r["response_id"]: (r["status"], r["records"]) for r in response_validation(rows).collect()}
    assert found == {0: ("ok", 148_000), 1: ("ok", 1), 2: ("ok", 1)}
    records = json_envelope_scan_stations(rows)
    assert records.filter("response_id = 0 and id = 7 and city = 'Made Up'").count() == 148_000
    assert [r["city"] for r in records.filter("response_id = 2").collect()] == ["B"]
