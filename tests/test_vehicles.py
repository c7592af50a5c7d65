"""Jobs by vehicle and the signal ratio, on rows made up for the test."""

import datetime as dt
import math

import pytest

from kerbside.plans import complaint_reports, vehicles
from tests.rows import complaints, product, table

AS_OF = dt.datetime(2026, 12, 31)


def test_vehicles_are_due_once_their_last_request_is_too_old(spark):
    feed = complaints(spark, [
        {"odiNumber": 1, "products": [product("2020", " mk", "m d"), {**product("2020", "TIRE", "T"), "type": "TIRE"}]},
        {"odiNumber": 2, "products": [product(None, "MK", "MD")]}, {"odiNumber": 3, "products": None},
    ])
    recalls = table(spark, "recalls", [{"make": "RC", "model": "A&B", "model_year": "1999"}, {"make": "RC", "model": None, "model_year": "1999"}])
    specs = table(spark, "vehicle_specs", [{"make": "Asked", "model": "Old", "year": 2021}, {"make": "Asked", "model": "New", "year": 2021}])
    asked = [("old", 91), ("old", 400), ("new", 90), ("new", 300)]
    requests = table(spark, "fetch_requests", [
        {"dataset": "complaints", "make": "ASKED", "model": m, "model_year": "2021", "requested_at": AS_OF - dt.timedelta(days)} for m, days in asked
    ] + [{"dataset": "stations", "requested_at": AS_OF}])
    plan = vehicles.complaint_request_plan(feed, recalls, specs, requests, AS_OF, dt.timedelta(90), "https://api.example/c")
    assert {tuple(r) for r in plan.collect()} == {
        ("MK", "M D", "2020", None, "https://api.example/c?make=MK&model=M%20D&modelYear=2020"),
        ("RC", "A&B", "1999", None, "https://api.example/c?make=RC&model=A%26B&modelYear=1999"),
        ("ASKED", "OLD", "2021", AS_OF - dt.timedelta(91), "https://api.example/c?make=ASKED&model=OLD&modelYear=2021"),
    }


def test_safety_records_use_the_latest_landing_and_ignore_copies(spark, tmp_path):
    day = dt.datetime(2026, 1, 1)
    old = {"odiNumber": 1, "products": [product("2020", "MK", "MD")], "components": "AXLE", "numberOfInjuries": 5}
    new = {**old, "ingested_at": day + dt.timedelta(1), "products": [product("2020", "mk ", "md"), product("2021", "MK", "MD")],
           "components": "BRAKES, ENGINE,", "crash": True, "numberOfInjuries": 2}
    feed = complaints(spark, [old, new, new])
    recalls = table(spark, "recalls", [
        {"campaign_number": n, "make": "Mk", "model": "MD", "model_year": "2020", "component": c} for n, c in [(7, "BRAKES"), (7, "BRAKES"), (8, None)]
    ])
    specs = table(spark, "vehicle_specs", [{"id": n, "request_id": 1, "make": "Only", "model": "Specs", "year": 2022} for n in (1, 1, 2)])
    got = vehicles.vehicle_safety_job(feed, recalls, specs, str(tmp_path / "safety"))
    assert {tuple(r) for r in got.collect()} == {
        ("MK", "MD", "2020", 1, 1, 0, 2, 0, 2, 1, 0), ("MK", "MD", "2021", 1, 1, 0, 2, 0, 0, 2, 0),
        ("ONLY", "SPECS", "2022", 0, 0, 0, 0, 0, 0, 0, 2),
    }


def test_signal_ratio_compares_shares_with_all_other_models(spark):
    rows = [(n, "A", "BRAKES" if n < 6 else None) for n in range(8)] + [(n, "B", "BRAKES,AXLE" if n < 12 else "") for n in range(10, 30)]
    feed = complaints(spark, [{"odiNumber": n, "components": c, "products": [product("2020", "MK", m)]} for n, m, c in rows + rows[:3]])
    got = {(r["model"], r["component"]): r for r in complaint_reports.component_signal_ratio(feed).collect()}
    assert set(got) == {("A", "BRAKES"), ("B", "BRAKES"), ("B", "AXLE")}
    one, alone = got["A", "BRAKES"], got["B", "AXLE"]
    assert (one["complaints"], one["model_complaints"], one["other_complaints"]) == (6, 8, 2)
    assert one["ratio"] == pytest.approx(7.5)
    assert one["ratio_low"] == pytest.approx(7.5 * math.exp(-1.96 * math.sqrt(1 / 6 - 1 / 8 + 1 / 2 - 1 / 20)))
    assert (alone["other_complaints"], alone["ratio"], alone["ratio_low"]) == (0, None, None)
