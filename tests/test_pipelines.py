"""The two cleaning pipelines on hand-worked tables."""

import datetime as dt
from collections import Counter

from kerbside.plans import complaints as cp
from kerbside.plans import stations as sp
from tests import rows

AS_OF = dt.date(2024, 1, 31)


def station_case(spark):
    # Made-up stations: (id, fuel, city, state, access, level-2 count, connectors), in landing order.
    spec = [
        (1, "ELEC", "Portland", "OR", "public", 2.0, ["J1772", "CHADEMO"]),
        (1, "ELEC", "Portland", "OR", "public", 2.0, ["J1772", "CHADEMO"]),
        (2, "ELEC", "Portland", "ME", "public", 1.0, ["J1772", "J1772"]),
        (3, "ELEC", "London", "ON", "public", 2.0, ["J1772"]),
        (4, "ELEC", "London", "KY", "public", 1.0, ["J1772"]),
        (5, "ELEC", "12 Main St", "TX", "public", 1.0, ["J1772"]),
        (6, "ELEC", "Austin", "TX", None, 1.0, ["J1772"]),
        (7, "ELEC", "Austin", None, "public", None, []),
        (8, "CNG", "Austin", "TX", "public", None, None),
        (9, "ELEC", "Denver", "CO", "public", 8.0, ["J1772"]),
        (10, "ELEC", "Denver", "CO", "private", 4.0, ["TESLA"]),
        (11, "ELEC", "Faraway", None, "public", 1.0, ["J1772"]),
        (12, "ELEC", "Denver", "CO", "public", 5.0, ["J1772"]),
    ]
    data = [
        {"id": i, "fuel_type_code": f, "city": c, "state": s, "access_code": a, "ev_level2_evse_num": n,
         "ev_connector_types": k, "rec_pos": pos}
        for pos, (i, f, c, s, a, n, k) in enumerate(spec)
    ]
    return rows.stations(spark, data)


def test_clean_stations_hand_case(spark):
    feed = station_case(spark)
    clean = sp.clean_stations(feed, AS_OF)
    assert clean.count() == 7
    assert clean.columns[-2:] == ["monthYearHistory", "state"]
    counts = {
        (r.country, r.state, r.city, r.ev_connector_types): r.numDifConnectors
        for r in sp.connector_counts(clean).collect()
    }
    assert counts == {
        ("CA", "ON", "London", "J1772"): 1,
        ("US", "ON", "London", "J1772"): 1,
        ("US", "OR", "Portland", "CHADEMO"): 1,
        ("US", "OR", "Portland", "J1772"): 3,
    }


def test_quantile_is_taken_before_the_fuel_filter(spark):
    feed = station_case(spark)
    cut = sp.filter_below_charger_quantile(feed)
    assert {r.q for r in cut.collect()} == {2.0}


def test_clean_stations_does_not_depend_on_partitioning(spark):
    feed = station_case(spark)
    a = Counter(tuple(r) for r in sp.clean_stations(feed, AS_OF).collect())
    b = Counter(tuple(r) for r in sp.clean_stations(feed.repartition(5, "city"), AS_OF).collect())
    assert a == b


def complaint_case(spark):
    # Made-up complaints for a made-up vehicle.
    trail = rows.product("2021", "ACME", "TRAIL")
    spec = [
        ("Acme, Inc.", "STEERING, ENGINE", [trail]),
        ("Acme, Inc.", "FUEL SYSTEM, GASOLINE", [trail, trail]),
        ("Acme, Inc.", "ENGINE", [rows.product("2021", "ACME", "CITY"), rows.product("2020", "ACME", "TRAIL")]),
        ("Acme, Inc.", None, [trail]),
        ("Acme, Inc.", "ENGINE", []),
        ("Acme, Inc.", "STEERING,", [trail]),
        (None, "ENGINE", [trail]),
        ("Acme, Inc.", "ENGINE", [rows.product("2021", "Acme", "Trail")]),
    ]
    data = [{"odiNumber": i + 1, "manufacturer": m, "components": c, "products": p} for i, (m, c, p) in enumerate(spec)]
    return rows.complaints(spark, data)


def test_clean_complaints_hand_case(spark):
    clean = cp.clean_complaints(complaint_case(spark), "ACME", "TRAIL")
    assert clean.count() == 10
    counts = {(r.productYear, r.components): r.numComplaints for r in cp.complaint_counts(clean, AS_OF).collect()}
    assert counts == {
        ("2020", "ENGINE"): 1, ("2021", ""): 1, ("2021", "ENGINE"): 1, ("2021", "FUEL SYSTEM"): 2,
        ("2021", "GASOLINE"): 2, ("2021", "STEERING"): 2,
    }
    assert sum(counts.values()) == 9


def test_invalid_dates_are_quarantined(spark):
    feed = rows.complaints(spark, [
        {"odiNumber": 1, "manufacturer": "M", "components": "ENGINE", "dateOfIncident": "02/30/2021",
         "products": [rows.product("2021", "ACME", "TRAIL")]},
        {"odiNumber": 2, "manufacturer": "M", "components": "ENGINE", "dateOfIncident": None,
         "products": [rows.product("2021", "ACME", "TRAIL")]},
    ])
    assert [r.odiNumber for r in cp.clean_complaints(feed, "ACME", "TRAIL").collect()] == [2]
    assert [r.odiNumber for r in cp.invalid_date_rows(feed).collect()] == [1]


def test_complaint_counts_come_in_key_order(spark):
    clean = cp.clean_complaints(complaint_case(spark), "ACME", "TRAIL")
    got = [tuple(r)[:5] for r in cp.complaint_counts(clean, AS_OF).collect()]
    assert got == sorted(got)


def test_invalid_dates_and_counts_are_written(spark, tmp_path):
    from tests.conftest import tables

    feed = spark.read.parquet(f"{tables('sf0.001')}/complaint_feed.parquet")
    invalid = cp.invalid_date_rows(feed).count()
    cp.run_clean_complaints(spark, tables("sf0.001"), out_dir=f"file://{tmp_path}/clean")
    counts = cp.run_complaint_counts_all_vehicles(spark, tables("sf0.001"), AS_OF, f"file://{tmp_path}/all")
    assert spark.read.parquet(f"file://{tmp_path}/clean/quarantine").count() == invalid > 0
    assert spark.read.parquet(f"file://{tmp_path}/all/quarantine").count() == invalid
    assert spark.read.parquet(f"file://{tmp_path}/all/counts").count() == counts.count() > 0
