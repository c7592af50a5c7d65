"""Nearest fast chargers against brute force on the whole globe, with positions made up for the test."""

import numpy as np

from kerbside.plans.charger_gaps import near_cubes, nearest_fast_charger, on_sphere

FIELDS = "id long, latitude double, longitude double, ev_dc_fast_num double"


def registry(spark, rows):
    return spark.createDataFrame(rows, FIELDS).selectExpr("*", "'ELEC' as fuel_type_code", "'E' as status_code", "'public' as access_code")


def meters(a, b):
    (p, q), (r, s) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((r - p) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((s - q) / 2) ** 2
    return 2 * 6371008.8 * np.arcsin(np.minimum(1, np.sqrt(h)))


def check(spark, rows):
    known = [r for r in rows if r[1] is not None and r[2] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180]
    slow, fast = ([r for r in known if bool(r[3] and r[3] > 0) == side] for side in (False, True))
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in nearest_fast_charger(registry(spark, rows)).collect()}
    assert set(got) == {r[0] for r in slow}
    away = meters(*(np.array([r[1:3] for r in side], float) for side in (slow, fast)))
    ids = np.array([r[0] for r in fast])
    for row, r in zip(away, slow, strict=True):
        found, km = got[r[0]]
        assert abs(km * 1000 - row.min()) < 0.01
        assert found == ids[row == row.min()].min() or abs(row[ids == found][0] - row.min()) < 1e-6


def test_points_all_over_the_globe(spark):
    rng = np.random.default_rng(3)
    n = 3000
    lat, lon = np.degrees(np.arcsin(rng.uniform(-1, 1, n))), rng.uniform(-180, 180, n)
    lat[:600], lon[:600] = rng.normal(10, 0.02, 600), rng.normal(20, 0.02, 600)
    lon[600:900] = np.where(rng.random(300) < 0.5, 1, -1) * rng.uniform(179.9, 180, 300)
    lat[900:1000] = np.where(rng.random(100) < 0.5, 1, -1) * rng.uniform(89.9, 90, 100)
    rows = [(i, float(a), float(b), [None, 0.0, 2.0][i % 3]) for i, (a, b) in enumerate(zip(lat, lon, strict=True))]
    rows += [(5000 + i, 10.0, 20.0, float(i % 2)) for i in range(40)]
    odd = [None, float("nan"), float("inf"), 91.0]
    check(spark, rows + [(6000 + i, v, 20.0, float(i % 2)) for i, v in enumerate(odd * 2)])


def test_all_fast_ones_lie_far_away(spark):
    rng = np.random.default_rng(4)
    rows = [(i, float(rng.uniform(-40, -30)), float(rng.uniform(-180, -170)), 0.0) for i in range(300)]
    check(spark, rows + [(1000 + i, float(rng.uniform(50, 51)), float(rng.uniform(5, 6)), 1.0) for i in range(300)])


def test_ties_and_no_fast_station(spark):
    rows = [(1, 0.0, 0.0, None), (9, 1.0, 0.0, 1.0), (7, 1.0, 0.0, 1.0), (8, 60.0, 0.0, 1.0)]
    assert [r["nearest_id"] for r in nearest_fast_charger(registry(spark, rows)).collect()] == [7]
    assert [tuple(r) for r in nearest_fast_charger(registry(spark, rows[:1])).collect()] == [(1, None, None)]


def test_pairs_of_cubes_are_compared_where_they_are_made(spark):
    points = on_sphere(spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0)], "id long, latitude double, longitude double"))
    plan = near_cubes(points, points)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(slow#" in plan
    assert "hashpartitioning(slow_in#" not in plan
