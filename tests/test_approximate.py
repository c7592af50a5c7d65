"""Approximate queries stay within their stated bounds of the exact answers."""

from collections import defaultdict

from pyspark.sql import functions as F

from kerbside.plans import station_reports
from kerbside.plans.registry import station_registry
from tests.conftest import tables


def feed(spark, sf):
    return spark.read.parquet(f"{tables(sf)}/station_feed.parquet")


def test_approx_distinct_stations_within_bound(spark):
    for sf in ["sf0.01", "odd"]:
        f = feed(spark, sf)
        approx = {r.ev_network: r.approx_stations for r in station_reports.approx_distinct_stations_by_network(f).collect()}
        exact = {
            r.ev_network: r.n
            for r in f.filter("fuel_type_code = 'ELEC'").groupBy("ev_network").agg(F.countDistinct("id").alias("n")).collect()
        }
        assert approx.keys() == exact.keys()
        for k, n in exact.items():
            if n < 100:
                assert approx[k] == n
            else:
                assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quartiles_are_group_values_within_rank_bound(spark):
    reg = station_registry(feed(spark, "sf0.01")).filter("ev_level2_evse_num IS NOT NULL")
    values = defaultdict(list)
    for r in reg.select("country", "state", "ev_level2_evse_num").collect():
        values[(r.country, r.state)].append(r.ev_level2_evse_num)
    out = station_reports.approx_charger_quantile_by_state(reg).collect()
    assert len(out) == len(values)
    for r in out:
        vs = sorted(values[(r.country, r.state)])
        n = len(vs)
        assert r.stations == n
        for p, got in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            assert got in vs
            ranks = [i for i, v in enumerate(vs, 1) if v == got]
            assert min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n) + 1
