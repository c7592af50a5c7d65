"""Learned queries reach their quality bars on held-out records."""

import pytest
from pyspark.sql import functions as F

from kerbside.plans import learning
from kerbside.plans.registry import vehicle_latest_specs
from tests.conftest import tables


def read(spark, name, sf="sf0.01"):
    return spark.read.parquet(f"{tables(sf)}/{name}.parquet")


def auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_crash_scores_rank_crashes_first(spark):
    feed = read(spark, "complaint_feed")
    scores = learning.crash_from_summary(feed)
    truth = learning.earliest_complaints(feed, ["summary", "crash"])
    rows = scores.join(truth, "odiNumber").select("crash_score", "crash").collect()
    held = truth.filter(F.col("odiNumber") % 5 == 0).count()
    assert len(rows) == held
    assert all(0.0 <= r.crash_score <= 1.0 for r in rows)
    assert auc([(r.crash_score, r.crash) for r in rows]) >= 0.75


def test_component_predictions_f1(spark):
    feed = read(spark, "complaint_feed")
    pred = {r.odiNumber: set(r.predicted) for r in learning.component_from_summary(feed).collect()}
    truth = {r.odiNumber: set(r.labels) for r in learning.component_labels(feed).filter("odiNumber % 5 = 0").collect()}
    assert pred.keys() == truth.keys()
    tp = sum(len(pred[k] & truth[k]) for k in truth)
    fp = sum(len(pred[k] - truth[k]) for k in truth)
    fn = sum(len(truth[k] - pred[k]) for k in truth)
    f1 = 2 * tp / (2 * tp + fp + fn)
    assert f1 >= 0.35


def test_ev_range_error(spark):
    for sf in ["sf0.01", "sf0.1"]:
        specs = read(spark, "vehicle_specs", sf)
        pred = learning.ev_range_regression(specs)
        truth = vehicle_latest_specs(specs).select("id", "range")
        rows = pred.join(truth, "id").collect()
        assert rows
        mae = sum(abs(r.predicted_range - r.range) for r in rows) / len(rows)
        mean = sum(r.range for r in rows) / len(rows)
        assert mae <= 0.25 * mean, (sf, mae, mean)


def test_topics_cover_every_narrative(spark):
    feed = read(spark, "complaint_feed")
    out = learning.complaint_topic_clusters(feed)
    n = feed.select("odiNumber").distinct().count()
    assert out.count() == n
    assert out.select("topic").distinct().count() > 1
    assert out.filter(F.size("top_terms") != 8).count() == 0


def test_geo_clusters_assign_every_located_station(spark):
    feed = read(spark, "station_feed")
    out = learning.station_geo_clusters(feed)
    located = feed.filter("latitude IS NOT NULL AND longitude IS NOT NULL").select("id").distinct().count()
    assert out.count() == located
    assert out.agg(F.max("km_to_center")).first()[0] < 3000


@pytest.mark.parametrize("learn", [learning.component_from_summary, learning.crash_from_summary])
def test_complaints_without_a_narrative_are_scored_too(spark, learn):
    feed = spark.read.parquet(f"{tables('sf0.001')}/complaint_feed.parquet")
    silent = feed.withColumn("summary", F.expr("if(odiNumber % 3 = 0, null, summary)"))
    asked = silent.filter("odiNumber % 5 = 0" + (" and components is not null" if learn is learning.component_from_summary else ""))
    assert learn(silent).count() == asked.select("odiNumber").distinct().count()


def test_component_features_are_stored_once(spark):
    feed = read(spark, "complaint_feed", "sf0.001")
    assert feed.inputFiles()
    assert not learning.component_from_summary(feed).inputFiles()
