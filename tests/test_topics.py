"""Topics are found in few steps, from every text, without reading the texts again."""

import math

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from kerbside.operators import topics
from kerbside.plans import learning

BRAKES = "brake pedal rotor squeal caliper fluid stopping distance".split()
DOORS = "door latch handle window hinge seal rattle mirror".split()


@pytest.fixture(scope="module")
def counted(spark):
    """Made-up word counts: even texts use words 0 to 7, odd ones 8 to 15, the last has none."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        words = np.unique(rng.integers(0, 8, 6)) + 8 * (i % 2)
        rows.append((i, Vectors.sparse(16, words.tolist(), rng.integers(1, 4, len(words)).astype(float).tolist())))
    return learning.checkpointed(spark.createDataFrame([*rows, (300, Vectors.sparse(16, [], []))], ["id", "features"]))


def test_gamma_derivatives():
    x = np.array([0.05, 0.7, 3.0, 250.0])
    h = 1e-5
    slope = [(math.lgamma(v + h) - math.lgamma(v - h)) / (2 * h) for v in x]
    assert np.allclose(topics.digamma(x), slope, rtol=1e-5)
    assert np.allclose(topics.trigamma(x), (topics.digamma(x + h) - topics.digamma(x - h)) / (2 * h), rtol=1e-4)


def test_leaps_end_where_single_steps_do():
    rng = np.random.default_rng(5)
    words, prior = rng.dirichlet(np.full(40, 0.3), 3).T, np.full(3, 0.4)
    given, counts = np.repeat(words[None], 20, 0), rng.integers(0, 5, (20, 40)).astype(float)
    found, parts = topics.topics_of_texts(given, counts, prior)
    slow = counts.sum(1)[:, None] / 3 + prior
    for _ in range(5000):
        share = np.exp(topics.digamma(slow))
        slow = share * np.einsum("nwt,nw->nt", given, counts / (given @ share[:, :, None])[:, :, 0]) + prior
    assert np.abs(found - slow).max() < 0.05
    assert np.allclose(parts.sum(2), counts)


def test_every_text_counts_once_in_a_pass(counted):
    start = LDA(k=2, maxIter=0, seed=7, optimizer="online").fit(counted).topicsMatrix().toArray()
    words = sum(r.features.toArray() for r in counted.collect())
    found, pace = topics.learn_topics(counted, 2, passes=1), 1025**-0.51
    assert np.allclose(found.weights.sum(1), (1 - pace) * start.sum(1) + pace * (words + 1))


def test_prior_follows_that_of_spark(counted):
    expected = LDA(k=2, maxIter=3, seed=7, optimizer="online", subsamplingRate=1.0).fit(counted)
    found = topics.learn_topics(counted, 2, passes=3)
    assert np.allclose(found.prior, expected.estimatedDocConcentration().toArray(), rtol=0.02)


def test_texts_of_different_words_get_different_topics(counted):
    rows = topics.with_main_topic(counted, topics.learn_topics(counted, 2, passes=40)).orderBy("id").collect()
    even, odd = {r.topic for r in rows[:300:2]}, {r.topic for r in rows[1:300:2]}
    assert len(even) == len(odd) == 1 and even != odd
    assert (rows[300].topic, rows[300].topic_weight) == (0, 0.0)


def test_narratives_are_read_once(spark, tmp_path):
    rows = [(i, i, "2024-01-01", " ".join(np.roll(DOORS if i % 2 else BRAKES, i)[:5]), "DOORS") for i in range(40)]
    names = "odiNumber long, request_id long, ingested_at string, summary string, components string"
    spark.createDataFrame(rows, names).write.parquet(f"{tmp_path}/feed")
    found = learning.complaint_topic_clusters(spark.read.parquet(f"{tmp_path}/feed"), topics=2)
    assert not found.inputFiles()
    assert found.count() == 40
    assert {w for r in found.select("top_terms").collect() for w in r.top_terms} <= {*BRAKES, *DOORS}
