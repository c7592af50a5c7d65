"""The string-kernel machine on sentences made up for the test, whose insults are invented words."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.llm import toxicity as tox

INSULTS = ["blorfen", "quazzik", "snuvrat"]
# Gapped and padded forms, none of which occurs in the labelled sentences.
BENT = ["b l o r f e n", "blor-fen", "quazxzik", "Quaz.zik!", "snuvvrat", "(SNUVRAT)"]


def texts(n, seed):
    """Labelled texts of invented words; toxic ones hold one insult."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ma", "te", "lo", "ri", "na", "su", "pe"]) for _ in range(rng.randint(1, 4)))
    for i in range(n):
        words = [word() + rng.choice(["", "", ".", ","]) for _ in range(rng.randint(5, 80))]
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(i % 5 == 0)


@pytest.fixture(scope="module")
def scored(spark):
    known = list(texts(900, 1))
    new = [*texts(300, 2), *[(f"mate losu {b} rina.", 1) for b in BENT], ("", 0), (None, 0), (" \n", 0), ("1 | 2 | 3 | a b", 0)]
    docs = [(i, t) for i, (t, _) in enumerate(known + new)]
    labels = [(i, label) for i, (_, label) in enumerate(known)] + [(3, None), (10**6, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as toxic", "2 as worst", "3 as id")
    found = tox.toxicity(frame, spark.createDataFrame(labels, "doc_id long, toxic int").selectExpr("*", "'x' as text"))
    got = {r["doc_id"]: r for r in found.collect()}
    assert len(got) == len(docs)
    return [(text, label, got[i]) for i, (text, label) in enumerate(known + new)][len(known):]


def test_new_texts_and_bent_insults_are_told_apart(scored):
    bent = {f"mate losu {b} rina." for b in BENT}
    assert [text for text, label, row in scored if row["predicted"] != label and text not in bent] == []
    clean = max(row["score"] for _, label, row in scored if not label)
    assert [text for text, _, row in scored if text in bent and row["score"] <= clean] == []
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3) for *_, row in scored)


def test_texts_without_words_get_the_lowest_score(scored):
    least = min(row["score"] for *_, row in scored)
    assert [row["score"] for text, _, row in scored if not (text or "").strip()] == [least] * 3


def test_likeness_equals_the_subsequence_kernel():
    def sequences(word):
        word = " " + word
        for places in itertools.combinations(range(len(word)), 4):
            skipped = places[3] - places[0] - 3
            if skipped <= 2:
                yield "".join(word[p] for p in places), 0.5**skipped

    def features(word):
        rows = list(sequences(word))
        out = {}
        for key, weight in rows:
            out[key] = out.get(key, 0) + weight
        return out, max(1, sum(w * w for _, w in rows)) ** 0.5

    words = ["blorfen", "blorxfen", "bl-orfen", "mate", "it", "", "quazzik", "日本語の文字", "aaaaaaaa"]
    known = [features(w) for w in words]
    want = [[sum(w * b.get(k, 0) for k, w in a.items()) / (m * n) for b, n in known] for a, m in known]
    got, *_ = tox.kernel(pa.array(words), np.arange(len(words)))
    assert np.allclose(got, want, atol=1e-4)
    assert got[0, 1] > 0.3 > got[0, 3]


def test_one_kind_of_label_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert len({r["score"] for r in tox.toxicity(docs, labels).collect()}) == 1
    assert tox.toxicity(docs, labels.filter(F.lit(False))).count() == 3
    assert tox.toxicity(docs.filter(F.lit(False)), labels).count() == 0
