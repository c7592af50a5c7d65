"""Hard negatives against brute force, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(data, every):
    good = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v, label in data
            if i is not None and v and label is not None and None not in v and np.isfinite(v).all()]
    out = set()
    for i, label, v in {r[0]: r for r in sorted(good, key=lambda r: (r[1], r[2].tolist()), reverse=True)}.values():
        if i % every:
            continue
        scores = sorted((-int(v @ w), j, m == label) for j, m, w in good if j != i and len(w) == len(v))
        for p, j, _ in [s for s in scores if s[2]][:5]:
            near = [(n, k) for n, k, same in scores if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(near, 1)}
    return out


def clustered(n, size=8):
    """Vectors around a few centres, a third of them equal, with ties and odd ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, size))
    rows = centres[rng.integers(0, 6, n)] + 0.3 * rng.normal(size=(n, size))
    rows[::3] = centres[0]
    odd = [None, [], [float("nan")] * size, [float("inf")] * size, [None] + [1.0] * (size - 1), [1.0, 2.0], [2.0, 2.0], [1.5, 2.0]]
    data = [(i, v, None if i % 40 == 9 else i % 4) for i, v in enumerate([*rows.tolist(), *odd], 1)]
    return [*data, (None, rows[1].tolist(), 1), *[(i, rows[2].tolist(), label) for i in (20, 21) for label in (1, 2)]]


@pytest.mark.parametrize(("n", "leaf"), [(300, 256), (3000, 16)])
def test_equals_brute_force(spark, monkeypatch, n, leaf):
    monkeypatch.setattr(hard, "LEAF", leaf)
    data = clustered(n)
    frame = spark.createDataFrame(data, SCHEMA).selectExpr("*", "'x' as label_2", "1 as id", "true as anchor", "2 as tile")
    rows = hard.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in rows} == brute_force(data, 10)
    assert len(rows) == len(set(rows)) > n // 5


def test_a_tree_finds_the_best_rows_without_opening_all_leaves(monkeypatch):
    monkeypatch.setattr(hard, "LEAF", 16)
    rng = np.random.default_rng(1)
    rows = np.floor(1000 * (rng.normal(size=(50, 3))[rng.integers(0, 50, 20_000)] + 0.01 * rng.normal(size=(20_000, 3))))
    tree = hard.packed_tree(np.arange(20_000), np.zeros(20_000, int), rows)
    assert len(tree.boxes) > 3

    opened = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return super().__getitem__(key)

    counted = tree._replace(rows=tree.rows.view(Counted))
    far = np.full(1, -(2**62)), np.full(1, 2**62)
    asked = hard.Queries(np.array([-1]), np.zeros(1, int), rows[:1], *far, True)
    _, found, score = hard.best_rows(counted, asked, 5)
    want = np.lexsort((np.arange(20_000), -(rows @ rows[0])))[:5]
    assert found.tolist() == want.tolist() and score.tolist() == (rows @ rows[0])[want].tolist()
    assert len(opened) < 0.1 * len(tree.boxes[0][0])


def test_no_vectors_and_no_anchors(spark):
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    some = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1)], SCHEMA)
    assert hard.hard_negatives(some, F.col("vec_id") > 5).count() == 0
