"""Similarity joins of texts and vectors, and components, against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import blocks, components, pivot_index, shingle_join

BIG = 9_000


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def word_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def brute_components(data):
    sets = {i: word_set(t) for i, t in data}
    close = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    return roots(sets, [(i, j) for i in sets for j in sets if i < j and close(sets[i], sets[j])])


def near_texts():
    """Made-up texts: random ones, edited copies at all distances, short ones and copies of copies."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    data = [None, "", " \n", "one two", "ONE Two", "one two three four", "é à", "É à"]
    for _ in range(40):
        base = [word() for _ in range(rng.choice([5, 6, 9, 20, 60, 150, 400]))]
        data.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                base[rng.randrange(len(base))] = word()
            data.append(" ".join(base) if rng.random() < 0.8 else " ".join(base).upper())
    return list(enumerate(data, 3))


def test_near_duplicates_equal_brute_force(spark):
    data = near_texts()
    docs = spark.createDataFrame(data, "doc_id long, text string").selectExpr("*", "'x' as key", "1 as id", "2 as signature")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs).collect()}
    expected = brute_components(data)
    assert got == {i: (len(word_set(t)), expected[i]) for i, t in data}
    kept = shingle_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, root in expected.items() if i == root}


def test_signatures_are_short_and_come_before_other_stored_tables(spark, monkeypatch):
    docs = spark.createDataFrame(near_texts(), "doc_id long, text string")
    names, whole = [], shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", lambda rows, name: names.append(name) or whole(rows, name))
    shingle_join.near_duplicates(docs)
    assert names[0] == "common-signatures"
    signed = shingle_join.set_signatures(docs, "text")
    assert not signed.isEmpty() and signed.filter("signature < 0 or signature >= shiftleft(1L, 48)").isEmpty()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_duplicates(docs).count() == 0


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(2)
    for n in [*range(1, 60), 130, 700, 5000]:
        pool = rng.integers(0, 2**64, 2 * n, dtype=np.uint64)
        for changed in range(0, n // 8 + 1, max(1, n // 60)):
            for kept in {n, n - changed}:
                a, b = np.sort(pool[:n]), np.sort(np.concatenate([pool[changed:n], pool[n:n + kept + changed - n]]))
                both = n - changed
                if not len(b) or 100 * both < 80 * (n + len(b) - both):
                    continue
                row = np.repeat([0, 1], [len(a), len(b)])
                if both == n == len(b):
                    continue
                row, sign = shingle_join.signatures(row, np.concatenate([a, b]))
                assert set(sign[row == 0]) & set(sign[row == 1]), (n, changed)


@pytest.mark.parametrize("size", [60, 300, 3000])
def test_near_misses_in_a_large_group_are_seldom_compared(size):
    """Sets with a Jaccard similarity of 0.75 share signatures, but their sketches tell them apart."""
    rng = np.random.default_rng(size)
    common = rng.integers(0, 2**64, size * 6 // 7, dtype=np.uint64)
    sets = [np.sort(np.concatenate([common, rng.integers(0, 2**64, size - len(common), dtype=np.uint64)])) for _ in range(200)]
    row, n = np.repeat(np.arange(200), size), np.full(200, size)
    sketch = shingle_join.folded(pa.chunked_array([pa.array(shingle_join.sketches(row, np.concatenate(sets)))]))
    met = sum(len(i) for i, _ in shingle_join.near_in_block(n, np.arange(200), sketch, None))
    assert met < (0.5 if size == 60 else 0.02) * 200 * 199 / 2


def test_components_of_paths_stars_and_cliques(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(200, 260)] + [(500, i) for i in range(400, 480)] + [(7, 7), (9, 8)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]
    linked = {n for a, b in links if a != b for n in (a, b)}
    expected = roots({n for link in links for n in link}, links)
    rng.shuffle(links)
    got = {r["node"]: r["root"] for r in components.least_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: expected[n] for n in linked}


def test_blocks_let_all_pairs_of_a_group_meet(spark):
    rows = spark.createDataFrame([(g, i) for g, n in ((1, 1), (2, 7), (3, 40)) for i in range(n)], "g long, i long")

    def pairs(group):
        i = group["i"].to_pylist()
        assert len(i) <= 20 * 2
        met = [(group["g"][0].as_py(), a, b) for a in i for b in i if a < b]
        return [pa.RecordBatch.from_arrays([pa.array([m[k] for m in met], pa.int64()) for k in range(3)], ["g", "a", "b"])]

    met = {tuple(r) for r in blocks.compare_in_blocks(rows, ["g"], "i", pairs, "g long, a long, b long", block=10).collect()}
    assert met == {(g, a, b) for g, n in ((2, 7), (3, 40)) for a in range(n) for b in range(a + 1, n)}


def vectors():
    """Random vectors, near copies of some, exact and scaled copies, and odd ones."""
    rng, data = np.random.default_rng(6), []
    for _ in range(150):
        base = rng.normal(size=16)
        for noise in [0, *rng.choice([0, 0.02, 0.04, 0.06], rng.integers(0, 5))]:
            data.append(((base + noise * rng.normal(size=16)) * rng.choice([1, 3])).tolist())
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [1.0, 2.0]]
    return [(i, v, None if i % 50 == 7 else i % 2) for i, v in enumerate([*data, *odd])]


@pytest.mark.parametrize("block", [BIG, 30])
def test_vector_links_against_brute_force(spark, monkeypatch, block):
    data, whole = vectors(), pivot_index.compare_in_blocks
    monkeypatch.setattr(pivot_index, "compare_in_blocks", lambda *a, **k: whole(*a, **k, block=block))
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as first", "2 as vec")
    got = {r["vec_id"]: r for r in pivot_index.near_copies(frame).collect()}
    good = {i: (label, np.array(v, float)) for i, v, label in data if label is not None and v and None not in v
            and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, (_, v) in good.items()}
    links = {(i, j) for i in good for j in good if i != j and good[i][0] == good[j][0] and len(unit[i]) == len(unit[j])
             and unit[i] @ unit[j] >= 0.98}
    count = {i: sum(a == i for a, _ in links) for i, *_ in data}
    assert set(got) == set(count)
    assert all(got[i]["n_links"] <= n for i, n in count.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * len(links) > 100
    assert all(r["kept"] == (r["component_id"] == i) for i, r in got.items())
    expected = roots(count, links)
    assert sum(got[i]["component_id"] != root for i, root in expected.items()) <= 0.03 * len(expected)


def test_links_inside_a_large_group_of_unequal_near_copies(spark):
    rng = np.random.default_rng(7)
    rows = rng.normal(size=(3000, 64))
    rows[::3] = rows[0] + 0.1 * rng.normal(size=(1000, 64))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in pivot_index.near_copies(frame).collect()}
    assert all(got[i]["n_links"] <= n for i, n in enumerate(links))
    assert sum(r["n_links"] for r in got.values()) >= 0.97 * links.sum() > 900_000
    assert sum(got[i]["component_id"] != 0 for i in range(0, 3000, 3)) <= 10


def test_no_vectors(spark):
    assert pivot_index.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
