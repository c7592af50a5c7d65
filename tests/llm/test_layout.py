"""Shards, mixtures, packed windows and licences: exact laws on made-up documents."""

import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from kerbside.llm import licenses, mixing, packing, sharding

COLUMNS = "doc_id long, text string, source string, lang string"


def documents(rows=700, seed=9):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=rng.randint(1, 9)))
    out = [(0, None, None, None), (1, "", "s1", "aa"), (2, " . ", "s2", "aa"), (3, "long " * 30_000, "s1", "bb")]
    for i in range(4, rows):
        text = "same text " * 9 if i % 3 == 0 else " ".join(word() for _ in range(int(rng.paretovariate(0.9)) % 900 + 1))
        out.append((i, text, f"s{min(rng.randrange(8), 4)}", rng.choice(["aa", "aa", "bb", "cc"])))
    return [*out, out[-1]]


@pytest.fixture(scope="module")
def docs(spark):
    clashing = ["'x' as id", "'x' as node", "1 as size", "2 as topic", "3 as task", "4 as lines"]
    return spark.createDataFrame(documents(), COLUMNS).selectExpr("*", *clashing)


def test_shards_have_equal_bytes_and_gapless_slots(docs):
    for shards in (1, 5, 8):
        got = sharding.shard_by_bytes(docs.filter("doc_id <> 3"), shards).toPandas()
        texts = {i: (t or "").encode() for i, t, *_ in documents()}
        assert len(got) == len(documents()) - 1
        size = {i: len(t) + 16 for i, t in texts.items()}
        assert (got["size"] == got["doc_id"].map(size)).all()
        assert (got["text_crc32"] == got["doc_id"].map({i: zlib.crc32(t) for i, t in texts.items()})).all()
        total = got.groupby("shard")["size"].sum()
        assert sorted(total.index) == list(range(shards))
        assert total.max() - total.min() <= 2 * max(size[i] for i in size if i != 3)
        assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_small_groups_of_equal_texts_stay_together(spark):
    data = [(i, f"text {i // 4} " * (1 + i // 4 % 30)) for i in range(2000)]
    got = sharding.shard_by_bytes(spark.createDataFrame(data, "doc_id long, text string"), 8).toPandas()
    assert (got.groupby(got["doc_id"] // 4)["shard"].nunique() > 1).sum() <= 7


def test_partitions_dont_grow_with_the_number_of_shards(spark, monkeypatch):
    counts, whole = [], sharding.checkpointed
    monkeypatch.setattr(sharding, "checkpointed", lambda rows: counts.append((out := whole(rows)).rdd.getNumPartitions()) or out)
    docs = spark.range(300, numPartitions=3).selectExpr("id as doc_id", "repeat('ab ', cast(id as int)) as text")
    assert sharding.shard_by_bytes(docs, 40).select("shard").distinct().count() == 40
    assert len(counts) > 5 and max(counts) <= 3


def test_more_shards_than_documents_and_none(spark):
    few = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert sharding.shard_by_bytes(few, 5).count() == 2
    assert sharding.shard_by_bytes(few.limit(0), 5).count() == 0


def test_raking_meets_all_targets():
    rng = np.random.default_rng(1)
    cells = pd.DataFrame([(s, x, t) for s in "abc" for x in "xy" for t in range(4)], columns=list(mixing.MARGINS))
    cells["tokens"] = rng.integers(1, 1000, len(cells))
    targets = {"source": {"a": 2, "b": 1, "c": 1}, "lang": {"x": 0.9, "y": 0.1}, "topic": dict.fromkeys(range(4), 1)}
    weighted = cells.assign(w=mixing.rake(cells, targets) * cells["tokens"])
    for margin, shares in targets.items():
        got = weighted.groupby(margin)["w"].sum() / weighted["w"].sum()
        assert all(abs(got[v] - x / sum(shares.values())) < 1e-5 for v, x in shares.items())


def test_mixture_draws_the_share_and_weights_meet_targets(docs):
    got = mixing.mix_documents(docs.filter("doc_id <> 3"), 0.5).toPandas()
    assert len(got) == len(documents()) - 1 and got["chance"].between(0, 1).all()
    expected = (got["chance"] * got["n_tokens"]).sum() / got["n_tokens"].sum()
    assert abs(expected - 0.5) < 0.01
    natural = got.groupby("lang")["n_tokens"].sum() ** 0.5
    weighted = (got["chance"] * got["weight"] * got["n_tokens"]).groupby(got["lang"]).sum()
    assert np.allclose(weighted / weighted.sum(), natural / natural.sum(), atol=1e-3)
    again = mixing.mix_documents(docs.filter("doc_id <> 3").repartition(3), 0.5).toPandas()
    assert set(got[got["drawn"]]["doc_id"]) == set(again[again["drawn"]]["doc_id"])


def test_drawn_documents_keep_their_columns(docs):
    drawn = mixing.draw_documents(docs, 0.5)
    assert drawn.columns == docs.columns and 0 < drawn.count() < docs.count()
    assert mixing.draw_documents(docs.limit(0), 0.5).count() == 0


def test_documents_with_any_column_names_are_drawn(docs):
    odd = docs.dropDuplicates(["doc_id"]).selectExpr("*", "1 as col", "2 as drawn_id", "3 as drawn_copies", "5 as `copies`", "6 as `a.b`", "7 as row")
    drawn = mixing.draw_documents(odd, 0.9, repeat=True)
    assert drawn.columns == odd.columns
    assert {tuple(r)[10:] for r in drawn.collect()} == {(1, 2, 3, 5, 6, 7)}


def test_drawn_tokens_meet_targets_beyond_what_a_source_holds(spark):
    data = [(i, "some words of text", "rare" if i % 10 == 0 else "usual", "aa") for i in range(20_000)]
    drawn = corpus_pipeline.source_mix(spark, spark.createDataFrame(data, COLUMNS), "").toPandas()
    assert abs((drawn["source"] == "rare").mean() - 0.25) < 0.01
    assert abs(len(drawn) / len(data) - 0.7) < 0.01
    assert set(drawn["doc_id"]) >= set(range(0, 20_000, 10))


def test_windows_are_an_exact_round_trip(docs):
    path = packing.word_tokenizer()
    got = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, window=1024, step_windows=4).toPandas()
    plain = Tokenizer.from_file(path)
    pieces = dict(list(got.sort_values("start").groupby("doc_id")))
    for i, text, *_ in documents():
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        mine = pieces[i]
        assert (mine["doc_tokens"] == len(ids)).all()
        assert list(mine["start"]) == [0, *np.cumsum(mine["length"])[:-1]] and mine["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in mine.itertuples())
    windows = got.sort_values("offset").groupby("sequence_id")
    assert sorted(windows.groups) == list(range(len(windows)))
    for _, w in windows:
        assert list(w["offset"]) == [0, *np.cumsum(w["length"])[:-1]] and w["length"].sum() <= w["context"].iloc[0]
    filled = windows["length"].sum()
    assert (filled < windows["context"].first()).sum() <= 1
    assert (got.groupby(["context", "step"])["length"].sum() <= 4 * 1024).all()


def test_odd_words_are_tokenized_as_in_whole_texts():
    import pyarrow as pa

    path = packing.word_tokenizer()
    texts = ["It's, DON'T!? Été. H̱ İ a b x\u0085y 12:30;; ...\t z ẞΣ. 한글, 'll", None, "", "?! a.b,c.", "a" * 5000]
    texts += ["(a word).", 'say "yes".', "50%.", 'a "word", f(x); x_. **b**: it\'s. 5! \u0130. \u0958, \u00e9. \ufb2a;"']
    ids, cuts = packing.WordTokens(open(path, encoding="utf-8").read()).encode(pa.array(texts))
    plain = Tokenizer.from_file(path)
    for text, a, b in zip(texts, cuts, cuts[1:], strict=False):
        assert list(ids[a:b]) == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END], text


def test_many_words_are_tokenized_apart_and_whole():
    import pyarrow as pa

    plain = Tokenizer.from_file(packing.word_tokenizer())
    limited = Tokenizer.from_file(packing.word_tokenizer())
    limited.enable_truncation(3)
    limited.enable_padding(length=5)
    texts = [" ".join(f"unheard{i}of{i}, {i}" for i in range(k, k + 900)) for k in (0, 600, 1500)]
    ids, cuts = packing.WordTokens(limited.to_str()).encode(pa.array(texts))
    for text, a, b in zip(texts, cuts, cuts[1:], strict=False):
        assert list(ids[a:b]) == [*plain.encode(text, add_special_tokens=False).ids, packing.END]


def test_what_is_left_gets_a_window_that_holds_it(spark):
    docs = spark.createDataFrame([(1, "a " * 3000)], "doc_id long, text string")
    rows = packing.pack_documents(docs, packing.word_tokenizer()).collect()
    assert [(r["length"], r["context"], r["offset"]) for r in rows] == [(3001, 4096, 0)]


def test_packing_nothing(docs):
    assert packing.pack_documents(docs.limit(0), packing.word_tokenizer()).count() == 0


def test_licences_in_any_spelling(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "known_licenses")
    mit = open(os.path.join(folder, "MIT.txt")).read()
    data = [
        (1, mit.upper().replace("<YEAR>", "2020").replace("\n\n", "\n")), (2, f"intro\n{'Licensed under the APACHE licence version 2.0'}\nmore"),
        (3, "Released under the MIT License."), (4, "We released under the MIT License."), (5, None), (6, ""), (7, "x " * 100_000),
        (8, "* Released under the MIT Licence!\n\nLicensed under CC BY-NC 4.0"), (8, "copy"),
    ]
    frame = spark.createDataFrame(data, "doc_id long, text string").selectExpr("*", "1 as digest", "'x' as license")
    got = {r["doc_id"]: (r["file_license"], r["licenses"]) for r in licenses.find_licenses(frame).collect()}
    none = (None, [])
    assert got == {
        1: ("MIT", ["MIT"]), 2: (None, ["Apache-2.0"]), 3: ("MIT", ["MIT"]), 4: none, 5: none, 6: none, 7: none,
        8: (None, ["CC-BY-NC-4.0", "MIT"]),
    }


def test_whole_licence_texts_are_known(spark):
    texts = {name: open(f"/usr/share/common-licenses/{file}", encoding="utf-8").read() for name, file in (
        ("Apache-2.0", "Apache-2.0"), ("GPL-3.0", "GPL-3"), ("LGPL-2.1", "LGPL-2.1"), ("BSD-3-Clause", "BSD"), ("MPL-2.0", "MPL-2.0"),
        ("CC0-1.0", "CC0-1.0"),
    )}
    frame = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r["doc_id"]: r["file_license"] for r in licenses.find_licenses(frame).collect()} == {name: name for name in texts}
