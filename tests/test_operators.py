"""Generic operators on small made-up frames: semantics, idempotence, partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from kerbside import operators as O
from kerbside.operators.prefix import max_before


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_distinct_rows_keeps_first_copy_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(3, "a", ["x", "y"]), (1, "a", ["x", "y"]), (2, "a", ["y", "x"]), (4, None, None), (5, None, None)],
        "ord int, v string, l array<string>",
    )
    once = O.distinct_rows(df, order=["ord"])
    assert rows(once) == Counter({(1, "a", ("x", "y")): 1, (2, "a", ("y", "x")): 1, (4, None, None): 1})
    assert rows(O.distinct_rows(once, order=["ord"])) == rows(once)
    assert rows(O.distinct_rows(df.repartition(7), order=["ord"])) == rows(once)


def test_first_and_last_per_key_keep_nulls(spark):
    df = spark.createDataFrame([("k", 2, "b"), ("k", 1, None), (None, 5, "n"), (None, 3, "m")], "k string, o int, v string")
    first = {r.k: r.v for r in O.first_per_key(df, ["k"], ["v"], ["o"]).collect()}
    last = {r.k: r.v for r in O.last_per_key(df, ["k"], ["v"], ["o"]).collect()}
    assert first == {"k": None, None: "m"}
    assert last == {"k": "b", None: "n"}


def test_latest_per_key_whole_row_and_extra(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "z")], "id int, t int, v string")
    out = O.latest_per_key(df, ["id"], ["t"], {"n": F.count(F.lit(1))})
    assert {tuple(r) for r in out.collect()} == {(1, 30, "c", 3), (2, 5, "z", 1)}


def test_overwrite_from_first_moves_column_last(spark):
    df = spark.createDataFrame([(0, "P", "OR"), (1, "P", "ME"), (2, "Q", None), (3, "Q", "TX")], "o int, city string, state string")
    out = O.overwrite_from_first(df, "city", "state", ["o"])
    assert out.columns == ["o", "city", "state"]
    assert {r.o: r.state for r in out.collect()} == {0: "OR", 1: "OR", 2: None, 3: None}
    filled = O.overwrite_from_first(df, "city", "state", ["o"], only_nulls=True)
    assert {r.o: r.state for r in filled.collect()} == {0: "OR", 1: "ME", 2: None, 3: "TX"}


def test_explode_keep_empty(spark):
    df = spark.createDataFrame([(1, ["a", "a"]), (2, []), (3, None)], "id int, l array<string>")
    assert rows(O.explode_keep_empty(df, "l")) == Counter({(1, "a"): 2, (2, None): 1, (3, None): 1})


def test_flatten_struct_dotted_names_and_exclude(spark):
    df = spark.createDataFrame([(1, (2, (3, 4)))], "id int, s struct<a:int, n:struct<b:int, c:int>>")
    out = O.flatten_struct(df, "s", exclude=["n.c"])
    assert out.columns == ["id", "a", "n.b"]
    assert tuple(out.first()) == (1, 2, 3)


def test_drop_sparse_columns_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, "x"), (3, "y", None), (4, "z", None)], "id int, half string, most string")
    assert O.drop_sparse_columns(df).columns == ["id", "half"]
    assert O.drop_sparse_columns(df, keep=["most"]).columns == ["id", "half", "most"]


def test_exact_quantile_and_cut(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 10]], "v int")
    assert O.exact_quantile(df, "v", 0.75).first()[0] == 4.75
    assert sorted(r.v for r in O.filter_below_quantile(df, "v").collect()) == [1, 2, 3]
    zeros = spark.createDataFrame([(0,)] * 4, "v int")
    assert O.filter_below_quantile(zeros, "v").count() == 0


def test_group_count_leaves_out_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), ("b", None)], "k string, j int")
    assert rows(O.group_count(df, ["k", "j"], "n")) == Counter({("a", 1, 2): 1})


def test_max_before_over_many_partitions(spark):
    import random

    rnd = random.Random(3)
    data = [(rnd.randint(0, 300), rnd.randint(0, 10_000)) for _ in range(2000)]
    df = spark.createDataFrame(data, "o long, v long").repartition(9)
    got = {(r.o, r.v): r.b for r in max_before(df, "o", "v", "b").collect()}
    for o, v in data:
        earlier = [w for p, w in data if p < o]
        assert got[(o, v)] == (max(earlier) if earlier else None)
