"""Generic operators against plain formulations on random small tables."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callboard.functions.numbers import parse_integer, safe_ratio
from callboard.functions.text import spelling_key
from callboard.operators.joins import filter_by_keys, lookup_join, unmatched_rows
from callboard.operators.ranking import distributed_rank, top_k, top_n_per_group


def _key(t):
    return tuple((x is None, x) for x in t)


def _random_tables(spark, seed):
    rnd = random.Random(seed)
    left = [(rnd.choice([None, 1, 2, 3, 4, 5]), rnd.randint(0, 3)) for _ in range(60)]
    right = [(rnd.choice([None, 1, 2, 2, 3, 9]), f"r{i}") for i in range(12)]
    return (
        spark.createDataFrame(left, "k bigint, v int"),
        spark.createDataFrame(right, "rk bigint, name string"),
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lookup_join_equals_left_join(spark, seed):
    left, right = _random_tables(spark, seed)
    plain = left.join(right, left.k == right.rk, "left")
    got = lookup_join(left, right, "k", "rk")
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(map(tuple, plain.collect()), key=_key)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_unmatched_rows_counts_each_row_once(spark, seed):
    left, right = _random_tables(spark, seed)
    keys = {r.rk for r in right.collect() if r.rk is not None}
    want = [tuple(r) for r in left.collect() if r.k is None or r.k not in keys]
    got = [tuple(r) for r in unmatched_rows(left, right, "k", "rk").collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


@pytest.mark.parametrize("seed, hot_share", [(4, 0.001), (5, 0.05), (6, 1.1)])
def test_distributed_rank_equals_window_rank(spark, seed, hot_share):
    rnd = random.Random(seed)
    rows = [
        (i, rnd.choice(["a", "b", None]), rnd.choice([None, float("nan"), -0.0, 0.0, 1.5, 2.0, 2.0, 7.25]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id int, g string, m double")
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("m").desc_nulls_last())))
    got = distributed_rank(df, "g", "m", hot_share=hot_share)
    norm = lambda rs: sorted(((r.id, r.rank) for r in rs))
    assert norm(got.collect()) == norm(want.collect())


def test_top_k_and_top_n(spark):
    df = spark.createDataFrame(
        [("x", 5), ("x", 5), ("x", 3), ("x", None), ("y", None), ("y", None), (None, 1)], "g string, m int"
    )
    assert [tuple(r) for r in top_k(df, "m", 2, ["g"]).collect()] == [("x", 5), ("x", 5)]
    got = sorted(map(tuple, top_n_per_group(df, ["g"], "m", 1, rank_name="r").collect()), key=_key)
    assert got == sorted([("x", 5, 1), ("x", 5, 1), ("y", None, 1), ("y", None, 1), (None, 1, 1)], key=_key)


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("7", 1, 0), ("-12", 3, 4), ("+5", None, 2), (" 5", 0, None), ("3000000000", 2, 2), ("9e1", 1, 3), (None, 1, 1)],
        "t string, a int, b int",
    )
    got = df.select(
        parse_integer("t", "int").alias("i"), parse_integer("t", "bigint").alias("l"), safe_ratio("a", "b").alias("r")
    ).collect()
    assert [(r.i, r.l, r.r) for r in got] == [
        (7, 7, None),
        (-12, -12, 0.75),
        (None, None, None),
        (None, None, None),
        (None, 3000000000, 1.0),
        (None, None, 1 / 3),
        (None, None, 1.0),
    ]


def test_spelling_key(spark):
    # Made-up company spellings differing in case and white space.
    df = spark.createDataFrame([(" Acme\tTrading  BV ",), ("ACME trading bv",), ("acme trading bv",), (None,)], "c string")
    assert [r.k for r in df.select(spelling_key("c").alias("k")).collect()] == [
        "acme trading bv",
        "acme trading bv",
        "acme trading bv",
        None,
    ]


@pytest.mark.parametrize("keep", [True, False])
def test_filter_by_keys_with_hot_keys(spark, keep):
    rnd = random.Random(9)
    # One key holds about a third of the rows, another a tenth.
    rows = [(rnd.choice([7] * 10 + [3] * 3 + list(range(20)) + [None]), i) for i in range(600)]
    left = spark.createDataFrame(rows, "k bigint, i int")
    keys = spark.createDataFrame([(7,), (1,), (2,), (50,)], "key bigint")
    got = [tuple(r) for r in filter_by_keys(left, keys, "k", keep=keep).collect()]
    wanted = {7, 1, 2, 50}
    want = [r for r in rows if (r[0] is not None and r[0] in wanted) == keep]
    assert sorted(got, key=_key) == sorted(want, key=_key)
