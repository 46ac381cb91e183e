"""Hard negatives against a plain search over all pairs.  All vectors are made up."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from callboard.llm import hard_negatives as hn

SCHEMA = "label bigint, vec_id bigint, score string, embedding array<float>"


def expected(rows, anchor_step):
    usable = [
        (v, l, [math.floor(256 * float(np.float32(x))) for x in e])
        for l, v, _, e in rows
        if v is not None and l is not None and e and all(x is not None and math.isfinite(x) for x in e)
    ]
    found = []
    for i, (anchor, label, mine) in enumerate(usable):
        if anchor % anchor_step:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(mine, e)), v, l)
            for j, (v, l, e) in enumerate(usable)
            if j != i and len(e) == len(mine)
        )
        for p_score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score]
            found += [(anchor, positive, k + 1, v, -p_score, -s) for k, (s, v, _) in enumerate(fits[:10])]
    return sorted(found)


def vectors(n, size, seed=3):
    rnd = random.Random(seed)
    centres = [[rnd.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rnd.randrange(4)
        rows.append((label, i, "x", [0.2 * c + rnd.gauss(0, 0.15) for c in centres[label]]))
    return rows


@pytest.mark.parametrize("size", [64, 13])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    rows = vectors(700, size)
    rows += [(1, 700 + i, "copy", rows[i][3]) for i in range(40)]  # equal scores
    rows += [
        (None, 800, "", rows[0][3]),
        (2, 801, "", None),
        (2, 802, "", []),
        (2, 803, "", [None] * size),
        (2, 810, "", [float("nan")] * size),
        (2, 820, "", [float("-inf")] * size),
        (2, 830, "", [0.0] * size),
        (2, 840, "", [-900.5] * size),
        (2, 850, "", [0.5, 0.25]),
        (3, 851, "", [0.25, 0.25]),
        (2, 852, "", [0.5, 0.25]),
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(map(tuple, hn.hard_negatives(table, lambda i: i % 10 == 0).collect()))
    assert got == expected(rows, 10)


def test_rows_of_one_id_are_different_rows(spark):
    rows = [(1, 0, "", [1.0, 0.0]), (1, 0, "", [1.0, 0.0]), (2, 5, "", [0.5, 0.0])]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 10 == 0).collect()
    assert [tuple(r) for r in got] == [(0, 0, 1, 5, 65536, 32768)] * 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, lambda i: i % 10 == 0).count() == 0


def test_bit_planes_keep_numbers_and_products():
    rnd = np.random.default_rng(1)
    for top in (1, 130, 1 << 24):
        values = rnd.integers(-top, top, (30, 21)).astype(np.int32)
        planes = hn.bit_planes(values)
        assert (hn.from_bit_planes(planes, 21) == values).all()
        anchors = rnd.integers(-300, 300, (7, 21))
        assert (hn.inner_products(hn.subset_sums(anchors), planes) == values.astype(np.int64) @ anchors.T).all()
