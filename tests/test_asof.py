"""Versions in force against a lookup of every row, for keys of any size."""

from __future__ import annotations

import random

import pytest

from tabml.operators.asof import as_of_join


@pytest.mark.parametrize("range_times", [10, 60, 10**6])
def test_against_lookup(spark, range_times):
    draw = random.Random(range_times)
    keys = [1] * 10 + [2, 2, 3, 4]  # most rows and versions are of one key
    versions = {(draw.choice(keys), draw.randrange(300)): draw.choice([None, draw.random()]) for _ in range(250)}
    rows = [(i, draw.choice(keys + [5]), draw.randrange(-20, 320)) for i in range(400)]
    made = as_of_join(
        spark.createDataFrame(rows, "row int, k int, at int"),
        spark.createDataFrame([(k, t, v) for (k, t), v in versions.items()], "k int, since int, value double"),
        "k", "at", "since", range_times=range_times,
    )
    assert made.columns == ["row", "k", "at", "since", "value", "later_versions"]
    want = []
    for row, key, at in rows:
        since = max((t for k, t in versions if k == key and t <= at), default=None)
        want.append((row, key, at, since, versions.get((key, since)), sum(k == key and t > at for k, t in versions)))
    assert sorted(tuple(r) for r in made.collect()) == want


def test_no_versions(spark):
    rows = spark.createDataFrame([(1, 5)], "k int, at int")
    assert as_of_join(rows, spark.createDataFrame([], "k int, since int"), "k", "at", "since").collect() == [(1, 5, None, 0)]
