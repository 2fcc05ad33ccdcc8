"""Source targets and the words taken, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tabml.llm.mixing import mix_sources


def wanted(sizes, weights, share, most):
    """Targets by sharing the excess again until no source is above its most."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return target


UNEVEN = ["a"] * 300 + ["b"] * 40 + ["ß", "Z", None, "z"] * 25 + ["empty"]
ALIKE = [f"s{i % 20}" for i in range(600)]


@pytest.mark.parametrize("sources", [UNEVEN, ALIKE])
def test_targets_and_taken_words(spark, sources):
    draw = random.Random(3)
    rows = [(i, s, "" if s == "empty" else "w " * draw.randrange(60)) for i, s in enumerate(sources)] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, source, text in rows:
        n = len((text or "").split())
        sizes[source] += n
        largest[source] = max(largest[source], n)
    for r in got:
        assert r.source_size == sizes[r.source] and 0 <= r.repeats <= 2
        taken[r.source] += r.size * r.repeats
    for source, target in wanted(sizes, (5, 2, 1), 1.5, 2).items():
        assert next(r.target for r in got if r.source == source) == pytest.approx(target)
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x y")] * 3, "doc_id long, source string, text string")
    assert len({r.repeats for r in mix_sources(docs).collect()}) == 1
    assert mix_sources(docs.limit(0)).count() == 0
