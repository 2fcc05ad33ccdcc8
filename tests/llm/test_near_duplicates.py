"""Near-duplicate groups against a comparison of all pairs, and odd rows."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.llm.components import connected_components
from tabml.llm.near_duplicates import _linked, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def brute_force(rows, size, percent):
    """Components by comparing every pair of rows with a set each."""
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (key, _), g in zip(rows, group):
        smallest[g] = min(smallest.get(g, key), key)
    return sorted((key, len(s), smallest[g], key == smallest[g]) for (key, _), s, g in zip(rows, sets, group))


def made_up_rows():
    """Texts of invented words with copies that have a few words changed."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([3, 30, 120, 300]))
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    odd = [None, "", " \t\n ", "one", "ONE", "one two", "Ärger ärger", "a b c d e", "x " * 3000]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    draw.shuffle(rows)
    return rows


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_shingles", "component_id", "kept").collect())


def test_same_groups_as_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    for size in (4, 5):
        assert result(near_duplicates(docs, shingle_words=size)) == brute_force(rows, size, 80)


def test_large_groups_are_compared_in_blocks(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates(docs, shingle_words=4, group_shingles=500)) == brute_force(rows, 4, 80)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = "the same six words in both"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (9, None)], "doc_id long, text string")
    got = {tuple(r) for r in near_duplicates(docs).collect()}
    assert got == {(7, 2, 7, True), (None, 2, 7, False), (9, 0, 9, True)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(5, i) for i in range(6, 40)]
    links = spark.createDataFrame(chain + star + [(3, 3), (None, 1), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 5 for i in range(6, 40)}}


def joined(links, n):
    """Smallest number that each of ``n`` sets reaches over links."""
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_of_a_group_against_all_pairs(percent):
    draw = np.random.default_rng(percent)
    sets = []
    for _ in range(40):
        base = draw.integers(0, 300, draw.integers(1, 60))
        sets += [np.unique(np.concatenate([base, draw.integers(0, 300, k)])).astype(np.uint64) for k in (1, 2, 4, 9)]
    want = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
    ]
    assert joined(_linked(list(range(len(sets))), sets, percent), len(sets)) == joined(want, len(sets))


def test_large_groups_in_one_task():
    """Texts that share a passage but are no copies, and as many near copies of one text."""
    draw = np.random.default_rng(1)
    passage, text = np.arange(60), np.arange(1000, 1100)
    strangers = [np.sort(np.concatenate([passage, draw.integers(10_000, 2**60, 40)])).astype(np.uint64) for _ in range(20_000)]
    copies = [np.sort(np.concatenate([np.delete(text, i % 100), [20_000 + i]])).astype(np.uint64) for i in range(20_000)]
    start = time.process_time()
    assert _linked(list(range(20_000)), strangers, 80) == []
    assert len(_linked(list(range(20_000)), copies, 80)) == 19_999
    assert time.process_time() - start < 60
