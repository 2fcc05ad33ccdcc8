"""Runs of repeated words against a search of every start and period, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tabml.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, repeats=4, least=6):
    """Every stretch that repeats, from the definition."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(repeats * q, least):
                found.setdefault((start, end + q), q)  # the smallest period comes first
            start = end + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    draw = random.Random(8)
    texts = [[], ["one"], ["a"] * 5, ["a"] * 6, ["a"] * 777, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"], list("abcabcabcabcab") * 3]
    thue = ["a"]
    for _ in range(9):
        thue += ["b" if w == "a" else "a" for w in thue]
    texts += [thue, thue * 4, ["x"] + thue[:37] * 6 + ["x"]]
    for _ in range(250):
        words = draw.choices("abcdefgh"[: draw.choice([1, 2, 3, 8])], k=draw.randrange(60))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(words) + 1)
            words[at:at] = draw.choices("abc", k=draw.randrange(1, 9)) * draw.randrange(2, 9)
        texts.append(words)
    return texts + texts[-20:]


def test_find_runs_against_every_period():
    texts = made_up_texts()
    for some in [[t] for t in texts] + [texts]:
        words = np.array([ord(w) for t in some for w in (x[0] for x in t)], np.int64)
        text = np.repeat(np.arange(len(some)), [len(t) for t in some])
        at = np.cumsum([0] + [len(t) for t in some])
        want = [(s + a, s + a + n, q) for t, a in zip(some, at.tolist()) for s, n, q in plain_runs(t)]
        assert [tuple(r) for r in find_runs(words, text).tolist()] == want


def test_documents(spark):
    texts = made_up_texts()
    rows = [(i, draw_spaces(words, i)) for i, words in enumerate(texts)] + [(None, "b " * 9), (7, None), (-1, " \t\n"), (-2, "A a a é é É\x00")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as runs")
    got = periodic_runs(docs.repartition(3)).collect()
    assert len(got) == len(rows)
    split = lambda text: [w.decode() for w in (text or "").encode().split()]
    want = [(key, plain_runs(split(text)), collapse(split(text), plain_runs(split(text)))) for key, text in rows]
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).collect() == []


def draw_spaces(words, seed):
    draw = random.Random(seed)
    return "".join(draw.choice(["", "\n"]) + w + draw.choice([" ", "\t", "\r\n", "\x0b"]) for w in words)


def test_fewer_than_four_repeats_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.zeros(3, np.int64), np.zeros(3, np.int64), repeats=3)


def test_a_long_text_of_one_word():
    words = np.zeros(1_000_000, np.int64)
    assert find_runs(words, words).tolist() == [[0, 1_000_000, 1]]
