"""Equal texts against a plain grouping in Python, filters against sets, and odd rows."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tabml.llm.exact_duplicates import exact_duplicates
from tabml.llm.fuse_filter import build_filter, may_contain


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 60_000])
def test_filter_holds_every_key_and_few_others(size):
    draw = np.random.default_rng(size)
    keys = draw.integers(0, 2**64 - 1, size, np.uint64)
    made = build_filter(np.concatenate([keys, keys[: size // 2]]))
    assert may_contain(made, keys).all()
    others = draw.integers(0, 2**64 - 1, 100_000, np.uint64)
    assert may_contain(made, others).mean() < 0.01
    assert size < 1000 or len(made) < 1.6 * size + 200


def plain(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    made = []
    for text, keys in groups.items():
        first = min((k for k in keys if k is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        made += [(k, first, len(keys), k == first, digest) for k in keys]
    return sorted(made, key=str)


def made_up_rows():
    draw = random.Random(4)
    texts = ["word " * draw.randrange(1, 5) + str(draw.randrange(150)) for _ in range(500)]
    rows = [(i * 3 - 40, t.replace(" ", draw.choice([" ", "\n", " \t ", "\x0b"]))) for i, t in enumerate(texts)]
    rows += [(9000 + i, "the same") for i in range(300)] + [(9990, "the  same "), (9991, " the same")]
    rows += [(-100, None), (-99, ""), (-98, " "), (-97, "\n\t"), (None, "the same"), (None, "no id"), (None, "no id"), (9999, "no\xa0id")]
    rows += [rows[0], (9998, "long " * 100_000), (9997, "long " * 100_000)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("batches,key_bits", [(2, 64), (1, 64), (3, 64), (2, 3)])
def test_against_plain_grouping(spark, batches, key_bits):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as digest", "3 as key")
    got = exact_duplicates(docs, batches=batches, key_bits=key_bits)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
