"""Divergence of sources against a plain count in Python, and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabml.llm.source_divergence import radix_order, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least, top):
    """The same result from the definition: every term of a language for every source."""
    groups, languages, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang, source].update(terms)
        languages[lang].update(terms)
        docs[lang].update(set(terms))
    made = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(counts):
            size = sum(counts[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // size for t in kept}

        own, all_ = shares(counts), shares(languages[lang])
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        pairs = []
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                theirs = shares(groups[lang, other])
                pairs.append((-sum(apart(own[t], theirs[t]) for t in kept), other))
        terms = [(-apart(own[t], all_[t]), t) for t in kept if counts[t] and own[t] > all_[t]]
        for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            for rank, (value, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())), 1):
                made.append((lang, source, part, item, -value, rank))
    return sorted(made)


def made_up_rows():
    draw = random.Random(3)
    words = ["a", "The", "the", "élan", "Ärger", "ärger", "漢字", "eightcha", "ninechars", "sixteencharacter", "seventeencharacte"]
    words += ["long" * n for n in (5, 9, 40)] + ["".join(draw.choices("abcdefgh", k=draw.randrange(1, 20))) for _ in range(60)]
    rows = []
    for i in range(400):
        own = words[i % 7 :: 1 + i % 3]
        text = "".join(draw.choice(own) + draw.choice([" ", "1", "-", "\n", ", ", "_"]) for _ in range(draw.randrange(60)))
        rows.append((text, draw.choice(["en", "en", "de", None]), draw.choice(["s1", "s1", "s2", "ß", None])))
    return rows + [(None, "en", "silent"), ("", "fr", "x"), ("un deux", "fr", "y"), ("1 2 3", "it", "z"), rows[0], rows[0]]


@pytest.mark.parametrize("least,top", [(10, 10), (3, 4), (1000, 10)])
def test_against_plain_count(spark, least, top):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "'x' as term", "2 as p")
    got = source_divergence(docs.repartition(5), least_documents=least, top_terms=top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, least, top)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(docs).collect() == []


def test_radix_order_is_stable():
    draw = np.random.default_rng(1)
    high, low = draw.integers(0, 3, 5000, np.uint64), draw.integers(0, 2**64 - 1, 50, np.uint64)[draw.integers(0, 50, 5000)]
    assert (radix_order([high, low]) == np.lexsort([low, high])).all()
