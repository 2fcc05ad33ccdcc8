"""Quality scores: accuracy on held-out rows, shrunken site rates and odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabml.llm.quality import score_quality

SCHEMA = "doc_id long, text string, source string, lang string"


def made_up_documents(n=600):
    """Plain sentences of invented words, and junk with symbols or one repeated word."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(500)]
    rows, labels = [], []
    for i in range(n):
        text = draw.choices(vocabulary, k=draw.randrange(20, 200))
        good = i % 4 > 0
        if not good:
            text = [w + draw.choice(["%%", "$$$"]) for w in text] if i % 8 else text[:1] * len(text)
        rows.append((i, " ".join(text) + ".", f"s{i % 5}" if i > 3 else f"rare{i}", "en"))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_accuracy_and_rates(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash")).withColumn("site", F.lit(1))
    known = spark.createDataFrame(labels[::2] + [(0, None), (2, 7)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, known).collect()}
    assert len(got) == len(rows)
    held_out = labels[1::2]
    assert sum(got[i].kept == bool(good) for i, good in held_out) >= 0.97 * len(held_out)
    # A site with one document has the rate of all sites, not of its own text.
    assert abs(got[0].site_rate - 0.75) < 0.1


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, "", "a", None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = score_quality(docs, none).collect()
    assert len(got) == 3 and all(r.kept and r.text_score == 0.5 for r in got)
    assert score_quality(docs.limit(0), none).count() == 0


def mean(values):
    values = list(values)
    return sum(values) / len(values)


def pull(groups):
    """Rows that an expected rate counts for; groups are (scores, expected rate)."""
    chance = [e * (1 - e) for _, e in groups]
    between = mean((mean(g) - e) ** 2 - c / len(g) for (g, e), c in zip(groups, chance))
    return max(2, min(1000, mean(chance) / between - 1)) if between > 0 else 1000


def test_rates_of_sites_and_sections_against_plain_loops(spark):
    rows, labels = made_up_documents(400)
    rows = [(i, t, s, "abc"[i % 7 % 3]) for i, t, s, _ in rows]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    sites, sections = defaultdict(list), defaultdict(list)
    for i, _, site, section in rows:
        sites[site].append(got[i].text_score)
        sections[site, section].append(got[i].text_score)
    rate = mean(r.text_score for r in got.values())
    to_all = pull([(g, rate) for g in sites.values()])
    to_site = pull([(g, mean(sites[site])) for (site, _), g in sections.items()])
    for i, _, site, section in rows:
        own, g, h = got[i].text_score, sites[site], sections[site, section]
        site_rate = (sum(g) - own + to_all * rate) / (len(g) - 1 + to_all)
        assert got[i].site_rate == pytest.approx(site_rate)
        assert got[i].section_rate == pytest.approx((sum(h) - own + to_site * site_rate) / (len(h) - 1 + to_site))
