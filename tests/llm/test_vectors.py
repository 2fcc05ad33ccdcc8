"""Neighbour search and embedding near-duplicates against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tabml.llm.embedding_duplicates import embedding_duplicates
from tabml.llm.neighbours import nearest_neighbours

ODD = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]


def made_up_vectors(n, copies, noise):
    draw = np.random.default_rng(n)
    base = draw.normal(size=(n, 16)).astype(np.float32)
    close = base[draw.integers(0, 12, copies)] + noise * draw.normal(size=(copies, 16))
    return np.concatenate([base, close, base[:20]]).astype(np.float32).astype(float)


def table(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(len(vectors) + i, v) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id", "2 as shard")


@pytest.mark.parametrize("spread", [0, 0.1, 0.2, 0.5])
def test_neighbours_found_and_their_scores(spark, spread):
    vectors = made_up_vectors(3000, 500, 0.05)
    lengths = np.exp(spread * np.random.default_rng(2).standard_normal(len(vectors)))
    vectors *= lengths[:, None] / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[500:900] = vectors[500] * np.linspace(0.5, 2, 400)[:, None]  # many of one direction
    rows = table(spark, vectors)
    got = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=10, shard_rows=1200).collect()
    vectors = vectors.astype(np.float32).astype(float)
    found, hits, asked = {}, 0, range(0, len(vectors), 20)
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], rel=1e-12)
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert set(found) == set(asked)
    for query, near in found.items():
        assert near == sorted(near) and len(near) == 10 and query not in [i for _, i in near]
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({i for _, i in near} & set(np.lexsort((np.arange(len(scores)), -scores))[:10].tolist()))
    assert hits >= 0.95 * 10 * len(asked)


def test_neighbours_among_many_equal_vectors(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(2000, 16))
    vectors[draw.permutation(2000)[:1000]] = vectors[0]
    vectors[:40:4] = vectors[0] + 0.01 * draw.normal(size=(10, 16))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32).astype(float)
    rows = table(spark, vectors)
    found = {}
    for r in nearest_neighbours(rows, rows.where("vec_id < 200"), k=20, shard_rows=600).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for query in range(200):
        scores = np.array([math.fsum(v * vectors[query]) for v in vectors]).round(12)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:20].tolist()
        assert sorted(found[query]) == list(range(1, 21))
        hits += len(set(found[query].values()) & set(best))
    assert hits >= 0.99 * 20 * 200


def test_few_vectors_and_empty_table(spark):
    rows = table(spark, np.eye(16)[:3])
    got = nearest_neighbours(rows, rows, k=20).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [2000, 60])
def test_same_links_as_all_pairs(spark, block_rows):
    vectors = made_up_vectors(1500, 400, 0.12)
    got = {r.vec_id: r for r in embedding_duplicates(table(spark, vectors), block_rows=block_rows, training_rows=700).collect()}
    vectors = vectors.astype(np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    while True:
        new = np.where(close, label, len(label)).min(1)
        if (new == label).all():
            break
        label = new
    assert len(got) == len(vectors) + len(ODD)
    for i in range(len(unit)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (close[i].sum() - 1, label[i], label[i] == i)
    for i in range(len(unit), len(got)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_repeated_rows_and_no_vectors(spark):
    rows = table(spark, np.eye(16)[:1])
    got = sorted(tuple(r) for r in embedding_duplicates(rows.unionAll(rows.limit(1))).where("vec_id = 0").collect())
    assert got == [(0, 1, 0, True)] * 2
    assert embedding_duplicates(rows.limit(0)).count() == 0


def test_both_sides_count_a_link_at_the_limit(spark):
    """Pairs just above the limit, in different lists as well; few may be missed, none by one side."""
    draw = np.random.default_rng(9)
    one, other = draw.standard_normal((2, 4000, 16))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    pairs = np.concatenate([one, 0.951 * one + np.sqrt(1 - 0.951**2) * other])
    made = spark.createDataFrame([(i, v) for i, v in enumerate(pairs.tolist())], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in embedding_duplicates(made, spread=1.0).collect()}
    assert sum(links.values()) % 2 == 0 and 3000 < sum(links[i] > 0 for i in range(4000))
    assert sum(links[i] != links[i + 4000] for i in range(4000)) < 20  # chance neighbours of one of the two
