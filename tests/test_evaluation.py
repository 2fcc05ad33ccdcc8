"""Significance, intervals, calibration and error slices against SQL and plain definitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck, rows_of_spark, rows_of_sql
from tabml.operators.calibration import calibrate, fit_curves
from tabml.operators.intervals import metric_intervals, poisson_draws
from tabml.operators.significance import auc_differences
from tabml.plans import evaluation as E
from tabml.plans import runs as R


@pytest.mark.parametrize("job,sql", [
    (E.challenger_significance, E.CHALLENGER_SIGNIFICANCE_SQL), (E.error_slices_by_run, E.ERROR_SLICES_BY_RUN_SQL),
], ids=["significance", "slices"])
def test_matches_sql(spark, any_root, job, sql):
    got, want = rows_of_spark(job(spark, any_root)), rows_of_sql(duck(any_root), sql)
    assert len(got) == len(want)
    for one, other in zip(got, want):  # means may differ in the last of the digits kept
        assert all(a == b or isinstance(a, float) and a == pytest.approx(b, abs=2e-6) for a, b in zip(one, other)), (one, other)


def test_equal_rankings_have_no_error(spark):
    pairs = spark.createDataFrame([(1, y, x / 7, x / 7 * x) for x in range(40) for y in (0, 1) if x % (2 + y)], "g int, label int, score double, base_score double")
    got = auc_differences(pairs, "g").first()
    assert (got.auc_difference, got.standard_error, got.z) == (0.0, 0.0, None)


def test_intervals_agree_with_drawing_rows(spark):
    """Limits of many resamples that draw rows one by one."""
    draw = np.random.default_rng(5)
    label = draw.random(800) < 0.4
    score = np.round(np.clip(0.35 + 0.25 * label + 0.2 * draw.standard_normal(800), 0, 1), 2)

    def metrics(label, score):
        ranks = np.searchsorted(np.sort(score), score, "left") + np.searchsorted(np.sort(score), score, "right") + 1
        P, N = label.sum(), (~label).sum()
        made = [(label == (score > 0.5)).mean(), 0.0, 0.0, (ranks[label].sum() / 2 - P * (P + 1) / 2) / P / N]
        for c in (False, True):
            both, said, of = ((score > 0.5) == c)[label == c].sum(), ((score > 0.5) == c).sum(), (label == c).sum()
            made[1] += of / len(label) * both / said
            made[2] += of / len(label) * 2 * both / (said + of)
        return made

    rows = [(1, float(s), int(y)) for s, y in zip(score, label)]
    counts = R.score_label_counts(spark.createDataFrame(rows + [(2, 0.7, 1), (2, 0.9, 1)], "run_id int, score double, label int"), ["run_id"])
    got = {(r.run_id, r.metric): r for r in metric_intervals(counts, "run_id").collect()}
    picks = [draw.integers(0, 800, 800) for _ in range(4000)]
    limits = np.quantile([metrics(label[i], score[i]) for i in picks], [0.025, 0.975], axis=0).T
    for name, estimate, (lower, upper) in zip(("accuracy", "weighted_precision", "weighted_f1", "roc_auc"), metrics(label, score), limits):
        made = got[1, name]
        assert made.rows == 800 and made.estimate == pytest.approx(estimate)
        assert abs(made.lower - lower) < 0.15 * (upper - lower) > abs(made.upper - upper)
    assert got[2, "accuracy"][2:] == (2, 1.0, 1.0, 1.0) and got[2, "roc_auc"][2:] == (2, None, None, None)
    # Neither partitions nor ranges of scores change a draw.
    again = metric_intervals(counts.repartition(7), "run_id", range_scores=9)
    assert rows_of_spark(again) == sorted(((r.run_id, *rows_of_spark_row(r)) for r in got.values()), key=str)


def rows_of_spark_row(row):
    return [round(v, 6) + 0.0 if isinstance(v, float) else v for v in row[1:]]


def test_poisson_draws():
    draws = poisson_draws(np.array([1.0] * 300 + [0.0] + [5000.0] * 30), np.arange(331, dtype=np.uint64) * 77, 1000)
    assert abs(draws[:300, 1:].mean() - 1) < 0.01 and abs(draws[:300, 1:].var() - 1) < 0.02
    assert not draws[300].any()
    assert abs(draws[301:, 1:].mean() - 5000) < 3 and abs(draws[301:, 1:].var() / 5000 - 1) < 0.05


def test_run_intervals_estimates(spark, sf001):
    got = {(r.run_id, r.metric): r for r in E.run_metric_intervals(spark, sf001).collect()}
    for r in R.run_metrics_summary(spark, sf001).where("rows > 0").collect():
        for metric in ("accuracy", "weighted_precision", "weighted_f1", "roc_auc"):
            made = got.pop((r.run_id, metric))
            assert made.rows == r.rows and (made.estimate is None) == (r[metric] is None)
            assert made.estimate is None or made.estimate == pytest.approx(r[metric]) and made.lower <= made.upper
    assert not got


def plain_fit(points):
    """Pool neighbouring (score, positives, rows) whose shares fall."""
    blocks = []
    for score, p, n in sorted(points):
        blocks.append([score, score, p, n])
        while len(blocks) > 1 and blocks[-2][2] / blocks[-2][3] >= blocks[-1][2] / blocks[-1][3]:
            _, high, p, n = blocks.pop()
            blocks[-1] = [blocks[-1][0], high, blocks[-1][2] + p, blocks[-1][3] + n]
    return [(low, high, p / n) for low, high, p, n in blocks]


@pytest.mark.parametrize("range_scores", [5, 10**6])
def test_curves_against_plain_pooling(spark, range_scores):
    draw = random.Random(6)
    points = {(g, draw.randrange(500) / 500): (draw.randrange(4), draw.randrange(1, 4)) for g in (1, 1, 1, 2) for _ in range(150)}
    counts = spark.createDataFrame([(g, s, p, n) for (g, s), (p, n) in points.items()], "g int, score double, p long, n long")
    curves = fit_curves(counts, "g", range_scores)
    for group in (1, 2):
        want = plain_fit([(s, p, p + n) for (g, s), (p, n) in points.items() if g == group])
        got = sorted((r.low, r.high, r.value) for r in curves.where(F.col("g") == group).collect())
        assert [x[:2] for x in got] == [x[:2] for x in want] and [x[2] for x in got] == pytest.approx([x[2] for x in want])


def test_calibrated_example(spark):
    learned = [(1, 0.2, 0, 1), (1, 0.4, 1, 0), (1, 0.6, 0, 1), (1, 0.8, 1, 0)]
    curves = fit_curves(spark.createDataFrame(learned, "run_id int, score double, p long, n long"), "run_id")
    asked = [(1, s) for s in (-1.0, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 2.0)] + [(2, 0.5)]
    got = calibrate(spark.createDataFrame(asked, "run_id int, score double"), curves, "run_id").orderBy("run_id", "score")
    assert [r.calibrated for r in got.collect()] == pytest.approx([0, 0, 0.25, 0.5, 0.5, 0.5, 0.75, 1, 1, None])
    assert calibrate(spark.createDataFrame(asked, "run_id int, score double"), curves.limit(0), "run_id").where("calibrated is null").count() == 10


def test_calibrated_runs_rise_and_keep_the_positives(spark, sf001):
    got = E.calibrate_run_scores(spark, sf001)
    w = R.Window.partitionBy("run_id").orderBy("score")
    assert got.withColumn("last", F.lag("calibrated").over(w)).where("calibrated < last").count() == 0
    learned = E.keyed_split(R.labelled(spark, sf001), "passenger_id", E.SPLIT_SEED).where("split = 'train'")
    sums = learned.join(got.select("run_id", "passenger_id", "calibrated"), ["run_id", "passenger_id"]).groupBy("run_id").agg(
        F.sum("calibrated").alias("c"), F.sum("label").alias("y"))
    assert all(r.c == pytest.approx(r.y) for r in sums.collect())


def test_scores_to_calibrate_are_dealt_over_more_tasks_as_they_grow(spark, sf001, monkeypatch):
    monkeypatch.setattr(E, "parts_for", lambda rows: rows // 100 + 1)
    sizes = [r["count"] for r in E.calibrate_run_scores(spark, sf001).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 25 and max(sizes) < 300
