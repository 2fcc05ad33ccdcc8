"""Run-level metrics against SQL, known small answers and brute-force checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tabml.operators.ranking import (
    approx_auc_binned,
    area_summary,
    binary_metrics,
    cumulative_counts,
    roc_curve,
    score_label_counts,
)
from tabml.plans import runs as R

CASES = [
    (R.labelled_scores, R.LABELLED_SCORES_SQL),
    (R.scores_data_quality, R.SCORES_DATA_QUALITY_SQL),
    (R.confusion_counts_job, R.CONFUSION_COUNTS_SQL),
    (R.accuracy_by_run, R.ACCURACY_BY_RUN_SQL),
    (R.weighted_precision_by_run, R.WEIGHTED_PRECISION_BY_RUN_SQL),
    (R.weighted_f1_by_run, R.WEIGHTED_F1_BY_RUN_SQL),
    (R.class_metrics_by_run, R.CLASS_METRICS_BY_RUN_SQL),
    (R.roc_curve_by_run, R.ROC_CURVE_BY_RUN_SQL),
    (R.roc_auc_by_run, R.ROC_AUC_BY_RUN_SQL),
    (R.pr_auc_by_run, R.PR_AUC_BY_RUN_SQL),
    (R.binary_metrics_by_run, R.BINARY_METRICS_BY_RUN_SQL),
    (R.top_runs_by_auc, R.TOP_RUNS_BY_AUC_SQL),
    (R.score_histogram_by_run, R.SCORE_HISTOGRAM_BY_RUN_SQL),
    (R.run_auc_by_day, R.RUN_AUC_BY_DAY_SQL),
    (R.run_metrics_summary, R.RUN_METRICS_SUMMARY_SQL),
    (R.calibration_by_run, R.CALIBRATION_BY_RUN_SQL),
    (R.threshold_sweep_by_run, R.THRESHOLD_SWEEP_BY_RUN_SQL),
    (R.compare_runs_to_production, R.COMPARE_RUNS_TO_PRODUCTION_SQL),
    (R.passenger_versions_at_scoring, R.PASSENGER_VERSIONS_AT_SCORING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, any_root, job, sql):
    assert_same_rows(job(spark, any_root), duck(any_root), sql)


# The eight (score, label) rows of the worked example.
EXAMPLE = [(0.9, 1.0), (0.8, 1.0), (0.7, 0.0), (0.7, 1.0), (0.4, 0.0), (0.3, 0.0), (0.2, 1.0), (0.1, 0.0)]


def test_auc_and_curve_small_answer(spark):
    df = spark.createDataFrame(EXAMPLE, "score double, label double")
    m = binary_metrics(df).first()
    assert m.roc_auc == pytest.approx(0.78125)
    points = sorted((r.fp, r.tp) for r in roc_curve(df).collect())
    assert points == [(0, 0), (0, 1), (0, 2), (1, 3), (3, 3), (3, 4), (4, 4)]
    full = sorted((r.fp, r.tp) for r in roc_curve(df, drop_intermediate=False).collect())
    assert (2, 3) in full and len(full) == 8


@pytest.mark.parametrize("range_scores", [2, 7, 500])
def test_running_counts_do_not_depend_on_ranges(spark, sf001, range_scores):
    lab = R.labelled(spark, sf001)
    counts = score_label_counts(lab, ["run_id"])
    got = cumulative_counts(counts, ["run_id"], range_scores=range_scores)
    want = cumulative_counts(counts, ["run_id"], range_scores=10**9).select(got.columns)
    got_rows, want_rows = sorted(map(str, got.collect())), sorted(map(str, want.collect()))
    assert got_rows == want_rows and len(got_rows) == counts.count()


def test_one_large_run_among_many_small_ones(spark):
    large = spark.range(20_000).selectExpr("0L as run_id", "id / 20000D as score", "cast(id % 3 = 0 as double) as label")
    small = spark.range(1_200).selectExpr("1 + id div 4 as run_id", "(id % 4) / 4D as score", "cast(id % 4 > 1 as double) as label")
    counts = score_label_counts(large.unionAll(small), ["run_id"])
    split = area_summary(cumulative_counts(counts, ["run_id"], range_scores=100), ["run_id"])
    got = {r.run_id: r.roc_auc for r in split.collect()}
    assert len(got) == 301 and all(got[run] == 1.0 for run in range(1, 301))
    positives, negatives = range(0, 20_000, 3), 20_000 - len(range(0, 20_000, 3))
    below = sum(i - i // 3 for i in positives)  # negatives below each positive
    assert got[0] == pytest.approx(below / len(positives) / negatives)


def test_auc_brute_force_and_negation(spark, sf001):
    lab = R.labelled(spark, sf001)
    rows = lab.collect()
    by_run = {}
    for r in rows:
        by_run.setdefault(r.run_id, []).append((r.score, r.label))
    got = {r.run_id: r for r in binary_metrics(lab, ["run_id"]).collect()}
    negated = {r.run_id: r.roc_auc for r in binary_metrics(lab.withColumn("score", -F.col("score")), ["run_id"]).collect()}
    for run, pairs in list(by_run.items())[:5]:
        pos = [s for s, y in pairs if y == 1]
        neg = [s for s, y in pairs if y == 0]
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert got[run].roc_auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
        assert negated[run] == pytest.approx(1 - got[run].roc_auc, abs=1e-12)


def test_pr_auc_brute_force(spark, sf001):
    lab = R.labelled(spark, sf001).where(F.col("run_id") == 1).collect()
    scores = sorted({r.score for r in lab}, reverse=True)
    P = sum(r.label == 1 for r in lab)
    tp = fp = 0
    points = []
    for s in scores:
        tp += sum(1 for r in lab if r.score == s and r.label == 1)
        fp += sum(1 for r in lab if r.score == s and r.label == 0)
        points.append((tp / P, tp / (tp + fp)))
    area, prev = 0.0, (0.0, points[0][1])
    for p in points:
        area += (p[0] - prev[0]) * (p[1] + prev[1]) / 2
        prev = p
    got = R.pr_auc_by_run(spark, sf001).where(F.col("run_id") == 1).first().pr_auc
    assert got == pytest.approx(area, abs=1e-12)


def test_single_class_gives_null_area(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.6, 1.0)], "score double, label double")
    m = binary_metrics(df).first()
    assert m.roc_auc is None and m.pr_auc == pytest.approx(1.0)


def test_binned_auc_within_tolerance(spark, sf01):
    lab = R.labelled(spark, sf01)
    approx = {r.run_id: r for r in approx_auc_binned(lab, ["run_id"], max_thresholds=1000).collect()}
    exact = {r.run_id: r.roc_auc for r in binary_metrics(lab, ["run_id"]).collect()}
    assert set(approx) == {run for run, auc in exact.items() if auc is not None}
    for run, r in approx.items():
        assert r.thresholds <= 1000
        assert abs(r.auc_approx - exact[run]) <= 0.01


def test_binned_auc_of_ties_and_single_classes(spark):
    rows = [("ties", 0.5, i % 2) for i in range(40)] + [("apart", i / 40, i // 20) for i in range(40)] + [("one class", 0.1, 1)]
    df = spark.createDataFrame(rows, "name string, score double, label int")
    got = {r.name: (r.auc_approx, r.thresholds) for r in approx_auc_binned(df, ["name"]).collect()}
    assert got == {"ties": (0.5, 1), "apart": (1.0, 40)}
    assert approx_auc_binned(df.where("name = 'ties'")).first().auc_approx == 0.5


def test_quantiles_within_rank_error(spark, sf01):
    scores = R.read_table(spark, sf01, "scores")
    q = {r.run_id: r for r in R.approx_score_quantiles(spark, sf01).collect()}
    clean = scores.where(R.valid_score()).dropDuplicates(["run_id", "passenger_id"]).collect()
    by_run = {}
    for r in clean:
        by_run.setdefault(r.run_id, []).append(r.score)
    for run, values in by_run.items():
        values.sort()
        n = len(values)
        for prob, got in ((0.1, q[run].p10), (0.5, q[run].p50), (0.9, q[run].p90)):
            exact = math.ceil(prob * n)
            slack = math.ceil(0.01 * n)
            window = values[max(0, exact - 1 - slack): exact + slack]
            assert got in window
        assert q[run].p10 <= q[run].p50 <= q[run].p90


def test_run_summary_covers_every_run(spark, odd):
    summary = R.run_metrics_summary(spark, odd)
    ids = {r.run_id for r in R.read_table(spark, odd, "model_runs").collect()} | {
        r.run_id for r in R.read_table(spark, odd, "scores").select("run_id").distinct().collect()
    }
    rows = summary.collect()
    assert {r.run_id for r in rows} == ids
    for r in rows:
        if r.rows == 0:
            assert r.accuracy is None and r.roc_auc is None


def test_data_quality_law(spark, odd):
    for r in R.scores_data_quality(spark, odd).collect():
        assert r.null_score + r.nan_score + r.unknown_passenger + r.unlabelled + r.usable == r.stored_rows - r.repeat_rows
