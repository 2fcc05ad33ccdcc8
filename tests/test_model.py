"""Training and tuning: optimality of the converged fit and the tuning laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import  same_frames
from tabml.plans import features as FP
from tabml.plans import model as MP
from tabml.sources.manifest import classify_lines, parsed_rows


def test_converged_fit_meets_optimality_conditions(spark, sf001):
    coefficients = {r.term: r.coefficient for r in MP.fit_logistic(spark, sf001).collect()}
    frame, _ = FP.fitted_feature_frame(spark, sf001)
    rows = frame.where((F.col("split") == "train") & F.col("survived").isin(0, 1)).dropna(
        subset=list(FP.FEATURE_COLUMNS)
    ).collect()
    x = np.array([[float(r[c]) for c in FP.FEATURE_COLUMNS] for r in rows])
    y = np.array([float(r.survived) for r in rows])
    w = np.array([coefficients[c] for c in FP.FEATURE_COLUMNS])
    b = coefficients["intercept"]
    sd = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    lam, alpha = MP.FIT_REG_PARAM, MP.FIT_ELASTIC_NET
    assert abs(np.mean(p - y)) < 1e-6
    for j in range(x.shape[1]):
        if sd[j] == 0:
            assert w[j] == 0
            continue
        v = w[j] * sd[j]
        g = np.mean((p - y) * x[:, j]) / sd[j]
        if abs(v) > 1e-9:
            assert abs(g + lam * (1 - alpha) * v + lam * alpha * np.sign(v)) < 1e-5
        else:
            assert abs(g) <= lam * alpha + 1e-5


@pytest.fixture(scope="module")
def holdout(spark, sf001):
    return MP.tune_holdout(spark, sf001).collect()


def test_holdout_laws(holdout):
    assert len(holdout) == 16
    best = [r for r in holdout if r.is_best]
    assert len(best) == 1
    top = max(r.validation_f1 for r in holdout)
    assert best[0].validation_f1 == top
    assert best[0].candidate == min(r.candidate for r in holdout if r.validation_f1 == top)
    assert all(0 <= r.validation_f1 <= 1 for r in holdout)


def test_model_job_agrees_with_tuning(spark, sf001, holdout):
    report = MP.train_tune_evaluate(spark, sf001).first()
    best = next(r for r in holdout if r.is_best)
    assert report.best_candidate == best.candidate
    for m in (report.accuracy, report.weighted_precision, report.weighted_f1):
        assert 0 <= m <= 1
    preds = MP.predict_trained_model(spark, sf001).collect()
    assert sum(r.survived in (0, 1) for r in preds) == report.test_rows
    for r in preds:
        assert r.probability == pytest.approx(1 / (1 + np.exp(-r.margin)))
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_roc_report_laws(spark, sf001):
    rows = MP.roc_report(spark, sf001).collect()
    points = sorted(rows, key=lambda r: (r.fpr, r.tpr))
    assert points[0].threshold is None and (points[-1].fpr, points[-1].tpr) == (1.0, 1.0)
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(points, points[1:]))
    assert all(r.auc == pytest.approx(area) for r in rows)


def test_crossval_laws(spark, sf001):
    rows = MP.tune_crossval(spark, sf001).collect()
    assert len(rows) == 16 and sum(r.is_best for r in rows) == 1
    for r in rows:
        assert len(r.fold_f1) == 3 and r.mean_f1 == pytest.approx(sum(r.fold_f1) / 3)


def test_submission_covers_every_new_passenger(spark, sf001):
    sub = MP.submission_trained_model(spark, sf001)
    ids = FP.current_new_passengers(spark, sf001).select("passenger_id")
    assert sub.count() == ids.count()
    assert same_frames(sub.select("passenger_id"), ids)
    labelled = FP.current_passengers(spark, sf001).select("passenger_id")
    assert sub.join(labelled, "passenger_id").count() == 0


def test_reproduce_model_runs_reports_every_run(spark, sf001):
    rows = MP.reproduce_model_runs(spark, sf001).collect()
    runs = MP.read_table(spark, sf001, "model_runs").count()
    assert len(rows) == runs
    for r in rows:
        if r.stored_scores is not None:
            assert 0 <= r.compared <= r.stored_scores
            assert 0.0 <= r.share_within_1e3 <= 1.0


def test_unlabelled_test_passengers_are_scored(spark, odd):
    frame = FP.fitted_feature_frame(spark, odd)[0].where("split = 'test'").dropna(subset=MP.FEATURE_COLUMNS)
    want = {(r.passenger_id, r.survived) for r in frame.select("passenger_id", "survived").collect()}
    got = {(r.passenger_id, r.survived) for r in MP.predict_trained_model(spark, odd).collect()}
    assert got == want and any(label not in (0, 1) for _, label in got)


def test_manifest_files_train_a_model_that_a_later_session_can_load(spark, sf001):
    rows = MP.train_and_score_manifest_files(spark, sf001).collect()
    lines = parsed_rows(classify_lines(MP.read_table(spark, sf001, "manifest_lines")).where("not labelled"))
    assert {r.passenger_id for r in rows} == {r.passenger_id for r in lines.select("passenger_id").distinct().collect()}
    assert len({r.passenger_id for r in rows}) == len(rows)
    for r in rows:
        assert r.survived == (None if r.probability is None else int(r.probability > 0.5))


def test_saved_model_scores_as_before(spark, sf001, tmp_path):
    run = MP.ModelRun.of_tables(spark, sf001)
    model = run.fitted()
    model.save(str(tmp_path / "model"))
    passengers = FP.current_passengers(spark, sf001)
    again = {r.passenger_id: r for r in MP.PassengerModel.load(spark, str(tmp_path / "model")).score(passengers).collect()}
    for r in run.predictions().collect():
        assert again[r.passenger_id].probability == pytest.approx(r.probability)
    assert len(again) == passengers.count()
    features = run.frame.select("passenger_id", *FP.FEATURE_COLUMNS).collect()
    assert all((again[r.passenger_id].probability is None) == (None in r) for r in features)


def test_early_stopping_finds_a_winner_of_the_full_grid_with_fewer_rows(spark, sf01):
    full = {r.candidate: r for r in MP.tune_with_early_stopping(spark, sf01, least_rows=10**9).collect()}
    grid = {r.candidate: r for r in MP.tune_holdout(spark, sf01).collect()}
    # A single sample of all rows is the plain grid search.
    assert {c: (r.validation_f1, r.is_best) for c, r in full.items()} == {
        c: (pytest.approx(r.validation_f1), r.is_best) for c, r in grid.items()
    }
    halved = MP.tune_with_early_stopping(spark, sf01, least_rows=200).collect()
    assert sorted(r.samples for r in halved) == [1] * 8 + [2] * 4 + [3] * 2 + [4] * 2
    assert len({r.train_rows for r in halved}) == 4
    best = next(r for r in halved if r.is_best)
    assert best.samples == 4 and best.train_rows == next(iter(full.values())).train_rows
    assert grid[best.candidate].validation_f1 >= max(r.validation_f1 for r in grid.values()) - 0.01
    assert sum(r.rows_read for r in halved) < 0.7 * sum(r.rows_read for r in full.values())
