"""Pooled weights against known answers, and the replayed year against fits by the definition."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabml.operators.imputation import pooled
from tabml.plans import studies as S
from tabml.plans.passengers import passengers

PEOPLE = "passenger_id long, survived int, pclass int, sex string, age double, sib_sp int, parch int"


def made_up_people(n, missing):
    """Passengers whose survival follows a known logistic model; younger ones lack an age more often."""
    draw = np.random.default_rng(11)
    pclass, female, family = draw.integers(1, 4, n), draw.random(n) < 0.4, draw.integers(0, 4, n)
    age = 40 - 4 * pclass + 2 * female + 10 * draw.standard_normal(n)
    alive = draw.random(n) < 1 / (1 + np.exp(-(2.0 - 0.03 * age - 0.8 * pclass - 0.2 * family + 2.2 * female)))
    age = np.where(draw.random(n) < missing * (1 + 0.5 * (pclass == 3)), np.nan, age)
    return [
        (i, int(alive[i]), int(pclass[i]), "female" if female[i] else "male", float(age[i]), int(family[i]), 0) for i in range(n)
    ]


def newton(rows):
    """Weights and standard errors of the complete rows by Newton's method."""
    X = np.array([[1, r[4], r[2], r[5], r[3] == "female"] for r in rows], float)
    y, w = np.array([r[1] for r in rows]), np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-X @ w))
        information = X.T @ (X * (p * (1 - p))[:, None])
        w += np.linalg.solve(information, X.T @ (y - p))
    return w, np.sqrt(np.diag(np.linalg.inv(information)))


def test_complete_ages_give_the_plain_regression(spark):
    rows = made_up_people(1500, 0)
    got = S.survival_factors(spark.createDataFrame(rows, PEOPLE)).collect()
    weights, errors = newton(rows)
    assert [r.term for r in got] == ["intercept", "age", "pclass", "family_size", "female"]
    assert [r.coefficient for r in got] == pytest.approx(weights.tolist(), rel=1e-5)
    assert [r.standard_error for r in got] == pytest.approx(errors.tolist(), rel=1e-5)
    assert all(r.between_variance == 0 and r.copies == S.COPIES for r in got)


def test_missing_ages_widen_the_errors(spark):
    rows = made_up_people(4000, 0.3)
    got = {r.term: r for r in S.survival_factors(spark.createDataFrame(rows, PEOPLE)).collect()}
    truth = {"intercept": 2.0, "age": -0.03, "pclass": -0.8, "family_size": -0.2, "female": 2.2}
    _, whole = newton(made_up_people(4000, 0))
    for (term, value), least in zip(truth.items(), whole):
        assert abs(got[term].coefficient - value) < 3.5 * got[term].standard_error
    assert got["age"].standard_error > 1.05 * whole[1] and got["age"].between_variance > 0


def test_pooling_rules():
    mean, within, between, error = pooled(np.array([[1.0], [2.0], [6.0]]), np.array([[1.0], [2.0], [2.0]]))[:, 0]
    assert (mean, within, between) == (3.0, 3.0, 7.0) and error == pytest.approx(math.sqrt(3 + 4 / 3 * 7))


def test_backtest_counts_and_later_loads(spark, sf001, tmp_path):
    got = S.backtest_by_month(spark, sf001).orderBy("month").collect()
    loads = passengers(spark, sf001)
    firsts = {r.m: r.n for r in loads.groupBy("passenger_id").agg(F.trunc(F.min("loaded_at"), "month").alias("m")).groupBy("m").agg(F.count("*").alias("n")).collect()}
    months = sorted(firsts)
    assert [r.month for r in got] == months[1:]
    assert all(r.test_rows <= firsts[r.month] and r.train_rows <= sum(firsts[m] for m in months if m < r.month) for r in got)
    assert all(0.2 < r.log_loss < 0.7 and 0.6 < r.auc < 1 for r in got if r.test_rows > 100)
    # What is loaded from a month on does not change its model.
    end = months[2]
    loads.where(F.col("loaded_at") < F.lit(end)).write.parquet(str(tmp_path / "passengers.parquet"))
    spark.read.parquet(f"{sf001}/title_map.parquet").write.parquet(str(tmp_path / "title_map.parquet"))
    again = S.backtest_by_month(spark, str(tmp_path)).collect()
    assert len(again) == 1 and again[0][:3] == got[0][:3] and again[0][3:] == pytest.approx(got[0][3:])
