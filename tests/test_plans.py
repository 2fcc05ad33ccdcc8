"""Physical plan checks: no Python in the row path, pruned scans, distributed windows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tabml.operators import ranking
from tabml.operators.ranking import cumulative_counts, score_label_counts
from tabml.plans import features as FP
from tabml.plans import passengers as P
from tabml.plans import runs as R

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    P.title_age_summary, P.validate_passenger_rows, P.passenger_load_conflicts, P.fill_age_by_group_mean,
    FP.score_fixed_model, FP.fixed_model_holdout_metrics, FP.quantile_bins,
    R.binary_metrics_by_run, R.run_auc_by_day, R.scores_data_quality, R.approx_auc_binned_job,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_current_passengers_prunes_columns_and_limits_before_shuffle(spark, sf001):
    plan = physical(P.title_counts(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    passenger_scan = next(s for s in schemas if "passenger_id" in s)
    assert set(f.split(":")[0] for f in passenger_scan.split(",")) == {"passenger_id", "name", "loaded_at"}
    assert "WindowGroupLimit" in plan


def test_roc_windows_are_partitioned_by_range(spark, sf001):
    counts = score_label_counts(R.labelled(spark, sf001), ["run_id"])
    text = physical(cumulative_counts(counts, ["run_id"], range_scores=50))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", text)
    assert windows, "the running sums are windows"
    assert all(spec.strip() for spec in windows), "no window runs over one unpartitioned task"
    assert any("__range" in spec for spec in windows)


def test_filters_reach_the_scan(spark, sf001):
    plan = physical(R.labelled_scores(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(score\)", plan)


def test_labelled_scores_are_dealt_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(R, "parts_for", lambda rows: rows // 100 + 1)
    current = spark.range(1000).select(F.col("id").alias("passenger_id"), (F.col("id") % 2).cast("int").alias("survived"))
    scores = current.select(F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("run_id"), "passenger_id", F.rand(1).alias("score"))
    labelled = R.labelled_scores_of(scores, current)
    sizes = [r["count"] for r in labelled.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and len(sizes) > 25 and max(sizes) < 300


def test_running_sums_are_dealt_over_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(ranking, "parts_for", lambda rows: rows // 100 + 1, raising=False)
    counts = spark.range(3000).select(
        (F.col("id") % 3).alias("run_id"), (F.col("id") / 3000).alias("score"), F.lit(1).alias("p"), F.lit(1).alias("n")
    )
    summed = cumulative_counts(counts, ["run_id"], range_scores=50)
    sizes = [r["count"] for r in summed.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and len(sizes) > 15 and max(sizes) < 600
