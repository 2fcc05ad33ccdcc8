"""Jobs over tables without rows: they return no rows, or counts of 0, in their usual columns."""

from __future__ import annotations

import pytest

from tabml.plans import evaluation, features, manifest, passengers, profiles, runs
from conftest import TABLES


@pytest.fixture(scope="module")
def empty_root(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    passengers.merge_passenger_loads, features.refresh_feature_table, manifest.ingest_manifest_files,
    runs.passenger_versions_at_scoring, evaluation.challenger_significance, evaluation.run_metric_intervals,
    evaluation.calibrate_run_scores, evaluation.error_slices_by_run,
], ids=lambda job: job.__name__)
def test_no_rows(spark, empty_root, sf001, job):
    assert job(spark, empty_root).collect() == []


def test_profile_has_every_column(spark, empty_root):
    got = profiles.profile_passenger_loads(spark, empty_root).collect()
    assert {r.column_name for r in got} == set(passengers.PASSENGER_COLUMNS)
    assert all(r[1:] == (0, 0, 0, None, None, None, None) for r in got)
