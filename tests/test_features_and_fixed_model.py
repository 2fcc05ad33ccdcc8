"""Feature job, encodings, splits and the fixed-weight model."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, same_frames
from tabml.operators.clean import GroupMeanFill, ModeFill
from tabml.operators.features import QuantileCuts, fit_category_dictionary, index_categories
from tabml.plans import features as FP

CASES = [
    (FP.category_dictionary, FP.CATEGORY_DICTIONARY_SQL),
    (FP.index_categories_job, FP.INDEX_CATEGORIES_SQL),
    (FP.prepare_features, FP.PREPARE_FEATURES_SQL),
    (FP.score_fixed_model, FP.SCORE_FIXED_MODEL_SQL),
    (FP.positive_scores, FP.POSITIVE_SCORES_SQL),
    (FP.keyed_split_job, FP.KEYED_SPLIT_SQL),
    (FP.split_summary, FP.SPLIT_SUMMARY_SQL),
    (FP.kfold_assignment_job, FP.KFOLD_ASSIGNMENT_SQL),
    (FP.gender_baseline_submission, FP.GENDER_BASELINE_SUBMISSION_SQL),
    (FP.prepare_new_passenger_features, FP.PREPARE_NEW_PASSENGER_FEATURES_SQL),
    (FP.submission_fixed_model, FP.SUBMISSION_FIXED_MODEL_SQL),
    (FP.assemble_features_job, FP.ASSEMBLE_FEATURES_SQL),
    (FP.decode_category_indexes, FP.DECODE_CATEGORY_INDEXES_SQL),
    (FP.fixed_model_holdout_metrics, FP.FIXED_MODEL_HOLDOUT_METRICS_SQL),
    (FP.fixed_model_roc_curve, FP.FIXED_MODEL_ROC_CURVE_SQL),
    (FP.gender_baseline_metrics, FP.GENDER_BASELINE_METRICS_SQL),
    (FP.prepare_features_fitted, FP.PREPARE_FEATURES_FITTED_SQL),
    (FP.feature_drift, FP.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, any_root, job, sql):
    assert_same_rows(job(spark, any_root), duck(any_root), sql)


def test_indexer_small_answer(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    d = fit_category_dictionary(df, {"v": "v"})
    assert sorted((r["value"], r["index"]) for r in d.collect()) == [("a", 1.0), ("b", 2.0), ("c", 0.0)]
    unseen = spark.createDataFrame([("z",), (None,), ("a",)], "v string")
    got = index_categories(unseen, d, {"v": ("v", "i")}).collect()
    assert sorted((r.v or "", r.i) for r in got) == [("", 3.0), ("a", 1.0), ("z", 3.0)]


def test_decode_returns_every_seen_value(spark, sf001):
    decoded = FP.decode_category_indexes(spark, sf001)
    prepared, _ = FP.fit_feature_state(spark, sf001)
    want = prepared.select("passenger_id", "sex", F.col("embarked_filled").alias("embarked"), F.col("mapped_title").alias("title"))
    got = decoded.select("passenger_id", "sex", "embarked", "title")
    assert same_frames(got, want)


def test_assembled_array_order_and_missing(spark, odd):
    rows = FP.assemble_features_job(spark, odd).join(FP.feature_frame(spark, odd), ["passenger_id", "survived"]).collect()
    for r in rows:
        values = [r[c] for c in FP.FEATURE_COLUMNS]
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            assert r.features is None
        else:
            assert r.features == [float(v) for v in values]


def test_group_mean_fill_rules(spark):
    # Invented ages by title, made up for this test.
    df = spark.createDataFrame(
        [("Mr", 30.0), ("Mr", None), ("Mr", 35.0), ("Ms", None), (None, 10.0), (None, None), ("Dr", float("nan"))],
        "t string, age double",
    )
    fill = GroupMeanFill.fit(df, "age", ["t"], digits=0)
    got = sorted((r.t or "", r.age) for r in fill.transform(df).collect())
    # Mr mean 32.5 rounds half away from zero to 33; Ms and Dr have no known age and
    # take the overall mean 25; the NULL title is a group of its own with mean 10.
    assert got == sorted([("Mr", 30.0), ("Mr", 33.0), ("Mr", 35.0), ("Ms", 25.0), ("", 10.0), ("", 10.0), ("Dr", 25.0)])


def test_mode_fill_ties_and_case(spark):
    df = spark.createDataFrame([("S",), ("s",), ("Q",), ("Q",), ("S",), (None,)], "e string")
    fill = ModeFill.fit(df, "e")
    assert fill.mode.first()["__mode"] == "Q"
    assert sorted(r.e for r in fill.transform(df).collect()) == ["Q", "Q", "Q", "S", "S", "s"]
    empty = spark.createDataFrame([(None,), (None,)], "e string")
    assert [r.e for r in ModeFill.fit(empty, "e").transform(empty).collect()] == [None, None]


def test_quantile_bins_within_rank_error(spark, sf01):
    bins = FP.quantile_bins(spark, sf01)
    current = FP.current_passengers(spark, sf01)
    for col in ("fare", "age"):
        known = sorted(
            r[0] for r in current.select(col).collect() if r[0] is not None and not math.isnan(r[0])
        )
        n = len(known)
        cuts = QuantileCuts.fit(current, [col]).cuts.first()[0]
        for k, c in enumerate(cuts, start=1):
            lo = known[max(0, math.floor((0.2 * k - 0.001) * n) - 1)]
            hi = known[min(n - 1, math.ceil((0.2 * k + 0.001) * n) - 1)]
            assert lo <= c <= hi
    pairs = bins.join(current, "passenger_id").select("fare", "fare_bin").dropna().collect()
    ordered = sorted((r.fare, r.fare_bin) for r in pairs if not math.isnan(r.fare))
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))


def test_keyed_split_is_repeatable_under_repartitioning(spark, sf001):
    current = FP.current_passengers(spark, sf001)
    from tabml.operators.split import keyed_split

    a = keyed_split(current, "passenger_id").select("passenger_id", "split")
    b = keyed_split(current.repartition(7), "passenger_id").select("passenger_id", "split")
    assert same_frames(a, b) and a.count() == current.count()


def test_random_split_is_complete_and_near_twenty_percent(spark, sf01):
    rows = FP.random_split_rows(spark, sf01).collect()
    n = len(rows)
    assert len({r.passenger_id for r in rows}) == n
    test = sum(r.split == "test" for r in rows)
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_fitted_features_learn_from_training_rows_only(spark, sf001):
    frame, state = FP.fitted_feature_frame(spark, sf001)
    titled = FP.split_titled(spark, sf001)
    # Changing every test row's embarkation must not change any learned value.
    poisoned = titled.withColumn(
        "embarked", F.when(F.col("split") == "test", F.lit("X")).otherwise(F.col("embarked"))
    ).withColumn("age", F.when(F.col("split") == "test", F.lit(500.0)).otherwise(F.col("age")))
    other = FP.fit_on_training(poisoned.where(F.col("split") == "train"))
    assert same_frames(state.dictionary, other.dictionary)
    assert same_frames(state.age_fill.means, other.age_fill.means)
    assert frame.count() == titled.count()


def test_fixed_model_holdout_and_curve(spark, sf001):
    test = FP.holdout_scored(spark, sf001).collect()
    m = FP.fixed_model_holdout_metrics(spark, sf001).first()
    assert m.test_rows == len(test)
    correct = sum(1 for r in test if r.prediction == r.label)
    assert m.accuracy == pytest.approx(correct / len(test))
    pos = [r.margin for r in test if r.label == 1]
    neg = [r.margin for r in test if r.label == 0]
    pairs = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert m.auc == pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    curve = sorted(FP.fixed_model_roc_curve(spark, sf001).collect(), key=lambda r: (r.fp, r.tp))
    assert curve[0].threshold is None and (curve[0].tp, curve[0].fp) == (0, 0)
    assert (curve[-1].tp, curve[-1].fp) == (len(pos), len(neg))


def test_new_passenger_features_do_not_change_dictionary(spark, sf001):
    new = FP.prepare_new_passenger_features(spark, sf001)
    _, state = FP.fit_feature_state(spark, sf001)
    sizes = {r.column_name: r["count"] for r in state.dictionary.groupBy("column_name").count().collect()}
    for r in new.collect():
        assert 0 <= r.sex_index <= sizes["sex"]
        assert 0 <= r.title_index <= sizes["title"]
    assert new.select("passenger_id").distinct().count() == FP.current_new_passengers(spark, sf001).count()


def test_refresh_matches_rebuild_with_frozen_dictionary(spark, sf001, tmp_path):
    loads = FP.read_table(spark, sf001, "passengers")
    out = str(tmp_path / "table")
    cut = loads.approxQuantile("passenger_id", [0.5], 0.0)[0]
    early = loads.where(F.dayofyear("loaded_at") < 250)
    late = loads.where(F.dayofyear("loaded_at") >= 250)
    FP.build_feature_table(spark, early, sf001, out)
    FP.refresh_features(spark, late, sf001, out, "s0")
    FP.refresh_features(spark, late.where(F.col("passenger_id") < cut), sf001, out, "s1")  # replay part
    got = spark.read.parquet(f"{out}/features").drop("bucket")
    current = FP.current_of(loads)
    titled = FP.with_titles(current, FP.read_table(spark, sf001, "title_map"))
    prepared = FP.with_filled_embarked_constant(
        FP.with_constant_age_fill(titled, FP.read_table(spark, sf001, "age_defaults"))
    )
    want = FP.encode_features(prepared, spark.read.parquet(f"{out}/dictionary"))
    assert got.count() == want.count()
    assert same_frames(got.select(want.columns), want)


def test_gender_baseline_small_answer(spark):
    from tabml.operators.metrics import classification_summary

    df = spark.createDataFrame([(0, 0), (0, 0), (0, 0), (1, 0)], "label int, prediction int")
    r = classification_summary(df, [], "label", "prediction").first()
    assert r.accuracy == pytest.approx(0.75)
    assert r.weighted_precision == pytest.approx(0.5625)
    assert r.weighted_f1 == pytest.approx(0.642857142857)


def test_ranking_split_into_count_ranges_matches_one_window(spark):
    from tabml.operators.features import rank_values

    # Invented value counts with many ties, made up for this test.
    counts = spark.createDataFrame(
        [("a", f"v{i:04d}", (i * 7) % 13) for i in range(600)] + [("b", f"w{i}", i % 3) for i in range(50)],
        "column_name string, value string, count bigint",
    )
    one = sorted(tuple(r) for r in rank_values(counts).collect())
    split = sorted(tuple(r) for r in rank_values(counts, values_per_range=40).collect())
    assert one == split
    assert sorted(r[2] for r in one if r[0] == "a") == [float(i) for i in range(600)]


def test_csv_round_trip(spark, odd, tmp_path):
    from tabml.sources.tables import read_csv, write_csv

    current = FP.current_passengers(spark, odd)
    path = write_csv(current, str(tmp_path / "csv"))
    back = read_csv(spark, path, current.schema)
    assert same_frames(back, current)


def test_sparse_feature_columns_stay(spark, sf001, tmp_path):
    """A column that the features need is kept though most of its values are missing."""
    for name in ("title_map", "age_defaults"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rows = spark.read.parquet(f"{sf001}/passengers.parquet")
    rows.selectExpr(*(c if c != "parch" else "if(passenger_id % 10 < 7, null, parch) as parch" for c in rows.columns)).write.parquet(
        f"{tmp_path}/passengers.parquet"
    )
    features = FP.prepare_features(spark, str(tmp_path))
    assert "parch" in features.columns and features.count() == rows.select("passenger_id").distinct().count()
