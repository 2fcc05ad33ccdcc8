"""Small operators on invented rows."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tabml.functions import extract_title, salted_bucket
from tabml.operators.clean import extract_pattern, fill_by_group, replace_values
from tabml.operators.columns import add_constant, add_sum, drop_columns, head, select_columns, set_where
from tabml.operators.profile import group_mean, missing_counts, sparse_columns, value_counts
from tabml.operators.ranking import binary_metrics


def test_column_operators(spark):
    df = spark.createDataFrame([(1, 0, "a"), (2, None, "b"), (3, 1, "c")], "sib int, par int, t string")
    out = add_sum(df, ["sib", "par"], "size")
    out = add_constant(out, "alone", 0)
    out = set_where(out, "alone", F.col("size") == 1, 1)
    rows = sorted(select_columns(drop_columns(out, ["t", "missing"]), ["sib", "size", "alone"]).collect())
    assert [tuple(r) for r in rows] == [(1, 1, 1), (2, None, 0), (3, 4, 0)]
    assert [r.sib for r in head(df, 2, ["sib"]).collect()] == [1, 2]


def test_missing_counts_small_answer(spark):
    df = spark.createDataFrame([(None, "NaN"), (float("nan"), ""), (1.0, None)], "x double, s string")
    got = {r.column_name: (r.missing, r.rows) for r in missing_counts(df).collect()}
    assert got == {"x": (2, 3), "s": (1, 3)}
    assert [r.column_name for r in sparse_columns(df).collect()] == ["x"]
    empty = spark.createDataFrame([], "x double")
    assert [(r.missing, r.rows) for r in missing_counts(empty).collect()] == [(0, 0)]
    assert sparse_columns(empty).count() == 0


def test_title_regex_small_answer(spark):
    df = spark.createDataFrame([("none",), (None,), ("St. X, Mr. Y",), ("Ab, mr. Cd",), ("Ab, Cd",), ("Éa, Dr. B",)], "n string")
    got = [r.t for r in df.select(extract_title("n").alias("t")).collect()]
    assert got == ["", None, "St", "mr", "", "Dr"]
    pat = extract_pattern(df, "n", r"([A-Z][a-z]+)\.", "p")
    assert [r.p for r in pat.collect()][2] == "St"


def test_replace_does_not_chain(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a b",), ("A",)], "v string")
    got = [r.v for r in replace_values(df, {"a": "b", "b": "c"}, ["v"]).collect()]
    assert got == ["b", "c", "a b", "A"]


def test_fill_by_group_constants(spark):
    df = spark.createDataFrame(
        [("Mr", None), ("Miss", float("nan")), ("Dona", None), ("Mr", 40.0)], "t string, age double"
    )
    got = [r.age for r in fill_by_group(df, "age", "t", {"Mr": 33, "Miss": 22}).collect()]
    assert got == [33.0, 22.0, None, 40.0]


def test_group_mean_and_value_counts(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), (None, 3.0), ("a", None)], "k string, v double")
    g = {r.k: (r.rows, r.known, r.mean) for r in group_mean(df, ["k"], "v").collect()}
    assert g == {"a": (3, 1, 1.0), None: (1, 1, 3.0)}
    vc = {(r.column_name, r.value): r["count"] for r in value_counts(df, ["k"]).collect()}
    assert vc == {("k", "a"): 3, ("k", None): 1}


def test_salted_bucket_known_value(spark):
    # The bucket is the first 8 hex digits of md5('42:1') read as an integer, mod 100.
    import hashlib

    h = int(hashlib.md5(b"42:1").hexdigest()[:8], 16) % 100
    got = spark.range(1, 2).select(salted_bucket("42", F.col("id"), 100).alias("b")).first().b
    assert got == h


def test_exact_area_matches_spark_evaluator(spark, sf001):
    from tabml.plans import runs as R

    lab = R.labelled(spark, sf001).where(F.col("run_id") == 1)
    mine = binary_metrics(lab).first()
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    assert mine.roc_auc == pytest.approx(ev.evaluate(lab, {ev.metricName: "areaUnderROC"}), abs=1e-9)


def test_upsert_latest_is_order_free(spark):
    from tabml.operators.dedup import upsert_latest

    # Invented record versions, made up for this test.
    a = spark.createDataFrame([(1, 1, "x"), (2, 1, "y")], "k int, t int, v string")
    b = spark.createDataFrame([(1, 2, "x2"), (3, 1, "z")], "k int, t int, v string")
    one = upsert_latest(upsert_latest(None, a, "k", "t"), b, "k", "t")
    two = upsert_latest(upsert_latest(upsert_latest(None, b, "k", "t"), a, "k", "t"), a, "k", "t")
    want = [(1, 2, "x2"), (2, 1, "y"), (3, 1, "z")]
    assert sorted(map(tuple, one.collect())) == want
    assert sorted(map(tuple, two.collect())) == want
