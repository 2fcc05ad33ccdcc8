"""Chains of stages: saved and loaded whole, with Spark's own stages among them."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer
from pyspark.sql import functions as F

from conftest import rows_of_spark
from tabml.operators.stages import CategoryIndexer, CompleteRowClassifier, GroupMeanFiller, ModeFiller, TitleMapper
from tabml.plans import model as M
from tabml.plans.passengers import current_new_passengers, current_passengers
from tabml.sources.tables import read_table


def test_chain_of_any_stages(spark, tmp_path):
    rows = [
        ("Roe, Dr. A", "x", 10.0, "p", 0), ("Roe, Miss. B", "x", None, "p", 1), ("Roe, Mr. C", "y", float("nan"), None, 0),
        ("Roe, Mr. D", None, 30.0, "q", 1), ("no title", "z", 2.0, "p", None), (None, "x", 21.0, "q", 1),
    ]
    df = spark.createDataFrame(rows, "name string, team string, age double, port string, label int")
    stages = [
        TitleMapper(inputCol="name", outputCol="title", mapping={"Dr": "Mr"}),
        GroupMeanFiller(inputCol="age", groupCols=["team"], outputCol="age_filled"),
        Binarizer(threshold=20.0, inputCol="age_filled", outputCol="old"),
        ModeFiller(inputCol="port", outputCol="port_filled"),
        CategoryIndexer(inputCols=["title", "port_filled"], outputCols=["title_index", "port_index"]),
        CompleteRowClassifier(featureCols=["age_filled", "old", "title_index"], labelCol="label", settings={"reg_param": 0.1}),
    ]
    fitted = Pipeline(stages=stages).fit(df)
    fitted.save(str(tmp_path / "chain"))
    loaded = PipelineModel.load(str(tmp_path / "chain"))
    got = loaded.transform(df)
    assert rows_of_spark(got) == rows_of_spark(fitted.transform(df))
    by_name = {r.name: r for r in got.collect()}
    assert by_name["Roe, Dr. A"].title == "Mr" and by_name["no title"].title == "" and by_name[None].title is None
    assert by_name["Roe, Miss. B"].age_filled == 16.0  # the mean of 10 and 21, rounded
    assert by_name["Roe, Mr. C"].age_filled == 16.0  # no known age in the group
    assert by_name["Roe, Mr. C"].port_filled == "p"
    assert by_name["Roe, Mr. C"].title_index == 0.0 and by_name[None].title_index == 3.0
    unseen = loaded.transform(spark.createDataFrame([("Roe, Sir. E", "new", None, None, None)], df.schema)).first()
    assert (unseen.title_index, unseen.age_filled, unseen.port_filled) == (3.0, 16.0, "p")


def test_unfitted_chain_is_saved_too(spark, tmp_path):
    chain = Pipeline(stages=[ModeFiller(inputCol="a", outputCol="b")])
    chain.save(str(tmp_path / "plan"))
    df = spark.createDataFrame([("x",), ("x",), (None,)], "a string")
    assert Pipeline.load(str(tmp_path / "plan")).fit(df).transform(df).where("b = 'x'").count() == 3


def test_missing_features_have_no_probability(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 1), (3.0, 1), (0.0, 0), (None, 1), (float("nan"), 0)], "x double, y int")
    got = CompleteRowClassifier(featureCols=["x"], labelCol="y").fit(df).transform(df).collect()
    assert [r.x for r in got if r.probability is not None] == [1.0, 2.0, 3.0, 0.0]
    assert all((r.prediction is None) == (r.probability is None) for r in got)


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return {r.passenger_id: r for r in M.score_with_saved_stages(spark, sf001).collect()}


def test_a_passenger_alone_scores_as_among_others(spark, sf001, scored, tmp_path):
    stages = Pipeline(stages=M.passenger_stages(read_table(spark, sf001, "title_map")))
    train = M.keyed_split(current_passengers(spark, sf001), "passenger_id", M.SPLIT_SEED).where(F.col("split") == "train")
    fitted = stages.fit(train)
    one = current_new_passengers(spark, sf001).orderBy("passenger_id").limit(1)
    got = fitted.transform(one).first()
    assert got.probability == scored[got.passenger_id].probability
