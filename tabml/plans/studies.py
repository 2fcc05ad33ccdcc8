"""Longer studies of the classifier: what drives survival, and how it would have done over the year."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions import is_missing
from tabml.operators.dedup import latest_per_key, one_per_key
from tabml.operators.features import derive_family_features
from tabml.operators.imputation import NormalDraws, pooled
from tabml.operators.ranking import binary_metrics
from tabml.operators.training import log_loss
from tabml.plans.model import PARALLELISM, passenger_stages
from tabml.plans.passengers import current_passengers, passengers
from tabml.session import new_output_dir
from tabml.sources.tables import read_table

COPIES = 20  # completed copies of the passengers
FACTORS = ("age", "pclass", "family_size", "female")


def survival_factors(people: DataFrame, copies: int = COPIES) -> DataFrame:
    """Weights of a logistic regression of survival, with standard errors that allow for missing ages.

    ``people`` has one row per passenger. Missing ages are drawn in ``copies`` copies of the
    data, each copy is fitted by itself, and the fits are pooled.
    """
    spark, female = people.sparkSession, F.coalesce((F.col("sex") == "female").cast("int"), F.lit(0))
    rows = derive_family_features(people).withColumn("female", female)
    rows = rows.where(F.col("survived").isin(0, 1) & F.col("pclass").isNotNull() & F.col("family_size").isNotNull())
    path = new_output_dir(spark, "survival_factors")
    rows.select("passenger_id", "survived", *FACTORS).write.parquet(path)
    rows = spark.read.parquet(path)
    draws = NormalDraws.fit(rows, "age", ["survived", *FACTORS[1:]], copies)
    features = VectorAssembler(inputCols=list(FACTORS), outputCol="features")
    regression = GeneralizedLinearRegression(family="binomial", labelCol="survived", maxIter=100, tol=1e-10)

    def fit(copy: int) -> tuple[list[float], list[float]]:
        model = regression.fit(features.transform(rows.withColumn("age", draws.completed(copy, "passenger_id"))))
        return [model.intercept, *model.coefficients], np.roll(model.summary.coefficientStandardErrors, 1).tolist()

    # Without missing ages all copies are the same.
    different = copies if rows.where(is_missing("age", rows.schema["age"].dataType)).limit(1).count() else 1
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        estimates, errors = map(np.array, zip(*pool.map(fit, range(different))))
    made = zip(("intercept", *FACTORS), *pooled(estimates, errors).tolist())
    return spark.createDataFrame([(term, copies, *numbers) for term, *numbers in made], (
        "term string, copies int, coefficient double, within_variance double, between_variance double, standard_error double"
    ))


def survival_factors_with_missing_ages(spark: SparkSession, root: str) -> DataFrame:
    """How age, class, sex and family size relate to survival among current passengers."""
    return survival_factors(current_passengers(spark, root))


def backtest_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Train on what was loaded before each month and judge on the passengers first loaded in it.

    All stages are fitted anew for each month. Training passengers count in their latest
    version before the month, tested ones in their first version.
    """
    versions = one_per_key(passengers(spark, root), ["passenger_id", "loaded_at"])
    first = versions.groupBy("passenger_id").agg(F.min("loaded_at").alias("first_loaded_at"))
    month = F.trunc("first_loaded_at", "month").alias("month")
    path = new_output_dir(spark, "backtest")
    versions.join(first.select("*", month), "passenger_id").write.parquet(f"{path}/versions")
    versions = spark.read.parquet(f"{path}/versions")
    titles = read_table(spark, root, "title_map")
    months = sorted(r.month for r in versions.select("month").distinct().collect())
    usable = F.col("survived").isin(0, 1) & F.col("probability").isNotNull()

    def replay(start) -> None:
        before = versions.where((F.col("month") < F.lit(start)) & (F.col("loaded_at") < F.lit(start)))
        train = latest_per_key(before, "passenger_id", "loaded_at")
        test = versions.where((F.col("month") == F.lit(start)) & (F.col("loaded_at") == F.col("first_loaded_at")))
        out = f"{path}/months/{start}"
        train.write.parquet(f"{out}/train")
        train = spark.read.parquet(f"{out}/train")
        stages = Pipeline(stages=passenger_stages(titles))
        fitted = stages.fit(train)
        sides = [fitted.transform(rows).where(usable).select(
            F.lit(start).alias("month"), F.lit(side).alias("side"), F.col("survived").cast("double").alias("label"), "margin"
        ) for side, rows in (("train", train), ("test", test))]
        sides[0].unionByName(sides[1]).write.parquet(f"{out}/scored")

    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        list(pool.map(replay, months[1:]))
    schema = "month date, train_rows bigint, test_rows bigint, log_loss double, auc double"
    if len(months) < 2:
        return spark.createDataFrame([], schema)
    scored = spark.read.parquet(*(f"{path}/months/{start}/scored" for start in months[1:]))
    train, test = F.col("side") == "train", F.col("side") == "test"
    counts = scored.groupBy("month").agg(
        F.count_if(train).alias("train_rows"), F.count_if(test).alias("test_rows"),
        (F.count_distinct(F.when(train, F.col("label"))) == 2).alias("learned"), F.avg(F.when(test, log_loss("margin", "label"))).alias("log_loss"),
    )
    areas = binary_metrics(scored.where(test), ["month"], "margin").select("month", F.col("roc_auc").alias("auc"))
    every = spark.createDataFrame([(start,) for start in months[1:]], "month date")
    made = every.join(counts, "month", "left").join(areas, "month", "left")
    return made.select(
        "month", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("train_rows", "test_rows")),
        *(F.when(F.col("learned"), F.col(c)).alias(c) for c in ("log_loss", "auc")),
    )
