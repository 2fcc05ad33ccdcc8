"""Scoring with linear weights as column expressions (no model object, no UDF)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions import sigmoid


def linear_margin(weights: Mapping[str, float], intercept: float) -> Column:
    """``intercept + sum(weight * column)``; NULL when any feature is NULL."""
    margin: Column = F.lit(float(intercept))
    for c, w in weights.items():
        margin = margin + F.lit(float(w)) * F.col(c).cast("double")
    return margin


def score_linear(
    df: DataFrame,
    weights: Mapping[str, float],
    intercept: float,
    margin_out: str = "margin",
    probability_out: str = "probability",
    prediction_out: str = "prediction",
) -> DataFrame:
    """Add margin, class-1 probability ``1/(1+e^-margin)`` and prediction.

    The prediction is 1.0 when the margin is strictly positive (probability above
    0.5), else 0.0; all three are NULL when a feature is NULL.
    """
    return (
        df.withColumn(margin_out, linear_margin(weights, intercept))
        .withColumn(probability_out, sigmoid(F.col(margin_out)))
        .withColumn(
            prediction_out,
            F.when(F.col(margin_out).isNull(), F.lit(None).cast("double"))
            .when(F.col(margin_out) > 0, F.lit(1.0))
            .otherwise(F.lit(0.0)),
        )
    )
