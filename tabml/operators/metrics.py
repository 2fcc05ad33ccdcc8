"""Classification metrics from confusion counts.

Every metric here is computed from one partial aggregate per group (tp, fp, tn, fn),
so the data is scanned once and only four counts per group leave the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions import safe_divide


def confusion_counts(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Per group: ``tp, fp, tn, fn`` for labels and predictions in {0, 1}."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    return df.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _rows() -> Column:
    return F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")


def _per_class() -> list[tuple[float, Column, Column, Column]]:
    """(class, support, predicted, correct) for classes 0 and 1 from confusion counts."""
    return [
        (0.0, F.col("tn") + F.col("fp"), F.col("tn") + F.col("fn"), F.col("tn")),
        (1.0, F.col("tp") + F.col("fn"), F.col("tp") + F.col("fp"), F.col("tp")),
    ]


def _precision(correct: Column, predicted: Column) -> Column:
    return safe_divide(correct, predicted, 0.0)


def _recall(correct: Column, support: Column) -> Column:
    return safe_divide(correct, support, 0.0)


def _f1(precision: Column, recall: Column) -> Column:
    return F.when(precision + recall == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * precision * recall / (precision + recall)
    )


def accuracy_expr() -> Column:
    """Share of rows whose prediction equals the label."""
    return safe_divide(F.col("tp") + F.col("tn"), _rows())


def weighted_precision_expr() -> Column:
    """Sum over label classes of (support / rows) x precision; precision is 0 for a class
    never predicted, and classes that never occur as a label weigh nothing."""
    total: Column = F.lit(0.0)
    for _, support, predicted, correct in _per_class():
        total = total + safe_divide(support, _rows(), 0.0) * _precision(correct, predicted)
    return F.when(_rows() == 0, F.lit(None)).otherwise(total)


def weighted_f1_expr() -> Column:
    """Sum over label classes of (support / rows) x F1 (0 when precision + recall is 0)."""
    total: Column = F.lit(0.0)
    for _, support, predicted, correct in _per_class():
        f1 = _f1(_precision(correct, predicted), _recall(correct, support))
        total = total + safe_divide(support, _rows(), 0.0) * f1
    return F.when(_rows() == 0, F.lit(None)).otherwise(total)


def with_class_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``rows, accuracy, weighted_precision, weighted_f1`` to confusion counts."""
    return confusion.select(
        "*",
        _rows().alias("rows"),
        accuracy_expr().alias("accuracy"),
        weighted_precision_expr().alias("weighted_precision"),
        weighted_f1_expr().alias("weighted_f1"),
    )


def class_metrics(confusion: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group and class (0.0, 1.0) that occurs as a label or a prediction:
    ``class, support, predicted, precision, recall, f1``."""
    entries = []
    for cls, support, predicted, correct in _per_class():
        precision = _precision(correct, predicted)
        recall = _recall(correct, support)
        entries.append(
            F.struct(
                F.lit(cls).alias("class"),
                support.alias("support"),
                predicted.alias("predicted"),
                precision.alias("precision"),
                recall.alias("recall"),
                _f1(precision, recall).alias("f1"),
            )
        )
    return (
        confusion.select(*group_cols, F.inline(F.array(*entries)))
        .where((F.col("support") > 0) | (F.col("predicted") > 0))
    )


def classification_summary(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Confusion counts and the three summary metrics per group in one aggregate."""
    return with_class_metrics(confusion_counts(df, group_cols, label, prediction))
