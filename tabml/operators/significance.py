"""Whether two sets of scores for the same rows differ in ROC area by more than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.ranking import cumulative_counts, score_label_counts


def auc_differences(pairs: DataFrame, group: str, score: str = "score", other: str = "base_score", label: str = "label") -> DataFrame:
    """Per group: ``positives, negatives, auc_difference, standard_error, z`` of ``score`` over ``other``.

    ``pairs`` has both scores and the label (0 or 1) of each row. This is DeLong's test: a
    row's placement is the share of the other class that it is ranked rightly against, ties
    counting half; the areas' difference is the mean difference of placements, and its
    variance follows from theirs within each class. Placements come from running counts per
    distinct score, so no two rows are compared. They are summed as whole numbers: equal
    rankings give a standard error of exactly 0.

    ``auc_difference`` is NULL without both classes, ``standard_error`` with fewer than two
    rows of one, and ``z`` where the standard error is NULL or 0.
    """
    sides = pairs.select(group, F.col(label).alias("label"), F.posexplode(F.array(score, other)).alias("side", "value"))
    counts = cumulative_counts(score_label_counts(sides, [group, "side"], "value"), [group, "side"], "value")
    # Twice the rows of the other class that a positive, or a negative, with this score is right against.
    twice = counts.select(
        group, "side", "value", (2 * (F.col("neg_total") - F.col("fp")) + F.col("n")).alias("as_positive"),
        (2 * F.col("tp") - F.col("p")).alias("as_negative"),
    )

    def side(number: int, value: str, name: str) -> DataFrame:
        own = twice.where(F.col("side") == number)
        return own.select(group, F.col("value").alias(value), F.struct("as_positive", "as_negative").alias(name))

    placed = pairs.select(group, score, other, F.col(label).alias("label")).join(side(0, score, "__a"), [group, score]).join(
        side(1, other, "__b"), [group, other]
    )
    positive = F.col("label") == 1
    d = F.when(positive, F.col("__a.as_positive") - F.col("__b.as_positive")).otherwise(
        F.col("__a.as_negative") - F.col("__b.as_negative")
    ).cast("decimal(19,0)")
    sums = placed.select(group, positive.alias("positive"), d.alias("d")).groupBy(group).agg(
        F.count_if("positive").alias("positives"), F.count_if(~F.col("positive")).alias("negatives"),
        *(F.sum(F.when(which, value)).alias(name) for which, name, value in (
            (F.col("positive"), "p1", F.col("d")), (F.col("positive"), "p2", F.col("d") * F.col("d")),
            (~F.col("positive"), "n1", F.col("d")), (~F.col("positive"), "n2", F.col("d") * F.col("d")),
        )),
    )
    P, N = F.col("positives").cast("double"), F.col("negatives").cast("double")

    def variance_of_mean(rows: str, first: str, second: str, others: F.Column) -> F.Column:
        # rows * sum(d^2) - sum(d)^2, exactly, then divided by rows^2 (rows - 1) and the unit of d.
        spread = F.col(rows).cast("decimal(19,0)") * F.col(second) - F.col(first) * F.col(first)
        n = F.col(rows).cast("double")
        return spread.cast("double") / (n * n * (n - 1) * 4 * others * others)

    error = F.when((P > 1) & (N > 1), F.sqrt(variance_of_mean("positives", "p1", "p2", N) + variance_of_mean("negatives", "n1", "n2", P)))
    out = sums.select(
        group, "positives", "negatives", F.when((P > 0) & (N > 0), F.col("p1").cast("double") / (2 * P * N)).alias("auc_difference"),
        error.alias("standard_error"),
    )
    return out.withColumn("z", F.when(F.col("standard_error") > 0, F.col("auc_difference") / F.col("standard_error")))
