"""Turning scores into probabilities by a rising curve (isotonic regression)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.ranking import BROADCAST_ENTRIES, RANGE_SCORES, with_count_at_most, with_ranges
from tabml.session import work_dir


def fit_curves(counts: DataFrame, group: str, range_scores: int = RANGE_SCORES) -> DataFrame:
    """Per group, the rising function of the score that is closest to the labels in squares.

    ``counts`` has the positives ``p`` and negatives ``n`` of each group and distinct
    ``score``. Returns the steps of the curve: ``low`` and ``high``, the lowest and highest
    learned score of a step, and ``value``, its share of positives.

    Neighbouring scores whose shares fall are pooled, first inside ranges of scores and then
    across them, which gives the same steps as pooling all at once. A range leaves few steps:
    their shares rise, and n rows have no more than about n^(2/3) different shares.
    """
    work_dir(counts.sparkSession)
    counts = counts.select(F.col(group).alias("g"), "score", "p", "n").checkpoint(eager=True)
    ranged, _ = with_ranges(counts, ["g"], "score", counts.count(), range_scores)
    schema = f"g {counts.schema['g'].dataType.simpleString()}, low double, high double, p long, n long"
    steps = ranged.select("g", "__range", F.col("score").alias("low"), F.col("score").alias("high"), "p", "n")
    steps = steps.groupBy("g", "__range").applyInArrow(_pooled, schema).groupBy("g").applyInArrow(_pooled, schema)
    return steps.select(F.col("g").alias(group), "low", "high", (F.col("p") / (F.col("p") + F.col("n"))).alias("value"))


def _pooled(steps: pa.Table) -> pa.Table:
    """Pool steps in order of their scores until their shares of positives rise."""
    steps = steps.sort_by("low")
    made: list[list] = []
    for low, high, p, n in zip(*(steps[c].to_pylist() for c in ("low", "high", "p", "n"))):
        # The shares p / (p + n) compare as p to n does, crosswise and without rounding.
        while made and made[-1][2] * n >= p * made[-1][3]:
            low, _, more_p, more_n = made.pop()
            p, n = p + more_p, n + more_n
        made.append([low, high, p, n])
    low, high, p, n = zip(*made)
    return pa.table({
        "g": pa.array([steps["g"][0].as_py()] * len(made), steps["g"].type), "low": pa.array(low, pa.float64()),
        "high": pa.array(high, pa.float64()), "p": pa.array(p, pa.int64()), "n": pa.array(n, pa.int64()),
    })


def calibrate(scores: DataFrame, curves: DataFrame, group: str, score: str = "score", out: str = "calibrated") -> DataFrame:
    """Add the value of the group's curve at each score: the step's own, a straight line between
    two steps, the end value beyond them, and NULL for a group without a curve."""
    step = F.struct("low", "high", "value")
    held = curves.groupBy(group).agg(F.array_sort(F.collect_list(step)).alias("__steps"))
    held = held.withColumn("__lows", F.col("__steps.low"))
    groups, longest = held.agg(F.count("*"), F.max(F.size("__lows"))).first()
    if groups * (longest or 0) <= BROADCAST_ENTRIES:
        held = F.broadcast(held)
    found = with_count_at_most(scores.join(held, group, "left"), "__lows", F.col(score), longest or 1, "__place")
    before, after = F.get("__steps", F.col("__place") - 1), F.get("__steps", F.col("__place"))
    slope = (after["value"] - before["value"]) / (after["low"] - before["high"])
    between = F.least(before["value"] + slope * (F.col(score) - before["high"]), after["value"])
    value = F.when(before.isNull(), after["value"]).when(
        after.isNull() | (F.col(score) <= before["high"]), before["value"]
    ).otherwise(between)
    return found.withColumn(out, value).drop("__steps", "__lows", "__place")
