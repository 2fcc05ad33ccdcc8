"""Confidence intervals of classification metrics from resampled scores."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.operators.ranking import RANGE_SCORES, with_ranges
from tabml.session import work_dir

REPLICATES = 500
BLOCK = 2_000  # distinct scores that are resampled at a time
METRICS = ("accuracy", "weighted_precision", "weighted_f1", "roc_auc")


def metric_intervals(
    counts: DataFrame, group: str, threshold: float = 0.5, replicates: int = REPLICATES, range_scores: int = RANGE_SCORES
) -> DataFrame:
    """Per group and metric: ``rows, estimate, lower, upper``, the latter two a 95 % interval.

    ``counts`` has the positives ``p`` and negatives ``n`` of each group and distinct
    ``score``. A resample takes every row a number of times drawn from a Poisson distribution
    with mean 1, which for rows of one score and class adds up to a Poisson draw with their
    count as its mean. The draws come from a hash of group, score, class and resample, so they
    do not change with the order or partitions of the input. All resamples are counted in one
    pass over ranges of scores; a range hands on a few numbers for each of them.

    Resamples in which a metric is undefined are left out; where it is undefined for the
    group itself, all three numbers are NULL.
    """
    work_dir(counts.sparkSession)
    counts = counts.select(F.col(group).alias("g"), "score", "p", "n", F.xxhash64(group, "score").alias("key")).checkpoint(eager=True)
    ranged, _ = with_ranges(counts, ["g"], "score", counts.count(), range_scores)
    kind = counts.schema["g"].dataType.simpleString()

    def resample(own: pa.Table) -> pa.Table:
        return _resampled(own, threshold, replicates)

    parts = ranged.withColumnRenamed("__range", "part").groupBy("g", "part").applyInArrow(
        resample, f"g {kind}, part int, sums binary"
    )
    made = parts.groupBy("g").applyInArrow(
        _intervals, f"g {kind}, metric string, rows bigint, estimate double, lower double, upper double"
    )
    return made.withColumnRenamed("g", group)


def _uniform(keys: np.ndarray, replicates: int) -> np.ndarray:
    """A number in [0, 1) for each key and replicate, from the splitmix64 sequence that starts at the key."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def poisson_draws(mean: np.ndarray, keys: np.ndarray, replicates: int) -> np.ndarray:
    """Poisson draws for each row and replicate; column 0 holds the means themselves."""
    draws = np.zeros((len(mean), replicates + 1))
    draws[:, 0] = mean
    for value in np.unique(mean[mean > 0]).tolist():
        rows = np.flatnonzero(mean == value)
        reach = 12 * math.sqrt(value) + 20
        first = max(0, int(value - reach))
        k = np.arange(first, int(value + reach) + 1)
        steps = np.concatenate([[math.lgamma(first + 1)], np.log(k[1:])])
        below = np.cumsum(np.exp(k * math.log(value) - value - np.cumsum(steps)))
        draws[rows, 1:] = first + np.searchsorted(below, _uniform(keys[rows], replicates), "right")
    return draws


def _resampled(table: pa.Table, threshold: float, replicates: int) -> pa.Table:
    """Counts of one range for each replicate: positives and negatives, those above the
    threshold, and twice the pairs within the range that are ranked rightly."""
    table = table.sort_by([("score", "descending")])
    score, key = table["score"].to_numpy(), table["key"].to_numpy().view(np.uint64)
    sums = np.zeros((5, replicates + 1))
    for at in range(0, len(score), BLOCK):
        own = slice(at, at + BLOCK)
        p = poisson_draws(table["p"].to_numpy()[own], key[own], replicates)
        n = poisson_draws(table["n"].to_numpy()[own], ~key[own], replicates)
        above = score[own] > threshold
        sums[4] += (n * (2 * (sums[0] + np.cumsum(p, axis=0)) - p)).sum(axis=0)
        sums[:4] += np.stack([p.sum(axis=0), n.sum(axis=0), p[above].sum(axis=0), n[above].sum(axis=0)])
    return pa.table({"g": table["g"][:1], "part": table["part"][:1].cast(pa.int32()), "sums": pa.array([sums.tobytes()], pa.binary())})


def _ratio(a: np.ndarray, b: np.ndarray, empty: float) -> np.ndarray:
    return np.divide(a, b, out=np.full(a.shape, empty), where=b > 0)


def _intervals(table: pa.Table) -> pa.Table:
    """Metrics of every replicate from the counts of a group's ranges, the highest scores first."""
    parts = [np.frombuffer(made.as_buffer()).reshape(5, -1) for made in table.sort_by("part")["sums"]]
    total = np.zeros_like(parts[0])
    for own in parts:
        total[4] += 2 * own[1] * total[0]  # all positives of the higher ranges are right against these negatives
        total += own
    positives, negatives, tp, fp, pairs = total
    rows, fn, tn = positives + negatives, positives - tp, negatives - fp
    precision = [_ratio(tp, tp + fp, 0.0), _ratio(tn, tn + fn, 0.0)]
    f1 = [_ratio(2 * tp, 2 * tp + fp + fn, 0.0), _ratio(2 * tn, 2 * tn + fp + fn, 0.0)]
    weighted = lambda one, other: _ratio(positives * one + negatives * other, rows, np.nan)
    values = [_ratio(tp + tn, rows, np.nan), weighted(*precision), weighted(*f1), _ratio(pairs, 2 * positives * negatives, np.nan)]
    limits = []
    for value in values:
        drawn = value[1:][~np.isnan(value[1:])]
        known = not np.isnan(value[0]) and len(drawn)
        limits.append((float(value[0]), *np.quantile(drawn, [0.025, 0.975]).tolist()) if known else (None, None, None))
    estimate, lower, upper = zip(*limits)
    double = lambda x: pa.array(x, pa.float64())
    return pa.table({
        "g": pa.array([table["g"][0].as_py()] * len(METRICS), table["g"].type), "metric": list(METRICS),
        "rows": [int(rows[0])] * len(METRICS), "estimate": double(estimate), "lower": double(lower), "upper": double(upper),
    })
