"""Exact and approximate ranking metrics: ROC curve, ROC area, precision-recall area.

The exact curve needs running sums over scores in descending order within each group
(a model run, a run and day, or the whole set). A window partitioned only by the group
would put a whole group -- possibly a third of all rows -- into one task. Instead the
running sums are computed in two levels:

1. rows are first reduced to one row per (group, distinct score) with counts ``p, n``;
2. one in ``RANGE_SCORES`` of these rows, picked by a hash of the score, ends a range of
   scores: a group gets as many ranges as its own size asks for, a small one a single range;
3. the totals of the ranges are accumulated with a window per group, giving each range
   the counts of all higher ranges;
4. the running sums inside a range come from a window partitioned by (group, range),
   offset by the range's starting counts.

All four steps are DataFrame operations, distributed by (group, range); the result
is exact because equal scores always fall in the same range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions import safe_divide
from tabml.operators.joins import broadcast_if_small, parts_for
from tabml.session import work_dir

# Distinct scores in a range of the running sums, on average.
RANGE_SCORES = 200_000
# Largest table of range bounds or offsets that is broadcast.
BROADCAST_ENTRIES = 1_000_000


def with_count_at_most(df: DataFrame, bounds: str, value: Column, size: int, out: str) -> DataFrame:
    """Add ``out`` = number of elements of the ascending array ``bounds`` (``size``
    long) that are <= ``value``, by binary search: log2(size) steps of one array
    lookup and one comparison each, instead of comparing against every bound."""
    df = df.withColumn(out, F.lit(0))
    step = 1 << max(size.bit_length() - 1, 0)
    while step >= 1:
        candidate = F.col(out) + F.lit(step)
        df = df.withColumn(
            out,
            F.when(F.get(F.col(bounds), candidate - 1) <= value, candidate).otherwise(F.col(out)),
        )
        step >>= 1
    return df


def score_label_counts(
    df: DataFrame, group_cols: Sequence[str] = (), score: str = "score", label: str = "label"
) -> DataFrame:
    """One row per group and distinct score: ``p`` positives and ``n`` negatives."""
    y = F.col(label).cast("double")
    return df.groupBy(*group_cols, score).agg(
        F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n")
    )


def _with_group(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("__all", F.lit(0)), ["__all"]


def with_ranges(c: DataFrame, g: list[str], score: str, rows: int, range_scores: int) -> tuple[DataFrame, int]:
    """Cut each group of ``rows`` rows into ranges of about ``range_scores`` distinct scores.

    Adds ``__range`` (0 for a group's highest scores) and returns the number of bounds, 0
    when every group is a single range. Equal scores always share a range.
    """
    if rows <= range_scores:
        return c.withColumn("__range", F.lit(0)), 0
    # Beyond BROADCAST_ENTRIES bounds the ranges get longer instead of the table larger.
    every = max(range_scores, rows // BROADCAST_ENTRIES)
    picked = c.where(F.pmod(F.xxhash64(score), F.lit(every)) == 0)
    bounds = picked.groupBy(*g).agg(F.sort_array(F.collect_set(score)).alias("__bounds")).checkpoint(eager=True)
    total, longest = bounds.agg(F.sum(F.size("__bounds")), F.max(F.size("__bounds"))).first()
    if not total:
        return c.withColumn("__range", F.lit(0)), 0
    same = [F.col(k).eqNullSafe(F.col(f"__b_{k}")) for k in g]
    bounds = bounds.select(*(F.col(k).alias(f"__b_{k}") for k in g), "__bounds")
    c = c.join(F.broadcast(bounds), same, "left").drop(*(f"__b_{k}" for k in g))
    c = with_count_at_most(c, "__bounds", F.col(score), longest, "__le")
    return c.withColumn("__range", F.lit(longest) - F.col("__le")).drop("__bounds", "__le"), total


def cumulative_counts(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    range_scores: int = RANGE_SCORES,
    materialize: bool = True,
) -> DataFrame:
    """Running counts over distinct scores in descending order, per group.

    Input: one row per (group, score) with ``p`` and ``n``. Output adds ``tp`` and
    ``fp`` (counts at this score or above), ``pos_total`` and ``neg_total`` (group totals),
    ``next_p`` and ``next_n`` (counts of the next lower score, NULL for the lowest),
    ``is_first`` (highest score) and ``is_last`` (lowest score). A task sums about
    ``range_scores`` distinct scores of a group at once.
    """
    # The counts are read several times (range bounds, range totals, running sums), so
    # they are checkpointed once instead of recomputing their whole input each time;
    # ``materialize=False`` skips that when the counts are already a stored table.
    work_dir(counts.sparkSession)
    if materialize:
        counts = counts.checkpoint(eager=True)
    c, g = _with_group(counts, group_cols)
    s = F.col(score)
    rows = c.count()
    c, bounds = with_ranges(c, g, score, rows, range_scores)

    wr = Window.partitionBy(*g, "__range").orderBy(s.desc())
    upto = wr.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead(F.struct(F.col("p"), F.col("n"))).over(wr)
    if bounds:
        totals = c.groupBy(*g, "__range").agg(
            F.sum("p").alias("__bp"),
            F.sum("n").alias("__bn"),
            F.max_by(F.struct(F.col("p"), F.col("n")), s).alias("__first"),
        )
        wg = Window.partitionBy(*g).orderBy("__range")
        before = wg.rowsBetween(Window.unboundedPreceding, -1)
        whole = Window.partitionBy(*g)
        offsets = totals.select(
            *(F.col(k).alias(f"__o_{k}") for k in g),
            F.col("__range").alias("__o_range"),
            F.coalesce(F.sum("__bp").over(before), F.lit(0)).alias("__tp0"),
            F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__fp0"),
            F.lead("__first").over(wg).alias("__next_first"),
            F.sum("__bp").over(whole).alias("pos_total"),
            F.sum("__bn").over(whole).alias("neg_total"),
        )
        # One row for each range: many keys of bounded size, whichever way they are joined.
        same = [F.col(k).eqNullSafe(F.col(f"__o_{k}")) for k in [*g]] + [F.col("__range") == F.col("__o_range")]
        # Dealt in tasks sized by the number of scores, which then sort and sum whole ranges.
        c = c.join(broadcast_if_small(offsets, BROADCAST_ENTRIES), same, "left").repartition(parts_for(rows), *g, "__range")
        following = F.coalesce(following, F.col("__next_first"))
    else:
        whole = Window.partitionBy(*g, "__range")
        c = c.select(
            "*", F.lit(0).alias("__tp0"), F.lit(0).alias("__fp0"),
            F.sum("p").over(whole).alias("pos_total"), F.sum("n").over(whole).alias("neg_total"),
        )
    out = (
        c.withColumn("tp", F.col("__tp0") + F.sum("p").over(upto))
        .withColumn("fp", F.col("__fp0") + F.sum("n").over(upto))
        .withColumn("__next", following)
        .select(
            *g,
            score,
            "p",
            "n",
            "tp",
            "fp",
            "pos_total",
            "neg_total",
            F.col("__next.p").alias("next_p"),
            F.col("__next.n").alias("next_n"),
            ((F.col("tp") == F.col("p")) & (F.col("fp") == F.col("n"))).alias("is_first"),
            F.col("__next").isNull().alias("is_last"),
        )
    )
    return out if group_cols else out.drop("__all")


def roc_points(cumulative: DataFrame, group_cols: Sequence[str] = (), score: str = "score",
               drop_intermediate: bool = True) -> DataFrame:
    """ROC points: the origin (NULL threshold, tp = fp = 0) and one point per distinct
    score: ``threshold, tp, fp, fpr, tpr``.

    With ``drop_intermediate`` a score is kept when it is the first or the last, or
    when its (p, n) differs from the next lower score's (p, n).
    """
    kept = cumulative
    if drop_intermediate:
        kept = cumulative.where(
            F.col("is_first")
            | F.col("is_last")
            | (F.col("p") != F.col("next_p"))
            | (F.col("n") != F.col("next_n"))
        )
    points = kept.select(
        *group_cols,
        F.col(score).cast("double").alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        safe_divide(F.col("fp"), F.col("neg_total")).alias("fpr"),
        safe_divide(F.col("tp"), F.col("pos_total")).alias("tpr"),
    )
    origin = (
        cumulative.groupBy(*group_cols)
        .agg(F.first("pos_total").alias("__P"), F.first("neg_total").alias("__N"))
        .select(
            *group_cols,
            F.lit(None).cast("double").alias("threshold"),
            F.lit(0).cast("bigint").alias("tp"),
            F.lit(0).cast("bigint").alias("fp"),
            safe_divide(F.lit(0), F.col("__N")).alias("fpr"),
            safe_divide(F.lit(0), F.col("__P")).alias("tpr"),
        )
    )
    return origin.unionByName(points)


def _auc_term() -> Column:
    # n * (2 tp - p): positives strictly above, plus half the tied positives, per negative.
    return F.col("n").cast("double") * (F.lit(2.0) * F.col("tp") - F.col("p"))


def _pr_term() -> Column:
    prev_tp = F.col("tp") - F.col("p")
    prev_all = prev_tp + F.col("fp") - F.col("n")
    precision = F.col("tp").cast("double") / (F.col("tp") + F.col("fp"))
    prev_precision = F.when(prev_all > 0, prev_tp.cast("double") / prev_all).otherwise(precision)
    return F.col("p").cast("double") * (precision + prev_precision) / F.lit(2.0)


def area_summary(cumulative: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: ``positives, negatives, distinct_scores, roc_auc, pr_auc``.

    ROC area = sum of n (2 tp - p) / (2 P N) over distinct scores (ties count one
    half); NULL when a class is absent. Precision-recall area is the trapezoid over
    (tp / P, tp / (tp + fp)), starting at recall 0 with the first point's precision;
    NULL when P is 0. One partial aggregate over the running counts.
    """
    agg = cumulative.groupBy(*group_cols).agg(
        F.first("pos_total").alias("__P"),
        F.first("neg_total").alias("__N"),
        F.count(F.lit(1)).alias("distinct_scores"),
        F.sum(_auc_term()).alias("__auc_sum"),
        F.sum(_pr_term()).alias("__pr_sum"),
    )
    P = F.col("__P").cast("double")
    N = F.col("__N").cast("double")
    return agg.select(
        *group_cols,
        F.col("__P").cast("bigint").alias("positives"),
        F.col("__N").cast("bigint").alias("negatives"),
        F.col("distinct_scores").cast("bigint").alias("distinct_scores"),
        F.when((P == 0) | (N == 0), F.lit(None)).otherwise(F.col("__auc_sum") / (F.lit(2.0) * P * N)).alias("roc_auc"),
        F.when(P == 0, F.lit(None)).otherwise(F.col("__pr_sum") / P).alias("pr_auc"),
    )


def binary_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
) -> DataFrame:
    """Exact ROC and precision-recall areas with class counts, per group."""
    counts = score_label_counts(df, group_cols, score, label)
    return area_summary(cumulative_counts(counts, group_cols, score), group_cols)


def roc_curve(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    drop_intermediate: bool = True,
) -> DataFrame:
    """Exact ROC curve per group (see :func:`roc_points`)."""
    counts = score_label_counts(df, group_cols, score, label)
    cum = cumulative_counts(counts, group_cols, score)
    return roc_points(cum, group_cols, score, drop_intermediate)


def approx_auc_binned(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    max_thresholds: int = 1000,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate ROC area from at most ``max_thresholds`` scores per group.

    Each class is summed up by half as many approximate quantiles of its scores, which stand
    for equal parts of its rows, so the area is off by ``4 / max_thresholds`` at most, apart
    from the sketches' error. The rows are read once, in one aggregate of mergeable sketches.
    Groups with a single class are left out. Returns ``auc_approx, thresholds``.
    """
    half = max_thresholds // 2
    middles = [(i + 0.5) / half for i in range(half)]
    c, g = _with_group(df, group_cols)
    y = F.col(label).cast("double")
    sketches = c.groupBy(*g).agg(
        *(F.percentile_approx(F.when(y == value, F.col(score)), middles, accuracy).alias(name) for name, value in (("__pos", 1), ("__neg", 0)))
    )
    kept = F.concat(
        F.transform("__pos", lambda x: F.struct(x.alias("__s"), F.lit(1).alias("__y"))),
        F.transform("__neg", lambda x: F.struct(x.alias("__s"), F.lit(0).alias("__y"))),
    )
    counts = score_label_counts(sketches.select(*g, F.inline(kept)), g, "__s", "__y")
    # A group has at most max_thresholds rows here.
    w = Window.partitionBy(*g).orderBy(F.desc("__s")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = counts.withColumn("tp", F.sum("p").over(w)).groupBy(*g).agg(
        (F.sum(_auc_term()) / F.lit(2.0 * half * half)).alias("auc_approx"),
        F.count(F.lit(1)).cast("int").alias("thresholds"),
    )
    return out if group_cols else out.drop("__all")


def score_histogram(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    bins: int = 10,
) -> DataFrame:
    """Counts of positives and negatives in equal-width score bins on [0, 1].

    ``bin = floor(bins * score)`` clamped to [0, bins - 1]; returns ``bin, positives,
    negatives, mean_score`` per group and non-empty bin.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    y = F.col(label).cast("double")
    return df.groupBy(*group_cols, b.alias("bin")).agg(
        F.count_if(y == 1).alias("positives"),
        F.count_if(y == 0).alias("negatives"),
        F.avg(score).alias("mean_score"),
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    col: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches (rank error n / accuracy)."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    return df.groupBy(*group_cols).agg(q.alias("__q")).select(
        *group_cols, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]
    )
