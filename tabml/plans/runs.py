"""Run-level evaluation over the ``scores`` table: one result row per model run.

``scores`` is the largest table and one run may hold a large share of it, so every
job here is built from partial aggregates (which combine a hot run inside each task
before the shuffle) and from the two-level running sums of
:mod:`tabml.operators.ranking` (which spread one run's curve over many tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators.asof import as_of_join
from tabml.operators.dedup import one_per_key
from tabml.operators.joins import parts_for
from tabml.operators.metrics import class_metrics, confusion_counts, with_class_metrics
from tabml.operators.ranking import (
    approx_auc_binned,
    approx_quantiles,
    area_summary,
    binary_metrics,
    cumulative_counts,
    roc_points,
    score_histogram,
    score_label_counts,
)
from tabml.plans.passengers import CURRENT_PASSENGERS_SQL, current_passengers, passengers
from tabml.session import new_output_dir, work_dir
from tabml.sources.tables import read_table

# Scores above this are predicted as class 1.
THRESHOLD = 0.5


def valid_score() -> F.Column:
    """A score that is neither NULL nor NaN."""
    return F.col("score").isNotNull() & ~F.isnan("score")


def labelled_scores_of(scores: DataFrame, current: DataFrame, keep_time: bool = False) -> DataFrame:
    """Usable score rows with their label: one row per (run_id, passenger_id).

    Unusable rows (NULL or NaN score, unknown or unlabelled passenger) are filtered
    first; the join on passenger_id then hash-partitions the scores, and the repeat
    removal on (run_id, passenger_id) reuses that partitioning, so the largest table
    is shuffled once. The number of partitions follows from the number of scores.
    """
    parts = parts_for(scores.count())
    labels = current.where(F.col("survived").isin(0, 1)).select(
        "passenger_id", F.col("survived").cast("double").alias("label")
    ).repartition(parts, "passenger_id")
    extra = ["scored_at"] if keep_time else []
    usable = scores.where(valid_score()).select("run_id", "passenger_id", "score", *extra)
    usable = usable.repartition(parts, "passenger_id")
    joined = usable.join(labels, "passenger_id").dropDuplicates(["run_id", "passenger_id"])
    return joined.select(
        "run_id",
        "passenger_id",
        "score",
        "label",
        F.when(F.col("score") > THRESHOLD, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        *extra,
    )


def labelled(spark: SparkSession, root: str, keep_time: bool = False) -> DataFrame:
    """Labelled scores of every run (optionally with ``scored_at``)."""
    return labelled_scores_of(read_table(spark, root, "scores"), current_passengers(spark, root), keep_time)


def labelled_scores(spark: SparkSession, root: str) -> DataFrame:
    """One labelled score per (run, passenger): the input of every run metric."""
    return labelled(spark, root)


LABELLED_SCORES_SQL = f"""
WITH s AS (SELECT DISTINCT run_id, passenger_id, score FROM scores WHERE score IS NOT NULL AND NOT CAST(score AS VARCHAR) IN ('nan', '-nan')),
c AS ({CURRENT_PASSENGERS_SQL})
SELECT s.run_id, s.passenger_id, s.score, CAST(c.survived AS DOUBLE) AS label,
       CASE WHEN s.score > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM s JOIN c ON c.passenger_id = s.passenger_id WHERE c.survived IN (0, 1)
"""


def scores_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the score rows the metrics cannot use and why.

    One pass: copies are counted while collapsing (run_id, passenger_id), the distinct
    pairs are matched to current passengers, and every count is one partial aggregate.
    The scores are shuffled once, by passenger; collapsing and matching both use that.
    """
    scores = read_table(spark, root, "scores").select("run_id", "passenger_id", "score").repartition("passenger_id")
    pairs = scores.groupBy("run_id", "passenger_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("score").alias("score")
    )
    known = current_passengers(spark, root).select(
        "passenger_id", "survived", F.lit(True).alias("__known")
    )
    j = pairs.join(known, "passenger_id", "left")
    valid = valid_score()
    present = F.col("__known").isNotNull()
    return j.groupBy("run_id").agg(
        F.sum("copies").cast("bigint").alias("stored_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeat_rows"),
        F.count_if(F.col("score").isNull()).alias("null_score"),
        F.count_if(F.isnan("score")).alias("nan_score"),
        F.count_if(valid & ~present).alias("unknown_passenger"),
        F.count_if(valid & present & ~F.coalesce(F.col("survived").isin(0, 1), F.lit(False))).alias("unlabelled"),
        F.count_if(valid & present & F.coalesce(F.col("survived").isin(0, 1), F.lit(False))).alias("usable"),
    )


SCORES_DATA_QUALITY_SQL = f"""
WITH st AS (SELECT run_id, count(*) AS stored_rows FROM scores GROUP BY run_id),
d AS (SELECT DISTINCT run_id, passenger_id, score FROM scores),
c AS ({CURRENT_PASSENGERS_SQL}),
j AS (SELECT d.*, c.passenger_id IS NOT NULL AS present, c.survived FROM d LEFT JOIN c USING (passenger_id))
SELECT j.run_id, max(st.stored_rows) AS stored_rows, max(st.stored_rows) - count(*) AS repeat_rows,
  count(*) FILTER (WHERE score IS NULL) AS null_score,
  count(*) FILTER (WHERE CAST(score AS VARCHAR) IN ('nan', '-nan')) AS nan_score,
  count(*) FILTER (WHERE score IS NOT NULL AND NOT CAST(score AS VARCHAR) IN ('nan', '-nan') AND NOT present) AS unknown_passenger,
  count(*) FILTER (WHERE score IS NOT NULL AND NOT CAST(score AS VARCHAR) IN ('nan', '-nan') AND present AND coalesce(survived NOT IN (0, 1), true)) AS unlabelled,
  count(*) FILTER (WHERE score IS NOT NULL AND NOT CAST(score AS VARCHAR) IN ('nan', '-nan') AND present AND survived IN (0, 1)) AS usable
FROM j JOIN st USING (run_id) GROUP BY j.run_id
"""


VERSION_FIELDS = ("loaded_at", "survived", "pclass", "sex", "age", "sib_sp", "parch", "fare", "cabin", "embarked")


def passenger_versions_at_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Each score with the passenger's record as it stood at that time, corrections after it left out."""
    scores = one_per_key(read_table(spark, root, "scores"), ["run_id", "passenger_id"])
    versions = one_per_key(passengers(spark, root).select("passenger_id", *VERSION_FIELDS), ["passenger_id", "loaded_at"])
    return as_of_join(
        scores.select("run_id", "passenger_id", "score", "scored_at"), versions, "passenger_id", "scored_at", "loaded_at"
    )


PASSENGER_VERSIONS_AT_SCORING_SQL = f"""
WITH s AS (SELECT DISTINCT run_id, passenger_id, score, scored_at FROM scores),
v AS (SELECT DISTINCT passenger_id, {", ".join(VERSION_FIELDS)} FROM passengers)
SELECT s.run_id, s.passenger_id, s.score, s.scored_at, {", ".join(f"v.{c}" for c in VERSION_FIELDS)},
       (SELECT count(*) FROM v later WHERE later.passenger_id = s.passenger_id AND later.loaded_at > s.scored_at) AS later_versions
FROM s ASOF LEFT JOIN v ON s.passenger_id = v.passenger_id AND s.scored_at >= v.loaded_at
"""


# ---------------------------------------------------------------- class metrics


def confusion_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts per run at threshold 0.5."""
    return confusion_counts(labelled(spark, root), ["run_id"], "label", "prediction")


def confusion_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts per run at threshold 0.5."""
    return confusion_by_run(spark, root)


CONFUSION_COUNTS_SQL = f"""
SELECT run_id,
  count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
FROM ({LABELLED_SCORES_SQL}) GROUP BY run_id
"""


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return with_class_metrics(confusion_by_run(spark, root))


def accuracy_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Labelled scores and accuracy per run."""
    return _summary(spark, root).select("run_id", F.col("rows").cast("bigint").alias("rows"), "accuracy")


def weighted_precision_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Label-weighted precision per run."""
    return _summary(spark, root).select("run_id", "weighted_precision")


def weighted_f1_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Label-weighted F1 per run (the tuning metric)."""
    return _summary(spark, root).select("run_id", "weighted_f1")


def class_metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Support, predicted count, precision, recall and F1 per run and class."""
    return class_metrics(confusion_by_run(spark, root), ["run_id"])


_CLASS_ROWS_SQL = f"""
WITH k AS ({CONFUSION_COUNTS_SQL}),
c AS (
  SELECT run_id, 0.0 AS class, tn + fp AS support, tn + fn AS predicted, tn AS correct, tp + fp + tn + fn AS rows FROM k
  UNION ALL
  SELECT run_id, 1.0, tp + fn, tp + fp, tp, tp + fp + tn + fn FROM k),
m AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS recall FROM c)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""

ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, tp + fp + tn + fn AS rows, (tp + tn) / (tp + fp + tn + fn) AS accuracy FROM ({CONFUSION_COUNTS_SQL})
"""

WEIGHTED_PRECISION_BY_RUN_SQL = f"""
SELECT run_id, sum(support / rows * precision) AS weighted_precision FROM ({_CLASS_ROWS_SQL}) GROUP BY run_id
"""

WEIGHTED_F1_BY_RUN_SQL = f"""
SELECT run_id, sum(support / rows * f1) AS weighted_f1 FROM ({_CLASS_ROWS_SQL}) GROUP BY run_id
"""

CLASS_METRICS_BY_RUN_SQL = f"""
SELECT run_id, class, support, predicted, precision, recall, f1 FROM ({_CLASS_ROWS_SQL})
WHERE support > 0 OR predicted > 0
"""


# ---------------------------------------------------------------- ranking metrics


def _score_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positives and negatives per run and distinct score, stored for several readers."""
    work_dir(spark)
    return score_label_counts(labelled(spark, root), ["run_id"]).checkpoint(eager=True)


def _confusion_above(threshold: F.Column) -> list[F.Column]:
    """Confusion counts from counts per score; scores above ``threshold`` are class 1."""
    above = F.col("score") > threshold
    return [
        F.sum(F.when(above, F.col("p")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when(above, 0).otherwise(F.col("n"))).alias("tn"),
        F.sum(F.when(above, 0).otherwise(F.col("p"))).alias("fn"),
    ]


def _cumulative(labelled_df: DataFrame, groups: list[str]) -> DataFrame:
    counts = score_label_counts(labelled_df, groups, "score", "label")
    return cumulative_counts(counts, groups, "score")


def roc_curve_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC curve of every run; the curve is written as a table and returned."""
    curve = roc_points(_cumulative(labelled(spark, root), ["run_id"]), ["run_id"], "score")
    path = new_output_dir(spark, "roc_curve_by_run")
    curve.write.parquet(path)
    return spark.read.parquet(path)


def _areas(spark: SparkSession, root: str) -> DataFrame:
    return binary_metrics(labelled(spark, root), ["run_id"], "score", "label")


def roc_auc_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area per run, ties counting one half."""
    return _areas(spark, root).select("run_id", "positives", "negatives", F.col("roc_auc").alias("auc"))


def pr_auc_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Area under the precision-recall curve per run."""
    return _areas(spark, root).select("run_id", "pr_auc")


def binary_metrics_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Class counts, distinct scores and both areas per run."""
    return _areas(spark, root)


# Running counts per run and distinct score, in portable SQL.
CUMULATIVE_BY_RUN_SQL = f"""
WITH c AS (
  SELECT run_id, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM ({LABELLED_SCORES_SQL}) GROUP BY run_id, score)
SELECT *,
  sum(p) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
  sum(n) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
  sum(p) OVER (PARTITION BY run_id) AS pos_total,
  sum(n) OVER (PARTITION BY run_id) AS neg_total,
  lead(p) OVER (PARTITION BY run_id ORDER BY score DESC) AS next_p,
  lead(n) OVER (PARTITION BY run_id ORDER BY score DESC) AS next_n,
  row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS rn
FROM c
"""

ROC_CURVE_BY_RUN_SQL = f"""
WITH r AS ({CUMULATIVE_BY_RUN_SQL})
SELECT run_id, NULL::DOUBLE AS threshold, 0::BIGINT AS tp, 0::BIGINT AS fp,
       CASE WHEN max(neg_total) = 0 THEN NULL ELSE 0.0 END AS fpr,
       CASE WHEN max(pos_total) = 0 THEN NULL ELSE 0.0 END AS tpr
FROM r GROUP BY run_id
UNION ALL
SELECT run_id, score, tp::BIGINT, fp::BIGINT,
       CASE WHEN neg_total = 0 THEN NULL ELSE fp / neg_total END,
       CASE WHEN pos_total = 0 THEN NULL ELSE tp / pos_total END
FROM r WHERE rn = 1 OR next_p IS NULL OR p <> next_p OR n <> next_n
"""

BINARY_METRICS_BY_RUN_SQL = f"""
WITH r AS ({CUMULATIVE_BY_RUN_SQL})
SELECT run_id, max(pos_total)::BIGINT AS positives, max(neg_total)::BIGINT AS negatives,
       count(*)::BIGINT AS distinct_scores,
       CASE WHEN max(pos_total) = 0 OR max(neg_total) = 0 THEN NULL
            ELSE sum(n * (2 * tp - p)) / (2.0 * max(pos_total) * max(neg_total)) END AS roc_auc,
       CASE WHEN max(pos_total) = 0 THEN NULL
            ELSE sum(p * (tp / (tp + fp) + CASE WHEN tp - p + fp - n > 0 THEN (tp - p) / (tp - p + fp - n)
                                               ELSE tp / (tp + fp) END) / 2) / max(pos_total) END AS pr_auc
FROM r GROUP BY run_id
"""

ROC_AUC_BY_RUN_SQL = f"SELECT run_id, positives, negatives, roc_auc AS auc FROM ({BINARY_METRICS_BY_RUN_SQL})"
PR_AUC_BY_RUN_SQL = f"SELECT run_id, pr_auc FROM ({BINARY_METRICS_BY_RUN_SQL})"


# ---------------------------------------------------------------- run reports


def run_metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    """One evaluation row per run found in ``model_runs`` or ``scores``; written as a table."""
    runs = read_table(spark, root, "model_runs")
    scores = read_table(spark, root, "scores")
    # Every metric follows from the counts per distinct score, so labels are joined once.
    counts = _score_counts(spark, root)
    ids = runs.select("run_id").unionByName(scores.select("run_id")).distinct()
    summary = with_class_metrics(counts.groupBy("run_id").agg(*_confusion_above(F.lit(THRESHOLD))))
    areas = area_summary(cumulative_counts(counts, ["run_id"], materialize=False), ["run_id"])
    out = (
        ids.join(runs.select("run_id", "model_name", "reg_param", "elastic_net_param"), "run_id", "left")
        .join(summary.select("run_id", "rows", "accuracy", "weighted_precision", "weighted_f1"), "run_id", "left")
        .join(areas.select("run_id", "roc_auc", "pr_auc"), "run_id", "left")
        .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"))
        .select(
            "run_id", "model_name", "reg_param", "elastic_net_param", "rows",
            "accuracy", "weighted_precision", "weighted_f1", "roc_auc", "pr_auc",
        )
    )
    path = new_output_dir(spark, "run_metrics_summary")
    out.write.parquet(path)
    return spark.read.parquet(path)


def top_runs_by_auc(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` runs with the highest exact ROC area (ties by run_id)."""
    areas = roc_auc_by_run(spark, root).where(F.col("auc").isNotNull())
    runs = read_table(spark, root, "model_runs").select("run_id", "model_name")
    top = areas.orderBy(F.desc("auc"), F.asc("run_id")).limit(n)
    w = Window.orderBy(F.desc("auc"), F.asc("run_id"))
    # The window ranks at most n rows, after the top-k has cut the input.
    return top.join(runs, "run_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"), "run_id", "model_name", "auc"
    )


TOP_RUNS_BY_AUC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY a.auc DESC, a.run_id) AS INTEGER) AS rank, a.run_id, m.model_name, a.auc
FROM ({ROC_AUC_BY_RUN_SQL}) a LEFT JOIN model_runs m USING (run_id)
WHERE a.auc IS NOT NULL ORDER BY a.auc DESC, a.run_id LIMIT 10
"""


def approx_auc_binned_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate ROC area per run from at most 1000 score thresholds."""
    return approx_auc_binned(labelled(spark, root), ["run_id"], "score", "label", 1000)


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th score percentiles per run."""
    scores = read_table(spark, root, "scores").where(valid_score()).dropDuplicates(["run_id", "passenger_id"])
    return approx_quantiles(scores, ["run_id"], "score", [0.1, 0.5, 0.9], ["p10", "p50", "p90"])


def score_histogram_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Positives, negatives and mean score in ten equal-width score bins per run."""
    return score_histogram(labelled(spark, root), ["run_id"], "score", "label", 10)


SCORE_HISTOGRAM_BY_RUN_SQL = f"""
SELECT run_id, CAST(least(greatest(floor(10 * score), 0), 9) AS INTEGER) AS bin,
       count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       avg(score) AS mean_score
FROM ({LABELLED_SCORES_SQL}) GROUP BY 1, 2
"""


def calibration_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Mean score against the observed survival rate in ten equal-width score bins per run."""
    rows = F.col("positives") + F.col("negatives")
    return score_histogram_by_run(spark, root).select(
        "run_id", "bin", rows.alias("rows"), "mean_score", (F.col("positives") / rows).alias("survival_rate")
    )


CALIBRATION_BY_RUN_SQL = f"""
SELECT run_id, bin, positives + negatives AS rows, mean_score, positives / (positives + negatives) AS survival_rate
FROM ({SCORE_HISTOGRAM_BY_RUN_SQL})
"""


# Thresholds that the sweep compares.
SWEEP_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def threshold_sweep_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 per run if scores above each threshold counted as class 1.

    Rows are reduced to counts per distinct score first; only those meet every threshold.
    """
    counts = score_label_counts(labelled(spark, root), ["run_id"])
    thresholds = F.explode(F.array(*map(F.lit, SWEEP_THRESHOLDS))).alias("threshold")
    swept = counts.select("*", thresholds).groupBy("run_id", "threshold").agg(*_confusion_above(F.col("threshold")))
    return with_class_metrics(swept).select("run_id", "threshold", "accuracy", "weighted_f1")


THRESHOLD_SWEEP_BY_RUN_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL}),
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
k AS (SELECT run_id, threshold, count(*) AS n,
        count(*) FILTER (WHERE label = 1 AND score > threshold) AS tp, count(*) FILTER (WHERE label = 0 AND score > threshold) AS fp,
        count(*) FILTER (WHERE label = 0 AND score <= threshold) AS tn, count(*) FILTER (WHERE label = 1 AND score <= threshold) AS fn
      FROM l, t GROUP BY run_id, threshold)
SELECT run_id, threshold, (tp + tn) / n AS accuracy,
       (tp + fn) / n * CASE WHEN tp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END
     + (tn + fp) / n * CASE WHEN tn = 0 THEN 0 ELSE 2 * tn / (2 * tn + fp + fn) END AS weighted_f1
FROM k
"""


PRODUCTION_RUN = 1


def against_production(spark: SparkSession, root: str, production: int = PRODUCTION_RUN) -> DataFrame:
    """Labelled scores of the other runs beside the production run's score of the same passenger, if any."""
    work_dir(spark)
    scored = labelled(spark, root)
    base = scored.where(F.col("run_id") == production).select(
        "passenger_id", F.col("score").alias("base_score"), F.col("prediction").alias("base_prediction")
    )
    right, base_right = F.col("prediction") == F.col("label"), F.col("base_prediction") == F.col("label")
    return (
        scored.where(F.col("run_id") != production).join(base, "passenger_id", "left")
        .select("run_id", "label", "score", "base_score", right.alias("right"), base_right.alias("base_right"))
        .checkpoint(eager=True)
    )


def compare_runs_to_production(spark: SparkSession, root: str, production: int = PRODUCTION_RUN) -> DataFrame:
    """Each run against the production run on the passengers that both have scored.

    Both sides' areas and accuracies count shared passengers only. A run that shares none
    has a row with ``shared`` 0 and no metrics.
    """
    pairs = against_production(spark, root, production)
    shared = F.count("base_score")
    counts = pairs.groupBy("run_id").agg(
        shared.alias("shared"),
        (F.count_if(F.col("right") & F.col("base_right").isNotNull()) / F.nullif(shared, F.lit(0))).alias("run_accuracy"),
        (F.count_if("base_right") / F.nullif(shared, F.lit(0))).alias("production_accuracy"),
        F.count_if(F.col("right") & ~F.col("base_right")).alias("only_run_right"),
        F.count_if(~F.col("right") & F.col("base_right")).alias("only_production_right"),
    )
    sides = pairs.where(F.col("base_score").isNotNull()).select(
        "run_id", "label", F.posexplode(F.array("score", "base_score")).alias("side", "score")
    )
    areas = binary_metrics(sides, ["run_id", "side"]).groupBy("run_id").agg(
        F.max(F.when(F.col("side") == 0, F.col("roc_auc"))).alias("run_auc"),
        F.max(F.when(F.col("side") == 1, F.col("roc_auc"))).alias("production_auc"),
    )
    return counts.join(areas, "run_id", "left").select(
        "run_id", "shared", "run_auc", "production_auc", "run_accuracy", "production_accuracy",
        "only_run_right", "only_production_right",
    )


COMPARE_RUNS_TO_PRODUCTION_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL}),
j AS (SELECT l.run_id, l.label, l.score, b.score AS base_score, l.prediction = l.label AS ok, b.prediction = b.label AS base_ok
      FROM l LEFT JOIN (SELECT * FROM l WHERE run_id = 1) b USING (passenger_id) WHERE l.run_id <> 1),
s AS (SELECT run_id, 0 AS side, label, score FROM j WHERE base_score IS NOT NULL
      UNION ALL SELECT run_id, 1, label, base_score FROM j WHERE base_score IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY run_id, side ORDER BY score)
             + (count(*) OVER (PARTITION BY run_id, side, score) - 1) / 2.0 AS mean_rank FROM s),
a AS (SELECT run_id, side, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
             sum(mean_rank) FILTER (WHERE label = 1) AS ranks FROM r GROUP BY run_id, side),
u AS (SELECT run_id, side, CASE WHEN p > 0 AND n > 0 THEN (ranks - p * (p + 1) / 2.0) / p / n END AS auc FROM a)
SELECT j.run_id, count(base_score) AS shared,
       (SELECT auc FROM u WHERE u.run_id = j.run_id AND side = 0) AS run_auc,
       (SELECT auc FROM u WHERE u.run_id = j.run_id AND side = 1) AS production_auc,
       count(*) FILTER (WHERE ok AND base_ok IS NOT NULL) / nullif(count(base_score), 0) AS run_accuracy,
       count(*) FILTER (WHERE base_ok) / nullif(count(base_score), 0) AS production_accuracy,
       count(*) FILTER (WHERE ok AND NOT base_ok) AS only_run_right,
       count(*) FILTER (WHERE NOT ok AND base_ok) AS only_production_right
FROM j GROUP BY j.run_id
"""


def run_auc_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC area per run and calendar day of ``scored_at`` (no time-zone shift)."""
    lab = labelled(spark, root, keep_time=True).withColumn("day", F.to_date("scored_at"))
    groups = ["run_id", "day"]
    areas = area_summary(_cumulative(lab, groups), groups)
    # Every labelled score is a positive or a negative, so the day's rows are their sum.
    return areas.select(
        "run_id",
        "day",
        (F.col("positives") + F.col("negatives")).cast("bigint").alias("rows"),
        "positives",
        F.col("roc_auc").alias("auc"),
    )



RUN_AUC_BY_DAY_SQL = f"""
WITH s AS (SELECT DISTINCT run_id, passenger_id, score, CAST(scored_at AS DATE) AS day FROM scores
           WHERE score IS NOT NULL AND NOT CAST(score AS VARCHAR) IN ('nan', '-nan')),
c AS ({CURRENT_PASSENGERS_SQL}),
l AS (SELECT s.*, CAST(c.survived AS DOUBLE) AS label FROM s JOIN c USING (passenger_id) WHERE c.survived IN (0, 1)),
g AS (SELECT run_id, day, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
      FROM l GROUP BY run_id, day, score),
r AS (SELECT *, sum(p) OVER (PARTITION BY run_id, day ORDER BY score DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
             sum(p) OVER (PARTITION BY run_id, day) AS pos_total, sum(n) OVER (PARTITION BY run_id, day) AS neg_total
      FROM g)
SELECT run_id, day, sum(p + n)::BIGINT AS rows, max(pos_total)::BIGINT AS positives,
       CASE WHEN max(pos_total) = 0 OR max(neg_total) = 0 THEN NULL
            ELSE sum(n * (2 * tp - p)) / (2.0 * max(pos_total) * max(neg_total)) END AS auc
FROM r GROUP BY run_id, day
"""


RUN_METRICS_SUMMARY_SQL = f"""
WITH ids AS (SELECT run_id FROM model_runs UNION SELECT run_id FROM scores),
a AS ({ACCURACY_BY_RUN_SQL}), wp AS ({WEIGHTED_PRECISION_BY_RUN_SQL}), wf AS ({WEIGHTED_F1_BY_RUN_SQL}),
b AS ({BINARY_METRICS_BY_RUN_SQL})
SELECT ids.run_id, m.model_name, m.reg_param, m.elastic_net_param, coalesce(a.rows, 0) AS rows,
       a.accuracy, wp.weighted_precision, wf.weighted_f1, b.roc_auc, b.pr_auc
FROM ids LEFT JOIN model_runs m USING (run_id) LEFT JOIN a USING (run_id) LEFT JOIN wp USING (run_id)
LEFT JOIN wf USING (run_id) LEFT JOIN b USING (run_id)
"""
