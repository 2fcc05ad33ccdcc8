"""How far the evaluation of model runs can be trusted, and where the runs fail."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.calibration import calibrate, fit_curves
from tabml.operators.dedup import one_per_key
from tabml.operators.intervals import metric_intervals
from tabml.operators.joins import parts_for
from tabml.operators.ranking import score_label_counts
from tabml.operators.significance import auc_differences
from tabml.operators.split import keyed_split
from tabml.plans.features import SPLIT_SEED
from tabml.plans.passengers import TITLED_PASSENGERS_SQL, titled_current
from tabml.plans.runs import LABELLED_SCORES_SQL, THRESHOLD, against_production, labelled, labelled_scores_of, valid_score
from tabml.session import new_output_dir
from tabml.sources.tables import read_table


def challenger_significance(spark: SparkSession, root: str) -> DataFrame:
    """Each run's lead in ROC area over the production run on shared passengers, with its standard error."""
    pairs = against_production(spark, root)
    tested = auc_differences(pairs.where(F.col("base_score").isNotNull()), "run_id")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("positives", "negatives")]
    return pairs.select("run_id").distinct().join(tested, "run_id", "left").select(
        "run_id", *counts, "auc_difference", "standard_error", "z"
    )


# Placements by comparing every positive with every negative of the shared passengers.
CHALLENGER_SIGNIFICANCE_SQL = f"""
WITH l AS ({LABELLED_SCORES_SQL}),
j AS (SELECT l.run_id, l.passenger_id, l.label, l.score AS a, b.score AS b
      FROM l LEFT JOIN (SELECT * FROM l WHERE run_id = 1) b USING (passenger_id) WHERE l.run_id <> 1),
x AS (SELECT p.run_id, p.passenger_id AS pos, n.passenger_id AS neg,
             CASE WHEN p.a > n.a THEN 2 WHEN p.a = n.a THEN 1 ELSE 0 END - CASE WHEN p.b > n.b THEN 2 WHEN p.b = n.b THEN 1 ELSE 0 END AS d
      FROM j p JOIN j n USING (run_id) WHERE p.label = 1 AND n.label = 0 AND p.b IS NOT NULL AND n.b IS NOT NULL),
v AS (SELECT run_id, 1 AS label, avg(d) / 2 AS d FROM x GROUP BY run_id, pos
      UNION ALL SELECT run_id, 0, avg(d) / 2 FROM x GROUP BY run_id, neg),
k AS (SELECT run_id, count(b) FILTER (WHERE label = 1) AS positives, count(b) FILTER (WHERE label = 0) AS negatives FROM j GROUP BY run_id),
s AS (SELECT run_id, avg(d) FILTER (WHERE label = 1) AS auc_difference, var_samp(d) FILTER (WHERE label = 1) AS vp,
             var_samp(d) FILTER (WHERE label = 0) AS vn FROM v GROUP BY run_id),
e AS (SELECT k.*, auc_difference, CASE WHEN positives > 1 AND negatives > 1 THEN sqrt(vp / positives + vn / negatives) END AS standard_error
      FROM k LEFT JOIN s USING (run_id))
SELECT *, CASE WHEN standard_error > 0 THEN auc_difference / standard_error END AS z FROM e
"""


def run_metric_intervals(spark: SparkSession, root: str) -> DataFrame:
    """95 % confidence intervals of each run's accuracy, weighted precision, weighted F1 and ROC area."""
    return metric_intervals(score_label_counts(labelled(spark, root), ["run_id"]), "run_id", THRESHOLD)


def calibrate_run_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every run's scores as survival probabilities, by a curve learned from its training passengers.

    The curves are written as a table; :func:`tabml.operators.calibration.calibrate` applies
    them to later scores.
    """
    scored = keyed_split(labelled(spark, root), "passenger_id", SPLIT_SEED).where(F.col("split") == "train")
    path = new_output_dir(spark, "calibration_curves")
    fit_curves(score_label_counts(scored, ["run_id"]), "run_id").write.parquet(path)
    table = read_table(spark, root, "scores").select("run_id", "passenger_id", "score")
    # Dealt by passenger first: copies are removed in tasks sized by the number of scores, not while scanning.
    scores = table.where(valid_score()).repartition(parts_for(table.count()), "passenger_id")
    return calibrate(one_per_key(scores, ["run_id", "passenger_id"]), spark.read.parquet(path), "run_id")


SLICED_BY = ("mapped_title", "pclass", "sex", "embarked")


def error_slices_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, survival rate and mean score of every run in every slice by title, class, sex and port.

    Scores are summed up for each combination of all four first; the wider slices add up
    those sums, so the scores are read and shuffled once.
    """
    current = titled_current(spark, root)
    scored = labelled_scores_of(read_table(spark, root, "scores"), current)
    cells = scored.join(current.select("passenger_id", *SLICED_BY), "passenger_id").groupBy("run_id", *SLICED_BY).agg(
        F.count("*").alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("right"),
        F.sum("label").alias("labels"), F.sum("score").alias("scores"),
    )
    slices = [["run_id", *fixed] for n in range(len(SLICED_BY) + 1) for fixed in combinations(SLICED_BY, n)]
    fixed = [F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICED_BY]
    return cells.groupingSets(slices, "run_id", *SLICED_BY).agg(
        F.concat_ws(",", *fixed).alias("sliced_by"), F.sum("rows").alias("rows"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"), (F.sum("labels") / F.sum("rows")).alias("survival_rate"),
        (F.sum("scores") / F.sum("rows")).alias("mean_score"),
    ).select("run_id", "sliced_by", *SLICED_BY, "rows", "accuracy", "survival_rate", "mean_score")


ERROR_SLICES_BY_RUN_SQL = f"""
WITH l AS (SELECT l.*, {", ".join(SLICED_BY)} FROM ({LABELLED_SCORES_SQL}) l JOIN ({TITLED_PASSENGERS_SQL}) USING (passenger_id))
SELECT run_id, concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in SLICED_BY)}) AS sliced_by,
       {", ".join(SLICED_BY)}, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(label) AS survival_rate, avg(score) AS mean_score
FROM l GROUP BY run_id, CUBE ({", ".join(SLICED_BY)})
"""
