"""The feature job and everything scored with fixed weights.

Features per passenger, in model order: pclass, age_filled, sib_sp, parch, fare,
family_size, alone, sex_index, embarked_index, title_index.

Two preparations exist:

- :func:`prepare_features` learns the category dictionaries from all current
  passengers and fills ages with the per-title constants of ``age_defaults``;
- :func:`prepare_features_fitted` splits first and learns every fill and dictionary
  from the training rows only, so no test row influences a learned value.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions import known
from tabml.operators.clean import GroupMeanFill, ModeFill
from tabml.operators.features import (
    QuantileCuts,
    assemble_array,
    decode_categories,
    derive_family_features,
    fit_category_dictionary,
    index_categories,
)
from tabml.operators.metrics import classification_summary
from tabml.operators.profile import drop_sparse_columns, missing_counts
from tabml.operators.ranking import binary_metrics, cumulative_counts, roc_curve
from tabml.operators.scoring import score_linear
from tabml.operators.split import keyed_split, kfold_assignment, random_split
from tabml.plans.passengers import (
    BUCKET_ROWS,
    CURRENT_PASSENGERS_SQL,
    DEFAULT_PORT,
    current_new_passengers,
    current_of,
    current_passengers,
    in_buckets,
    nan_sql,
    titled_current,
    with_constant_age_fill,
    with_titles,
    write_buckets,
)
from tabml.session import new_output_dir, work_dir
from tabml.sources.tables import read_table, write_csv

FEATURE_COLUMNS = (
    "pclass", "age_filled", "sib_sp", "parch", "fare",
    "family_size", "alone", "sex_index", "embarked_index", "title_index",
)

# Fixed weights of the baseline scoring model: intercept and one weight per feature. Every
# weight is plus or minus a power of two, so the margin is exact in any summation order.
FIXED_INTERCEPT = 0.25
FIXED_WEIGHTS = {
    "pclass": -1 / 2,
    "age_filled": -1 / 128,
    "sib_sp": -1 / 16,
    "parch": 1 / 32,
    "fare": 1 / 512,
    "family_size": -1 / 32,
    "alone": 1 / 8,
    "sex_index": 2.0,
    "embarked_index": 1 / 16,
    "title_index": 1 / 8,
}

SPLIT_SEED = 42
FOLDS = 3


# ---------------------------------------------------------------- building blocks


def dictionary_inputs(embarked_col: str = "embarked_filled") -> dict:
    """Dictionary name -> column it encodes."""
    return {"sex": "sex", "embarked": embarked_col, "title": "mapped_title"}


def index_outputs(embarked_col: str = "embarked_filled") -> dict:
    """Dictionary name -> (column it encodes, index column it produces)."""
    return {
        "sex": ("sex", "sex_index"),
        "embarked": (embarked_col, "embarked_index"),
        "title": ("mapped_title", "title_index"),
    }


def with_filled_embarked_constant(df: DataFrame) -> DataFrame:
    """Add ``embarked_filled``: the port, or 'S' where it is missing."""
    return df.withColumn("embarked_filled", F.coalesce(F.col("embarked"), F.lit(DEFAULT_PORT)))


def encode_features(df: DataFrame, dictionary: DataFrame, with_label: bool = True) -> DataFrame:
    """From passengers carrying ``mapped_title``, ``age_filled`` and ``embarked_filled``,
    derive the family features, encode the categories and keep the model columns.
    Fare NaN becomes NULL; no row is dropped."""
    out = derive_family_features(df)
    out = index_categories(out, dictionary, index_outputs())
    out = out.withColumn("fare", known("fare"))
    label = ["survived"] if with_label else []
    return out.select("passenger_id", *label, *FEATURE_COLUMNS)


def fit_dictionary(df: DataFrame) -> DataFrame:
    """Category dictionaries of sex, filled embarked and mapped title."""
    return fit_category_dictionary(df, dictionary_inputs())


@dataclass
class FeatureState:
    """What the feature job learns, kept as DataFrames for reuse on other rows."""

    dictionary: DataFrame
    age_defaults: DataFrame


def fit_feature_state(spark: SparkSession, root: str) -> tuple[DataFrame, FeatureState]:
    """Prepared current passengers (titles, constant fills) and the fitted dictionaries.

    The dictionaries are written under the work folder and read back, so every later
    lookup reads a small table instead of re-running the passenger merge.
    """
    titled = titled_current(spark, root)
    age_defaults = read_table(spark, root, "age_defaults")
    prepared = with_filled_embarked_constant(with_constant_age_fill(titled, age_defaults))
    path = new_output_dir(spark, "category_dictionary")
    fit_dictionary(prepared).write.parquet(path)
    return prepared, FeatureState(spark.read.parquet(path), age_defaults)


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """The ten features of every current passenger (a plan; no feature table is written)."""
    prepared, state = fit_feature_state(spark, root)
    return encode_features(prepared, state.dictionary)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The ten features of every current passenger, written once and read back.

    Jobs that read the features several times (scoring, metrics, curves) start from
    this short lineage rather than from the whole feature plan.
    """
    path = new_output_dir(spark, "feature_table")
    feature_frame(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def new_passenger_frame(spark: SparkSession, root: str) -> DataFrame:
    """The ten features of every current unlabelled passenger, encoded with the
    dictionaries learned from the labelled passengers."""
    _, state = fit_feature_state(spark, root)
    title_map = read_table(spark, root, "title_map")
    new = with_titles(current_new_passengers(spark, root), title_map)
    new = with_filled_embarked_constant(with_constant_age_fill(new, state.age_defaults))
    return encode_features(new, state.dictionary, with_label=False)


def fixed_scores(features: DataFrame) -> DataFrame:
    """Margin, probability and prediction of the fixed-weight model."""
    return score_linear(features, FIXED_WEIGHTS, FIXED_INTERCEPT)


# ---------------------------------------------------------------- feature jobs


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Learn and persist the category dictionaries; return them as a table."""
    _, state = fit_feature_state(spark, root)
    return state.dictionary


DICTIONARY_INPUT_SQL = f"""
WITH t AS (
  SELECT c.*, coalesce(m.mapped_title, regexp_extract(c.name, '([A-Za-z]+)\\.', 1)) AS mapped_title
  FROM ({CURRENT_PASSENGERS_SQL}) c
  LEFT JOIN title_map m ON m.title = regexp_extract(c.name, '([A-Za-z]+)\\.', 1))
SELECT 'sex' AS column_name, sex AS value FROM t
UNION ALL SELECT 'embarked', coalesce(embarked, 'S') FROM t
UNION ALL SELECT 'title', mapped_title FROM t
"""

CATEGORY_DICTIONARY_SQL = f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS index,
       count(*) AS count
FROM ({DICTIONARY_INPUT_SQL}) WHERE value IS NOT NULL GROUP BY column_name, value
"""


def features_sql(source_sql: str, with_label: bool = True) -> str:
    """The ten features of the passengers of ``source_sql``, encoded with the
    dictionaries learned from the current labelled passengers, in portable SQL."""
    label = "t.survived, " if with_label else ""
    return f"""
WITH t AS (
  SELECT c.*, coalesce(m.mapped_title, regexp_extract(c.name, '([A-Za-z]+)\\.', 1)) AS mapped_title
  FROM ({source_sql}) c
  LEFT JOIN title_map m ON m.title = regexp_extract(c.name, '([A-Za-z]+)\\.', 1)),
d AS ({CATEGORY_DICTIONARY_SQL}),
sz AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS n FROM d GROUP BY column_name)
SELECT t.passenger_id, {label}t.pclass,
       CASE WHEN t.age IS NOT NULL AND NOT {nan_sql("t.age")} THEN t.age ELSE a.age END AS age_filled,
       t.sib_sp, t.parch, CASE WHEN {nan_sql("t.fare")} THEN NULL ELSE t.fare END AS fare,
       t.sib_sp + t.parch AS family_size,
       CASE WHEN t.sib_sp + t.parch = 0 THEN 1 ELSE 0 END AS alone,
       coalesce(ds.index, (SELECT n FROM sz WHERE column_name = 'sex'), 0) AS sex_index,
       coalesce(de.index, (SELECT n FROM sz WHERE column_name = 'embarked'), 0) AS embarked_index,
       coalesce(dt.index, (SELECT n FROM sz WHERE column_name = 'title'), 0) AS title_index
FROM t
LEFT JOIN age_defaults a ON a.title = t.mapped_title
LEFT JOIN d ds ON ds.column_name = 'sex' AND ds.value = t.sex
LEFT JOIN d de ON de.column_name = 'embarked' AND de.value = coalesce(t.embarked, 'S')
LEFT JOIN d dt ON dt.column_name = 'title' AND dt.value = t.mapped_title
"""


# The ten features of every current passenger, with survived.
FEATURES_SQL = features_sql(CURRENT_PASSENGERS_SQL)

# The ten features of every current unlabelled passenger.
PREPARE_NEW_PASSENGER_FEATURES_SQL = features_sql("SELECT DISTINCT * FROM new_passengers", with_label=False)

INDEX_CATEGORIES_SQL = f"SELECT passenger_id, sex_index, embarked_index, title_index FROM ({FEATURES_SQL})"

PREPARE_FEATURES_SQL = FEATURES_SQL

# Margin of the fixed-weight model over the feature columns.
FIXED_MARGIN_SQL = """0.25 - 0.5 * pclass - age_filled / 128 - sib_sp / 16 + parch / 32 + fare / 512
        - family_size / 32 + alone / 8 + 2 * sex_index + embarked_index / 16 + title_index / 8"""

SCORE_FIXED_MODEL_SQL = f"""
WITH f AS ({FEATURES_SQL}),
m AS (SELECT passenger_id, survived, {FIXED_MARGIN_SQL} AS margin FROM f)
SELECT passenger_id, survived, margin, 1 / (1 + exp(-margin)) AS probability,
       CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM m
"""

POSITIVE_SCORES_SQL = f"""
SELECT passenger_id, probability AS score, CAST(survived AS DOUBLE) AS label
FROM ({SCORE_FIXED_MODEL_SQL}) WHERE probability IS NOT NULL AND survived IN (0, 1)
"""


SUBMISSION_FIXED_MODEL_SQL = f"""
SELECT passenger_id, CASE WHEN m IS NULL THEN NULL WHEN m > 0 THEN 1 ELSE 0 END AS survived
FROM (SELECT passenger_id, {FIXED_MARGIN_SQL} AS m FROM ({PREPARE_NEW_PASSENGER_FEATURES_SQL}))
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT passenger_id, survived,
  CASE WHEN pclass IS NULL OR age_filled IS NULL OR sib_sp IS NULL OR parch IS NULL OR fare IS NULL
         OR family_size IS NULL OR alone IS NULL OR sex_index IS NULL OR embarked_index IS NULL
         OR title_index IS NULL THEN NULL
       ELSE [CAST(pclass AS DOUBLE), age_filled, CAST(sib_sp AS DOUBLE), CAST(parch AS DOUBLE), fare,
             CAST(family_size AS DOUBLE), CAST(alone AS DOUBLE), sex_index, embarked_index, title_index] END
       AS features
FROM ({FEATURES_SQL})
"""

DECODE_CATEGORY_INDEXES_SQL = f"""
WITH f AS ({FEATURES_SQL}), d AS ({CATEGORY_DICTIONARY_SQL})
SELECT f.passenger_id, ds.value AS sex, de.value AS embarked, dt.value AS title
FROM f
LEFT JOIN d ds ON ds.column_name = 'sex' AND ds.index = f.sex_index
LEFT JOIN d de ON de.column_name = 'embarked' AND de.index = f.embarked_index
LEFT JOIN d dt ON dt.column_name = 'title' AND dt.index = f.title_index
"""

# Labelled test passengers of the keyed split with a fixed-model margin.
_HOLDOUT_SQL = f"""
SELECT s.passenger_id, s.margin AS score, CAST(s.survived AS DOUBLE) AS label, s.prediction
FROM ({SCORE_FIXED_MODEL_SQL}) s
WHERE CAST('0x' || substr(md5('42:' || CAST(s.passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 80
  AND s.survived IN (0, 1) AND s.margin IS NOT NULL
"""

# Running counts over the distinct scores of one set, in portable SQL.
_HOLDOUT_CUMULATIVE_SQL = f"""
WITH c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
           FROM ({_HOLDOUT_SQL}) GROUP BY score)
SELECT *,
  sum(p) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
  sum(n) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
  sum(p) OVER () AS pos_total, sum(n) OVER () AS neg_total,
  lead(p) OVER (ORDER BY score DESC) AS next_p, lead(n) OVER (ORDER BY score DESC) AS next_n,
  row_number() OVER (ORDER BY score DESC) AS rn
FROM c
"""

FIXED_MODEL_HOLDOUT_METRICS_SQL = f"""
WITH h AS ({_HOLDOUT_SQL}),
k AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) AS n FROM h),
c AS (SELECT tn + fp AS s0, tn + fn AS p0, tn AS c0, tp + fn AS s1, tp + fp AS p1, tp AS c1, n FROM k),
m AS (SELECT *, CASE WHEN p0 = 0 THEN 0.0 ELSE c0 / p0 END AS pr0, CASE WHEN s0 = 0 THEN 0.0 ELSE c0 / s0 END AS re0,
             CASE WHEN p1 = 0 THEN 0.0 ELSE c1 / p1 END AS pr1, CASE WHEN s1 = 0 THEN 0.0 ELSE c1 / s1 END AS re1 FROM c),
a AS (SELECT CASE WHEN max(pos_total) = 0 OR max(neg_total) = 0 THEN NULL
                  ELSE sum(n * (2 * tp - p)) / (2.0 * max(pos_total) * max(neg_total)) END AS auc
      FROM ({_HOLDOUT_CUMULATIVE_SQL}))
SELECT n AS test_rows, (c0 + c1) / n AS accuracy,
       s0 / n * pr0 + s1 / n * pr1 AS weighted_precision,
       s0 / n * CASE WHEN pr0 + re0 = 0 THEN 0.0 ELSE 2 * pr0 * re0 / (pr0 + re0) END
     + s1 / n * CASE WHEN pr1 + re1 = 0 THEN 0.0 ELSE 2 * pr1 * re1 / (pr1 + re1) END AS weighted_f1,
       (SELECT auc FROM a) AS auc
FROM m
"""

FIXED_MODEL_ROC_CURVE_SQL = f"""
WITH r AS ({_HOLDOUT_CUMULATIVE_SQL})
SELECT NULL::DOUBLE AS threshold, 0::BIGINT AS tp, 0::BIGINT AS fp,
       CASE WHEN max(neg_total) = 0 THEN NULL ELSE 0.0 END AS fpr,
       CASE WHEN max(pos_total) = 0 THEN NULL ELSE 0.0 END AS tpr
FROM r
UNION ALL
SELECT score, tp::BIGINT, fp::BIGINT,
       CASE WHEN neg_total = 0 THEN NULL ELSE fp / neg_total END,
       CASE WHEN pos_total = 0 THEN NULL ELSE tp / pos_total END
FROM r WHERE rn = 1 OR next_p IS NULL OR p <> next_p OR n <> next_n
"""

GENDER_BASELINE_METRICS_SQL = f"""
WITH h AS (SELECT CAST(survived AS DOUBLE) AS label, CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END AS prediction
           FROM ({CURRENT_PASSENGERS_SQL}) WHERE survived IN (0, 1)),
k AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) AS n FROM h),
c AS (SELECT tn + fp AS s0, tn + fn AS p0, tn AS c0, tp + fn AS s1, tp + fp AS p1, tp AS c1, n FROM k),
m AS (SELECT *, CASE WHEN p0 = 0 THEN 0.0 ELSE c0 / p0 END AS pr0, CASE WHEN s0 = 0 THEN 0.0 ELSE c0 / s0 END AS re0,
             CASE WHEN p1 = 0 THEN 0.0 ELSE c1 / p1 END AS pr1, CASE WHEN s1 = 0 THEN 0.0 ELSE c1 / s1 END AS re1 FROM c)
SELECT n AS rows, (c0 + c1) / n AS accuracy,
       s0 / n * pr0 + s1 / n * pr1 AS weighted_precision,
       s0 / n * CASE WHEN pr0 + re0 = 0 THEN 0.0 ELSE 2 * pr0 * re0 / (pr0 + re0) END
     + s1 / n * CASE WHEN pr1 + re1 = 0 THEN 0.0 ELSE 2 * pr1 * re1 / (pr1 + re1) END AS weighted_f1
FROM m
"""


def index_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Sex, filled port and mapped title of every current passenger as dictionary indexes."""
    return feature_frame(spark, root).select("passenger_id", "sex_index", "embarked_index", "title_index")


def decode_category_indexes(spark: SparkSession, root: str) -> DataFrame:
    """Turn each passenger's category indexes back into their values through the dictionary."""
    prepared, state = fit_feature_state(spark, root)
    indexed = index_categories(prepared, state.dictionary, index_outputs()).select(
        "passenger_id", "sex_index", "embarked_index", "title_index"
    )
    decoded = decode_categories(
        indexed,
        state.dictionary,
        {
            "sex": ("sex_index", "sex"),
            "embarked": ("embarked_index", "embarked"),
            "title": ("title_index", "title"),
        },
    )
    return decoded.select("passenger_id", "sex", "embarked", "title")


# Columns that the features are made from; they stay however sparse they are.
FEATURE_SOURCES = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "fare", "embarked"]


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """The whole feature job.

    Profiles missing cells, drops columns more than half missing, fills, derives and
    encodes, then writes the missing profile, the dictionaries and the feature table
    under one fresh output folder and returns the feature table. The loads are merged once;
    every later step reads the current passengers that were written then.
    """
    out = new_output_dir(spark, "features")
    current_passengers(spark, root).write.parquet(f"{out}/current")
    current = spark.read.parquet(f"{out}/current")
    missing_counts(current).write.parquet(f"{out}/missing_profile")
    kept = drop_sparse_columns(current, 0.5, keep=FEATURE_SOURCES)
    titled = with_titles(kept, read_table(spark, root, "title_map"))
    prepared = with_filled_embarked_constant(
        with_constant_age_fill(titled, read_table(spark, root, "age_defaults"))
    )
    dictionary = fit_dictionary(prepared)
    dictionary.write.parquet(f"{out}/dictionary")
    dictionary = spark.read.parquet(f"{out}/dictionary")
    encode_features(prepared, dictionary).write.parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


# ---------------------------------------------------------------- incremental refresh


def build_feature_table(spark: SparkSession, loads: DataFrame, root: str, out: str) -> None:
    """Full build: current passengers, dictionaries and features under ``out``.

    The current table and the feature table are partitioned by a hash bucket of the
    passenger id, so a later refresh rewrites only the buckets its loads touch. The number
    of buckets follows from the loads and is stored with both tables.
    """
    buckets = loads.count() // BUCKET_ROWS + 1
    write_buckets(in_buckets(current_of(loads), buckets), f"{out}/current")
    titled = with_titles(spark.read.parquet(f"{out}/current"), read_table(spark, root, "title_map"))
    prepared = with_filled_embarked_constant(
        with_constant_age_fill(titled, read_table(spark, root, "age_defaults"))
    )
    dictionary = fit_dictionary(prepared)
    dictionary.write.parquet(f"{out}/dictionary")
    features = encode_features(prepared, spark.read.parquet(f"{out}/dictionary"))
    write_buckets(in_buckets(features, buckets), f"{out}/features")


def refresh_features(spark: SparkSession, load: DataFrame, root: str, out: str, step: str) -> None:
    """Apply one load of passenger records to the tables under ``out``.

    Only passengers named in the load are re-merged and re-encoded, with the stored
    dictionaries (new loads never change an index). The touched buckets are staged
    under ``out/staging/<step>`` and then swapped in by dynamic partition overwrite;
    every other bucket is left untouched.
    """
    current = spark.read.parquet(f"{out}/current")
    buckets = current.select("buckets").first()[0]
    load = in_buckets(load, buckets)
    touched = load.select("bucket").distinct()
    ids = load.select("passenger_id").distinct()
    old_current = current.join(touched, "bucket", "left_semi")
    stage = f"{out}/staging/{step}-{uuid.uuid4().hex}"  # a replay stages anew
    write_buckets(current_of(old_current.unionByName(load)), f"{stage}/current")
    merged = spark.read.parquet(f"{stage}/current")
    titled = with_titles(merged.join(ids, "passenger_id", "left_semi"), read_table(spark, root, "title_map"))
    prepared = with_filled_embarked_constant(
        with_constant_age_fill(titled, read_table(spark, root, "age_defaults"))
    )
    fresh = in_buckets(encode_features(prepared, spark.read.parquet(f"{out}/dictionary")), buckets)
    kept = (
        spark.read.parquet(f"{out}/features")
        .join(touched, "bucket", "left_semi")
        .join(ids, "passenger_id", "left_anti")
    )
    write_buckets(kept.unionByName(fresh), f"{stage}/features")
    for name in ("current", "features"):
        write_buckets(spark.read.parquet(f"{stage}/{name}"), f"{out}/{name}", dealt=True)


def refresh_feature_table(spark: SparkSession, root: str, backfill_share: float = 0.8, refreshes: int = 2) -> DataFrame:
    """Keep the feature table current as loads arrive.

    The load history is replayed in time order: the oldest ``backfill_share`` of
    loads (by ``loaded_at``) builds the table, and the rest arrive as ``refreshes``
    incremental loads. Returns the refreshed feature table.
    """
    loads = read_table(spark, root, "passengers")
    probs = [backfill_share + (1 - backfill_share) * i / refreshes for i in range(refreshes)]
    cuts = loads.agg(F.percentile_approx("loaded_at", probs, 10000).alias("c")).first()["c"]
    if cuts is None:  # no loads yet
        return feature_frame(spark, root)
    out = new_output_dir(spark, "feature_table")
    build_feature_table(spark, loads.where(F.col("loaded_at") < F.lit(cuts[0])), root, out)
    bounds = list(cuts) + [None]
    for i in range(refreshes):
        part = loads.where(F.col("loaded_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.where(F.col("loaded_at") < F.lit(bounds[i + 1]))
        refresh_features(spark, part, root, out, f"step{i}")
    return spark.read.parquet(f"{out}/features").select("passenger_id", "survived", *FEATURE_COLUMNS)


def assemble_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten features of every current passenger as one ordered array (NULL if any is missing)."""
    return feature_frame(spark, root).select(
        "passenger_id", "survived", assemble_array(FEATURE_COLUMNS).alias("features")
    )


def quantile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Five equal-frequency bins of fare and age; the cut points are kept as a table."""
    current = current_passengers(spark, root)
    cuts = QuantileCuts.fit(current, ["fare", "age"], bins=5)
    cuts.table().write.parquet(new_output_dir(spark, "quantile_cuts"))
    return cuts.transform(current).select("passenger_id", "fare_bin", "age_bin")


def prepare_new_passenger_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of the unlabelled passengers, encoded with the labelled passengers' dictionaries."""
    return new_passenger_frame(spark, root)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's distribution among labelled and among unlabelled passengers.

    The labelled values are cut into five parts of equal size. One row per feature and
    part counts both sides; a part's ``upper`` is the value that ends it. Missing values
    are a part of their own.
    """
    sides = feature_frame(spark, root).where(F.col("survived").isin(0, 1)).select(
        F.lit(1).alias("p"), *FEATURE_COLUMNS
    ).unionByName(new_passenger_frame(spark, root).select(F.lit(0).alias("p"), *FEATURE_COLUMNS))
    cells = F.explode(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS
    ))).alias("cell")
    work_dir(spark)
    counts = sides.select("p", cells).groupBy("cell.feature", "cell.value").agg(
        F.sum("p").alias("p"), F.sum(1 - F.col("p")).alias("n")
    ).checkpoint(eager=True)
    # A value's labelled copies take the places above - p + 1 to above, counted from the lowest.
    placed = cumulative_counts(counts.where(F.col("value").isNotNull()), ["feature"], "value", materialize=False)
    above = F.col("pos_total") - F.col("tp") + F.col("p")
    cuts = placed.select(
        "feature", "value", "p", above.alias("last"),
        F.explode(F.transform(F.array(*map(F.lit, range(1, DRIFT_PARTS))), lambda k: F.ceil(k * F.col("pos_total") / DRIFT_PARTS))).alias("place"),
    ).where((F.col("place") <= F.col("last")) & (F.col("place") > F.col("last") - F.col("p")))
    # At most four values for each of ten features.
    cuts = F.broadcast(cuts.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("cuts")))
    joined = counts.join(cuts, "feature", "left").withColumn("cuts", F.coalesce("cuts", F.array().cast("array<double>")))
    part = F.when(F.col("value").isNotNull(), F.size(F.filter("cuts", lambda c: c < F.col("value"))))
    return joined.groupBy("feature", part.alias("bin"), F.get("cuts", part).alias("upper")).agg(
        F.sum("p").alias("labelled"), F.sum("n").alias("unlabelled")
    )


DRIFT_PARTS = 5

FEATURE_DRIFT_SQL = f"""
WITH l AS (SELECT * FROM ({PREPARE_FEATURES_SQL}) WHERE survived IN (0, 1)), u AS ({PREPARE_NEW_PASSENGER_FEATURES_SQL}),
v AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, {side} AS labelled FROM {table}"
    for c in FEATURE_COLUMNS for table, side in (("l", 1), ("u", 0))
)}),
o AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS place,
             count(*) OVER (PARTITION BY feature) AS n FROM v WHERE labelled = 1 AND value IS NOT NULL),
c AS (SELECT feature, list(value ORDER BY value) AS cuts
      FROM o, range(1, 5) k(k) WHERE place = (k * n + 4) // 5 GROUP BY feature),
b AS (SELECT v.*, cuts, CASE WHEN value IS NOT NULL THEN coalesce(len(list_filter(cuts, lambda x: x < value)), 0) END AS bin
      FROM v LEFT JOIN c USING (feature))
SELECT feature, CAST(bin AS INTEGER) AS bin, cuts[bin + 1] AS upper,
       sum(labelled)::BIGINT AS labelled, sum(1 - labelled)::BIGINT AS unlabelled
FROM b GROUP BY ALL
"""


# ---------------------------------------------------------------- splits


def keyed_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Each current passenger's hash bucket and train/test split."""
    return keyed_split(current_passengers(spark, root), "passenger_id", SPLIT_SEED).select(
        "passenger_id", "bucket", "split"
    )


KEYED_SPLIT_SQL = f"""
SELECT passenger_id, CAST(CAST('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 80
            THEN 'test' ELSE 'train' END AS split
FROM ({CURRENT_PASSENGERS_SQL})
"""


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per split and label, to check the balance of the split."""
    split = keyed_split(current_passengers(spark, root), "passenger_id", SPLIT_SEED)
    return split.groupBy("split", "survived").agg(F.count(F.lit(1)).alias("passengers"))


SPLIT_SUMMARY_SQL = f"""
SELECT s.split, c.survived, count(*) AS passengers
FROM ({KEYED_SPLIT_SQL}) s JOIN ({CURRENT_PASSENGERS_SQL}) c USING (passenger_id)
GROUP BY s.split, c.survived
"""


def kfold_assignment_job(spark: SparkSession, root: str) -> DataFrame:
    """Three hashed cross-validation folds over the training passengers."""
    split = keyed_split(current_passengers(spark, root), "passenger_id", SPLIT_SEED)
    train = split.where(F.col("split") == "train")
    return kfold_assignment(train, "passenger_id", FOLDS).select("passenger_id", "fold")


KFOLD_ASSIGNMENT_SQL = f"""
SELECT passenger_id, CAST(CAST('0x' || substr(md5('fold:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % 3 AS INTEGER) AS fold
FROM ({KEYED_SPLIT_SQL}) WHERE split = 'train'
"""


def random_split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Unkeyed random 80/20 split of the feature rows (changes with partitioning)."""
    return random_split(feature_frame(spark, root), (0.8, 0.2), SPLIT_SEED).select("passenger_id", "split")


# ---------------------------------------------------------------- leakage-free features


@dataclass
class FittedFeatureState:
    """Fills and dictionaries learned from training rows only."""

    age_fill: GroupMeanFill
    embarked_fill: ModeFill
    dictionary: DataFrame

    def apply(self, titled: DataFrame, with_label: bool = True) -> DataFrame:
        prepared = self.age_fill.transform(titled, out="age_filled")
        prepared = self.embarked_fill.transform(prepared, out="embarked_filled")
        return encode_features(prepared, self.dictionary, with_label)


def fit_on_training(train_titled: DataFrame) -> FittedFeatureState:
    """Learn the age means, the port mode and the dictionaries from training rows."""
    age_fill = GroupMeanFill.fit(train_titled, "age", ["mapped_title"], digits=0)
    embarked_fill = ModeFill.fit(train_titled, "embarked")
    filled = embarked_fill.transform(train_titled, out="embarked_filled")
    return FittedFeatureState(age_fill, embarked_fill, fit_dictionary(filled))


def save_state(spark: SparkSession, state: FittedFeatureState, out: str) -> FittedFeatureState:
    """Write the learned fills and dictionaries under ``out`` and return the same state
    reading from those tables, so applying it never re-runs the fitting."""
    state.age_fill.means.write.parquet(f"{out}/age_means")
    state.age_fill.overall.write.parquet(f"{out}/age_overall")
    state.embarked_fill.mode.write.parquet(f"{out}/embarked_mode")
    state.dictionary.write.parquet(f"{out}/dictionary")
    return load_state(spark, out)


def load_state(spark: SparkSession, path: str) -> FittedFeatureState:
    """The fills and dictionaries that :func:`save_state` wrote under ``path``."""
    means, overall = spark.read.parquet(f"{path}/age_means"), spark.read.parquet(f"{path}/age_overall")
    return FittedFeatureState(
        GroupMeanFill(("mapped_title",), "age", means, overall),
        ModeFill("embarked", spark.read.parquet(f"{path}/embarked_mode")),
        spark.read.parquet(f"{path}/dictionary"),
    )


def split_titled(spark: SparkSession, root: str) -> DataFrame:
    """Current passengers with titles and their keyed split."""
    return keyed_split(titled_current(spark, root), "passenger_id", SPLIT_SEED)


def fitted_features(titled: DataFrame, out: str | None = None) -> tuple[DataFrame, FittedFeatureState]:
    """Features of passengers that carry titles and a ``split``, learned on its training rows.

    The columns in use are checkpointed once, since every fit and the final encoding
    read them; the learned state is saved under ``out`` (a fresh folder by default).
    """
    spark = titled.sparkSession
    out = out or new_output_dir(spark, "fitted_state")
    work_dir(spark)
    used = [c for c in FEATURE_SOURCES if c != "name"]
    titled = titled.select(*used, "mapped_title", "split").checkpoint(eager=True)
    state = save_state(spark, fit_on_training(titled.where(F.col("split") == "train")), out)
    prepared = state.age_fill.transform(titled, out="age_filled")
    prepared = state.embarked_fill.transform(prepared, out="embarked_filled")
    frame = derive_family_features(prepared)
    frame = index_categories(frame, state.dictionary, index_outputs()).withColumn("fare", known("fare"))
    return frame.select("passenger_id", "split", "survived", *FEATURE_COLUMNS), state


def fitted_feature_frame(
    spark: SparkSession, root: str, out: str | None = None
) -> tuple[DataFrame, FittedFeatureState]:
    """Features of every current passenger with ``split`` (see :func:`fitted_features`)."""
    return fitted_features(split_titled(spark, root), out)


# Leakage-free features: fills and dictionaries learned from the keyed training split.
PREPARE_FEATURES_FITTED_SQL = f"""
WITH t AS (
  SELECT c.*, coalesce(m.mapped_title, regexp_extract(c.name, '([A-Za-z]+)\\.', 1)) AS mapped_title,
         CASE WHEN CAST('0x' || substr(md5('42:' || CAST(c.passenger_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 >= 80
              THEN 'test' ELSE 'train' END AS split,
         CASE WHEN c.age IS NULL OR {nan_sql("c.age")} THEN NULL ELSE c.age END AS known_age
  FROM ({CURRENT_PASSENGERS_SQL}) c
  LEFT JOIN title_map m ON m.title = regexp_extract(c.name, '([A-Za-z]+)\\.', 1)),
tr AS (SELECT * FROM t WHERE split = 'train'),
g AS (SELECT mapped_title, round(avg(known_age)) AS mean_age FROM tr GROUP BY mapped_title),
o AS (SELECT round(avg(known_age)) AS mean_age FROM tr),
mo AS (SELECT embarked FROM tr WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1),
f AS (SELECT t.*, coalesce(t.embarked, (SELECT embarked FROM mo)) AS embarked_filled FROM t),
di AS (SELECT 'sex' AS column_name, sex AS value FROM f WHERE split = 'train'
       UNION ALL SELECT 'embarked', embarked_filled FROM f WHERE split = 'train'
       UNION ALL SELECT 'title', mapped_title FROM f WHERE split = 'train'),
d AS (SELECT column_name, value,
             CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value ASC) - 1 AS DOUBLE) AS index
      FROM di WHERE value IS NOT NULL GROUP BY column_name, value),
sz AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS n FROM d GROUP BY column_name)
SELECT f.passenger_id, f.split, f.survived, f.pclass,
       coalesce(f.known_age, g.mean_age, (SELECT mean_age FROM o)) AS age_filled,
       f.sib_sp, f.parch, CASE WHEN {nan_sql("f.fare")} THEN NULL ELSE f.fare END AS fare,
       f.sib_sp + f.parch AS family_size, CASE WHEN f.sib_sp + f.parch = 0 THEN 1 ELSE 0 END AS alone,
       coalesce(ds.index, (SELECT n FROM sz WHERE column_name = 'sex'), 0) AS sex_index,
       coalesce(de.index, (SELECT n FROM sz WHERE column_name = 'embarked'), 0) AS embarked_index,
       coalesce(dt.index, (SELECT n FROM sz WHERE column_name = 'title'), 0) AS title_index
FROM f
LEFT JOIN g ON g.mapped_title IS NOT DISTINCT FROM f.mapped_title
LEFT JOIN d ds ON ds.column_name = 'sex' AND ds.value = f.sex
LEFT JOIN d de ON de.column_name = 'embarked' AND de.value = f.embarked_filled
LEFT JOIN d dt ON dt.column_name = 'title' AND dt.value = f.mapped_title
"""


def prepare_features_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Leakage-free feature job: persists the learned fills and dictionaries and writes
    the train and test feature tables (one table partitioned by split)."""
    out = new_output_dir(spark, "fitted_features")
    frame, _ = fitted_feature_frame(spark, root, out)
    frame.write.partitionBy("split").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features").select(
        "passenger_id", "split", "survived", *FEATURE_COLUMNS
    )


# ---------------------------------------------------------------- fixed-weight model


def score_fixed_model(spark: SparkSession, root: str) -> DataFrame:
    """Margin, probability and prediction of the fixed-weight model for every passenger."""
    return fixed_scores(feature_table(spark, root)).select(
        "passenger_id", "survived", "margin", "probability", "prediction"
    )


def positive_scores(spark: SparkSession, root: str) -> DataFrame:
    """(score, label) pairs of the labelled, scored passengers."""
    scored = score_fixed_model(spark, root)
    return scored.where(F.col("probability").isNotNull() & F.col("survived").isin(0, 1)).select(
        "passenger_id", F.col("probability").alias("score"), F.col("survived").cast("double").alias("label")
    )


def holdout_scored(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-model scores of labelled test passengers with a margin."""
    scored = keyed_split(fixed_scores(feature_table(spark, root)), "passenger_id", SPLIT_SEED)
    return scored.where(
        (F.col("split") == "test") & F.col("survived").isin(0, 1) & F.col("margin").isNotNull()
    ).withColumn("label", F.col("survived").cast("double"))


def fixed_model_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, weighted precision and F1 and ROC area of the fixed-weight model on the test split."""
    test = holdout_scored(spark, root)
    summary = classification_summary(test, [], "label", "prediction")
    areas = binary_metrics(test, [], "margin", "label")
    return summary.crossJoin(areas).select(
        F.col("rows").cast("bigint").alias("test_rows"),
        "accuracy",
        "weighted_precision",
        "weighted_f1",
        F.col("roc_auc").alias("auc"),
    )


def fixed_model_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the fixed-weight model's margins on the test split."""
    test = holdout_scored(spark, root)
    return roc_curve(test, [], "margin", "label").select("threshold", "tp", "fp", "fpr", "tpr")


def submission_fixed_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict every unlabelled passenger with the fixed weights; write the submission."""
    scored = fixed_scores(new_passenger_frame(spark, root))
    result = scored.select("passenger_id", F.col("prediction").cast("int").alias("survived"))
    write_submission(spark, result, "submission_fixed_model")
    return result


def write_submission(spark: SparkSession, predictions: DataFrame, name: str) -> str:
    """Write ``passenger_id, survived`` as a headed CSV folder ``PassengerId,Survived``."""
    path = new_output_dir(spark, name)
    return write_csv(
        predictions.select(F.col("passenger_id").alias("PassengerId"), F.col("survived").alias("Survived")),
        path,
    )


# ---------------------------------------------------------------- one-rule baseline


def gender_prediction(df: DataFrame) -> DataFrame:
    """Predict survival for exactly the rows whose sex is 'female'."""
    return df.withColumn(
        "prediction", F.when(F.col("sex") == "female", F.lit(1)).otherwise(F.lit(0))
    )


def gender_baseline_submission(spark: SparkSession, root: str) -> DataFrame:
    """Submission of the one-rule baseline: female passengers survive."""
    result = gender_prediction(current_new_passengers(spark, root)).select(
        "passenger_id", F.col("prediction").alias("survived")
    )
    write_submission(spark, result, "submission_gender_baseline")
    return result


GENDER_BASELINE_SUBMISSION_SQL = """
SELECT DISTINCT passenger_id, CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS survived FROM new_passengers
"""


def gender_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the one-rule baseline on labelled passengers, the bar a model must beat."""
    labelled = gender_prediction(current_passengers(spark, root)).where(F.col("survived").isin(0, 1))
    return classification_summary(labelled, [], "survived", "prediction").select(
        F.col("rows").cast("bigint").alias("rows"), "accuracy", "weighted_precision", "weighted_f1"
    )
