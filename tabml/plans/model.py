"""The model job: leakage-free features, tuning, refit, scoring and reports.

Training rows are the labelled (survived 0 or 1) rows of the keyed training split
with all ten features present. They are stored once and read by every fit; the inner validation split and the cross-validation folds are salted hashes of
the passenger key, so tuning gives the same candidates on any cluster layout.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions import salted_bucket, sigmoid
from tabml.operators.dedup import latest_per_key
from tabml.operators.features import assemble_array
from tabml.operators.joins import broadcast_if_small
from tabml.operators.metrics import classification_summary
from tabml.operators.ranking import area_summary, cumulative_counts, roc_points, score_label_counts
from tabml.operators.split import keyed_split
from tabml.operators.stages import CategoryIndexer, CompleteRowClassifier, GroupMeanFiller, ModeFiller, TitleMapper
from tabml.operators.training import (
    Candidate,
    candidates_frame,
    coefficient_rows,
    fit_candidates,
    fit_fold_candidates,
    grid_candidates,
    halving_shares,
    log_loss,
    logistic,
    margin_expr,
    margin_probability,
    mark_best,
    tune_by_halving,
    weighted_f1_by_candidate,
    weighted_f1_by_fold,
    with_feature_array,
    with_vector,
)
from tabml.plans.features import (
    FEATURE_COLUMNS,
    FOLDS,
    SPLIT_SEED,
    FittedFeatureState,
    feature_frame,
    fitted_features,
    load_state,
    save_state,
    write_submission,
)
from tabml.plans.manifest import ingest, read_loads
from tabml.plans.passengers import current_new_passengers, current_passengers, with_titles
from tabml.session import new_output_dir
from tabml.sources.tables import read_table

# Parameters of the single converged fit: penalty strength and L1 share.
FIT_REG_PARAM = 0.1
FIT_ELASTIC_NET = 0.25
# To convergence: the solver's largest number of iterations and a tight tolerance.
CONVERGED_MAX_ITER = 2**31 - 1
CONVERGED_TOL = 1e-12
INNER_SPLIT_SALT = "inner42"
INNER_TRAIN_PERCENT = 80
# Smallest sample that tuning with early stopping judges candidates by.
LEAST_SAMPLE_ROWS = 1000
PARALLELISM = 4


def training_vectors(frame: DataFrame) -> DataFrame:
    """Labelled training rows with all features present, as ML vectors."""
    train = frame.where((F.col("split") == "train") & F.col("survived").isin(0, 1))
    return with_vector(train, FEATURE_COLUMNS).withColumn("label", F.col("survived").cast("double"))


def candidates(grid: DataFrame) -> list[Candidate]:
    """Grid candidates from a table of parameter values (a few rows)."""
    return grid_candidates([r.asDict() for r in grid.collect()])


def param_grid_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen tuning candidates in grid order."""
    return candidates_frame(spark, candidates(read_table(spark, root, "grid_values")))


PARAM_GRID_CANDIDATES_SQL = """
WITH v AS (SELECT param_name, value_order, value FROM grid_values),
r AS (SELECT value_order AS o1, value AS reg_param FROM v WHERE param_name = 'reg_param'),
m AS (SELECT value_order AS o2, value AS max_iter FROM v WHERE param_name = 'max_iter'),
t AS (SELECT value_order AS o3, value AS tol FROM v WHERE param_name = 'tol'),
e AS (SELECT value_order AS o4, value AS elastic_net_param FROM v WHERE param_name = 'elastic_net_param')
SELECT CAST(row_number() OVER (ORDER BY o1, o2, o3, o4) AS INTEGER) AS candidate, reg_param,
       CAST(max_iter AS INTEGER) AS max_iter, tol, elastic_net_param
FROM r, m, t, e
"""


@dataclass
class PassengerModel:
    """Everything that scoring a passenger takes: titles, fills, dictionaries and regression.

    It is saved and loaded as one folder, so a later session can score new passengers
    without the training data.
    """

    titles: DataFrame
    state: FittedFeatureState
    regression: LogisticRegressionModel

    def save(self, path: str) -> None:
        self.titles.write.parquet(f"{path}/titles")
        save_state(self.titles.sparkSession, self.state, f"{path}/features")
        self.regression.write().save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PassengerModel:
        return cls(
            spark.read.parquet(f"{path}/titles"),
            load_state(spark, f"{path}/features"),
            LogisticRegressionModel.load(f"{path}/regression"),
        )

    def score(self, passengers: DataFrame) -> DataFrame:
        """``passenger_id, probability, survived`` for each row; the last two are NULL where
        a feature is missing. ``passengers`` has the columns of the passenger tables."""
        features = self.state.apply(with_titles(passengers, self.titles), with_label=False)
        scored = features.withColumn("__x", assemble_array(FEATURE_COLUMNS)).select(
            "passenger_id",
            F.when(F.col("__x").isNotNull(), sigmoid(margin_expr(self.regression))).alias("probability"),
        )
        return scored.withColumn("survived", (F.col("probability") > 0.5).cast("int"))


@dataclass
class ModelRun:
    """One run of the model job; each stage is computed once and reused.

    ``passengers`` holds one row per passenger, ``titles`` maps titles and ``grid`` lists
    the parameter values to try. The leakage-free feature table is written once under the
    work folder, so every fit and evaluation starts from a short lineage. Each fit caches
    its own blocks of training rows, so about ``parallelism`` copies of them are held at once.
    """

    passengers: DataFrame
    titles: DataFrame
    grid: DataFrame
    parallelism: int = PARALLELISM

    @classmethod
    def of_tables(cls, spark: SparkSession, root: str) -> ModelRun:
        """A run over the current passengers of the tables in ``root``."""
        return cls(
            current_passengers(spark, root), read_table(spark, root, "title_map"), read_table(spark, root, "grid_values")
        )

    @property
    def spark(self) -> SparkSession:
        return self.passengers.sparkSession

    @cached_property
    def _frame_and_state(self) -> tuple[DataFrame, FittedFeatureState]:
        titled = keyed_split(with_titles(self.passengers, self.titles), "passenger_id", SPLIT_SEED)
        frame, state = fitted_features(titled)
        path = new_output_dir(self.spark, "model_features")
        frame.write.parquet(path)
        return self.spark.read.parquet(path), state

    @property
    def frame(self) -> DataFrame:
        return self._frame_and_state[0]

    @property
    def state(self) -> FittedFeatureState:
        return self._frame_and_state[1]

    @cached_property
    def train(self) -> DataFrame:
        return training_vectors(self.frame)

    @cached_property
    def candidates(self) -> list[Candidate]:
        return candidates(self.grid)

    def inner_split(self) -> tuple[DataFrame, DataFrame]:
        """Training rows that candidates are fitted on, and those that they are compared on."""
        inner = self.train.withColumn("__b", salted_bucket(INNER_SPLIT_SALT, "passenger_id", 100))
        return inner.where(F.col("__b") < INNER_TRAIN_PERCENT), inner.where(F.col("__b") >= INNER_TRAIN_PERCENT)

    @cached_property
    def holdout(self) -> DataFrame:
        """Validation weighted F1 of each candidate on the inner split."""
        fit_part, valid = self.inner_split()
        models = fit_candidates(fit_part, self.candidates, "label", self.parallelism)
        scores = weighted_f1_by_candidate(models, valid, "label").withColumnRenamed(
            "weighted_f1", "validation_f1"
        )
        table = mark_best(
            candidates_frame(self.spark, self.candidates).join(scores, "candidate", "left"), "validation_f1"
        ).orderBy("candidate")
        # Sixteen result rows: kept on the driver so later stages do not refit.
        return self.spark.createDataFrame(table.collect(), table.schema)

    @cached_property
    def best(self) -> Candidate:
        number = self.holdout.where("is_best").select("candidate").first()["candidate"]
        return next(c for c in self.candidates if c.number == number)

    @cached_property
    def model(self) -> LogisticRegressionModel:
        """The best candidate refitted on all training rows, saved under the work folder."""
        model = logistic(label="label", **self.best.params).fit(self.train)
        model.write().save(new_output_dir(self.spark, "tuned_model"))
        return model

    def fitted(self) -> PassengerModel:
        """The tuned model with all that it needs to score other passengers."""
        return PassengerModel(self.titles, self.state, self.model)

    def test_rows(self) -> DataFrame:
        """Test passengers with all features, those without a label included."""
        test = self.frame.where(F.col("split") == "test")
        return with_vector(test, FEATURE_COLUMNS).withColumn("label", F.col("survived").cast("double"))

    def predictions(self) -> DataFrame:
        scored = margin_probability(self.model.transform(self.test_rows()))
        return scored.select("passenger_id", "survived", "margin", "probability", "prediction")


def labelled(predictions: DataFrame) -> DataFrame:
    """Predictions that can be compared with a label."""
    return predictions.where(F.col("survived").isin(0, 1))


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Fit the elastic-net regression to convergence; return and save its coefficients."""
    lr = logistic(
        label="label",
        reg_param=FIT_REG_PARAM,
        elastic_net_param=FIT_ELASTIC_NET,
        max_iter=CONVERGED_MAX_ITER,
        tol=CONVERGED_TOL,
    )
    model = lr.fit(ModelRun.of_tables(spark, root).train)
    model.write().save(new_output_dir(spark, "logistic_model"))
    return spark.createDataFrame(coefficient_rows(model, FEATURE_COLUMNS), "term string, coefficient double")


def tune_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Validation weighted F1 of every candidate on the inner split; the winner is refitted and saved."""
    run = ModelRun.of_tables(spark, root)
    run.model  # refits and saves the winner
    return run.holdout


def tune_crossval(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold cross-validation over the grid, folds hashed from the passenger key."""
    run = ModelRun.of_tables(spark, root)
    train = run.train.withColumn("fold", salted_bucket("fold", "passenger_id", FOLDS))
    models = fit_fold_candidates(train, run.candidates, FOLDS, "fold", "label", run.parallelism)
    per_fold = weighted_f1_by_fold(models, train, "fold", "label")
    scores = (
        per_fold.groupBy("candidate")
        .agg(F.array_sort(F.collect_list(F.struct("fold", "weighted_f1"))).alias("__f"))
        .select("candidate", F.transform("__f", lambda s: s["weighted_f1"]).alias("fold_f1"))
        .withColumn("mean_f1", F.aggregate("fold_f1", F.lit(0.0), lambda a, x: a + x) / F.size("fold_f1"))
    )
    table = mark_best(candidates_frame(spark, run.candidates).join(scores, "candidate", "left"), "mean_f1")
    # Sixteen result rows: kept on the driver so the fits are not repeated.
    table = spark.createDataFrame(table.orderBy("candidate").collect(), table.schema)
    best_number = table.where("is_best").select("candidate").first()["candidate"]
    best = next(c for c in run.candidates if c.number == best_number)
    model = logistic(label="label", **best.params).fit(run.train)
    model.write().save(new_output_dir(spark, "crossval_model"))
    return table


def tune_with_early_stopping(
    spark: SparkSession, root: str, least_rows: int = LEAST_SAMPLE_ROWS
) -> DataFrame:
    """Tune on growing nested samples of the inner split, dropping the worse half each time.

    Says for each candidate how many samples it was fitted on, how many training rows that
    read in all, and its weighted F1 after the last one. The best is refitted on all
    training rows and saved.
    """
    run = ModelRun.of_tables(spark, root)
    fit_part, valid = run.inner_split()
    shares = halving_shares(fit_part.count(), len(run.candidates), least_rows)
    # A row's first sample is a folder of the stored rows, so small samples read only their own files.
    place = salted_bucket("sample", "passenger_id", 2**16)
    first = sum((place >= int(share * 2**16)).cast("int") for share in shares)
    path = new_output_dir(spark, "tuning_samples")
    fit_part.select("label", "features", first.alias("sample")).write.partitionBy("sample").parquet(path)
    trials = tune_by_halving(spark.read.parquet(path), valid, run.candidates, len(shares), parallelism=run.parallelism)
    best = trials[0].candidate
    logistic(label="label", **best.params).fit(run.train).write().save(new_output_dir(spark, "early_stopping_model"))
    found = spark.createDataFrame(
        [(t.candidate.number, t.samples, t.train_rows, t.rows_read, t.f1, t.candidate is best) for t in trials],
        "candidate int, samples int, train_rows long, rows_read long, validation_f1 double, is_best boolean",
    )
    return candidates_frame(spark, run.candidates).join(F.broadcast(found), "candidate")


def evaluate(run: ModelRun) -> DataFrame:
    """Write the predictions of labelled test passengers; return accuracy and the like."""
    out = new_output_dir(run.spark, "test_predictions")
    labelled(run.predictions()).write.parquet(out)
    predictions = run.spark.read.parquet(out).withColumn("label", F.col("survived").cast("double"))
    return classification_summary(predictions, [], "label", "prediction")


def train_tune_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Tune, refit, score the test split, write the predictions and report metrics."""
    run = ModelRun.of_tables(spark, root)
    summary = evaluate(run)
    b = run.best
    return summary.select(
        F.lit(b.number).cast("int").alias("best_candidate"),
        F.lit(float(b.params["reg_param"])).alias("reg_param"),
        F.lit(int(b.params["max_iter"])).cast("int").alias("max_iter"),
        F.lit(float(b.params["tol"])).alias("tol"),
        F.lit(float(b.params["elastic_net_param"])).alias("elastic_net_param"),
        F.col("rows").cast("bigint").alias("test_rows"),
        "accuracy",
        "weighted_precision",
        "weighted_f1",
    )


def predict_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Margin, probability and class of the tuned model for each test passenger."""
    return ModelRun.of_tables(spark, root).predictions()


def roc_report(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve and area of the tuned model over the test split, written as a table."""
    preds = labelled(ModelRun.of_tables(spark, root).predictions()).withColumn("label", F.col("survived").cast("double"))
    counts = cumulative_counts(score_label_counts(preds, [], "probability"), [], "probability").checkpoint(eager=True)
    curve = roc_points(counts, [], "probability")
    area = area_summary(counts).select(F.col("roc_auc").alias("auc"))
    result = curve.crossJoin(F.broadcast(area)).select("threshold", "fpr", "tpr", "auc")
    path = new_output_dir(spark, "roc_report")
    result.write.parquet(path)
    return spark.read.parquet(path)


def submission_trained_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict every unlabelled passenger with the tuned model; write the submission."""
    model = ModelRun.of_tables(spark, root).fitted()
    path = new_output_dir(spark, "new_passenger_predictions")
    model.score(current_new_passengers(spark, root)).select("passenger_id", "survived").write.parquet(path)
    result = spark.read.parquet(path)
    write_submission(spark, result, "submission_trained_model")
    return result


def train_and_score_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """From raw manifest files to predictions for the passengers of the unlabelled files.

    Files with labels train the model. It is saved with its fills and dictionaries, loaded
    back and scores the passengers of the other files, who are also written as a
    submission. Rejected lines are quarantined and the metrics over the labelled test
    passengers are written beside the model. Of several lines for one passenger the latest
    loaded counts, then the one of the last file and line.
    """
    out = new_output_dir(spark, "manifest_model")
    ingest(spark, read_table(spark, root, "manifest_lines"), f"{out}/ingest")
    files = spark.read.parquet(f"{out}/ingest/processed_files").groupBy("file_name").agg(F.max("labelled").alias("labelled"))
    loads = read_loads(spark, f"{out}/ingest").join(files, "file_name")
    loads = loads.withColumn("version", F.struct("loaded_at", "file_name", "line_no"))
    known, unknown = (latest_per_key(loads.where(which), "passenger_id", "version") for which in ("labelled", "not labelled"))
    run = ModelRun(known, read_table(spark, root, "title_map"), read_table(spark, root, "grid_values"))
    evaluate(run).select("rows", "accuracy", "weighted_precision").write.parquet(f"{out}/metrics")
    run.fitted().save(f"{out}/model")
    PassengerModel.load(spark, f"{out}/model").score(unknown).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_submission(spark, predictions, "manifest_submission")
    return predictions


# Family features, and fares that are not a number as missing.
FAMILY_STATEMENT = """
SELECT *, sib_sp + parch AS family_size, CASE WHEN sib_sp + parch = 0 THEN 1 ELSE 0 END AS alone,
       nanvl(fare, CAST(NULL AS DOUBLE)) AS known_fare
FROM __THIS__
"""


def passenger_stages(title_map: DataFrame) -> list:
    """All stages from raw passengers to predictions; ``title_map`` is a fixed table of a few rows."""
    return [
        TitleMapper(inputCol="name", outputCol="mapped_title", mapping={r["title"]: r["mapped_title"] for r in title_map.collect()}),
        GroupMeanFiller(inputCol="age", groupCols=["mapped_title"], outputCol="age_filled"),
        ModeFiller(inputCol="embarked", outputCol="embarked_filled"),
        SQLTransformer(statement=FAMILY_STATEMENT),
        CategoryIndexer(
            inputCols=["sex", "embarked_filled", "mapped_title"], outputCols=["sex_index", "embarked_index", "title_index"]
        ),
        CompleteRowClassifier(
            featureCols=["known_fare" if c == "fare" else c for c in FEATURE_COLUMNS], labelCol="survived",
            settings={
                "reg_param": FIT_REG_PARAM, "elastic_net_param": FIT_ELASTIC_NET,
                "max_iter": CONVERGED_MAX_ITER, "tol": CONVERGED_TOL,
            },
        ),
    ]


def score_with_saved_stages(spark: SparkSession, root: str) -> DataFrame:
    """Fit all stages as one chain on the training passengers, save it, load it and score new passengers."""
    split = keyed_split(current_passengers(spark, root), "passenger_id", SPLIT_SEED)
    train = new_output_dir(spark, "training_passengers")
    split.where(F.col("split") == "train").write.parquet(train)
    path = new_output_dir(spark, "passenger_stages")
    Pipeline(stages=passenger_stages(read_table(spark, root, "title_map"))).fit(spark.read.parquet(train)).save(path)
    scored = PipelineModel.load(path).transform(current_new_passengers(spark, root))
    return scored.select("passenger_id", "probability", "prediction")


# Penalty strength and L1 share of the models that the ablation compares.
ABLATION_REG_PARAM = 0.01
ABLATION_ELASTIC_NET = 0.25


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """What each feature is worth: log loss and accuracy on test passengers without it.

    One model has all features, the others leave one out each; all are fitted to
    convergence and score the same test passengers in a single pass.
    """
    run = ModelRun.of_tables(spark, root)
    train = with_feature_array(run.train).select("label", "__x")

    def fit(dropped: str) -> tuple[str, F.Column]:
        places = [i for i, c in enumerate(FEATURE_COLUMNS) if c != dropped]
        part = train.select("label", array_to_vector(F.array(*(F.col("__x")[i] for i in places))).alias("features"))
        model = logistic(
            reg_param=ABLATION_REG_PARAM, elastic_net_param=ABLATION_ELASTIC_NET,
            max_iter=CONVERGED_MAX_ITER, tol=CONVERGED_TOL,
        ).fit(part)
        return dropped, margin_expr(model, places=places)

    with ThreadPoolExecutor(max_workers=run.parallelism) as pool:
        margins = list(pool.map(fit, ("none", *FEATURE_COLUMNS)))
    entries = [F.struct(F.lit(dropped).alias("dropped"), margin.alias("margin")) for dropped, margin in margins]
    scored = with_feature_array(labelled(run.test_rows())).select("label", F.inline(F.array(*entries)))
    right = (F.col("margin") > 0) == (F.col("label") == 1)
    return scored.groupBy("dropped").agg(
        F.count("*").alias("test_rows"), F.avg(log_loss("margin", "label")).alias("log_loss"), F.avg(right.cast("double")).alias("accuracy")
    )


# Features that recorded runs were trained on.
RUN_FEATURES = (*FEATURE_COLUMNS, "fare_log")


def reproduce_model_runs(spark: SparkSession, root: str) -> DataFrame:
    """Refit each recorded run from its stored parameters and split seed, score its
    passengers, and compare with the stored scores.

    A run is refitted on the features that ``model_features`` lists for its model. Per run:
    the keyed split with the run's seed and training share selects the
    training rows of the feature table; the comparison reports how many of the run's
    scores the refit model matches and by how much they differ. Scores meet their
    passenger's features and their run's coefficients by joins, so the plan is the same
    for any number of runs.
    """
    runs = read_table(spark, root, "model_runs").select(
        "run_id", "model_name", "reg_param", "max_iter", "tol", "elastic_net_param", "split_seed", "train_ratio"
    )
    # A fixed table of a few features for each model family.
    used: dict[str, set[str]] = {}
    for r in read_table(spark, root, "model_features").collect():
        used.setdefault(r["model_name"], set()).add(r["feature"])
    path = new_output_dir(spark, "reproduce_features")
    frame = feature_frame(spark, root).withColumn("fare_log", F.log1p("fare"))
    with_vector(frame, RUN_FEATURES).withColumn(
        "label", F.col("survived").cast("double")
    ).select("passenger_id", "label", "features").write.parquet(path)
    features = spark.read.parquet(path)

    def refit(r):
        split = keyed_split(
            features, "passenger_id", int(r["split_seed"]), int(round(100 * (1 - r["train_ratio"])))
        )
        train = split.where((F.col("split") == "train") & F.col("label").isin(0, 1))
        names = used.get(r["model_name"], FEATURE_COLUMNS)
        places = [i for i, name in enumerate(RUN_FEATURES) if name in names]
        x = vector_to_array("features")
        train = train.select("label", array_to_vector(F.array(*(x[i] for i in places))).alias("features"))
        lr = logistic(
            label="label",
            reg_param=r["reg_param"],
            max_iter=r["max_iter"],
            tol=r["tol"],
            elastic_net_param=r["elastic_net_param"],
        )
        model = lr.fit(train)
        weights = dict(zip(places, model.coefficients.toArray().tolist()))
        return r["run_id"], float(model.intercept), [weights.get(i, 0.0) for i in range(len(RUN_FEATURES))]

    # Fits are started from here one by one; of each run only its few parameters are held.
    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        fitted = list(pool.map(refit, runs.toLocalIterator()))
    weights = spark.createDataFrame(fitted, "run_id long, intercept double, weights array<double>")
    scores = read_table(spark, root, "scores").where(F.col("score").isNotNull() & ~F.isnan("score"))
    scores = scores.select("run_id", "passenger_id", "score").join(
        with_feature_array(features).select("passenger_id", "__x"), "passenger_id", "left"
    ).dropDuplicates(["run_id", "passenger_id"])
    parts = scores.join(broadcast_if_small(weights), "run_id", "left")
    terms = F.zip_with("weights", "__x", lambda w, x: w * x)
    margin = F.aggregate(terms, F.col("intercept"), lambda total, term: total + term)
    parts = parts.withColumn("refit_score", sigmoid(margin))
    diff = F.abs(F.col("score") - F.col("refit_score"))
    stats = parts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("stored_scores"),
        F.count("refit_score").alias("compared"),
        F.avg(diff).alias("mean_abs_diff"),
        F.max(diff).alias("max_abs_diff"),
        F.avg((diff <= 1e-3).cast("double")).alias("share_within_1e3"),
    )
    info = read_table(spark, root, "model_runs").select("run_id", "model_name", "split_seed", "train_ratio")
    return info.join(stats, "run_id", "left").withColumn(
        "reproduced", F.coalesce(F.col("max_abs_diff") <= 1e-3, F.lit(False))
    )
