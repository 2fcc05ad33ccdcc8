"""Structured Streaming jobs: manifest ingest, missing profile, scoring and run metrics.

Every job reads Parquet files as they land in a source folder, keeps its progress and
state in a checkpoint folder, and writes a sink that is correct after any number of
stops and restarts:

- sinks written per micro-batch use ``foreachBatch`` with idempotent writes (dynamic
  partition overwrite, or a folder per batch id), so a batch replayed after a crash
  replaces its own output instead of adding to it;
- repeated records are removed with streaming ``dropDuplicates`` whose keys live in the
  checkpointed state store, so copies arriving in different batches count once; the ROC
  area looks for earlier copies in its own stored rows of the same days instead, so
  nothing in memory grows with the stream;
- running aggregates live in the state store too and are emitted in ``complete`` mode
  to a small overwritten table.

``run_*`` functions start a query, process what is available (``availableNow``) and
return; pass ``once=False`` to keep the query running on a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabml.functions import known
from tabml.operators.features import derive_family_features, index_categories
from tabml.operators.metrics import confusion_counts
from tabml.operators.profile import missing_long, missing_wide
from tabml.operators.ranking import area_summary, cumulative_counts, score_label_counts
from tabml.plans.features import FEATURE_COLUMNS, fixed_scores, index_outputs, with_filled_embarked_constant
from tabml.plans.manifest import unprocessed, write_batch
from tabml.plans.passengers import with_constant_age_fill, with_titles
from tabml.session import path_exists


def _source(spark: SparkSession, path: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(
    writer,
    checkpoint: str,
    once: bool,
    state_partitions: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start ``writer``; with ``once`` process what is available and wait.

    ``state_partitions`` fixes the number of state-store partitions of a new query (it
    is recorded in the checkpoint and kept across restarts); by default the session's
    ``spark.sql.shuffle.partitions`` is used.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    if state_partitions is None:
        query = writer.start()
    else:
        spark = SparkSession.getActiveSession()
        key = "spark.sql.shuffle.partitions"
        previous = spark.conf.get(key)
        spark.conf.set(key, str(state_partitions))
        try:
            query = writer.start()
        finally:
            spark.conf.set(key, previous)
    if once:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(str(exc))
    return query


# ---------------------------------------------------------------- manifest ingest


def run_manifest_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Parse manifest lines as they arrive; append rows and rejects idempotently.

    Each micro-batch is committed under its batch id (see :mod:`tabml.plans.manifest`): a
    batch replayed after a restart overwrites its own output, and lines already committed
    by an earlier batch, such as a second delivery, are skipped. A file's lines may be
    spread over several micro-batches if its first line is in the first of them.
    """
    lines = _source(spark, source, schema, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        key = f"s{batch_id}"
        todo = unprocessed(session, batch, out, key)
        if not todo.isEmpty():
            write_batch(session, todo, out, key)

    return _run(lines.writeStream.foreachBatch(handle), checkpoint, once, state_partitions)


# ---------------------------------------------------------------- missing profile


def run_missing_profile(
    spark: SparkSession,
    source: str,
    schema: StructType,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running missing-cell counts per column over every arriving row.

    The wide count row is one streaming aggregate kept in the state store; each batch
    overwrites ``out`` with its long form (one row per column).
    """
    rows = _source(spark, source, schema, max_files)
    names = [f.name for f in schema.fields]
    wide = missing_wide(rows, names)

    def handle(batch: DataFrame, batch_id: int) -> None:
        missing_long(batch, names).write.mode("overwrite").parquet(out)

    return _run(wide.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, once, state_partitions)


# ---------------------------------------------------------------- scoring arrivals


def run_score_arrivals(
    spark: SparkSession,
    source: str,
    schema: StructType,
    dictionary: DataFrame,
    title_map: DataFrame,
    age_defaults: DataFrame,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Score unlabelled passengers with the fixed weights as they arrive.

    Repeats are dropped against the checkpointed set of seen ids, however late they
    come; fills and dictionaries are static tables joined to the stream. Each batch is
    written to its own ``batch_id`` folder with overwrite, so a replay is idempotent.
    """
    arrivals = _source(spark, source, schema, max_files).dropDuplicates(["passenger_id"])
    titled = with_titles(arrivals, title_map)
    prepared = with_filled_embarked_constant(with_constant_age_fill(titled, age_defaults))
    scored = fixed_scores(_encode_with_booking_time(prepared, dictionary))
    result = scored.select(
        "passenger_id", "booked_at", "margin", F.col("prediction").cast("int").alias("survived")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return _run(result.writeStream.foreachBatch(handle), checkpoint, once, state_partitions)


def _encode_with_booking_time(prepared: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The ten features of arriving passengers, keeping ``booked_at``."""
    out = derive_family_features(prepared)
    out = index_categories(out, dictionary, index_outputs()).withColumn("fare", known("fare"))
    return out.select("passenger_id", "booked_at", *FEATURE_COLUMNS)


# ---------------------------------------------------------------- run metrics


def _labelled_stream(scores: DataFrame, labels: DataFrame) -> DataFrame:
    valid = scores.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return valid.join(labels, "passenger_id").withColumn(
        "prediction", F.when(F.col("score") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def label_table(current_passengers: DataFrame) -> DataFrame:
    """Static labels for the stream: passengers with survived 0 or 1."""
    return current_passengers.where(F.col("survived").isin(0, 1)).select(
        "passenger_id", F.col("survived").cast("double").alias("label")
    )


def run_confusion_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    labels: DataFrame,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Per-run confusion counts kept current as score rows arrive.

    Copies of a (run_id, passenger_id) are dropped against the state store even when
    they arrive in different batches; the counts are a streaming aggregate written in
    complete mode over the per-run table after each batch.
    """
    unique = _source(spark, source, schema, max_files).dropDuplicates(["run_id", "passenger_id"])
    lab = _labelled_stream(unique, labels)
    counts = confusion_counts(lab, ["run_id"], "label", "prediction")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(handle), checkpoint, once, state_partitions)


# Rows that the area job stores, in folders by batch and by the period of the score.
SCORED_ROWS = "run_id long, passenger_id long, score double, label double, batch_id long, period long"


def run_auc_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    labels: DataFrame,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    once: bool = True,
    state_partitions: int | None = None,
    period_days: int = 1,
) -> StreamingQuery:
    """Rows for the exact ROC area of each run, kept current as score rows arrive.

    A micro-batch stores its labelled scores in a folder of its own under ``out``, in parts of
    ``period_days`` days by ``scored_at``. A copy carries the same time as the first delivery,
    so it is looked for only in the stored rows of its own period, however late it comes. No
    keys are kept in memory or in the checkpoint, and work follows the periods that a batch
    touches. A batch replayed after a restart overwrites its folder and is not compared
    with it. :func:`read_run_areas` computes the areas. Keep ``period_days`` and
    the session's time zone for the life of ``out``.
    """
    period = F.floor(F.unix_date(F.to_date("scored_at")) / period_days)
    scored = _labelled_stream(_source(spark, source, schema, max_files), labels).withColumn(
        "period", F.coalesce(period, F.lit(0))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        key = ["run_id", "passenger_id"]
        rows = batch.select(*key, "score", "label", "period").dropDuplicates(key)
        if path_exists(batch.sparkSession, out):
            periods = [r["period"] for r in batch.select("period").distinct().collect()]
            earlier = batch.sparkSession.read.schema(SCORED_ROWS).parquet(out).where(
                (F.col("batch_id") < batch_id) & F.col("period").isin(periods)
            )
            rows = rows.join(earlier.select(key), key, "left_anti")
        rows.write.mode("overwrite").partitionBy("period").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return _run(scored.writeStream.foreachBatch(handle), checkpoint, once, state_partitions)


def read_run_areas(spark: SparkSession, out: str) -> DataFrame:
    """The exact ROC area of each run from all rows that :func:`run_auc_stream` stored."""
    counts = score_label_counts(spark.read.schema(SCORED_ROWS).parquet(out), ["run_id"])
    return area_summary(cumulative_counts(counts, ["run_id"]), ["run_id"]).select(
        "run_id", "positives", "negatives", F.col("roc_auc").alias("auc")
    )


def read_sink(spark: SparkSession, out: str) -> DataFrame:
    """A sink table written by one of the streaming jobs."""
    return spark.read.parquet(out)

