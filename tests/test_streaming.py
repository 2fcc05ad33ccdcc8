"""Streaming jobs end equal to their batch counterparts across restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import same_frames

from tabml.operators.profile import missing_counts
from tabml.plans import features as FP
from tabml.plans import manifest as M
from tabml.plans import passengers as P
from tabml.plans import runs as R
from tabml.sources.tables import read_table
from tabml.streaming import (
    label_table,
    read_run_areas,
    run_auc_stream,
    run_confusion_stream,
    run_manifest_ingest,
    run_missing_profile,
    run_score_arrivals,
)


def land(df, time_col, dest, pieces, total=4):
    """Write the rows of the given arrival pieces, cut by time, as separate folders."""
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).first()
    span = (hi - lo) / total
    for i in pieces:
        part = df.where(F.col(time_col) >= F.lit(lo + i * span))
        if i < total - 1:
            part = part.where(F.col(time_col) < F.lit(lo + (i + 1) * span))
        part.write.parquet(os.path.join(dest, f"piece{i}"))


def two_runs(df, time_col, base, run):
    source, sink, ckpt = (os.path.join(base, n) for n in ("landing", "sink", "checkpoint"))
    land(df, time_col, source, [0, 1])
    run(os.path.join(source, "*"), sink, ckpt)
    # A restart with more data; then a third run with nothing new must change nothing.
    land(df, time_col, source, [2, 3])
    run(os.path.join(source, "*"), sink, ckpt)
    run(os.path.join(source, "*"), sink, ckpt)
    return sink


def same(a, b):
    return same_frames(a, b)


def test_manifest_stream(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "manifest_lines")
    sink = two_runs(lines, "loaded_at", str(tmp_path), lambda s, o, c: run_manifest_ingest(spark, s, lines.schema, o, c, 1))
    assert same(M.read_loads(spark, sink), M.parsed_manifest_rows(spark, sf001))


def test_missing_profile_stream(spark, odd, tmp_path):
    rows = read_table(spark, odd, "new_passengers")
    sink = two_runs(rows, "loaded_at", str(tmp_path), lambda s, o, c: run_missing_profile(spark, s, rows.schema, o, c, 1))
    assert same(spark.read.parquet(sink), missing_counts(rows))


def test_score_stream(spark, odd, tmp_path):
    rows = read_table(spark, odd, "new_passengers")
    _, state = FP.fit_feature_state(spark, odd)
    dictionary_path = str(tmp_path / "dictionary")
    state.dictionary.write.parquet(dictionary_path)
    dictionary = spark.read.parquet(dictionary_path)
    title_map = read_table(spark, odd, "title_map")
    sink = two_runs(
        rows, "loaded_at", str(tmp_path / "s"),
        lambda s, o, c: run_score_arrivals(spark, s, rows.schema, dictionary, title_map, state.age_defaults, o, c, 1),
    )
    got = spark.read.parquet(os.path.join(sink, "*")).select("passenger_id", "margin", "survived")
    want = FP.fixed_scores(FP.new_passenger_frame(spark, odd)).select(
        "passenger_id", "margin", F.col("prediction").cast("int").alias("survived")
    )
    assert got.count() == want.count()
    assert same(got, want)


def test_run_metric_streams(spark, odd, tmp_path):
    scores = read_table(spark, odd, "scores")
    labels_path = str(tmp_path / "labels")
    label_table(P.current_passengers(spark, odd)).write.parquet(labels_path)
    labels = spark.read.parquet(labels_path)
    conf = two_runs(scores, "scored_at", str(tmp_path / "c"),
                    lambda s, o, c: run_confusion_stream(spark, s, scores.schema, labels, o, c, 1))
    assert same(spark.read.parquet(conf), R.confusion_counts_job(spark, odd))
    auc = two_runs(scores, "scored_at", str(tmp_path / "a"),
                   lambda s, o, c: run_auc_stream(spark, s, scores.schema, labels, o, c, 1))
    got = {r.run_id: r for r in read_run_areas(spark, auc).collect()}
    for r in R.roc_auc_by_run(spark, odd).collect():
        g = got[r.run_id]
        assert (g.positives, g.negatives) == (r.positives, r.negatives)
        assert (g.auc is None and r.auc is None) or abs(g.auc - r.auc) < 1e-12


def test_areas_count_late_copies_once_and_keep_no_keys(spark, tmp_path):
    # Day 0 and its copies, which come again on their own and with rows of later days.
    def day(n):
        return [(1, 100 * n + i, (i % 7) / 7, f"2026-01-0{n + 1} 10:00:00") for i in range(20)]

    batches = [day(0) + day(0)[:3], day(1) + day(0)[5:9], day(0), day(2) + day(1)[:1]]
    labels = spark.createDataFrame([(100 * n + i, float(i % 3 == 0)) for n in range(3) for i in range(20)], "passenger_id long, label double")
    source, out, checkpoint = (str(tmp_path / n) for n in ("source", "out", "checkpoint"))
    schema = "run_id long, passenger_id long, score double, scored_at string"
    for number, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema).withColumn("scored_at", F.to_timestamp("scored_at"))
        df.coalesce(1).write.parquet(f"{source}/{number}")
        run_auc_stream(spark, f"{source}/*", df.schema, labels, out, checkpoint)
    got = read_run_areas(spark, out).first()
    assert (got.positives, got.negatives) == (21, 39)
    assert spark.read.parquet(out).count() == 60
    assert not os.path.exists(os.path.join(checkpoint, "state"))
