"""Structured Streaming versions of the ingest, profile, scoring and run-metric jobs."""

from tabml.streaming.jobs import (
    label_table,
    read_run_areas,
    read_sink,
    run_auc_stream,
    run_confusion_stream,
    run_manifest_ingest,
    run_missing_profile,
    run_score_arrivals,
)

__all__ = [
    "label_table",
    "read_run_areas",
    "read_sink",
    "run_auc_stream",
    "run_confusion_stream",
    "run_manifest_ingest",
    "run_missing_profile",
    "run_score_arrivals",
]
