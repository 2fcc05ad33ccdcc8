"""Manifest ingest jobs: typed passenger loads, quarantine and per-file audit.

:func:`ingest` is the restartable batch job. Each batch of files writes its parsed
rows and rejected lines into its own ``batch=<key>`` folders, and only then records
its files under ``processed_files/batch=<key>``; that record is the batch's commit.
Readers keep only committed batches, so a batch that crashed half-way is invisible
and its files are simply taken again by the next run. A batch replayed under the
same key overwrites its own folders, and files already committed by another batch
are skipped line by line: a file delivered twice is ingested once, and a file that
reaches two batches in parts is ingested whole. Its first line has to be in the first
part. The number of folders grows with the number of batches, not of files.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import new_output_dir, path_exists
from tabml.sources.manifest import (
    OUTPUT_COLUMNS,
    classify_lines,
    file_summary,
    parsed_rows,
    rejected_lines,
)
from tabml.sources.tables import read_table

# Batches whose folders are named one by one when lines are looked up in them.
MOST_FOLDERS = 1000
LINE_SCHEMA = "file_name string, line_no int, line string, loaded_at timestamp_ntz"
REJECT_COLUMNS = ("file_name", "line_no", "line", "loaded_at", "reason")


def _committed(spark: SparkSession, out: str) -> DataFrame | None:
    """(batch, file_name, labelled) of every committed batch, or None before the first commit."""
    path = os.path.join(out, "processed_files")
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def unprocessed(spark: SparkSession, lines: DataFrame, out: str, batch_key: str | None = None) -> DataFrame:
    """Lines not committed by another batch (a replay of ``batch_key`` keeps its own)."""
    done = _committed(spark, out)
    if done is None:
        return lines
    if batch_key is not None:
        done = done.where(F.col("batch") != batch_key)
    again = done.join(lines.select("file_name").distinct(), "file_name", "left_semi").select("batch", "file_name").distinct()
    # Few files come again; only the folders of their batches are read.
    batches = [r.batch for r in again.select("batch").distinct().limit(MOST_FOLDERS + 1).collect()]
    if not batches:
        return lines
    own = F.col("batch").isin(batches) if len(batches) <= MOST_FOLDERS else F.lit(True)
    taken = [
        spark.read.parquet(os.path.join(out, table)).where(own).select("batch", "file_name", "line_no")
        .join(again, ["batch", "file_name"], "left_semi").select("file_name", "line_no")
        for table in ("passenger_loads", "quarantine", "other_lines")
    ]
    return lines.join(reduce(DataFrame.unionAll, taken), ["file_name", "line_no"], "left_anti")


def batch_key_of(lines: DataFrame) -> str:
    """A key determined by the set of lines: the sum of the 64-bit hashes of their file
    names and numbers, computed by one aggregate (no list reaches the driver)."""
    total = (
        lines.select("file_name", "line_no").distinct()
        .agg(F.sum(F.xxhash64("file_name", "line_no").cast("decimal(38,0)")).alias("k"), F.count(F.lit(1)).alias("n"))
        .first()
    )
    return f"f{total['n']}h{total['k'] if total['k'] is not None else 0}".replace("-", "m")


def write_batch(spark: SparkSession, lines: DataFrame, out: str, batch_key: str) -> None:
    """Parse one batch of manifest lines and commit it under ``batch_key``."""
    known = _committed(spark, out)
    if known is not None:
        known = known.where(F.col("batch") != batch_key)
    classified = classify_lines(lines, known).persist()
    try:
        part = f"batch={batch_key}"
        parsed_rows(classified).write.mode("overwrite").parquet(os.path.join(out, "passenger_loads", part))
        rejected_lines(classified).write.mode("overwrite").parquet(os.path.join(out, "quarantine", part))
        others = classified.where(F.col("kind").isin("header", "blank")).select("file_name", "line_no")
        others.write.mode("overwrite").parquet(os.path.join(out, "other_lines", part))
        classified.select("file_name", "labelled").distinct().write.mode("overwrite").parquet(
            os.path.join(out, "processed_files", part)
        )
    finally:
        classified.unpersist()


def ingest(spark: SparkSession, lines: DataFrame, out: str) -> str | None:
    """Ingest the files of ``lines`` not yet committed under ``out``; return the batch key."""
    todo = unprocessed(spark, lines, out)
    if todo.isEmpty():
        return None
    key = batch_key_of(todo)
    write_batch(spark, todo, out, key)
    return key


def _committed_only(spark: SparkSession, out: str, table: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of committed batches; before the first commit, what ``parse`` makes of no lines."""
    done = _committed(spark, out)
    if done is None:
        return parse(classify_lines(spark.createDataFrame([], LINE_SCHEMA)))
    rows = spark.read.parquet(os.path.join(out, table))
    return rows.join(done.select("batch").distinct(), "batch", "left_semi")


def read_loads(spark: SparkSession, out: str) -> DataFrame:
    """Parsed passenger rows of every committed batch."""
    return _committed_only(spark, out, "passenger_loads", parsed_rows).select(*OUTPUT_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines of every committed batch."""
    return _committed_only(spark, out, "quarantine", rejected_lines).select(*REJECT_COLUMNS)


def ingest_manifest_files(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every manifest file into a fresh output folder; return the passenger loads."""
    out = new_output_dir(spark, "manifest_ingest")
    ingest(spark, read_table(spark, root, "manifest_lines"), out)
    return read_loads(spark, out)


def quarantine_manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejected manifest lines with their reason, written to a quarantine table."""
    out = new_output_dir(spark, "manifest_quarantine")
    rejected_lines(classify_lines(read_table(spark, root, "manifest_lines"))).write.parquet(out)
    return spark.read.parquet(out)


def manifest_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every manifest file: lines, headers, blanks, parsed and rejected lines, passengers, deliveries."""
    lines = read_table(spark, root, "manifest_lines")
    return file_summary(lines, classify_lines(lines))


def parsed_manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows without writing anything (for composition in other jobs)."""
    return parsed_rows(classify_lines(read_table(spark, root, "manifest_lines")))

