"""Reducing repeated loads of a record to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` for each ``key``, all columns unchanged.

    Written as ``row_number() = 1`` over (key, order desc), which Spark plans as a
    partial ``WindowGroupLimit`` in every map task before the shuffle, so the shuffle
    carries at most one row per key and task: a key loaded millions of times costs no
    more than a rare one. Columns that later steps do not use are pruned from the
    scan. Rows that tie on ``order_col`` must be identical copies for the result to be
    unique.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key for tables whose rows sharing a key are exact copies.

    ``dropDuplicates`` on the key is a partial aggregate as well: copies are removed
    inside each task before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def upsert_latest(current: DataFrame | None, load: DataFrame, key: str, order_col: str) -> DataFrame:
    """Apply ``load`` to ``current`` as an upsert keeping the latest version per key.

    Merging is a union followed by :func:`latest_per_key`, so it is associative,
    commutative and idempotent: loads may be applied in any order or batches, and a
    replayed load changes nothing.
    """
    merged = load if current is None else current.unionByName(load)
    return latest_per_key(merged, key, order_col)
