"""Profiling: missing cells, value counts, group means, sparse columns.

Each profile is one scan with a partial (map-side) aggregate, so a hot value or key
is combined inside every task before the shuffle and never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions import is_missing, known


def missing_wide(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``__rows`` and one ``__m<i>`` missing count per column, in one pass."""
    names = list(cols) if cols is not None else list(df.columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(names):
        aggs.append(F.count_if(is_missing(F.col(f"`{c}`"), fields[c])).alias(f"__m{i}"))
    return df.agg(*aggs)


def missing_long(wide: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn :func:`missing_wide` output into ``column_name, missing, rows`` rows."""
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing"))
        for i, c in enumerate(names)
    ]
    return wide.select(F.inline(F.array(*entries)), F.col("__rows").alias("rows"))


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``missing``, ``rows``.

    Missing means NULL, or NaN in float and double columns; text is tested for NULL
    only, so '', spaces and the word 'NaN' are values. One global aggregate computes
    every count in a single pass; the wide row is then turned into the long form.
    """
    names = list(cols) if cols is not None else list(df.columns)
    return missing_long(missing_wide(df, names), names)


def sparse_columns(df: DataFrame, max_missing: float = 0.5) -> DataFrame:
    """Columns whose missing share is strictly above ``max_missing``.

    Returns ``column_name, missing, rows, share``; empty input gives no rows.
    """
    counts = missing_counts(df)
    share = F.col("missing").cast("double") / F.col("rows").cast("double")
    return (
        counts.where(F.col("rows") > 0)
        .withColumn("share", share)
        .where(F.col("share") > F.lit(max_missing))
    )


def drop_sparse_columns(df: DataFrame, max_missing: float = 0.5, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns that are more than ``max_missing`` missing (except ``keep``).

    The profile is a single small row, so reading its column names on the driver
    moves a bounded amount of data.
    """
    names = [r["column_name"] for r in sparse_columns(df, max_missing).collect()]
    return df.drop(*[c for c in names if c not in set(keep)])


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per value of each column: ``column_name, value, count``.

    Values are rendered as text (strings unchanged, integers in decimal digits); NULL
    is its own value. All columns are counted in one pass: every row emits one
    (column, value) pair per column and a partial aggregate combines them per task.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols
        ]
    )
    return df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def group_mean(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Mean of the known values of ``col`` per group (NULL and NaN skipped).

    Returns the keys plus ``rows``, ``known`` (values counted) and ``mean``.
    """
    value: Column = known(col)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(value).alias("known"),
        F.avg(value).alias("mean"),
    )
