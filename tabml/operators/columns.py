"""Projection and row-wise column operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order; the scan then reads only those."""
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def add_sum(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Row-wise sum of ``cols`` into ``out``; NULL in any input gives NULL."""
    total: Column = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return df.withColumn(out, total)


def add_constant(df: DataFrame, out: str, value) -> DataFrame:
    """Add a column holding the same value on every row."""
    return df.withColumn(out, F.lit(value))


def set_where(df: DataFrame, col: str, condition: Column, value) -> DataFrame:
    """Overwrite ``col`` with ``value`` where ``condition`` holds; NULL keeps the old value."""
    return df.withColumn(col, F.when(condition, F.lit(value)).otherwise(F.col(col)))


def head(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows. With ``order_by`` the rows are repeatable: Spark plans a
    top-k (each partition keeps its n best, then one merge of n x partitions rows)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
