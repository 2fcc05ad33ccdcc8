"""Embedding columns as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def common_width(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have; 0 without vectors."""
    row = vectors.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return row.width if row else 0


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column with ``width`` numbers in each row, as a matrix of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, width)


def sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, picked by a hash of all columns and the same in every run."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).limit(2 * most)
