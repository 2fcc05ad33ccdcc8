"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they run inside the JVM
and stay within whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# A title is the first run of ASCII letters directly followed by a period.
TITLE_PATTERN = r"([A-Za-z]+)\."


def is_floating(dtype: DataType) -> bool:
    """Whether a column type is float or double (the types that can hold NaN)."""
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(column: str | Column, dtype: DataType) -> Column:
    """NULL anywhere; NaN as well for floating columns. Text content never counts."""
    c = F.col(column) if isinstance(column, str) else column
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def known(column: str | Column) -> Column:
    """A floating value with NaN turned into NULL, so that NULL alone marks missing."""
    c = F.col(column) if isinstance(column, str) else column
    return F.nanvl(c, F.lit(None).cast("double"))


def md5_hash32(text: Column) -> Column:
    """First 8 hex digits of the MD5 digest of ``text`` read as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def salted_bucket(salt: str, key: str | Column, modulus: int) -> Column:
    """``md5_hash32(salt + ':' + key) mod modulus``: a repeatable bucket for a key.

    The bucket depends only on the key, never on partitioning, row order or other
    rows, so splits and folds built from it are the same on every run and cluster.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (md5_hash32(F.concat(F.lit(f"{salt}:"), k.cast("string"))) % modulus).cast("int")


def extract_title(name: str | Column) -> Column:
    """Leftmost run of ASCII letters immediately followed by '.'; '' if none, NULL if NULL."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_extract(c, TITLE_PATTERN, 1)


def sigmoid(margin: Column) -> Column:
    """The logistic function of a margin: the class-1 probability."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def safe_divide(numerator: Column, denominator: Column, default: Column | float | None = None) -> Column:
    """``numerator / denominator`` with ``default`` where the denominator is 0 or NULL."""
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.when(denominator.isNull() | (denominator == 0), fallback).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )
