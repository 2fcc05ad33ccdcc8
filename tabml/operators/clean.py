"""Cleaning: titles from names, title normalisation and missing-value fills.

Fills come in two forms. The constant forms apply values a person chose
(``fill_by_key_constants``, ``fill_constant``). The fitted forms learn the values
from rows (``GroupMeanFill``, ``ModeFill``) and keep them as small DataFrames, so a
fill learned on training rows can be applied unchanged to any other rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.functions import extract_title, known
from tabml.operators.joins import broadcast_if_small


def extract_pattern(df: DataFrame, col: str, pattern: str, out: str, group: int = 1) -> DataFrame:
    """Add ``out``: the given group of the first match of ``pattern`` in ``col``
    ('' when nothing matches, NULL when ``col`` is NULL)."""
    return df.withColumn(out, F.regexp_extract(F.col(col), pattern, group))


def add_title(df: DataFrame, name_col: str = "name", out: str = "title") -> DataFrame:
    """Add the title extracted from ``name_col`` (see :func:`tabml.functions.extract_title`)."""
    return df.withColumn(out, extract_title(name_col))


def normalize_titles(
    df: DataFrame,
    title_map: DataFrame,
    col: str = "title",
    out: str = "mapped_title",
) -> DataFrame:
    """Map ``col`` through ``title_map(title, mapped_title)``: whole value, case-sensitive.

    Titles absent from the map, '' and NULL keep their value; the map is applied once
    and does not chain. The map is a fixed rule table of a few rows, so it is
    broadcast: each task looks titles up locally and the passenger rows never shuffle.
    """
    rules = F.broadcast(
        title_map.select(F.col("title").alias("__from"), F.col("mapped_title").alias("__to"))
    )
    return (
        df.join(rules, F.col(col) == F.col("__from"), "left")
        .withColumn(out, F.coalesce(F.col("__to"), F.col(col)))
        .drop("__from", "__to")
    )


def replace_values(df: DataFrame, mapping: Mapping[str, str], cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-cell, case-sensitive substitution; without ``cols`` every text column."""
    if cols is None:
        return df.replace(dict(mapping))
    return df.replace(dict(mapping), subset=list(cols))


def fill_by_key_constants(
    df: DataFrame,
    col: str,
    key: str,
    defaults: DataFrame,
    default_key: str = "title",
    default_value: str = "age",
    out: str | None = None,
) -> DataFrame:
    """Fill missing ``col`` (NULL or NaN) with the constant ``defaults`` gives for ``key``.

    Keys absent from ``defaults`` stay missing, and a NaN that cannot be filled becomes
    NULL. ``defaults`` is a fixed rule table of a few rows and is broadcast.
    """
    rules = F.broadcast(
        defaults.select(F.col(default_key).alias("__k"), F.col(default_value).cast("double").alias("__v"))
    )
    target = out or col
    return (
        df.join(rules, F.col(key) == F.col("__k"), "left")
        .withColumn(target, F.coalesce(known(col), F.col("__v")))
        .drop("__k", "__v")
    )


def fill_by_group(df: DataFrame, col: str, key: str, values: Mapping[str, float], out: str | None = None) -> DataFrame:
    """Fill missing ``col`` (NULL or NaN) with a constant chosen by the value of ``key``.

    One expression, ``coalesce(col, CASE key WHEN ... END)``; keys without a constant
    stay missing (a NaN becomes NULL).
    """
    choice = None
    for k, v in values.items():
        choice = (F.when(F.col(key) == k, F.lit(float(v))) if choice is None
                  else choice.when(F.col(key) == k, F.lit(float(v))))
    fill = choice if choice is not None else F.lit(None).cast("double")
    return df.withColumn(out or col, F.coalesce(known(col), fill))


def fill_constant(df: DataFrame, values: Mapping[str, object], out: Mapping[str, str] | None = None) -> DataFrame:
    """Fill NULL cells per column with a constant (NaN too for floating columns).

    With ``out`` the filled value goes to a new column instead of replacing the input.
    """
    result = df
    for c, v in values.items():
        target = (out or {}).get(c, c)
        source = known(c) if dict(df.dtypes)[c] in ("double", "float") else F.col(c)
        result = result.withColumn(target, F.coalesce(source, F.lit(v)))
    return result


@dataclass
class GroupMeanFill:
    """Fitted group-mean fill: ``means`` holds one row per group, ``overall`` one row.

    ``means``: the key columns plus ``__mean`` (the group's mean known value, rounded
    to ``digits`` places, halves away from zero). ``overall``: ``__overall``, the
    rounded mean of all known values. Both stay DataFrames: the number of groups
    grows with the data, so they are joined, not collected.
    """

    keys: tuple[str, ...]
    col: str
    means: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, col: str, keys: Sequence[str], digits: int = 0) -> "GroupMeanFill":
        value = known(col)
        means = (
            df.groupBy(*keys)
            .agg(F.avg(value).alias("__avg"))
            .where(F.col("__avg").isNotNull())
            .select(*keys, F.round(F.col("__avg"), digits).alias("__mean"))
        )
        overall = df.agg(F.round(F.avg(value), digits).alias("__overall"))
        return cls(tuple(keys), col, means, overall)

    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        """Known values stay; missing ones take the group mean, else the overall mean.

        Group keys are matched null-safely, so NULL keys form one group. The group
        means are broadcast when there are at most a million groups; the overall mean
        is a single row and is always broadcast.
        """
        target = out or self.col
        # Keys are renamed so the join never confuses them with the input's own
        # columns (the means may be derived from the very rows being filled).
        m = self.means.select(
            *[F.col(k).alias(f"__key{i}") for i, k in enumerate(self.keys)], "__mean"
        )
        cond = None
        for i, k in enumerate(self.keys):
            c = F.col(k).eqNullSafe(F.col(f"__key{i}"))
            cond = c if cond is None else cond & c
        joined = df.join(broadcast_if_small(m), cond, "left").drop(*[f"__key{i}" for i in range(len(self.keys))])
        joined = joined.crossJoin(F.broadcast(self.overall))
        return joined.withColumn(
            target, F.coalesce(known(self.col), F.col("__mean"), F.col("__overall"))
        ).drop("__mean", "__overall")

    def table(self) -> DataFrame:
        """The fitted means as a table, with the overall mean as the row whose keys are
        all NULL and ``is_overall`` true."""
        groups = self.means.withColumn("is_overall", F.lit(False))
        overall = self.overall.select(
            *[F.lit(None).cast(dict(self.means.dtypes)[k]).alias(k) for k in self.keys],
            F.col("__overall").alias("__mean"),
            F.lit(True).alias("is_overall"),
        )
        return groups.unionByName(overall).withColumnRenamed("__mean", "mean")


@dataclass
class ModeFill:
    """Fitted mode fill: ``mode`` is a one-row DataFrame with column ``__mode``.

    The mode is the non-NULL value with the most rows, ties going to the smallest value
    in code-point order (Spark compares strings by their UTF-8 bytes, which orders
    them by code point).
    """

    col: str
    mode: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, col: str) -> "ModeFill":
        counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
        # The smallest key (-count, value) is the largest count, then the smallest
        # value. The counts table has one row per distinct value and the aggregate
        # is partial, so no task holds it whole.
        best = counts.agg(
            F.min_by(F.col(col), F.struct((-F.col("__n")).alias("n"), F.col(col).alias("v"))).alias("__mode")
        )
        return cls(col, best)

    def transform(self, df: DataFrame, out: str | None = None) -> DataFrame:
        target = out or self.col
        return (
            df.crossJoin(F.broadcast(self.mode))
            .withColumn(target, F.coalesce(F.col(self.col), F.col("__mode")))
            .drop("__mode")
        )

