"""Feature derivation and encoding: family features, category dictionaries,
feature arrays and quantile bins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions import known
from tabml.operators.joins import broadcast_if_small


def derive_family_features(
    df: DataFrame,
    sib_sp: str = "sib_sp",
    parch: str = "parch",
    size_out: str = "family_size",
    alone_out: str = "alone",
) -> DataFrame:
    """``family_size = sib_sp + parch`` (NULL if either is NULL, no +1 for the
    passenger) and ``alone = 1`` when the size is 0, else 0 (also 0 for NULL)."""
    size = F.col(sib_sp) + F.col(parch)
    return df.withColumn(size_out, size).withColumn(
        alone_out, F.when(F.col(size_out) == 0, F.lit(1)).otherwise(F.lit(0))
    )


def fit_category_dictionary(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Learn an index per distinct non-NULL value of each column, most frequent first.

    ``columns`` maps a dictionary name to the column (or expression) to encode.
    Returns ``column_name, value, index, count``: indexes 0, 1, 2, ... by descending
    count, ties by ascending value (code-point order). NULL gets no entry.

    All columns are counted in one pass with a partial aggregate, then ranked by
    :func:`rank_values` over the distinct values only.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                (F.col(c) if isinstance(c, str) else c).cast("string").alias("value"),
            )
            for name, c in columns.items()
        ]
    )
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return rank_values(counts)


# Distinct values ranked in one task per dictionary before the ranking is split.
VALUES_PER_RANGE = 2_000_000


def rank_values(counts: DataFrame, values_per_range: int = VALUES_PER_RANGE) -> DataFrame:
    """Index each (column_name, value) by descending count, ties by ascending value.

    A dictionary of ordinary size is ranked by one window per dictionary. A dictionary
    with more than ``values_per_range`` values is cut into ranges of counts at
    approximate quantiles (equal counts share a range): each range is ranked by its own
    window and offset by the number of values in the ranges of higher counts, so no
    single task holds a whole dictionary.
    """
    largest = counts.groupBy("column_name").count().agg(F.max("count")).first()[0] or 0
    ranges = math.ceil(largest / values_per_range)
    if ranges <= 1:
        w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
        return counts.select(
            "column_name", "value", (F.row_number().over(w) - 1).cast("double").alias("index"), "count"
        )
    probs = [i / ranges for i in range(1, ranges)]
    bounds = counts.groupBy("column_name").agg(
        F.percentile_approx("count", probs, max(10000, 10 * ranges)).alias("__bounds")
    )
    c = counts.join(bounds, "column_name").withColumn(
        "__range", F.size(F.filter("__bounds", lambda b: b > F.col("count")))
    ).drop("__bounds")
    sizes = c.groupBy("column_name", "__range").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("column_name").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "column_name", "__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    w = Window.partitionBy("column_name", "__range").orderBy(F.desc("count"), F.asc("value"))
    return c.join(offsets, ["column_name", "__range"]).select(
        "column_name",
        "value",
        (F.col("__offset") + F.row_number().over(w) - 1).cast("double").alias("index"),
        "count",
    )


def index_categories(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Mapping[str, tuple[Column | str, str]],
) -> DataFrame:
    """Encode columns with a fitted dictionary.

    ``columns`` maps a dictionary name to ``(input column or expression, output column)``.
    A value is looked up exactly (case and spaces count); NULL and unseen values get
    the dictionary's size, one index past the last. Each lookup is an equi-join on
    the value; the dictionary is broadcast when it has at most a million entries and
    joined by shuffle otherwise.
    """
    # Entries per dictionary, as one row with a column per dictionary (a proven bound).
    sizes = dictionary.agg(
        *[
            F.count_if(F.col("column_name") == name).cast("double").alias(f"__size_{target}")
            for name, (_, target) in columns.items()
        ]
    )
    out = df.crossJoin(F.broadcast(sizes))
    dictionary = broadcast_if_small(dictionary)
    for name, (source, target) in columns.items():
        lookup = dictionary.where(F.col("column_name") == name).select(
            F.col("value").alias(f"__value_{target}"), F.col("index").alias(f"__index_{target}")
        )
        src = F.col(source) if isinstance(source, str) else source
        out = (
            out.withColumn(f"__key_{target}", src.cast("string"))
            .join(lookup, F.col(f"__key_{target}") == F.col(f"__value_{target}"), "left")
            .withColumn(target, F.coalesce(F.col(f"__index_{target}"), F.col(f"__size_{target}")))
            .drop(f"__key_{target}", f"__value_{target}", f"__index_{target}", f"__size_{target}")
        )
    return out


def decode_categories(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Turn indexes back into values: ``columns`` maps a dictionary name to
    ``(index column, output column)``. An index without an entry gives NULL."""
    out = df
    dictionary = broadcast_if_small(dictionary)
    for name, (source, target) in columns.items():
        lookup = dictionary.where(F.col("column_name") == name).select(
            F.col("index").alias(f"__index_{target}"), F.col("value").alias(f"__value_{target}")
        )
        out = (
            out.join(lookup, F.col(source) == F.col(f"__index_{target}"), "left")
            .withColumn(target, F.col(f"__value_{target}"))
            .drop(f"__index_{target}", f"__value_{target}")
        )
    return out


def assemble_array(cols: Sequence[str]) -> Column:
    """The columns as an ordered array of doubles; NULL when any is NULL or NaN."""
    values = [known(F.col(c).cast("double")) for c in cols]
    any_missing = F.lit(False)
    for v in values:
        any_missing = any_missing | v.isNull()
    return F.when(any_missing, F.lit(None)).otherwise(F.array(*values))


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack numeric columns into one ordered ``array<double>`` column (see :func:`assemble_array`)."""
    return df.withColumn(out, assemble_array(cols))


def to_ml_vector(df: DataFrame, array_col: str = "features", out: str = "features") -> DataFrame:
    """Convert an ``array<double>`` feature column into the ML vector type."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


@dataclass
class QuantileCuts:
    """Fitted equal-frequency cut points: one row holding an array per column."""

    cols: tuple[str, ...]
    cuts: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        cols: Sequence[str],
        bins: int = 5,
        accuracy: int = 10000,
    ) -> "QuantileCuts":
        """Cut points at the 1/bins, 2/bins, ... quantiles of each column's known values.

        ``percentile_approx`` merges per-task sketches, so the scan stays distributed;
        the rank error is at most ``n / accuracy``.
        """
        probs = [k / bins for k in range(1, bins)]
        aggs = [
            F.percentile_approx(known(c), probs, accuracy).alias(f"__cuts_{c}") for c in cols
        ]
        return cls(tuple(cols), df.agg(*aggs))

    def transform(self, df: DataFrame, suffix: str = "_bin") -> DataFrame:
        """bin = number of cut points <= value (so equal values share a bin and bins
        never decrease); NULL when the value is not known. The cut points are one row,
        a proven bound, and are broadcast."""
        out = df.crossJoin(F.broadcast(self.cuts))
        for c in self.cols:
            v = known(c)
            count_le = F.aggregate(
                F.col(f"__cuts_{c}"),
                F.lit(0),
                lambda acc, cut: acc + F.when(cut <= v, 1).otherwise(0),
            )
            out = out.withColumn(f"{c}{suffix}", F.when(v.isNull(), F.lit(None)).otherwise(count_le).cast("int"))
        return out.drop(*[f"__cuts_{c}" for c in self.cols])

    def table(self) -> DataFrame:
        """Cut points as ``column_name, cut_index, cut``."""
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__cuts_{c}").alias("cuts"))
                for c in self.cols
            ]
        )
        return (
            self.cuts.select(F.inline(entries))
            .select("column_name", F.posexplode("cuts").alias("cut_index", "cut"))
            .withColumn("cut_index", F.col("cut_index") + 1)
        )
