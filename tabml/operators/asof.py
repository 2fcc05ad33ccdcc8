"""Joining rows with the version of a record that was in force at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.operators.ranking import with_ranges
from tabml.session import work_dir

# Distinct times of one key that a task puts in order at once, on average.
RANGE_TIMES = 200_000


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    row_time: str,
    version_time: str,
    later_out: str = "later_versions",
    range_times: int = RANGE_TIMES,
) -> DataFrame:
    """Add to each row its key's latest version at or before the row's time.

    All ``rows`` stay. The columns of ``versions`` other than ``key`` are added, NULL where no
    version was in force, and ``later_out`` counts the versions that came later. ``versions``
    has one row for each key and time; neither of the two may be NULL in either table.

    Rows and versions are put in one order by key and time, and each row takes the last
    version before it, so nothing is compared pairwise. A key with very many rows or versions
    is cut into ranges of time: each starts from what the earlier ranges end with.
    """
    work_dir(rows.sparkSession)
    added = [c for c in versions.columns if c != key]
    no_row, no_version = F.lit(None).cast(rows.select(F.struct(*rows.columns)).schema[0].dataType), F.lit(None)
    version = F.struct(*added)
    events = versions.select(
        F.col(key).alias("__key"), F.col(version_time).alias("__time"), F.lit(0).alias("__order"),
        version.alias("__version"), no_row.alias("__row"),
    ).unionByName(
        rows.select(
            F.col(key).alias("__key"), F.col(row_time).alias("__time"), F.lit(1).alias("__order"),
            no_version.cast(versions.select(version).schema[0].dataType).alias("__version"), F.struct(*rows.columns).alias("__row"),
        )
    ).checkpoint(eager=True)
    # Range 0 holds a key's latest times.
    events, bounds = with_ranges(events, ["__key"], "__time", events.count(), range_times)
    own = ["__key", "__range"]
    upto = Window.partitionBy(*own).orderBy("__time", "__order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = events.select(
        "*", F.last("__version", ignorenulls=True).over(upto).alias("__force"),
        F.count("__version").over(Window.partitionBy(*own)).alias("__all"), F.count("__version").over(upto).alias("__seen"),
    ).where(F.col("__row").isNotNull())
    later, force = F.col("__all") - F.col("__seen"), F.col("__force")
    if bounds:
        ends = events.groupBy(*own).agg(
            F.max_by("__version", F.when(F.col("__version").isNotNull(), F.col("__time"))).alias("__end"), F.count("__version").alias("__n")
        )
        back = Window.partitionBy("__key").orderBy(F.desc("__range"))
        ends = ends.select(
            *own, F.last("__end", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
            F.coalesce(F.sum("__n").over(back.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("__after"),
        )
        placed = placed.join(ends, own)
        later, force = later + F.col("__after"), F.coalesce(force, F.col("__before"))
    return placed.select("__row.*", force.alias("__force"), later.alias(later_out)).select(
        *rows.columns, *(F.col(f"__force.{c}").alias(c) for c in added), later_out
    )
