"""Joining rows with what is known of their groups when some groups are very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` (a stored table) with one row for each group, by ``key``.

    ``size`` is the number of rows of a group. There can be no more than ``LARGE_GROUPS``
    groups that each hold more than that part of all rows, so these are broadcast, and their
    rows stay where they are. Only rows of smaller groups meet in a shuffle. Keys are not
    null; few rows may be without a group, as those of one key meet in one task.
    """
    large = F.col(size) * LARGE_GROUPS > rows.count()
    hot = F.broadcast(groups.where(large))
    others = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key, "left")
    return rows.join(hot, key).unionByName(others)
