"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task joins, sorts or counts at a time, on average.
TASK_ROWS = 200_000

# Largest lookup table (rows) that is broadcast to every task.
BROADCAST_ROWS = 1_000_000


def parts_for(rows: int, task_rows: int = TASK_ROWS) -> int:
    """Partitions for a shuffle of ``rows`` rows, so that a task's memory does not grow with the table.

    Adaptive execution merges the partitions of other shuffles by their compressed size and
    the number of cores, which leaves millions of narrow rows to a task.
    """
    return rows // task_rows + 1


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows and stops; a larger table is left
    unmarked and joined by shuffle (with skew handling by adaptive execution).
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
