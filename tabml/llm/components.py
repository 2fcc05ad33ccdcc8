"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches.

    ``links`` has two columns of one comparable type, a link in each row; direction,
    repeats and links of a node with itself don't matter, and rows with a null are left
    out. Returns ``node`` and ``component`` for every node with a link to another node;
    no links give no rows.

    Each round hangs all neighbours of a node under the smallest of them, first the
    larger neighbours, then the smaller ones. Chains shorten to stars within a number of
    rounds that grows with the logarithm of the longest chain, and no round makes more
    links than there were. The rounds are joins and grouped minima, so a node with very
    many neighbours is split over tasks.
    """
    one, other = (F.col(c) for c in links.columns)
    edges = links.where(one != other).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
    ).distinct()
    edges = stored(edges, "links")
    state = _fingerprint(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the smallest node around it."""
    both = edges.select(F.col("high").alias("centre"), F.col("low").alias("near")).unionAll(
        edges.select(F.col("low").alias("centre"), F.col("high").alias("near"))
    )
    smallest = both.groupBy("centre").agg(F.least(F.min("near"), F.first("centre")).alias("low"))
    return (
        both.where("near > centre").join(smallest, "centre")
        .select(F.col("near").alias("high"), "low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, with the smallest neighbour."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = edges.join(smallest, "high").where("low <> smallest").select(
        F.col("low").alias("high"), F.col("smallest").alias("low")
    )
    return moved.unionAll(smallest.select("high", F.col("smallest").alias("low"))).distinct()
