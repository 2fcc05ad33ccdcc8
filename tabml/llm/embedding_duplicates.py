"""Embeddings that point in nearly the same direction, by product quantisation.

Vectors are dealt to the lists of their nearest coarse centres and stored as codes: for
each part of the vector, the nearest of 256 centres of what the coarse centre leaves over.
A vector is compared with every list whose cell comes close enough to it. Distances to
the codes are sums of table entries; as the error of each code is stored too, they rule
out only vectors that are too far away. The cosines of the others are then computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.components import connected_components
from tabml.llm.groups import join_groups
from tabml.llm.stored import stored
from tabml.llm.vectors import common_width, matrix, sample, usable

TRAINING_ROWS = 8_000
LIST_ROWS = 1_000  # rows for each coarse centre; at most MOST_LISTS centres
MOST_LISTS = 4_096
BLOCK_ROWS = 2_000
SPREAD = 3.0
PART_WIDTH = 8
CODES = 256


def embedding_duplicates(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.95,
    training_rows: int = TRAINING_ROWS,
    block_rows: int = BLOCK_ROWS,
    spread: float = SPREAD,
) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine``, in double precision.

    Returns one row for each vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links, its own included) and ``kept``
    (whether that is its own id). Vectors that are null, zero, not finite or of another
    length than most link with nothing. Repeated rows link with each other. An empty table
    gives no rows.

    Lists are searched as far as ``spread`` standard deviations of the way between partners
    that lie in a random direction from each other: with 3, of pairs at the very limit one
    in some thousands is missed, of closer ones none that tests have shown. From the square
    root of the vectors' length on, no pair can be missed, but many lists are searched.

    The centres are fitted on about ``training_rows`` rows; every vector is indexed. Equal
    vectors are compared once, whatever their number, and a list too long for one task is
    compared in blocks of about ``block_rows``.
    """
    own = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    own = own.withColumn("vector", F.when(usable(F.col("vector")), F.col("vector")))
    own = stored(own.withColumn("node", F.xxhash64("vector")), "vectors")
    width = common_width(own.where("vector is not null"), "vector")
    usual = own.where(F.size("vector") == (width or -1))
    nodes = usual.groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("first_id"))
    nodes = stored(nodes, "nodes")
    total = nodes.count()
    training = np.array([r.vector for r in sample(nodes.select("vector"), training_rows).collect()]).reshape(-1, width or 1)
    model = fit_codes(training, min(MOST_LISTS, max(1, total // LIST_ROWS)))
    reach = float(np.sqrt(2 - 2 * cosine) * min(1.0, spread / np.sqrt(width or 1)))
    dealt = nodes.select("node", "copies", "vector").mapInArrow(
        partial(_deal, model=model, width=width, reach=reach), "list int, home boolean, origin int, asks array<int>, node long, copies long, vector array<double>"
    )
    dealt = stored(dealt, "lists")
    found = _blocks(dealt, block_rows).mapInArrow(
        partial(_compare, model=model, width=width, cosine=cosine), "node long, other long, links long"
    )
    found = stored(found, "found")
    linked = connected_components(found.select("node", "other"))
    linked = stored(linked.unionAll(linked.select("component", "component").distinct()).join(nodes, "node"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (
        nodes.join(linked.join(smallest, "component").select("node", "component_id"), "node", "left").join(links, "node", "left")
        .select("node", "copies", F.coalesce("component_id", "first_id").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    alone = own.where(~(F.size("vector") == (width or -1)) | F.col("vector").isNull())
    rows = join_groups(usual.select("id", "node"), stored(nodes, "components"), "node", "copies").select("id", "n_links", "component_id").unionAll(
        alone.select("id", F.lit(0).cast("long"), "id")
    )
    return rows.select(
        F.col("id").alias(id_column), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _centres(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``rows`` by k-means."""
    draw = np.random.default_rng(5)
    centres = rows[draw.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)  # keeps very large and very small vectors finite
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def fit_codes(training: np.ndarray, lists: int) -> dict[str, list[np.ndarray] | np.ndarray]:
    """Coarse centres and, for each part of a vector, centres of what they leave over."""
    if not len(training):
        return {"coarse": np.zeros((1, training.shape[1])), "parts": []}
    rows = _unit(training)
    coarse = _centres(rows, lists)
    left = rows - coarse[((coarse**2).sum(1) - 2 * rows @ coarse.T).argmin(1)]
    parts = [_centres(left[:, at : at + PART_WIDTH], CODES) for at in range(0, rows.shape[1], PART_WIDTH)]
    return {"coarse": coarse, "parts": parts}


def _deal(batches: Iterator[pa.RecordBatch], model: dict, width: int, reach: float) -> Iterator[pa.RecordBatch]:
    """Each vector in its home list, and as a query in every list within ``reach``.

    A partner in another list lies beyond the plane half way between the two centres, so
    the distance to that plane is what counts.
    """
    coarse = model["coarse"]
    squares = (coarse**2).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * coarse @ coarse.T, 0))
    for batch in batches:
        for at in range(0, len(batch), 2000):
            own = batch.slice(at, 2000)
            rows = _unit(matrix(own.column("vector"), width))
            far = squares - 2 * rows @ coarse.T
            home = far.argmin(1)
            beyond = far - far[np.arange(len(rows)), home][:, None]
            asks, lists = np.nonzero(beyond <= 2 * (reach + 1e-9) * apart[home] + 1e-9)
            row = np.concatenate([np.arange(len(rows)), asks])
            made = own.take(pa.array(row))
            # A member knows the lists that it asks itself; a query has none here.
            edges = np.minimum(np.searchsorted(asks, np.arange(len(row) + 1)), len(asks)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([home, lists]).astype(np.int32)), pa.array(np.arange(len(row)) < len(rows)),
                    pa.array(home[row].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(lists.astype(np.int32))),
                    made.column("node"), made.column("copies"), made.column("vector"),
                ],
                ["list", "home", "origin", "asks", "node", "copies", "vector"],
            )


def _blocks(dealt: DataFrame, block_rows: int) -> DataFrame:
    """Queries and members of each list together, long lists as pairs of their blocks."""
    sizes = dealt.groupBy("list").agg(F.ceil(F.count("*") / (2 * block_rows)).alias("parts"))
    rows = dealt.join(F.broadcast(sizes), "list")  # MOST_LISTS rows at most
    own, every = F.pmod(F.xxhash64("node"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    rows = rows.withColumn("own", own).withColumn("every", every)
    return (
        rows.select("list", F.when(F.col("home"), F.col("every")).otherwise(F.col("own")).alias("asking"),
                    F.when(F.col("home"), F.col("own")).otherwise(F.col("every")).alias("asked"), "home", "origin", "asks", "node", "copies", "vector")
        .repartition("list", "asking", "asked").sortWithinPartitions("list", "asking", "asked")
    )


def _compare(batches: Iterator[pa.RecordBatch], model: dict, width: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the queries and members of each block, however batches cut it."""
    waiting: list[pa.RecordBatch] = []
    key = None
    for batch in batches:
        keys = np.column_stack([np.asarray(batch.column(c)) for c in ("list", "asking", "asked")])
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(batch)]
        for a, b in zip(edges[:-1], edges[1:]):
            if b > a:
                if key != tuple(keys[a]):
                    yield from _links(waiting, model, width, cosine)
                    waiting, key = [], tuple(keys[a])
                waiting.append(batch.slice(a, b - a))
    yield from _links(waiting, model, width, cosine)


def close_pairs(model: dict, coarse: int, queries: np.ndarray, members: np.ndarray, cosine: float) -> np.ndarray:
    """Which queries (rows) and members of one list (columns) have at least the wanted cosine."""
    centre, parts = model["coarse"][coarse], model["parts"]
    left, asked = members - centre, queries - centre
    far = np.zeros((len(queries), len(members)), np.float32)
    error = np.zeros(len(members))
    for at, centres in zip(range(0, members.shape[1], PART_WIDTH), parts):
        own = left[:, at : at + PART_WIDTH]
        code = ((centres**2).sum(1) - 2 * own @ centres.T).argmin(1)
        error += ((own - centres[code]) ** 2).sum(1)
        part = asked[:, at : at + PART_WIDTH]
        table = (part**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * part @ centres.T
        far += table.astype(np.float32)[:, code]
    # A partner's code is no farther from the query than the partner and the code's error together.
    near = far <= (np.sqrt(2 - 2 * cosine) + np.sqrt(error) + 1e-3) ** 2
    close = np.zeros_like(near)
    for row in np.flatnonzero(near.any(1)):
        some = np.flatnonzero(near[row])
        close[row, some] = members[some] @ queries[row] >= cosine
    return close


def _links(waiting: list[pa.RecordBatch], model: dict, width: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Number of links of each query, and enough links to join what the block's links join.

    A member counts its links with queries whose own list it does not ask, so both sides of
    every pair count it once, whichever of them found it.
    """
    if not waiting:
        return
    rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
    home, node, copies = (np.asarray(rows.column(c).to_numpy(zero_copy_only=False)) for c in ("home", "node", "copies"))
    vectors = _unit(matrix(rows.column("vector"), width))
    asks, member = np.flatnonzero(~home), np.flatnonzero(home)
    if not len(asks) or not len(member):
        return
    close = close_pairs(model, rows.column("list")[0].as_py(), vectors[asks], vectors[member], cosine)
    close &= node[asks][:, None] != node[member]
    links = close @ copies[member]
    close = close[:, some := np.flatnonzero(close.any(0))][found := np.flatnonzero(links)]
    if not len(found):
        return
    lists = rows.column("asks").take(pa.array(member[some]))
    asked = np.zeros((len(some), len(model["coarse"])), bool)
    asked[np.repeat(np.arange(len(some)), np.diff(lists.offsets)), lists.flatten()] = True
    origin = np.asarray(rows.column("origin"))[asks[found]]
    back = copies[asks[found]] @ (close & ~asked[:, origin].T)
    asks, member, links = node[asks[found]], node[member[some]], links[found]
    # Hand the smallest node along the links until nothing changes.
    largest = np.iinfo(np.int64).max
    label, before = np.minimum(asks, np.where(close, member, largest).min(1)), None
    while before is None or (label != before).any():
        before = label
        of_member = np.minimum(member, np.where(close, label[:, None], largest).min(0))
        label = np.minimum(label, np.where(close, of_member, largest).min(1))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([asks, member])), pa.array(np.concatenate([label, of_member])),
            pa.array(np.concatenate([links, back])),
        ],
        ["node", "other", "links"],
    )
