"""Nearest neighbours by beam search over pruned neighbour graphs.

Vectors are dealt into shards, and every shard gets a directed graph. A vector's edges are
proposed by a greedy search for it in the graph so far; of the proposals, one is dropped
where a nearer, already chosen one lies in its direction (relaxed by ``ALPHA``), so the
kept edges point in different directions. Edges join vectors of similar direction, whatever
their lengths. A query walks the graph of each shard, always from the vectors with the
largest inner products found so far, starting from some of the longest ones. Equal vectors
are one node of the graph, as edges between them would have no direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.stored import stored
from tabml.llm.vectors import common_width, matrix, usable

SHARD_ROWS = 10_000
QUERY_ROWS = 2_000
EDGES, BEAM, ALPHA = 32, 96, 1.2
SEARCH_BEAM = 320  # vectors that a query keeps in view
LONGEST = 64  # of the longest vectors, those that every query starts from
BATCH = 512  # searches that run side by side
STEP = 4  # nodes that each of them expands at a time


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    beam: int = SEARCH_BEAM,
) -> DataFrame:
    """The ``k`` vectors with the largest inner products that the search finds for each query.

    Both tables have the id and vector columns. A vector is no neighbour of the query with
    its own id. Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``
    (the inner product of the original vectors in double precision), ties to the smaller
    id. Vectors that are null, zero, not finite or of another length than most take no
    part, nor do null ids; of several rows with one id the smallest vector counts. Empty
    tables give no rows.

    The search finds nearly all true neighbours. It finds the fewest where lengths differ
    widely; a larger ``beam`` finds more.

    Shards have about ``shard_rows`` vectors whatever the table's size, so a task's memory
    is bounded. Every vector is indexed. Of equal vectors, those with the smallest ids are
    returned, up to ``k``.
    """
    rows = stored(_rows(vectors, id_column, vector_column), "vectors")
    width = common_width(rows, "vector")
    rows = rows.where(F.size("vector") == width)
    id_type = rows.schema["id"].dataType.simpleString()
    copies = stored(_copies(rows, k + 1, max(1, round(rows.count() / shard_rows))), "copies")
    shards = max(1, round(copies.count() / shard_rows))
    dealt = rows.join(copies, "id").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    # By ranges, so that no task builds the graphs of two shards.
    index = dealt.repartitionByRange(shards, "shard").groupBy("shard").applyInArrow(
        lambda rows: _build(rows, width), "shard long, ids binary, ends binary, vectors binary, edges binary"
    )
    index = stored(index, "graphs")
    asked = _rows(queries, id_column, vector_column).where(F.size("vector") == width)
    blocks = max(1, round(asked.count() / QUERY_ROWS))
    asked = asked.groupBy(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("id", "vector")).alias("queries")  # about QUERY_ROWS
    )
    # Queries go to every graph, as they are much smaller; a graph is read once.
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    pairs = index.repartitionByRange(shards, "shard").join(asked, "shard")
    found = pairs.mapInArrow(
        partial(_search_shard, width=width, k=k, beam=beam), f"query_id {id_type}, id {id_type}, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def _rows(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    own = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return own.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))


def _copies(rows: DataFrame, most: int, parts: int) -> DataFrame:
    """The smallest id of each distinct vector, and its ``most`` smallest ids in order.

    Ids are first cut down within ``parts`` parts of the table, so a vector that most rows
    have makes no long list.
    """
    least = lambda ids: F.slice(F.sort_array(ids), 1, most).alias("ids")
    keys = [F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("key2")]
    some = rows.select(*keys, "id").groupBy("key", "key2", F.pmod(F.xxhash64("id"), F.lit(parts))).agg(least(F.collect_list("id")))
    some = some.groupBy("key", "key2").agg(least(F.flatten(F.collect_list("ids"))))
    return some.select(F.col("ids")[0].alias("id"), "ids")


def _build(table: pa.Table, width: int) -> pa.Table:
    """Index of one shard: ids of all vectors, where each vector's ids end, vectors and edges."""
    table = table.sort_by("id").combine_chunks()
    vectors = matrix(table["vector"].combine_chunks(), width)
    edges = build_graph(_directions(vectors))
    copies = table["ids"].combine_chunks()
    ids, ends = np.asarray(copies.flatten(), np.int64), np.cumsum(np.asarray(copies.value_lengths(), np.int64))
    row = [table["shard"][:1], *(pa.array([x.tobytes()], pa.binary()) for x in (ids, ends, vectors, edges))]
    return pa.table(row, ["shard", "ids", "ends", "vectors", "edges"])


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, and a small component that tells apart those of one direction by length."""
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps very large and very small ones finite
    lengths = np.sqrt(((vectors / largest) ** 2).sum(1, keepdims=True))
    return np.column_stack([vectors / largest / lengths, 0.05 * (np.log(lengths) + np.log(largest))]).astype(np.float32)


def _distances(points: np.ndarray, squares: np.ndarray, at: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Squared distances from each row's vector ``at`` to its points ``near``, less a constant for the row."""
    return squares[near] - 2 * np.matmul(points[near], at[:, :, None])[:, :, 0]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int, by_product: bool = False
) -> np.ndarray:
    """For each query the nearest points found, nearest first; -1 where there are fewer than ``beam``.

    Nearest are those at the smallest distance, or with the largest inner product.
    """
    squares = np.zeros(len(points), np.float32) if by_product else (points**2).sum(1)
    n, rows = len(points), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)  # the last column stands for "no edge"
    ids = np.full((len(queries), beam), n)
    far = np.full((len(queries), beam), np.inf, np.float32)
    open_ = np.zeros((len(queries), beam), bool)
    starts = np.unique(starts)[:beam]
    ids[:, : len(starts)] = starts
    far[:, : len(starts)] = _distances(points, squares, queries, ids[:, : len(starts)])
    open_[:, : len(starts)] = True
    seen[:, starts] = seen[:, n] = True
    while open_.any():
        # Expand the nearest nodes that weren't expanded yet.
        next_ = np.argpartition(np.where(open_, far, np.inf), STEP, axis=1)[:, :STEP]
        chosen = np.where(np.take_along_axis(open_, next_, 1), np.take_along_axis(ids, next_, 1), n)
        np.put_along_axis(open_, next_, False, 1)
        near = edges[chosen].reshape(len(queries), -1)
        near.sort(axis=1)
        fresh = ~seen[rows, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[rows, near] = True
        near = np.where(fresh, near, n)
        width = int(fresh.sum(1).max())
        if not width:
            continue
        near = np.partition(near, width - 1, axis=1)[:, :width]
        new = np.where(near < n, _distances(points, squares, queries, np.minimum(near, n - 1)), np.inf)
        ids, far = np.concatenate([ids, near], 1), np.concatenate([far, new.astype(np.float32)], 1)
        open_ = np.concatenate([open_, near < n], 1)
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        ids, far, open_ = (np.take_along_axis(x, best, 1) for x in (ids, far, open_))
    order = np.argsort(far, axis=1, kind="stable")
    ids = np.take_along_axis(ids, order, 1)
    return np.where(ids < n, ids, -1)


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray, edges: int) -> np.ndarray:
    """Of each row's candidates ``near``, up to ``edges`` that point in different directions."""
    n = len(points)
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near[near == own[:, None]] = -1
    gone = near < 0
    others = points[np.maximum(near, 0)]
    far = ((others - points[own][:, None]) ** 2).sum(2)
    far[gone] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    others = np.take_along_axis(others, order[:, :, None], 1)
    squares = (others**2).sum(2)
    between = squares[:, :, None] + squares[:, None] - 2 * np.matmul(others, others.transpose(0, 2, 1))
    alive = np.isfinite(far)
    kept = np.full((len(own), edges), n)
    count = np.zeros(len(own), np.int64)
    for c in range(near.shape[1]):
        take = np.flatnonzero(alive[:, c] & (count < edges))
        kept[take, count[take]] = near[take, c]
        count[take] += 1
        alive[take] &= ALPHA**2 * between[take, c] > far[take]
    return kept


def build_graph(points: np.ndarray, edges: int = EDGES, beam: int = BEAM) -> np.ndarray:
    """Edges of each point (int32, the number of points for none); the last row is empty."""
    n = len(points)
    graph = np.full((n + 1, edges), n, np.int32)
    order = np.random.default_rng(1).permutation(n)
    done = min(n, BATCH)
    first = order[:done]
    graph[first] = prune(points, first, np.tile(first, (done, 1)), edges) if done <= 64 else _first_edges(points, first, edges, beam)
    while done < n:
        own = order[done : done + min(done, BATCH)]
        found = beam_search(points, graph, points[own], entries(points, order[:done]), beam)
        graph[own] = prune(points, own, found, edges)
        # Edges back, for each target from its nearest sources.
        source, target = np.repeat(own, edges), graph[own].ravel()
        real = target < n
        source, target = source[real], target[real]
        far = ((points[source] - points[target]) ** 2).sum(1)
        by = np.lexsort((far, target))
        source, target = source[by], target[by]
        targets, at = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(at, np.diff(np.append(at, len(target))))
        back = np.full((len(targets), edges), -1)
        fits = place < edges
        back[np.searchsorted(targets, target[fits]), place[fits]] = source[fits]
        old = np.where(graph[targets] < n, graph[targets], -1)
        graph[targets] = prune(points, targets, np.concatenate([old, back], 1), edges)
        done += len(own)
    return graph


def _first_edges(points: np.ndarray, first: np.ndarray, edges: int, beam: int) -> np.ndarray:
    own = points[first]
    far = (own**2).sum(1)[None] - 2 * own @ own.T
    near = np.argpartition(far, min(beam, len(first) - 1), axis=1)[:, : beam + 1]
    return prune(points, first, first[near], edges)


def entries(points: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Where searches start: some points of the first batch, which all later ones link to."""
    return order[: min(len(order), 24)]


def _search_shard(batches: Iterator[pa.RecordBatch], width: int, k: int, beam: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            ids, ends, vectors, edges = (
                np.frombuffer(batch.column(c)[row].as_buffer(), t)
                for c, t in (("ids", np.int64), ("ends", np.int64), ("vectors", np.float64), ("edges", np.int32))
            )
            vectors, edges = vectors.reshape(-1, width), edges.reshape(-1, EDGES)
            asked = batch.column("queries")[row].values
            query_ids, queries = np.asarray(asked.field("id")), matrix(asked.field("vector"), width)
            begins = np.append(0, ends[:-1])
            # A common factor keeps single precision finite and changes no order.
            points, flat = ((x / np.abs(x).max()).astype(np.float32) for x in (vectors, queries))
            starts = np.append(
                entries(points, np.random.default_rng(1).permutation(len(vectors))), np.argsort(-(points**2).sum(1), kind="stable")[:LONGEST]
            )
            for at in range(0, len(queries), BATCH):
                part = slice(at, at + BATCH)
                near = beam_search(points, edges, flat[part], starts, max(beam, 2 * k), by_product=True)
                scores = np.matmul(vectors[np.maximum(near, 0)], queries[part][:, :, None])[:, :, 0]
                scores[near < 0] = -np.inf
                # The best vectors, one more than wanted as the query's own may be among them, with all their ids.
                order = np.lexsort((ids[begins[near]], -scores))[:, : k + 1]
                near, scores = np.take_along_axis(near, order, 1), np.take_along_axis(scores, order, 1)
                place = begins[near][:, :, None] + np.arange((ends - begins).max())
                own = ids[np.minimum(place, len(ids) - 1)]
                real = (place < ends[near][:, :, None]) & (own != query_ids[part][:, None, None])
                scores = np.where(real, scores[:, :, None], -np.inf).reshape(len(near), -1)
                own = own.reshape(len(near), -1)
                order = np.lexsort((own, -scores))[:, :k]
                own, scores = np.take_along_axis(own, order, 1), np.take_along_axis(scores, order, 1)
                real = np.isfinite(scores)
                asking = np.broadcast_to(query_ids[part][:, None], real.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asking[real]), pa.array(own[real]), pa.array(scores[real])], ["query_id", "id", "score"]
                )
