"""Near-duplicate documents by min-max hashing of their word shingles.

Every hash function that is evaluated on the shingles of a text yields two signature
values, its minimum and its maximum, so a signature costs half the evaluations of plain
minimum hashing. Runs of signature values (bands) propose groups of texts; the links
inside a group are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm import words
from tabml.llm.components import connected_components
from tabml.llm.groups import join_groups
from tabml.llm.stored import stored

BANDS = 24
BAND_VALUES = 5  # 24 bands of 5: texts with a similarity of 0.8 share a band in 99.99 % of cases
GROUP_SHINGLES = 2_000_000  # shingles that one task compares at once; larger groups are split

_U = np.uint64


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    group_shingles: int = GROUP_SHINGLES,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row for each row of ``documents``: the id, ``n_shingles`` (distinct
    shingles of ``shingle_words`` words, letters A-Z in lower case), ``component_id`` (the
    smallest id reachable over links, the row's own included) and ``kept`` (whether that
    is the row's own id).

    A text with fewer words than a shingle is one shingle; a null text or one without
    words has none and links with nothing. Rows with equal shingle sets are linked,
    repeated rows too; if they share their id they are all kept. A null id never is a
    component's id unless no other id is in it. Other columns are ignored. An empty table
    gives no rows.

    Texts with equal sets are one node of the graph, so a text copied a million times
    costs no more than one. Groups too large for one task are compared block by block;
    no pair is left out for the size of its group.
    """
    own = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = own.schema["id"].dataType.simpleString()
    signed = stored(
        own.mapInArrow(
            partial(_sign, size=shingle_words, bands=bands),
            f"id {id_type}, n_shingles long, node long, bands array<long>",
        ),
        "signatures",
    )
    filled = F.col("n_shingles") > 0
    nodes = signed.where(filled).groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    members = _shared_bands(signed)
    sets = _sets_of(own, members, nodes, shingle_words)
    links = _blocks(members, sets, group_shingles).mapInArrow(
        partial(_confirm, percent=percent), "node long, other long"
    )
    linked = connected_components(links)
    linked = linked.unionAll(linked.select(F.col("component").alias("node"), "component").distinct())
    linked = stored(linked.join(nodes, "node"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("node", "component_id")
    nodes = nodes.join(linked, "node", "left").select(
        "node", "copies", F.coalesce("component_id", "first_id").alias("component_id")
    )
    rows = signed.select("id", "n_shingles", "node")
    members = join_groups(rows.where(filled), stored(nodes, "nodes"), "node", "copies").select("id", "n_shingles", "component_id")
    members = members.unionByName(rows.where(~filled).select("id", "n_shingles", F.col("id").alias("component_id")))
    return members.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _node(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One 64-bit number for each shingle set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(words.mixed(hashes + _U(0x5851F42D4C957F2D)))])
    return words.mixed(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(_U)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    """Number of shingles, node and band keys of each text."""
    functions = (bands * BAND_VALUES + 1) // 2
    draw = np.random.Generator(np.random.PCG64(3))
    factors = draw.integers(0, 2**31, functions, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = draw.integers(0, 2**32, functions, dtype=np.uint32)
    for batch in batches:
        for first, last, data, offsets in words.chunks(batch.column("text")):
            hashes, at = words.shingle_sets(data, offsets, size)
            filled = np.diff(at) > 0
            signature = np.zeros((2 * functions, last - first), np.uint32)
            short = (hashes >> _U(32)).astype(np.uint32)
            if filled.any():
                starts = at[:-1][filled]
                for k in range(functions):
                    values = short * factors[k] + shifts[k]
                    signature[2 * k, filled] = np.minimum.reduceat(values, starts)
                    signature[2 * k + 1, filled] = np.maximum.reduceat(values, starts)
            keys = np.empty((last - first, bands), np.int64)
            for band in range(bands):
                key = np.full(last - first, band + 1, _U)
                for value in range(band, bands * BAND_VALUES, bands):  # a function's two values fall in two bands
                    key = words.mixed(key * _U(0x2545F4914F6CDD1D) + signature[value])
                keys[:, band] = key.view(np.int64)
            ends = np.arange(last - first + 1, dtype=np.int32) * bands
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, last - first),
                    pa.array(np.diff(at)),
                    pa.array(_node(hashes, at)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                ],
                ["id", "n_shingles", "node", "bands"],
            )


def _shared_bands(signed: DataFrame) -> DataFrame:
    """Members of every band key that several nodes share, without groups that repeat another."""
    keyed = signed.where("n_shingles > 0").select(F.explode("bands").alias("band"), "node", "n_shingles")
    shared = keyed.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    members = stored(keyed.join(shared.select("band"), "band", "left_semi").distinct(), "groups")
    groups = members.groupBy("band").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.sum("n_shingles").alias("weight")
    )
    groups = groups.groupBy("n", "who", "weight").agg(F.min("band").alias("band"))
    return members.join(groups.select("band", "weight"), "band")


def _sets_of(own: DataFrame, members: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the nodes in groups, read again from one document of each."""
    wanted = members.select("node").distinct().join(nodes, "node").select("first_id").distinct()
    texts = own.join(wanted, own["id"].eqNullSafe(wanted["first_id"]), "left_semi").select("text")
    return texts.mapInArrow(partial(_shingle, size=size), "node long, shingles binary")


def _shingle(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in words.chunks(batch.column("text")):
            hashes, at = words.shingle_sets(data, offsets, size)
            sets = [hashes[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_node(hashes, at)), pa.array(sets, pa.binary())], ["node", "shingles"]
            )


def _blocks(members: DataFrame, sets: DataFrame, group_shingles: int) -> DataFrame:
    """Sets of each group together; a group beyond ``group_shingles`` as pairs of its blocks."""
    parts = F.ceil(F.col("weight") / group_shingles)
    rows = members.select("band", "node", parts.alias("parts"), F.pmod(F.xxhash64("node", F.lit(1)), parts).alias("own"))
    rows = rows.select(
        "node", "band", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    ).select("node", "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return (
        rows.join(sets, "node").select("band", "low", "high", "node", "shingles")
        .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "node")
    )


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the nodes of each block, as few as reach every linked node."""
    key, nodes, sets = None, [], []
    found: list[tuple[int, int]] = []
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("band", "low", "high", "node")), batch.column("shingles"))
        for *at, node, shingles in rows:
            if at != key:
                found += _linked(nodes, sets, percent)
                key, nodes, sets = at, [], []
            if not nodes or nodes[-1] != node:
                nodes.append(node)
                sets.append(np.frombuffer(shingles.as_buffer(), _U))
        if found:
            yield _pairs(found)
            found = []
    yield _pairs(found + _linked(nodes, sets, percent))


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])


def _linked(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets, leaving out those between sets that are already joined."""
    if len(nodes) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    if len(nodes) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(nodes[0], nodes[1])] if 100 * both >= percent * (sizes.sum() - both) else []
    # Shingles are numbered from the rarest on, and each set lists its own in that order.
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.empty(len(times), np.int64)
    number[np.argsort(times, kind="stable")] = np.arange(len(times))
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort([number[column], row])
    shingle, shared = number[column][order], times[column][order] > 1
    starts = np.concatenate([[0], np.cumsum(sizes)])
    # Two similar sets have most of their shingles in common, so they share one of the rarest of both.
    place = np.arange(len(row)) - starts[row]
    early = np.flatnonzero(shared & (100 * place <= (100 - percent) * sizes[row]))
    early = early[np.argsort(shingle[early], kind="stable")]
    having = np.split(row[early], np.flatnonzero(np.diff(shingle[early])) + 1)
    group, marked, found = np.arange(len(sets)), np.zeros(len(times), bool), []
    for some in having:
        # Sets of the largest joined group needn't be compared with each other, only the others with all.
        waiting = np.ones(len(some), bool)
        while len(some) > 1:
            groups = group[some]
            rest = np.flatnonzero(waiting & (groups != np.bincount(groups).argmax()))
            if not len(rest):
                break
            waiting[rest[0]] = False
            a = some[rest[0]]
            others = some[groups != group[a]]
            low, high = np.minimum(sizes[others], sizes[a]), np.maximum(sizes[others], sizes[a])
            others = others[100 * low >= percent * high]
            own = shingle[starts[a] : starts[a + 1]]
            marked[own] = True
            for part in np.array_split(others, sizes[others].sum() // 4_000_000 + 1):
                if len(part):
                    edge = np.cumsum(sizes[part]) - sizes[part]
                    at = np.repeat(starts[part] - edge, sizes[part]) + np.arange(sizes[part].sum())
                    both = np.add.reduceat(marked[shingle[at]].astype(np.int64), edge)
                    for b in part[100 * both >= percent * (sizes[part] + sizes[a] - both)].tolist():
                        if group[a] != group[b]:
                            group[group == group[b]] = group[a]
                            found.append((nodes[a], nodes[b]))
            marked[own] = False
    return found
