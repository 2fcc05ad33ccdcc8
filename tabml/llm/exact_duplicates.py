"""Documents whose texts are the same apart from white space.

Documents are taken in batches. The distinct texts of a batch that were not seen before
become a snapshot that never changes, with a small filter for each of its buckets. A later
batch is first held against the filters; only what passes is compared, byte by byte, with
the stored texts. Copies within one batch are grouped by themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.fuse_filter import build_filter, may_contain
from tabml.llm.groups import join_groups
from tabml.llm.stored import stored
from tabml.operators.joins import broadcast_if_small

BUCKET_TEXTS = 20_000  # distinct texts in a bucket of a snapshot, on average


@dataclass
class Snapshot:
    """Distinct texts of earlier batches. ``texts`` has the columns of :func:`distinct_texts`;
    ``filters`` holds a filter of the keys of each of the ``buckets``."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", batches: int = 2, key_bits: int = 64
) -> DataFrame:
    """Group documents with equal texts, any white space counting as one space.

    Returns the document's id, ``keep_id`` (the smallest id of its group), ``group_size``,
    ``kept`` (whether it is the one that stays) and ``text_sha256`` of the text with single
    spaces. The result does not depend on ``batches``, into which ids are dealt by a hash,
    nor on ``key_bits``, the bits of a text's key that the filters hold.

    A null text is empty, and all empty texts are a group. Rows without an id come last in
    their order: one stays only where no row of its group has an id. Rows that repeat an id
    and its text are all kept or all dropped. An empty table gives no rows, and other
    columns are not read.
    """
    rows = documents.select(F.col(id_column).alias("id"), _one_space(text_column).alias("text"))
    rows = rows.select("*", F.unhex(F.sha2("text", 256)).alias("digest"))
    batch = F.pmod(F.xxhash64("id"), F.lit(batches))
    snapshots, new, again = [], [], []
    for number in range(batches):
        texts = stored(distinct_texts(rows.where(batch == number), key_bits), "distinct_texts")
        if snapshots:
            known = stored(reduce(DataFrame.unionByName, (known_texts(texts, one) for one in snapshots)), "known_texts")
            again.append(known)
            texts = texts.join(broadcast_if_small(known.select("digest")), "digest", "left_anti")
        new.append(texts)
        if number < batches - 1:
            snapshots.append(take_snapshot(texts))
    groups = reduce(DataFrame.unionByName, (t.select("digest", "first_id", "copies") for t in new))
    if again:
        more = reduce(DataFrame.unionByName, again).groupBy("digest").agg(
            F.min("first_id").alias("other_id"), F.sum("copies").alias("more")
        )
        groups = groups.join(more, "digest", "left").select(
            "digest", F.least("first_id", "other_id").alias("first_id"), (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
        )
    several = stored(groups.where("copies > 1"), "copied_texts")
    members = join_groups(stored(rows.select("id", "digest"), "digests"), several, "digest", "copies")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("first_id"))
    return members.select(
        F.col("id").alias(id_column), keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _one_space(text_column: str) -> Column:
    return F.regexp_replace(F.coalesce(text_column, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


def distinct_texts(rows: DataFrame, key_bits: int = 64) -> DataFrame:
    """One row for each text of ``rows`` (id, text, digest): digest, key, text, first id, copies."""
    texts = rows.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.any_value("text").alias("text")
    )
    return texts.withColumn("key", F.shiftrightunsigned(F.xxhash64("digest"), 64 - key_bits))


def take_snapshot(texts: DataFrame, bucket_texts: int = BUCKET_TEXTS) -> Snapshot:
    """Store distinct texts, and a filter for each bucket of about ``bucket_texts`` of them."""
    texts = stored(texts, "snapshot_texts")
    buckets = math.ceil(texts.count() / bucket_texts) or 1

    def build(own: pa.Table) -> pa.Table:
        made = build_filter(own["key"].to_numpy())
        return pa.table({"bucket": own["bucket"][:1], "filter": pa.array([made], pa.binary())})

    keys = texts.select(_bucket(buckets), "key")
    filters = keys.groupBy("bucket").applyInArrow(build, "bucket long, filter binary")
    return Snapshot(texts, stored(filters, "snapshot_filters"), buckets)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket")


def known_texts(texts: DataFrame, snapshot: Snapshot, bucket_texts: int = BUCKET_TEXTS) -> DataFrame:
    """Those of the distinct ``texts`` that the snapshot holds: digest, first id, copies."""
    # A batch that is larger than the snapshot is cut into several pieces for each bucket.
    pieces = math.ceil(texts.count() / snapshot.buckets / bucket_texts) or 1
    piece = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(pieces)).alias("piece")
    filters = snapshot.filters.select("*", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, pieces - 1)))).alias("piece"))

    def screen(own: pa.Table, filters: pa.Table) -> pa.Table:
        if not len(own) or not len(filters):
            return pa.table({"key": pa.array([], pa.int64())})
        keys = own["key"].to_numpy()
        return pa.table({"key": np.unique(keys[may_contain(filters["filter"][0].as_py(), keys)])})

    screened = texts.select(_bucket(snapshot.buckets), piece, "key").groupBy("bucket", "piece").cogroup(
        filters.groupBy("bucket", "piece")
    ).applyInArrow(screen, "key long")
    passed = broadcast_if_small(stored(screened, "screened_keys"))
    candidates = texts.join(passed, "key", "left_semi")
    held = snapshot.texts.join(passed, "key", "left_semi").select("key", F.col("text").alias("held_text"))
    return candidates.join(held, "key").where("text = held_text").select("digest", "first_id", "copies")
