"""Mixing sources to target weights by thresholds on a hash, without sorting the rows.

Every document has a fixed pseudo-random draw. Words are summed by source and range of
draws; the range in which a source reaches its target is cut into finer ranges until it
holds one document. All documents with a smaller draw are taken, so a larger budget takes
the same documents and more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS, LEVEL_BITS = 60, 10


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
) -> DataFrame:
    """How often each document is taken so that the sources have the wanted shares of words.

    Sources in order of code points, null last, have the ``weights`` in turn. They share
    ``share`` times all words; no source gives more than ``most_repeats`` times its own
    words, and what it can't give is shared by the others by weight. Returns one row for
    each document: the id, the source, ``size`` (words; null texts have none),
    ``source_size``, ``target`` (words wanted of the source) and ``repeats`` (0 to
    ``most_repeats``). A source's words come within half a document of its target.

    The choice depends on id and text alone, so reruns agree and repeated rows are taken
    alike. Sources without words have the target 0. An empty table gives no rows. One row
    for each source is held in one task; sources are what weights are given to, a
    short list next to the documents.
    """
    draw = F.shiftrightunsigned(F.xxhash64(id_column, text_column), 64 - DRAW_BITS)
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long")
    rows = stored(
        documents.select(
            F.col(id_column).alias("id"), F.struct(F.col(source_column).alias("name")).alias("source"),
            size.alias("size"), draw.alias("draw"),
        ),
        "sizes",
    )
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(_targets(totals, weights, share, most_repeats), "targets")
    limits = _thresholds(rows, targets)
    taken = F.col("whole") + (F.col("draw") < F.col("threshold")).cast("int")
    return rows.join(targets, "source").join(limits, "source").select(
        F.col("id").alias(id_column), F.col("source.name").alias(source_column), "size", "source_size", "target",
        F.least(taken, F.lit(most_repeats)).cast("int").alias("repeats"),
    )


def _targets(totals: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Words wanted of each source, its full repeats and the words left to take beyond them."""
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source.name").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    ranked = totals.withColumn("weight", weight).withColumn("most", most * F.col("source_size").cast("double"))
    # In order of what a source can give for its weight, sources are full until the rest suffices for all that follow.
    order = everything.orderBy(F.col("most") / F.col("weight"), F.col("source.name"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    ranked = ranked.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # Levels fall after the first source that isn't full; its own is the right one.
    ranked = ranked.withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return ranked.select("source", "source_size", target.alias("target")).withColumn("whole", whole).withColumn(
        "wanted", F.col("target") - F.col("whole") * F.col("source_size")
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the draw below which documents are taken once more."""
    ranges = targets.select("source", "wanted", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("below"))
    in_order = Window.partitionBy("source").orderBy("bucket")
    for bits in range(DRAW_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        width = 1 << bits
        within = (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("low") + (width << LEVEL_BITS))
        sums = rows.where("size > 0").join(ranges, "source").where(within).groupBy(
            "source", "wanted", "low", "below", F.shiftright(F.col("draw") - F.col("low"), bits).alias("bucket")
        ).agg(F.sum("size").alias("words"), F.count("*").alias("documents"))
        sums = sums.withColumn("through", F.col("below") + F.sum("words").over(in_order))
        # The first range that reaches the target; a source that needs no more words has the first range of all.
        border = sums.where("through >= wanted").groupBy("source", "wanted").agg(
            F.min_by(F.struct("low", "bucket", "through", "words", "documents"), "bucket").alias("at")
        ).select(
            "source", "wanted", (F.col("at.low") + F.col("at.bucket") * width).alias("low"),
            (F.col("at.through") - F.col("at.words")).alias("below"), "at.words", "at.documents",
        )
        border = stored(border, "ranges")
        if (border.agg(F.max("documents")).first()[0] or 0) <= 1:
            break
        ranges = border.drop("words", "documents")
    # The last range is taken if that comes closer to the target than leaving it.
    nearer = 2 * (F.col("wanted") - F.col("below")) > F.col("words")
    border = border.select("source", F.when(nearer, F.col("low") + width).otherwise(F.col("low")).alias("threshold"))
    return targets.select("source").join(border, "source", "left").fillna(0, ["threshold"])
