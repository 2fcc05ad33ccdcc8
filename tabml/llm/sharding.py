"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: link groups start laid out along the shards, which cuts few of
them. In each round the members of a cut group move to the shard where more of their group
are. A shard takes as many as it has places for, and full shards swap. Documents without
links then fill the shards up.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.groups import join_groups
from tabml.llm.stored import stored

ROUNDS = 20
BUCKET_ROWS = 100_000


def assign_shards(
    documents: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = ROUNDS,
) -> DataFrame:
    """Put documents into ``shards`` shards whose row counts differ by one at most.

    Documents with equal texts are linked; a null text equals an empty one. Returns one
    row for each document: the id, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).
    A group larger than a shard is spread over few. Members stop moving after ``rounds``
    rounds, or earlier when no move brings more of a group together. Repeated rows are
    linked like other equal texts and get a slot each. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    group = F.xxhash64(text)
    rows = stored(
        documents.select(
            F.col(id_column).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), group.alias("group"),
            F.xxhash64(F.lit(40), id_column, group).alias("draw"),
        ),
        "rows",
    )
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    buckets = total // BUCKET_ROWS + 64
    groups = stored(rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1"), "groups")
    # Groups larger than a shard fill shards from the first on; the others share what is left evenly.
    large = F.col("members") > min(room)
    laid = stored(_laid(groups.where(large), room, buckets, even=False), "laid")
    free = _minus(room, laid, "n")
    laid = stored(laid.unionByName(_laid(groups.where(~large), free, buckets, even=True)), "laid")
    # Each border between two shards cuts one group at most, so few pieces move.
    pieces, free = propagate(laid.where("n < members").drop("members"), room, _minus(room, laid, "n"), rounds)
    along = Window.partitionBy("group").orderBy("shard")
    pieces = pieces.select(
        "group", "shard", F.sum("n").over(along).alias("last"), F.count("*").over(Window.partitionBy("group")).alias("parts")
    ).withColumn("first", F.coalesce(F.lag("last").over(along), F.lit(0)))
    pieces = stored(pieces, "pieces")
    homes = laid.where("n = members").select("group", "shard").unionByName(
        pieces.groupBy("group").agg(F.when(F.count("*") > 1, -1).otherwise(F.max("shard")).alias("shard"))
    )
    rows = stored(join_groups(rows, groups.join(homes, "group"), "group", "members").drop("members"), "homes")
    cut = _numbered(rows.where("shard = -1").drop("shard"), ["group"], buckets)
    cut = cut.join(F.broadcast(pieces.where("parts > 1")), "group").where("place >= first and place < last")
    cut = cut.drop("place", "first", "last", "parts")
    placed = _numbered(stored(rows.where("shard >= 0").unionByName(cut), "linked"), ["shard"], buckets)
    rest = rows.where("shard is null").drop("shard")
    before = list(accumulate(free, initial=0))[:-1]
    rest = _numbered(rest.withColumn("all", F.lit(0)), ["all"], buckets).withColumn("shard", _shard_at("place", free))
    offset = [r - f - b for r, f, b in zip(room, free, before)]
    rest = rest.withColumn("place", F.col("place") + _of(offset, F.col("shard")))
    columns = [F.col("id").alias(id_column), "size", "text_crc32", "shard", F.col("place").alias("slot")]
    return placed.select(columns).unionByName(rest.select(columns))


def propagate(pieces: DataFrame, room: list[int], free: list[int], rounds: int = ROUNDS) -> tuple[DataFrame, list[int]]:
    """Bring the members of each group together in few shards; returns the pieces and free places left.

    ``pieces`` holds the members ``n`` that a ``group`` has in a ``shard``. All members of a
    group are linked, so those in one shard have the same neighbours and move as one. Every
    move leaves fewer links cut, and no shard gets more rows than it has ``room`` for.
    """
    pieces = stored(pieces, "pieces")
    for number in range(rounds):
        moves = stored(_wished(pieces, room, free, number), "moves")
        wishes = moves.groupBy("shard", "to").agg(
            F.sum("n").alias("n"), F.coalesce(F.sum(F.when(~F.col("uphill"), F.col("n"))), F.lit(0)).alias("divisible")
        )
        quotas = _quotas({(r.shard, r.to): (r.n, r.divisible) for r in wishes.collect()}, free)
        if not quotas:
            break
        allowed = pieces.sparkSession.createDataFrame([(*k, q) for k, q in quotas.items()], "shard int, to int, quota long")
        line = Window.partitionBy("shard", "to").orderBy("uphill", "group")
        moves = moves.join(F.broadcast(allowed), ["shard", "to"]).withColumn("end", F.sum("n").over(line))
        part = F.greatest(F.lit(0), F.least("n", F.col("quota") - F.col("end") + F.col("n")))
        moves = moves.withColumn("moved", F.when(~F.col("uphill") | (part == F.col("n")), part).otherwise(0))
        moves = stored(moves.where("moved > 0"), "moved")
        gone, come = _minus([0] * len(room), moves, "moved"), _minus([0] * len(room), moves, "moved", "to")
        if not any(gone):
            break
        free = [f - g + c for f, g, c in zip(free, gone, come)]
        changes = moves.selectExpr("group", "shard", "-moved as n").unionByName(moves.selectExpr("group", "to as shard", "moved as n"))
        pieces = pieces.unionByName(changes).groupBy("group", "shard").agg(F.sum("n").alias("n")).where("n > 0")
        pieces = stored(pieces, "pieces")
    return pieces, free


def _wished(pieces: DataFrame, room: list[int], free: list[int], number: int) -> DataFrame:
    """Moves that bring more of a group together: the smallest piece to the largest, and so on inwards.

    Shards that have places for the whole group come first. A move to a smaller piece
    (``uphill``) helps only if all of the members go.
    """
    group = Window.partitionBy("group")
    fits = _of(free, F.col("shard")) >= F.sum("n").over(group) - F.col("n")
    unfilled = pieces.withColumn("fits", fits).where(F.col("n") < _of(room, F.col("shard")))
    best = group.orderBy(F.desc("fits"), F.desc("n"), F.xxhash64("group", "shard", F.lit(number)), "shard")
    ranked = unfilled.withColumn("rank", F.row_number().over(best)).withColumn("pieces", F.count("*").over(group))
    targets = ranked.select("group", "rank", F.col("shard").alias("to"), F.col("n").alias("there"))
    leaving = ranked.where("2 * rank > pieces + 1").withColumn("rank", (F.col("pieces") + 1 - F.col("rank")).cast("int"))
    return leaving.join(targets, ["group", "rank"]).select("group", "shard", "to", "n", (F.col("n") > F.col("there")).alias("uphill"))


def _quotas(wishes: dict[tuple[int, int], tuple[int, int]], free: list[int]) -> dict[tuple[int, int], int]:
    """Rows that may move from one shard to another: as many as come back, and what the free places hold."""
    left, quotas = list(free), {}
    for (source, to), (wished, divisible) in sorted(wishes.items()):
        swapped = min(divisible, wishes.get((to, source), (0, 0))[1])
        given = min(wished - swapped, left[to])
        left[to] -= given
        if swapped + given:
            quotas[source, to] = swapped + given
    return quotas


def _minus(places: list[int], rows: DataFrame, column: str, shard: str = "shard") -> list[int]:
    """The places of each shard less the sum that ``rows`` have there."""
    used = {r[0]: r[1] for r in rows.groupBy(shard).agg(F.sum(column)).collect()}
    return [p - used.get(s, 0) for s, p in enumerate(places)]


def _of(values: list[int], shard: Column) -> Column:
    """The value that a short list has for a shard."""
    return F.element_at(F.array(*(F.lit(int(v)).cast("long") for v in values)), shard + 1)


def _shard_at(place: str, free: list[int]) -> Column:
    """The shard that a place falls in when the shards' free places are counted through."""
    # The last shard whose free places begin at or before the place, of those with any.
    begins = F.array(*(F.lit(b if f else None).cast("long") for b, f in zip(accumulate(free, initial=0), free)))
    return F.array_position(begins, F.array_max(F.filter(begins, lambda b: b <= F.col(place)))).cast("int") - 1


def _laid(groups: DataFrame, free: list[int], buckets: int, even: bool) -> DataFrame:
    """Members ``n`` that each group has in each shard when the groups are laid in a row along the free places.

    With ``even``, every shard gets the same share of its free places, or else the first are filled.
    """
    members = groups.agg(F.sum("members")).first()[0] or 0
    ends = [members * f // max(sum(free), 1) if even else min(members, f) for f in accumulate(free)]
    begins = [0, *ends[:-1]]
    shares = [b - a for a, b in zip(begins, ends)]
    groups = groups.withColumn("bucket", F.pmod("group", F.lit(buckets)))
    earlier = Window.partitionBy(F.lit(0)).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = groups.groupBy("bucket").agg(F.sum("members").alias("in_bucket"))
    sums = sums.select("bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("bucket").orderBy("group")
    groups = groups.withColumn("end", F.sum("members").over(own)).join(sums, "bucket")
    groups = groups.withColumn("end", F.col("end") + F.col("before")).withColumn("begin", F.col("end") - F.col("members"))
    groups = groups.withColumn("final", F.col("end") - 1)
    reached = F.explode(F.sequence(_shard_at("begin", shares), _shard_at("final", shares))).alias("shard")
    n = F.least("end", _of(ends, F.col("shard"))) - F.greatest("begin", _of(begins, F.col("shard")))
    return groups.select("group", "members", "begin", "end", reached).select("group", "members", "shard", n.alias("n")).where("n > 0")


def _numbered(rows: DataFrame, within: list[str], buckets: int) -> DataFrame:
    """Number rows from 0 within the given columns, in buckets that are numbered at once."""
    # Rows numbered before within other columns are dealt anew, as parts of that order may lie in few buckets.
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("draw", *within), F.lit(buckets)))
    sums = rows.groupBy(*within, "bucket").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("first", F.coalesce(F.sum("n").over(order), F.lit(0))).drop("n")
    own = Window.partitionBy(*within, "bucket").orderBy("draw", "id", "group")
    numbered = rows.withColumn("place", F.row_number().over(own) - 1).join(sums, [*within, "bucket"])
    return numbered.withColumn("place", (F.col("place") + F.col("first")).cast("long")).drop("bucket", "first")
