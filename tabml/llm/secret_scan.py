"""Secrets in texts, told apart from copied examples by who else has them.

Patterns find candidate values. Every value's hash is counted over the whole corpus by
distinct owners and repositories: a value that many owners have is an example that was
copied around, a value that one owner has alone looks live. Everything here is built from
column expressions, grouping and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.llm.stored import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
# Keys without a known form: long words of letters and digits, with at least four digits.
KEY = r"(?<![A-Za-z0-9+/_=-])(?=(?:[A-Za-z+/_=-]*[0-9]){4})(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Kind, pattern, group that holds the value, least length of the value.
KINDS = (("assign", ASSIGN, 2, 8), ("access", ACCESS, 0, 16), ("hex", HEX, 0, 32), ("key", KEY, 0, 20))
BASE_KINDS = ("assign", "access", "hex")
# Any text with a candidate holds a match of this cheaper pattern.
ANY = r"(?i:passw(?:or)?d|secret|token|api_?key)|AKIA[A-Z0-9]|[0-9a-f]{32}|" + KEY


BLOCK = 256  # matches whose positions are added up at a time


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once however often it occurs there."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans(text: Column, rank: int) -> Column:
    """Position, length and value of the matches of one kind, in characters.

    The texts between matches and the matches themselves add up to the positions: first
    within blocks, then over the blocks, as a list that grows is copied at every step.
    """
    kind, pattern, group, least = KINDS[rank]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    between = F.slice(F.split(text, pattern, -1), 1, F.size(whole))
    parts = F.arrays_zip(between.alias("before"), whole.alias("whole"), value.alias("value"))

    def walk(some: Column) -> Column:
        nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
        return F.aggregate(
            some,
            F.struct(F.lit(0).alias("at"), nothing.alias("found")),
            lambda seen, part: _once(seen["at"] + F.length(part["before"]), lambda start: F.struct(
                (start + F.length(part["whole"])).alias("at"),
                F.concat(seen["found"], F.array(F.struct(
                    start.alias("start"), (start + F.length(part["whole"])).alias("end"), part["value"].alias("value"),
                ))).alias("found"),
            )),
        )

    def begins(blocks: Column) -> Column:
        return F.aggregate(
            blocks,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins")),
            lambda seen, block: F.struct(
                (seen["at"] + block["at"]).alias("at"), F.concat(seen["begins"], F.array(seen["at"])).alias("begins")
            ),
        )["begins"]

    def moved(block: Column, begin: Column) -> Column:
        return F.transform(block["found"], lambda one: F.struct(
            (one["start"] + begin).alias("start"), F.lit(rank).alias("rank"), (one["end"] + begin).alias("end"),
            F.lit(kind).alias("kind"), one["value"].alias("value"),
        ))

    blocks = _once(parts, lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")),
        lambda number: walk(F.slice(all_, number * BLOCK + 1, F.lit(BLOCK))),
    ))
    walked = _once(blocks, lambda some: F.flatten(F.zip_with(some, begins(some), moved)))
    return F.filter(walked, lambda span: F.length(span["value"]) >= least)


def find_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """``documents`` with a column ``secrets``: an array of what was found in each text.

    Each entry has ``start``, ``end`` (characters, end exclusive), ``kind``, ``owners`` and
    ``repositories`` (how many distinct ones hold the value) and ``live`` (fewer than
    ``example_owners`` owners and ``example_repositories`` repositories hold it: a value that
    is copied widely is an example, within one owner too), in order of start and kind. ``assign`` (a value
    given to a password, secret, token or API key), ``access`` (cloud access keys) and
    ``hex`` (32 or more hexadecimal digits) are always listed. A ``key`` (a long word of
    letters and digits) is listed only where no other entry covers it and it is live.

    A null or empty text has an empty array, and an empty table gives no rows. A null owner or repository counts as one more.
    Repeated rows each get the array of their text. An existing column ``secrets`` is
    replaced.
    """
    documents = documents.drop("secrets")
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = documents.select(
        F.col(id_column).alias("id"),
        F.struct(owner_column).alias("owner"),
        F.struct(repository_column).alias("repository"),
        text.alias("text"),
    ).where(F.col("text").rlike(ANY))
    found = found.select(
        "id", "owner", "repository", F.xxhash64("text").alias("text_key"),
        F.explode(F.concat(*(_spans(F.col("text"), rank) for rank in range(len(KINDS))))).alias("span"),
    ).select("id", "text_key", "owner", "repository", "span.*").withColumn("value", F.sha2("value", 256))
    found = stored(found, "found")  # read twice below
    held = (
        found.groupBy("value", "owner", "repository").agg(F.lit(1))
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    spans = found.drop("owner", "repository").distinct().join(held, "value").groupBy("id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct(
            "start", "rank", "end", "kind", "owners", "repositories",
            ((F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)).alias("live"),
        ))).alias("secrets")
    )
    secrets = F.filter("secrets", lambda one: (one["kind"] != "key") | (
        one["live"]
        & ~F.exists("secrets", lambda other: (other["kind"] != "key") & (other["start"] < one["end"]) & (other["end"] > one["start"]))
    ))
    spans = spans.select("id", "text_key", F.transform(secrets, lambda one: one.dropFields("rank")).alias("secrets"))
    spans = spans.select(*(F.col(c).alias(f"_found_{c}") for c in spans.columns))
    empty = F.array().cast(spans.schema["_found_secrets"].dataType)
    return documents.withColumn("_text_key", F.xxhash64(text)).join(
        spans, F.col(id_column).eqNullSafe(F.col("_found_id")) & (F.col("_text_key") == F.col("_found_text_key")), "left"
    ).select(*(documents[c] for c in documents.columns), F.coalesce("_found_secrets", empty).alias("secrets"))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of each entry, joined with commas."""
    return F.array_join(F.transform(secrets, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")


def mask_secrets(found: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace what :func:`find_secrets` found by ``<secret>``, copied examples by ``<example>``.

    Overlapping entries are replaced once, by the first one's word. The column ``secrets``
    is dropped; texts without entries stay as they are.
    """
    text = F.col(text_column)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("made"))
    masked = F.aggregate(
        "secrets", start,
        lambda seen, one: F.struct(
            F.greatest(seen["at"], one["end"]).alias("at"),
            F.when(one["start"] < seen["at"], seen["made"]).otherwise(F.concat(
                seen["made"],
                F.substring(text, seen["at"] + 1, one["start"] - seen["at"]),
                F.when(one["live"], F.lit("<secret>")).otherwise(F.lit("<example>")),
            )).alias("made"),
        ),
        lambda seen: F.concat(seen["made"], F.substring(text, seen["at"] + 1, F.length(text))),
    )
    return found.withColumn(text_column, F.when(F.size("secrets") > 0, masked).otherwise(text)).drop("secrets")
