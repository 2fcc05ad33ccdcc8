"""How far the sources of a language differ in the words they use.

Terms are counted inside tasks without making a Python object for any of them. They are
parted by length: a term of up to 8 bytes is one 64-bit integer, one of up to 16 bytes is
two, and both are sorted digit by digit (radix sort) and counted as runs of equal values.
Longer terms are sorted as bytes, in buckets of similar length. Everything after these
counts is exact integer arithmetic in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.stored import stored
from tabml.llm.words import chunks, word_bounds
from tabml.operators.joins import broadcast_if_small

CHUNK_BYTES = 1 << 23
SCALE = 3  # shares are counted in thousandths of thousandths of thousandths

# Letters are A-Z, a-z and everything beyond ASCII.
_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IS_LETTER = ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)
# What a term of n bytes fills of a 64-bit integer whose first byte comes first.
_FILLED = np.array([(2**64 - 1) << 8 * (8 - n) & 2**64 - 1 for n in range(9)], np.uint64)


def source_divergence(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    source_column: str = "source",
    least_documents: int = 10,
    top_terms: int = 10,
) -> DataFrame:
    """Compare the sources of each language by the terms that they use.

    Terms are runs of letters (A-Z lower-cased, anything beyond ASCII is a letter). A
    language keeps the terms of at least ``least_documents`` of its documents, V in number.
    A term's share is ``1 + floor(10**9 * (count + 2) / (N + 2 * V))``, N being the kept
    occurrences of the source or language; two shares p and q are
    ``floor((p - q)**2 / (p + q))`` apart.

    Returns ``lang, source, part, item, value, rank``. Part 'pair' lists every other source
    of the language with the sum over all kept terms, the farthest first; part 'term' lists
    the source's ``top_terms`` terms that stand out most against its language. Equal values
    are in order of the item.

    Nulls in any of the three columns count as ''. Repeated rows count each. A source
    without kept terms has its pairs; a language without any has pairs of value 0. An empty
    table gives no rows. Of other columns, whatever their names, none is read.
    """
    read = documents.select(*(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
        for name, c in (("lang", language_column), ("source", source_column), ("text", text_column))
    ))
    counted = read.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    # The empty term stands for the source itself; each source has it once.
    kept = by_source.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"),
        (F.min("source").over(term) == F.col("source")).alias("first"),
    ).where((F.col("term") == "") | (F.col("lang_docs") >= least_documents))
    kept = stored(kept.drop("lang_docs"), "source_terms")

    is_term = F.col("term") != ""
    sources = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if(is_term).alias("used"))
    languages = kept.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_if(is_term & F.col("first")).alias("terms")
    )
    sources = sources.join(languages, "lang").select(
        "lang", "source", "used", "terms", (F.col("n") + 2 * F.col("terms")).alias("size"),
        (F.col("lang_total") + 2 * F.col("terms")).alias("lang_size"),
    )
    # Without terms there is no share; such pairs get 0 in the end.
    sources = stored(sources.withColumn("unused", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("size")))), "sources")

    shares = kept.where(is_term).join(broadcast_if_small(sources), ["lang", "source"]).withColumn(
        "p", _share(F.col("n"), F.col("size"))
    )
    standing_out = shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_size"))).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value")
    )
    pairs = _pair_sums(shares.select("lang", "source", "term", "p", "unused"), sources)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return pairs.withColumn("rank", rank).unionByName(
        standing_out.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    )


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, size: Column) -> Column:
    """``1 + floor(10**9 * (count + 2) / size)`` by long division, which keeps within 64 bits."""
    left, share = count + 2, F.lit(0).cast("long")
    for _ in range(SCALE):
        share = share * 1000 + _div(left * 1000, size)
        left = (left * 1000) % size
    return share + 1


def _apart(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def _pair_sums(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, source, other, value``: distances of two sources summed over all terms of the language.

    Few terms occur in both sources, so the sum starts from each source's terms against the
    other's share of an unused term, which depends on the share alone, and is set right for
    the terms that both use.
    """
    other = sources.select("lang", F.col("source").alias("other"), F.col("unused").alias("other_unused"), F.col("used").alias("other_used"))
    pairs = broadcast_if_small(sources).join(other, "lang").where("source <> other")
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    one_sided = alike.join(broadcast_if_small(other), "lang").where("source <> other").groupBy("lang", "source", "other").agg(
        F.sum(F.col("n") * _apart(F.col("p"), F.col("other_unused"))).alias("one_sided")
    )
    theirs = shares.select(
        "lang", "term", F.col("source").alias("other"), F.col("p").alias("other_p"), F.col("unused").alias("other_unused")
    )
    p, q, no_p, no_q = (F.col(c) for c in ("p", "other_p", "unused", "other_unused"))
    both = shares.join(theirs, ["lang", "term"]).where("source < other").groupBy("lang", "source", "other").agg(
        F.sum(_apart(p, q) - _apart(p, no_q) - _apart(no_p, q) + _apart(no_p, no_q)).alias("both")
    )
    turned = [F.col("other").alias("source"), F.col("source").alias("other")]
    both = both.unionByName(both.select("lang", *turned, "both"))
    reverse = one_sided.select("lang", *turned, F.col("one_sided").alias("reverse"))
    nobody = (F.col("terms") - F.col("used") - F.col("other_used")) * _apart(no_p, no_q)
    key = ["lang", "source", "other"]
    parts = [F.coalesce(c, F.lit(0)) for c in ("one_sided", "reverse", "both")] + [F.coalesce(nobody, F.lit(0))]
    return pairs.join(one_sided, key, "left").join(reverse, key, "left").join(both, key, "left").select(
        *key, sum(parts[1:], parts[0]).alias("value")
    )


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by 64-bit ``words``, the first of them the most significant."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        differing = int(np.bitwise_or.reduce(word) ^ np.bitwise_and.reduce(word)) if len(word) else 0
        for shift in range(0, 64, 16):
            if differing >> shift & 0xFFFF:
                digit = (word >> np.uint64(shift)).astype(np.uint16)
                order = order[np.argsort(digit[order], kind="stable")]  # numpy sorts 16-bit integers by radix
    return order


def _buckets(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Terms of similar length and what they are sorted by: 64-bit words, or bytes for long ones."""
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))  # the 8 bytes from each place on
    for least, most in ((1, 8), (9, 16)):
        own = np.flatnonzero((lengths >= least) & (lengths <= most))
        words = [
            eight[starts[own] + at].astype(np.uint64) & _FILLED[np.clip(lengths[own] - at, 0, 8)]
            for at in range(0, most, 8)
        ]
        yield own, words
    width = 16
    while (lengths > width).any():
        own = np.flatnonzero((lengths > width) & (lengths <= 2 * width))
        width *= 2
        letters = np.zeros((len(own), width), np.uint8)
        for row, (start, length) in enumerate(zip(starts[own].tolist(), lengths[own].tolist())):
            letters[row, :length] = data[start : start + length]
        yield own, [letters.view(f"S{width}")[:, 0]]


def _counted(group: np.ndarray, text: np.ndarray, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each distinct (group, key): a row that has it, its rows and its texts. Rows are in order of the text."""
    if keys[0].dtype.kind == "S":
        order = np.argsort(keys[0], kind="stable")
        order = order[np.argsort(group[order], kind="stable")]
    else:
        order = radix_order([group.astype(np.uint64), *keys])
    fresh = np.ones(len(order), bool)
    fresh[1:] = False
    for key in (group, *keys):
        ordered = key[order]
        fresh[1:] |= ordered[1:] != ordered[:-1]
    text = text[order]
    new_text = fresh.copy()
    new_text[1:] |= text[1:] != text[:-1]
    first = np.flatnonzero(fresh)
    return order[first], np.diff(np.append(first, len(order))), np.add.reduceat(new_text.astype(np.int64), first)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        groups, group_of = np.unique(pair, return_inverse=True)

        def rows(group: np.ndarray, terms: pa.Array, n: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
            at = groups[group]
            return pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(at // len(source.dictionary))), source.dictionary.take(pa.array(at % len(source.dictionary))),
                    terms, pa.array(n, pa.int64()), pa.array(docs, pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )

        none = np.zeros(len(groups), np.int64)
        yield rows(np.arange(len(groups)), pa.array([""] * len(groups)), none, none)
        for first, last, data, offsets in chunks(batch.column("text"), CHUNK_BYTES):
            starts, ends, counts = word_bounds(data, offsets, _IS_LETTER)
            text = np.repeat(np.arange(first, last), counts)
            data = np.concatenate([_LOWER[data], np.zeros(16, np.uint8)])
            lengths = ends - starts
            for own, keys in _buckets(data, starts, lengths):
                if len(own):
                    row, n, docs = _counted(group_of[text[own]], text[own], keys)
                    row = own[row]
                    yield rows(group_of[text[row]], _strings(data, starts[row], lengths[row]), n, docs)


def _strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The given pieces of UTF-8 bytes as a string column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(
        pa.large_string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]
    ).cast(pa.string())
