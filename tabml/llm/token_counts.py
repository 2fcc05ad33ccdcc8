"""Exact token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks. Two neighbouring chunks are joined where
both end a token at white space: no token of such a tokenizer reaches over white space,
so what stands before can't change the tokens after it. Where an overlap has no such
place, it is widened until it has one or the two chunks are one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabml.llm.encoding import MOST_WORDS, load_tokenizer

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
ROWS = 500
BLANKS = " \t\n\r\v\f"


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Bytes and tokens of each text for a tokenizer that drops white space.

    ``tokenizer_file`` is a file of the ``tokenizers`` library. Special strings inside
    texts count as the special tokens, none are added, and nothing is cut off. Returns one
    row for each document: the id, ``n_bytes`` and ``n_tokens``. Null and empty texts have
    none of either. Repeated rows are counted each; an empty table gives no rows.

    Texts up to ``chunk_chars`` characters are counted word by word with a memory of the
    words seen before, longer ones in overlapping chunks.
    """
    own = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    counted = own.mapInArrow(
        partial(_count, tokenizer_file=tokenizer_file, chunk_chars=chunk_chars),
        f"id {own.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long",
    )
    return counted.withColumnRenamed("id", id_column)


def count_long(tokenizer: Tokenizer, text: str, chunk: int, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of a text by encoding overlapping chunks of about ``chunk`` characters."""
    total, start, end = 0, 0, min(chunk, len(text))
    offsets = tokenizer.encode(text[:end], add_special_tokens=False).offsets
    while end < len(text):
        joined = None
        width = overlap
        while joined is None:
            back = max(start, end - width)
            next_end = min(back + max(chunk, 2 * width), len(text))
            following = [(a + back, b + back) for a, b in tokenizer.encode(text[back:next_end], add_special_tokens=False).offsets]
            if back == start:
                joined = start  # the new chunk holds the old one whole
            else:
                joined = _boundary(text, offsets, following, back, end)
            width *= 4
        total += sum(a < joined for a, _ in offsets)
        offsets = [(a, b) for a, b in following if a >= joined]
        start, end = joined, next_end
    return total + len(offsets)


def _boundary(text: str, before: list, after: list, low: int, high: int) -> int | None:
    """The last place between ``low`` and ``high`` where both chunks start a token after white space."""
    starts = {a for a, _ in before if low < a < high and text[a - 1] in BLANKS}
    return max((a for a, _ in after if a in starts), default=None)


def _count(batches: Iterator[pa.RecordBatch], tokenizer_file: str, chunk_chars: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(tokenizer_file)
    known: dict[bytes, int] = {}
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            own = batch.slice(at, ROWS)
            texts = own.column("text").to_pylist()
            data = [text.encode() for text in texts]
            short = [raw.split() if len(text) <= chunk_chars else [] for text, raw in zip(texts, data)]
            if len(known) > MOST_WORDS:
                known.clear()
            new = list(set().union(*short) - known.keys())
            encoded = tokenizer.encode_batch_fast([word.decode() for word in new], add_special_tokens=False)
            known.update(zip(new, map(len, encoded)))
            tokens = [
                sum(map(known.__getitem__, parts)) if len(text) <= chunk_chars else count_long(tokenizer, text, chunk_chars)
                for text, parts in zip(texts, short)
            ]
            yield pa.RecordBatch.from_arrays(
                [own.column("id"), pa.array(map(len, data), pa.int64()), pa.array(tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )
