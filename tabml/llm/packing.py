"""Cutting tokenised documents into training sequences of one length with little padding.

Documents are cut into full windows; what remains of them is combined by minimum bin
slack: a dynamic program over the multiset of remaining lengths, held as the bits of one
integer, finds the sum closest to a full window, and its steps read backwards tell how
many pieces of each length make it up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.encoding import TextEncoder

POOL = 4096  # remainders that a task gathers before it fills windows with them
ROWS = 1000  # pieces in a batch
LEAST_FILL = 15 / 16  # a sequence that would be emptier is cut into powers of two

PIECES = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens (a power of two).

    A document is its text's tokens and then ``end_id``; a null text is empty. Returns one
    row for each piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (the tokens as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in its sequence).
    Every token is in one piece, and the pieces of a sequence follow each other without a
    gap. Sequences are to be padded to ``length`` unless their length is a power of two.

    Each task packs its own documents, so nothing is shuffled, and a task that is repeated
    packs them the same way. Repeated rows are packed each; an empty table gives no rows.
    """
    own = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = own.schema["id"].dataType.simpleString()
    packed = own.mapInArrow(
        partial(_pack, tokenizer_file=tokenizer_file, length=length, end_id=end_id), f"id {id_type}, {PIECES}"
    )
    return packed.withColumnRenamed("id", id_column)


def fullest_window(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from the multiset ``counts`` (length to count) with the largest sum up to ``room``.

    Bit ``s`` of an integer tells whether a sum ``s`` can be made. A length's count is
    taken in doubling portions, so that all its multiples can be reached in few steps.
    """
    reach, most = 1, (1 << (room + 1)) - 1
    steps = []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, portion = min(counts[size], room // size), 1
        while left:
            portion = min(portion, left)
            steps.append((reach, size, portion))
            reach |= reach << (size * portion) & most
            left -= portion
            portion *= 2
        if reach >> room:
            break
    total = reach.bit_length() - 1
    chosen = []
    for before, size, portion in reversed(steps):
        if not before >> total & 1:
            chosen += [size] * portion
            total -= size * portion
    return chosen


class _Windows:
    """Sequences of one task: full windows at once, remainders when enough are gathered."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.pool: dict[int, list[tuple]] = defaultdict(list)
        self.waiting = 0
        self.pieces: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> None:
        full = len(ids) // self.length * self.length
        for start in range(0, full, self.length):
            self._close([(key, start, ids[start : start + self.length], len(ids))])
        if full < len(ids):
            self.pool[len(ids) - full].append((key, full, ids[full:].copy(), len(ids)))
            self.waiting += 1

    def _close(self, pieces: list[tuple]) -> None:
        at = accumulate((len(p[2]) for p in pieces), initial=0)
        self.pieces += [(*piece, self.sequence, offset) for piece, offset in zip(pieces, at)]
        self.sequence += 1

    def _next_window(self) -> list[tuple]:
        largest = max(self.pool)
        counts = {size: len(some) for size, some in self.pool.items()}
        counts[largest] -= 1
        sizes = [largest, *fullest_window(counts, self.length - largest)]
        window = []
        for size in sizes:
            window.append(self.pool[size].pop())
            if not self.pool[size]:
                del self.pool[size]
        self.waiting -= len(window)
        return window

    def pack(self, keep: int) -> None:
        """Fill windows until at most ``keep`` remainders wait."""
        while self.waiting > keep:
            window = self._next_window()
            filled = sum(len(p[2]) for p in window)
            while window and filled < self.length * LEAST_FILL:
                # Cut off a sequence of the largest power of two: it needs no padding.
                room = 1 << (filled.bit_length() - 1)
                filled -= room
                head = []
                while room:
                    key, start, ids, total = window.pop(0)
                    head.append((key, start, ids[:room], total))
                    if len(ids) > room:
                        window.insert(0, (key, start + room, ids[room:], total))
                    room -= len(head[-1][2])
                self._close(head)
            if window:
                self._close(window)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder.of(tokenizer_file)
    windows = _Windows(length, TaskContext.get().partitionId() << 36)
    kind = None
    for batch in batches:
        kind = batch.schema.field("id").type
        keys = batch.column("id").to_pylist()
        for first, texts in encoder.runs(batch.column("text")):
            for row, text in enumerate(texts, first):
                windows.add(keys[row], encoder.encode(text, end_id))
            if windows.waiting > POOL:
                windows.pack(POOL // 2)
            yield from _batches(windows, kind)
    if kind is not None:
        windows.pack(0)
        yield from _batches(windows, kind)


def _batches(windows: _Windows, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    pieces, windows.pieces = windows.pieces, []
    for at in range(0, len(pieces), ROWS):
        keys, starts, ids, totals, sequences, offsets = zip(*pieces[at : at + ROWS])
        long = partial(pa.array, type=pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, kind), long(starts), long([len(x) for x in ids]),
                pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                long(totals), long(sequences), long(offsets),
            ],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )
