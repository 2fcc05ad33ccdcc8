"""Stretches of a text that repeat the same words again and again.

The words of many texts are compressed together into a grammar: frequent neighbours are
replaced by one symbol, round after round (Re-Pair). A repetition that crosses the middle of
a symbol is looked for once, however often the symbol occurs, and then carried over to all
its places. Every repetition crosses the middle of the smallest symbol that holds it, so
none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_WORDS = 200_000  # words of whole texts that share a grammar
PAIRS = 1 << 21  # middles and periods that are tried at a time
LEAST_GAIN = 0.02  # a round of replacements that shortens the texts by less is the last
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def periodic_runs(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    repeats: int = 4,
    least_words: int = 6,
) -> DataFrame:
    """Find and collapse repetitions in every document.

    A run is a stretch of words whose smallest period q (words q apart are the same) fits at
    least ``repeats`` times, of ``least_words`` words or more, which no neighbouring word
    extends. Words are parted by white space, and case counts.

    Returns the document's id, ``runs`` (start, length and period in words, ordered by start
    and period) and ``collapsed``: the text's words joined by single spaces, without those
    that a run repeats after its first period. A null or blank text has no runs and an empty
    ``collapsed``. Repeated rows are handled each, an empty table gives no rows, and other
    columns are not read.

    Stretches are compared by two independent hashes of 31 bits, so a text of a thousand
    words goes wrong with a chance below 1e-9.
    """
    own = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    id_type = own.schema["id"].dataType.simpleString()
    found = own.mapInArrow(
        partial(_collapse, repeats=repeats, least_words=least_words), f"id {id_type}, runs {RUNS}, collapsed string"
    )
    return found.withColumnRenamed("id", id_column)


class _Stretches:
    """Tells how far the words around two places of a sequence are the same."""

    PRIMES = (2**31 - 1, 2**31 - 19)

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in zip(self.PRIMES, (1_103_515_245, 1_812_433_253)):
            powers = np.ones(len(words) + 1, np.int64)
            filled = 1
            while filled < len(powers):
                more = min(filled, len(powers) - filled)
                powers[filled : filled + more] = powers[:more] * pow(base, filled, prime) % prime
                filled += more
            sums = np.zeros(len(words) + 1, np.int64)
            np.cumsum((words + 1) * powers[:-1] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums % prime))

    def same(self, x: np.ndarray, y: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``x`` on are those from ``y`` on (``x`` before ``y``)."""
        equal = np.ones(len(x), bool)
        for prime, powers, sums in self.tables:
            moved = (sums[x + length] - sums[x]) % prime * powers[y - x] % prime
            equal &= moved == (sums[y + length] - sums[y]) % prime
        return equal

    def reach(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """Number of equal words from ``x`` and ``y`` on, or before them, up to ``most``."""
        reach = np.zeros(len(x), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step:
            fits = np.flatnonzero(reach + step <= most)
            at = -reach[fits] - step if back else reach[fits]
            reach[fits[self.same(x[fits] + at, y[fits] + at, step)]] += step
            step >>= 1
        return reach


def _runs_across(
    words: np.ndarray, stretches: _Stretches, nodes: np.ndarray, repeats: int, least_words: int
) -> np.ndarray:
    """Runs inside symbols that cross their middle: symbol, start, end, period in the columns.

    A row of ``nodes`` holds a symbol's start, middle and end. A run covers two periods on
    one side of the middle at least, as it has ``repeats`` > 3 of them, so it shows there.
    """
    found = [np.zeros((0, 4), np.int64)]
    periods = (nodes[:, 2] - nodes[:, 0]) // repeats
    total = np.concatenate([[0], np.cumsum(periods)])
    first = 0
    while first < len(nodes):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIRS, "right")) - 1)
        own = np.repeat(np.arange(first, last), periods[first:last])
        q = np.arange(total[first], total[last]) - total[own] + 1
        first = last
        start, middle, end = nodes[own].T
        # Two periods after the middle, or two before it; both words at the middle belong to the run.
        after = (middle + 2 * q <= end, middle, middle - 1)
        before = (middle - 2 * q >= start, middle - 2 * q, middle - q)
        for fits, x, near in (after, before):
            inside = np.flatnonzero(fits)
            near_words = words[near[inside]] == words[near[inside] + q[inside]]
            inside = inside[near_words & (words[x[inside]] == words[x[inside] + q[inside]])]
            inside = inside[stretches.same(x[inside], x[inside] + q[inside], q[inside])]
            a, step = x[inside], q[inside]
            first_word = a - stretches.reach(a, a + step, a - start[inside], back=True)
            last_word = a + step + stretches.reach(a, a + step, end[inside] - a - step, back=False)
            runs = np.column_stack([own[inside], first_word, last_word, step])
            found.append(runs[last_word - first_word >= np.maximum(repeats * step, least_words)])
    return np.concatenate(found)


def find_runs(words: np.ndarray, text: np.ndarray, repeats: int = 4, least_words: int = 6) -> np.ndarray:
    """Runs of a sequence of word numbers: start, end and period in the columns, in their order.

    ``text`` tells which text a word belongs to; runs do not reach over the edge of one.
    """
    if repeats < 4:
        raise ValueError("repeats must be 4 or more")
    stretches = _Stretches(words)
    symbol, start, end, owner = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1), text
    found = [np.zeros((0, 3), np.int64)]
    next_symbol, compressing = int(words.max(initial=0)) + 1, True
    while True:
        joined = owner[1:] == owner[:-1]
        if not joined.any():
            break
        if compressing:
            left, kind = _frequent_pairs(symbol, joined, next_symbol)
            compressing = len(left) >= LEAST_GAIN * len(symbol)
        if not compressing:  # what is left of each text is joined in pairs, as a balanced tree
            edge = np.flatnonzero(np.append(True, ~joined))
            place = np.arange(len(symbol)) - np.repeat(edge, np.diff(np.append(edge, len(symbol))))
            left = np.flatnonzero(joined & (place[:-1] % 2 == 0))
            kind = np.arange(len(left))
        _, one, kind = np.unique(kind, return_index=True, return_inverse=True)
        one = left[one]
        runs = _runs_across(words, stretches, np.column_stack([start[one], end[one], end[one + 1]]), repeats, least_words)
        if len(runs):
            found.append(_everywhere(words, text, runs, start[one], kind, start[left]))
        symbol[left] = next_symbol + kind
        next_symbol += len(one)
        end[left] = end[left + 1]
        rest = np.ones(len(symbol), bool)
        rest[left + 1] = False
        symbol, start, end, owner = (a[rest] for a in (symbol, start, end, owner))
    # The same stretch also shows with multiples of its period; the smallest counts.
    runs = np.concatenate(found)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _frequent_pairs(symbol: np.ndarray, joined: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbours to replace, without overlaps, and which pair each of them is.

    A pair is replaced where it is more frequent than the pairs that overlap it.
    """
    _, kind, count = np.unique(symbol[:-1] * symbols + symbol[1:], return_inverse=True, return_counts=True)
    weight = np.where(joined & (count[kind] > 1), count[kind] * len(symbol) + kind + 1, 0)
    edge = np.ones(len(weight), bool)
    edge[1:] = weight[1:] != weight[:-1]
    edges = np.flatnonzero(edge)
    place = np.arange(len(weight)) - np.repeat(edges, np.diff(np.append(edges, len(weight))))  # in "a a a a"
    around = np.concatenate([[0], weight, [0]])
    chosen = (weight > 0) & (place % 2 == 0) & (weight >= around[:-2]) & (weight >= around[2:])
    left = np.flatnonzero(chosen)
    return left, kind[left]


def _everywhere(
    words: np.ndarray, text: np.ndarray, runs: np.ndarray, first_start: np.ndarray, kind: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Carry runs over to all places of their symbols, where no neighbouring word extends them."""
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(len(first_start) + 1))
    times = np.diff(bounds)[runs[:, 0]]
    row = np.repeat(np.arange(len(runs)), times)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    node, start, end, period = runs[row].T
    moved = starts[order[bounds[node] + nth]] - first_start[node]
    start, end = start + moved, end + moved
    before, after = np.maximum(start - 1, 0), np.minimum(end, len(words) - 1)
    longer = (start > 0) & (text[before] == text[start]) & (words[before] == words[before + period])
    longer |= (end < len(words)) & (text[after] == text[start]) & (words[after] == words[after - period])
    return np.column_stack([start, end, period])[~longer]


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[list[bytes]]]]:
    """Words of whole texts, about ``CHUNK_WORDS`` at a time, and the first text's row."""
    first, split, size = 0, [], 0
    for row, text in enumerate(texts.cast(pa.large_binary())):
        split.append(text.as_py().split())  # at the six ASCII white-space characters
        size += len(split[-1])
        if size >= CHUNK_WORDS:
            yield first, split
            first, split, size = row + 1, [], 0
    if split:
        yield first, split


def _collapse(batches: Iterator[pa.RecordBatch], repeats: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in _chunks(batch.column("text")):
            number: dict[bytes, int] = {}
            words = np.array([number.setdefault(w, len(number)) for words in texts for w in words], np.int64)
            counts = np.array([len(t) for t in texts], np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            text = np.repeat(np.arange(len(texts)), counts)
            runs = find_runs(words, text, repeats, least_words)
            own = text[runs[:, 0]]
            edges = np.searchsorted(own, np.arange(len(texts) + 1)).astype(np.int32)
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 1], -1)
            kept = np.cumsum(repeated) == 0
            collapsed = []
            for row, mine in enumerate(texts):
                if edges[row] < edges[row + 1]:
                    mine = [w for w, keep in zip(mine, kept[offsets[row] : offsets[row + 1]].tolist()) if keep]
                collapsed.append(b" ".join(mine))
            fields = [runs[:, 0] - offsets[own], runs[:, 1] - runs[:, 0], runs[:, 2]]
            runs_column = pa.ListArray.from_arrays(
                pa.array(edges), pa.StructArray.from_arrays(list(map(pa.array, fields)), ["start", "length", "period"])
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, len(texts)), runs_column, pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "runs", "collapsed"],
            )
