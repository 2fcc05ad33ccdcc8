"""Words and shingle sets of many texts at once, computed on the Arrow buffers of a column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Words and shingles are handled as 64-bit hashes, so no Python object is
made for a word; two different shingles of one pair of texts share a hash with a chance
of about 1e-13 for texts of a thousand words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_U = np.uint64
_LETTERS = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_LETTERS >= 65) & (_LETTERS <= 90), _LETTERS + 32, _LETTERS).astype(np.uint8)
_IS_WORD = ~np.isin(_LETTERS, [32, 9, 10, 11, 12, 13])
_BASE = 0x9E3779B97F4A7C17  # odd and 3 modulo 4
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 8, dtype=_U) * _U(2) + _U(1)
_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=_U)
_LOWER_CODES = _BYTE_CODES[_LOWER]
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column without nulls into runs of whole texts of about ``max_bytes``.

    Yields the first row, the row after the last, the UTF-8 bytes and the offsets of the
    texts in them. A longer text makes a run of its own.
    """
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        own = offsets[first : last + 1].astype(np.int64)
        yield first, last, data[own[0] : own[-1]], own - own[0]
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _IS_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and byte after the last of each word, and the number of words of each text.

    ``letters`` tells for each byte value whether it belongs to words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] |= inside[edges + 1]
    ends[edges - 1] |= inside[edges]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for texts of ``n`` bytes."""
    if len(_powers.get("up", ())) < n:
        n = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n, base, _U)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word with the letters A-Z lower-cased."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_LOWER_CODES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, as sorted hashes, and their offsets.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    starts, ends, counts = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(made)])
    first_word = np.concatenate([[0], np.cumsum(counts)])[:-1]
    position = np.arange(at[-1]) + np.repeat(first_word - at[:-1], made)
    length = np.repeat(np.minimum(counts, size), made)
    total = length.astype(_U)
    padded = np.concatenate([words, np.zeros(size, _U)])
    short = bool((length < size).any())
    for k in range(size):
        part = padded[position + k] * _FACTORS[k % 8] + _U(k // 8)
        total += np.where(length > k, part, _U(0)) if short else part
    total = mixed(total)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        total[a:b].sort()
    fresh = np.ones(len(total), bool)
    fresh[1:] = total[1:] != total[:-1]
    fresh[at[:-1][made > 0]] = True
    kept = np.concatenate([[0], np.cumsum(fresh)])[at]
    return total[fresh], kept
