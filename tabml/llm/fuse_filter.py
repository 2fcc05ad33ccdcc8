"""Binary fuse filters: small static sets of 64-bit keys that never miss a member.

A key is in the set when the fingerprints at its three slots combine to its own. About one
key in 256 that is not in the set passes too. A filter takes 9 to 10 bits for each key.
"""

from __future__ import annotations

import math

import numpy as np

from tabml.llm.words import mixed

_U = np.uint64
HEADER = 24  # seed, bits of a segment's length and number of first slots, 8 bytes each


def _places(keys: np.ndarray, seed: int, bits: int, first_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Three slots, in neighbouring segments, and the fingerprint of each key."""
    spread = mixed(keys ^ _U(seed))
    within = _U((1 << bits) - 1)
    first = (spread >> _U(32)) * _U(first_slots) >> _U(32)
    second = (first + _U(1 << bits)) ^ (spread >> _U(16) & within)
    third = (first + _U(2 << bits)) ^ (spread & within)
    marks = (mixed(spread) & _U(255)).astype(np.uint8)
    return np.stack([first, second, third]).astype(np.int64), marks


def build_filter(keys: np.ndarray) -> bytes:
    """A filter of the given keys, which may repeat."""
    keys = np.unique(keys.astype(_U))
    size = max(len(keys), 2)
    bits = int(math.log(size) / math.log(3.33) + 2.25)
    slots = size * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(size))
    first_slots = max(1, math.ceil(slots / (1 << bits)) - 2) << bits
    for seed in range(1, 1000):
        places, marks = _places(keys, seed, bits, first_slots)
        rounds = _peel(places, first_slots + (2 << bits))
        if sum(len(key) for key, _ in rounds) == len(keys):
            break
    else:
        raise RuntimeError("no seed gives the keys slots of their own")
    table = np.zeros(first_slots + (2 << bits), np.uint8)
    for key, slot in reversed(rounds):  # a key's own slot is still 0 and no later key changes the others
        one, two, three = table[places[:, key]]
        table[slot] = marks[key] ^ one ^ two ^ three
    return np.array([seed, bits, first_slots], "<u8").tobytes() + table.tobytes()


def _peel(places: np.ndarray, slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Take out keys that have a slot to themselves, round after round: the keys and those slots."""
    number = np.arange(places.shape[1])
    used = np.bincount(places.ravel(), minlength=slots)
    # The sum of the keys at a slot names the key once it is the only one left.
    total = np.bincount(places.ravel(), np.tile(number, 3).astype(float), slots).astype(np.int64)
    alone, rounds = np.flatnonzero(used == 1), []
    while len(alone):
        key, at = np.unique(total[alone], return_index=True)
        rounds.append((key, alone[at]))
        touched = places[:, key].ravel()
        np.subtract.at(used, touched, 1)
        np.subtract.at(total, touched, np.tile(key, 3))
        alone = np.unique(touched[used[touched] == 1])
    return rounds


def may_contain(made: bytes, keys: np.ndarray) -> np.ndarray:
    """Which keys are in the filter, with about one false yes in 256."""
    seed, bits, first_slots = np.frombuffer(made, "<u8", 3).tolist()
    table = np.frombuffer(made, np.uint8, offset=HEADER)
    places, marks = _places(keys.astype(_U), seed, bits, first_slots)
    one, two, three = table[places]
    return one ^ two ^ three == marks
