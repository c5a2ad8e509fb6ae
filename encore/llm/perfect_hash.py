"""A minimal perfect hash of keys of 128 bits: n keys get the places 0 to n - 1, at about four bits a key.

Each level offers two slots for every key that has no place yet. Keys alone in their slot take it; the others go on
to the next level. The place of a key is the number of taken slots before its own.
"""

from __future__ import annotations

import numpy as np

from encore.llm.textbytes import mixed


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys[:, 0] ^ mixed(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of all levels and their slots as packed bits, for distinct keys, given as pairs of 64-bit numbers."""
    sizes, levels = [], [np.zeros(0, bool)]
    while len(keys):
        sizes.append(2 * len(keys))
        slots = _slots(keys, len(sizes), sizes[-1])
        levels.append(np.bincount(slots, minlength=sizes[-1]) == 1)
        keys = keys[~levels[-1][slots]]
    return np.array(sizes, np.int64), np.packbits(np.concatenate(levels))


def places(sizes: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key. One that the hash was not built for gets any place, or -1."""
    taken = np.unpackbits(bits, count=int(sum(sizes))).astype(bool)
    before = np.cumsum(taken, dtype=np.int32)
    found, rest, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes.tolist(), 1):
        slots = start + _slots(keys[rest], level, size)
        hit = taken[slots]
        found[rest[hit]] = before[slots[hit]] - 1
        rest, start = rest[~hit], start + size
    return found
