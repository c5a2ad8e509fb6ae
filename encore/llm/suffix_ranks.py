"""Sort the suffixes of a block of text by their first bytes, one bucket of suffixes at a time.

A difference cover is a set of residues such that any two positions come to lie on it after
the same short shift. The substrings that begin on the cover are ranked first. Two suffixes
that agree in their first 32 bytes are then told apart by one comparison of ranks after their common
shift, however long they agree, so memory stays bounded by the block and by one bucket.
"""

from __future__ import annotations

import numpy as np

#: Every difference modulo 32 occurs between two of these residues.
COVER, PERIOD = np.array([0, 1, 2, 3, 7, 11, 19]), 32
_WORD = 8
_BUCKET = 1 << 19

_ON_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
#: The least common shift that brings positions with these two residues onto the cover.
SHIFT = np.array([[next(d for d in range(PERIOD) if _ON_COVER[a + d] and _ON_COVER[b + d]) for b in range(PERIOD)] for a in range(PERIOD)])


def _words(text: np.ndarray, at: np.ndarray, count: int) -> list[np.ndarray]:
    """The next ``count`` groups of eight bytes at each position, as numbers in byte order."""
    view = np.ndarray(len(text) - _WORD + 1, ">u8", text.data, strides=(1,))
    return [view[at + _WORD * k].astype(np.uint64) for k in range(count)]


def _named(columns: list[np.ndarray]) -> np.ndarray:
    """Ranks from 1 of rows given by columns; equal rows have equal ranks."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for c in columns:
        c = c[order]
        new[1:] |= c[1:] != c[:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new) + 1
    return ranks


def cover_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the substrings of ``length`` bytes that begin on the cover, by position; 0 elsewhere.

    ``length`` is a multiple of 32. Ranks of one length give those of twice the length, without reading the text again.
    """
    places = np.flatnonzero(np.tile(_ON_COVER[:PERIOD], len(text) // PERIOD + 1)[:max(0, len(text) - length + 1)])
    ranks = np.zeros(len(text) + length, np.int64)
    ranks[places] = _named(_words(text, places, PERIOD // _WORD))
    have = PERIOD
    while have < length:
        step = min(have, length - have)
        ranks[places] = _named([ranks[places], ranks[places + step]])
        have += step
    return ranks


def repeated_substrings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the substrings of ``length`` bytes at ``starts`` are equal to another of them."""
    inner = (length - PERIOD) // PERIOD * PERIOD
    tail = -(-(length - inner) // _WORD)
    padded = np.concatenate([text, np.zeros(length + _WORD, np.uint8)])
    ranks, found = cover_ranks(padded, inner), np.zeros(len(starts), bool)
    leading = padded[starts].astype(np.int64) << 16 | padded[starts + 1].astype(np.int64) << 8 | padded[starts + 2]
    order = np.argsort(leading, kind="stable")
    leading, a = leading[order], 0
    while a < len(order):
        b = min(len(order), a + _BUCKET)
        b = int(np.searchsorted(leading, leading[b - 1], "right"))
        bucket = order[a:b]
        found[bucket] = _repeated_in_bucket(padded, starts[bucket], ranks, length, tail)
        a = b
    return found


def _repeated_in_bucket(text: np.ndarray, at: np.ndarray, ranks: np.ndarray, length: int, tail: int) -> np.ndarray:
    found = np.zeros(len(at), bool)
    group = _named(_words(text, at, PERIOD // _WORD))
    alive = np.arange(len(at))
    while len(alive):
        order = np.argsort(group, kind="stable")
        alive, group = alive[order], group[order]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(first, len(group)))
        together = np.repeat(sizes > 1, sizes)
        pivot = np.repeat(alive[first + sizes // 2], sizes)[together]
        alive, group = alive[together], group[together]
        x, y = at[alive], at[pivot]
        shift = SHIFT[x % PERIOD, y % PERIOD]
        side = np.sign(ranks[x + shift] - ranks[y + shift])
        ties = np.flatnonzero(side == 0)
        for p, q in zip(*(_words(text, z[ties] + length - _WORD * tail, tail) for z in (x, y)), strict=True):
            side[ties] = np.where(side[ties] == 0, (p > q).astype(np.int64) - (p < q), side[ties])
        same = side == 0
        members = np.bincount(pivot[same], minlength=len(at))
        found[alive[same]] = members[pivot[same]] > 1
        alive, group = alive[~same], 3 * group[~same] + side[~same]
    return found
