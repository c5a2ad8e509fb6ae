"""Vectorised views of text: UTF-8 bytes, words and word shingles of Arrow batches.

Words are maximal runs of characters other than space and ``\\t\\n\\v\\f\\r``; A-Z are
lower-cased before hashing. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_SLICE_BYTES = 1 << 18

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3], np.uint64)


def powers(n: int, _kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if _kept.get("n", 0) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _kept[name] = np.multiply.accumulate(steps)
        _kept["n"] = n
    return _kept["up"][:n], _kept["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows of about 256 kB: (first row, end row, bytes, bounds of each row's bytes).

    A null text counts as an empty one.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _SLICE_BYTES, "right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums that give the hash of any substring by one subtraction (see ``span_hashes``)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each row's first word (with the total at the end)."""
    padded = np.zeros(len(data) + 2, bool)
    np.logical_not(SEPARATOR[data], out=padded[1:-1])
    opens, closes = padded[1:-1] & ~padded[:-2], padded[1:-1] & ~padded[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = padded[edges + 1]
    closes[edges - 1] = padded[edges]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds)


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each row, as sorted hashes, and the bounds of each row's share.

    A row of one to four words has one shingle, the whole sequence.
    """
    starts, ends, first = words(data, bounds)
    hashes = span_hashes(prefix_hashes(LOWER[data]), starts, ends)
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    windows = sum(padded[k:k + len(hashes)] * _PLACE[k] for k in range(SHINGLE_WORDS)) + np.uint64(SHINGLE_WORDS)
    windows = mixed(windows) if len(hashes) else hashes
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            ordered = np.sort(windows[a:b - SHINGLE_WORDS + 1])
            sets.append(ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])])
        elif b > a:
            sets.append(mixed((hashes[a:b] * _PLACE[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(hashes[:0])
    sizes = np.cumsum([0, *map(len, sets)])
    return np.concatenate([hashes[:0], *sets]), sizes
