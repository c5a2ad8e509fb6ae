"""Reorder texts for training on gaps: the part between two cuts moves to the end, behind markers.

A text becomes ``<P>prefix<S>suffix<M>middle`` or ``<S>suffix<P>prefix<M>middle``. All texts of a batch move at once:
a difference array holds how far the output place of each byte differs from its place in the batch, its running sum
gives every byte's place, and one scatter writes the outputs. The way back reads from the same places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: For each form, the markers in output order, each with the part of the text behind it.
FORMS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}
_STEP = 1 << 20
_SCAN = 1 << 12


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]] if len(texts) else np.zeros(0, np.uint8)
    return data, bounds - bounds[:1]


def _texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _cuts(data: np.ndarray, bounds: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Where the given numbers of code points of each text end, as bytes of the batch. ``points`` has a row for each text."""
    opens = (data & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(np.add.reduceat(opens, np.arange(0, len(data), _SCAN), dtype=np.int64))]) if len(data) else np.zeros(1, np.int64)
    cuts = np.repeat(bounds[:-1, None], points.shape[1], 1)
    for row, column in np.argwhere(points > 0).tolist():
        start = int(bounds[row])
        wanted = before[start // _SCAN] + np.count_nonzero(opens[start // _SCAN * _SCAN:start]) + points[row, column]
        block = int(np.searchsorted(before, wanted, "right")) - 1
        if wanted >= before[-1]:
            cuts[row, column] = len(data)
        else:
            cuts[row, column] = block * _SCAN + np.flatnonzero(opens[block * _SCAN:(block + 1) * _SCAN])[wanted - before[block]]
    return cuts


def _places(starts: np.ndarray, shifts: np.ndarray, size: int):
    """Runs of up to 1 MB of bytes with the place of each, when the bytes from ``starts[k]`` on move by ``shifts[k]``."""
    changes = np.diff(shifts, prepend=0)
    so_far = 0
    for begin in range(0, size, _STEP):
        end = min(size, begin + _STEP)
        a, b = np.searchsorted(starts, [begin, end])
        moves = np.ones(end - begin, np.int64)
        moves[0] = begin + so_far
        np.add.at(moves, starts[a:b] - begin, changes[a:b])
        so_far += int(changes[a:b].sum())
        yield slice(begin, end), np.cumsum(moves)


def _layout(cuts: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the three parts of each text, their places in the output, and the bounds of the outputs.

    ``cuts`` holds the four bounds of the parts of each text. A text whose form is no key of FORMS stays as it is.
    """
    sizes, moved = np.diff(cuts, axis=1), np.isin(forms, list(FORMS))
    bounds = np.concatenate([[0], np.cumsum(sizes.sum(1) + 3 * len(PREFIX) * moved)])
    places = bounds[:-1, None] + np.cumsum(sizes, 1) - sizes
    for form, order in FORMS.items():
        rows = np.flatnonzero(forms == form)
        at = bounds[rows]
        for marker, part in order:
            places[rows, part] = at + len(marker)
            at = places[rows, part] + sizes[rows, part]
    return sizes, places, bounds


def rearranged(texts: pa.Array, forms: np.ndarray, points: np.ndarray) -> pa.Array:
    """Each text in its form, cut after ``points[:, 0]`` and ``points[:, 1]`` code points."""
    data, bounds = _bytes(texts)
    cuts = np.column_stack([bounds[:-1], _cuts(data, bounds, points), bounds[1:]])
    _, places, ends = _layout(cuts, forms)
    out = np.empty(ends[-1], np.uint8)
    for part, place in _places(cuts[:, :3].ravel(), (places - cuts[:, :3]).ravel(), len(data)):
        out[place] = data[part]
    for form, order in FORMS.items():
        for marker, part in order:
            for k, sign in enumerate(marker):
                out[places[forms == form, part] - len(marker) + k] = sign
    return _texts(out, ends)


def put_back(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The texts that ``rearranged`` made the outputs from, found by their markers alone."""
    data, bounds = _bytes(outputs)
    found = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & np.isin(data[1:-1], list(PREFIX + SUFFIX + MIDDLE)[1::3]))
    rows = np.searchsorted(bounds, found, "right") - 1
    found = found[np.isin(forms, list(FORMS))[rows] & (found + 3 <= bounds[rows + 1])].reshape(-1, 3) + 3
    parts, sizes = np.column_stack([bounds[:-1]] * 3), np.zeros((len(forms), 3), np.int64)
    sizes[:, 0] = np.diff(bounds)
    moved = np.isin(forms, list(FORMS))
    for form, order in FORMS.items():
        inside, mine = forms == form, found[forms[moved] == form]
        for k, (_, part) in enumerate(order):
            parts[inside, part] = mine[:, k]
            sizes[inside, part] = (mine[:, k + 1] - 3 if k < 2 else bounds[1:][inside]) - mine[:, k]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(starts[-1], np.uint8)
    for part, place in _places(starts[:-1], (parts.ravel() - starts[:-1]), len(out)):
        out[part] = data[place]
    return _texts(out, starts[::3])


def with_gaps(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Add ``form``, ``prefix_chars``, ``middle_chars``, ``n`` (code points) and the reordered text, ``output``.

    Both cuts and the form are drawn from a hash of ``seed`` and ``doc_id``, so each run gives the same output. ``form``
    is ``psm``, ``spm``, or ``plain`` for texts that stay as they are: a share of all, and those that are empty or hold a
    marker. Null texts count as empty ones, and rows without a doc_id share one draw. Columns of these names are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    n = F.length(text).cast("long")
    kept = (n == 0) | (draw(2) % 100 >= moved_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        kept |= text.contains(marker.decode())
    one, other = draw(0) % (n + 1), draw(1) % (n + 1)
    forms = F.when(kept, "plain").when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.withColumns({"n": n, "form": forms, "prefix_chars": F.when(~kept, F.least(one, other)),
                            "middle_chars": F.when(~kept, F.greatest(one, other) - F.least(one, other))})

    @F.arrow_udf("string")
    def move(texts: pa.Array, forms: pa.Array, first: pa.Array, middle: pa.Array) -> pa.Array:
        points = np.column_stack([x.fill_null(0).to_numpy(zero_copy_only=False) for x in (first, middle)])
        return rearranged(texts, forms.to_numpy(zero_copy_only=False), np.cumsum(points, 1))
    return cut.withColumn("output", move.asNondeterministic()("text", "form", "prefix_chars", "middle_chars"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text of an output of ``with_gaps``."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return put_back(outputs, forms.to_numpy(zero_copy_only=False))
    return restore(output, form)
