"""Token counts that follow edits without encoding a document again.

A document is cut into segments at places where no token can cross, whatever the text around. Their token counts
are the leaves of a tree of sums. An edit re-encodes the segments it touches, and a neighbour where the
cut between them is no longer safe; then only the sums above these leaves change.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
#: How byte-level vocabularies cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 1024
_SAFE = regex.compile(r"(?<=\S) (?=\p{L})")
_TREE = "struct<chars: array<int>, sums: array<long>>"


class Encoder:
    """Counts tokens with a vocabulary of byte ranks. It travels to executors with the job."""

    def __init__(self, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = None

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_encoding": None}

    def count(self, text: str) -> int:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return len(self._encoding.encode_ordinary(text))


def segments(text: str) -> list[str]:
    """Cut ``text`` at safe places, about every SEGMENT_CHARS characters."""
    parts, start = [], 0
    while start < len(text):
        cut = _SAFE.search(text, start + SEGMENT_CHARS)
        end = cut.start() if cut else len(text)
        parts.append(text[start:end])
        start = end
    return parts


def summed(leaves: list[int]) -> list[int]:
    """A tree of sums over a power of two of leaves: node k has the children 2k and 2k + 1, and node 1 is the total."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for k in range(width - 1, 0, -1):
        sums[k] = sums[2 * k] + sums[2 * k + 1]
    return sums


def replaced(text: str, chars: list[int], sums: list[int], start: int, end: int, new: str, encoder: Encoder) -> tuple[str, list[int], list[int], int]:
    """Put ``new`` in place of text[start:end]; also returns how many characters were encoded again.

    Positions outside the text are moved to its nearest end.
    """
    start = min(max(0, start), len(text))
    end = min(max(start, end), len(text))
    after, bounds = text[:start] + new + text[end:], [0]
    for n in chars:
        bounds.append(bounds[-1] + n)
    grown = len(after) - len(text)
    first = max([0, *(k for k in range(len(chars)) if bounds[k] < start)])
    last = min([len(chars), *(k for k in range(1, len(chars) + 1) if bounds[k] > end)])
    while first > 0 and not _SAFE.match(after, bounds[first]):
        first -= 1
    while last < len(chars) and not _SAFE.match(after, bounds[last] + grown):
        last += 1
    region = after[bounds[first]:bounds[last] + grown]
    parts = segments(region)
    counts, width = [encoder.count(p) for p in parts], len(sums) // 2
    if len(parts) == last - first:
        for k, n in enumerate(counts, width + first):
            change = n - sums[k]
            while k:
                sums[k] += change
                k //= 2
    else:
        sums = summed(sums[width:width + first] + counts + sums[width + last:width + len(chars)])
    return after, chars[:first] + [len(p) for p in parts] + chars[last:], sums, len(region)


def token_tree(text: Column | str, encoder: Encoder) -> Column:
    """The tree of each text: ``chars`` of its segments and ``sums``, of which sums[1] is the count. Null counts as empty."""

    @F.arrow_udf(_TREE)
    def tree(texts: pa.Array) -> pa.Array:
        cut = [segments(t or "") for t in texts.to_pylist()]
        return pa.array([{"chars": [len(p) for p in parts], "sums": summed([encoder.count(p) for p in parts])} for parts in cut],
                        pa.struct([("chars", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))]))
    return tree(text)


def edited_tree(text: Column | str, tree: Column | str, edits: Column | str, encoder: Encoder) -> Column:
    """Apply ``edits``, an array of (start, end, text), one after the other: the new ``text``, ``chars`` and ``sums``.

    ``encoded_chars`` is how many characters were encoded again. Null edits change nothing.
    """

    @F.arrow_udf("struct<text: string, chars: array<int>, sums: array<long>, encoded_chars: long>")
    def edited(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        out = []
        for t, node, steps in zip(texts.to_pylist(), trees.to_pylist(), changes.to_pylist(), strict=True):
            t, chars, sums, encoded = t or "", node["chars"], node["sums"], 0
            for step in steps or ():
                t, chars, sums, n = replaced(t, chars, sums, step["start"], step["end"], step["text"] or "", encoder)
                encoded += n
            out.append({"text": t, "chars": chars, "sums": sums, "encoded_chars": encoded})
        return pa.array(out, pa.struct([("text", pa.string()), ("chars", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64())),
                                        ("encoded_chars", pa.int64())]))
    return edited(text, tree, edits)
