"""Which tokens of one tokenizer stand for which of another, within documents and over the whole corpus.

The tokens of a text are the rows of a sparse matrix A over its bytes, those of the other tokenizer of B. The product of
A and B transposed links the tokens whose bytes overlap. Matrices of tokens over groups, the shortest stretches that both
tokenizers cut at the same places, link the tokens that share a group in the same way.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.blocks import blocks, extended, on_first_row, packed, unpacked
from encore.llm.store import stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: How byte-level vocabularies cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No token crosses these places: before a space in front of a letter.
_SAFE = regex.compile(r"(?<=\S) (?=\p{L})")
_PART_CHARS = 1 << 18
_RUN_BYTES = 1 << 20
_BLOCK_BYTES = 3 << 20
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum")
_PAIRS = "array<struct<a: int, b: int, links: long>>"


class Sparse(NamedTuple):
    """A matrix of zeros and ones by rows: the ones of row i are in the columns ``columns[bounds[i]:bounds[i + 1]]``."""

    bounds: np.ndarray
    columns: np.ndarray


def product(left: Sparse, right: Sparse) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns in which ``left`` times ``right`` isn't zero, ordered by row, then column.

    Each one of a row of ``left`` picks a row of ``right``; a row of the product joins the rows picked.
    """
    widths = np.diff(right.bounds)[left.columns]
    ends = np.cumsum(widths)
    rows = np.repeat(np.repeat(np.arange(len(left.bounds) - 1), np.diff(left.bounds)), widths)
    columns = right.columns[np.arange(len(rows)) + np.repeat(right.bounds[left.columns] - ends + widths, widths)]
    width = int(columns.max(initial=0)) + 1
    places = rows * width + columns
    if (places[1:] < places[:-1]).any():
        places.sort()
    places = places[np.diff(places, prepend=-1) > 0]
    return places // width, places % width


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of tokens whose bytes overlap, in runs of about 1 MB of text. Both kinds of tokens cover the same bytes."""
    a = 0
    while a < len(a_ends):
        start = int(a_ends[a - 1]) if a else 0
        last = max(a + 1, int(np.searchsorted(a_ends, start + _RUN_BYTES, "right")))
        end = int(a_ends[last - 1])
        b, b_last = int(np.searchsorted(b_ends, start, "right")), int(np.searchsorted(b_ends, end)) + 1
        held = np.diff(np.clip(b_ends[b:b_last], start, end), prepend=start)
        tokens = Sparse(np.append(start, a_ends[a:last]) - start, np.arange(end - start))
        rows, columns = product(tokens, Sparse(np.arange(end - start + 1), np.repeat(np.arange(b_last - b), held)))
        yield rows + a, columns + b
        a = last


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, counted from 0. A group ends where tokens of both kinds end."""
    ends = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.uint8)
    ends[a_ends] += 1
    ends[b_ends] += 1
    shared_a, shared_b = ends[a_ends] == 2, ends[b_ends] == 2
    return tuple(np.cumsum(shared, dtype=np.int32) - shared for shared in (shared_a, shared_b))


def same_group(a_groups: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of tokens that share a group, for the groups of one text."""
    tokens = np.searchsorted(b_groups, np.arange(int(b_groups[-1]) + 2 if len(b_groups) else 1))
    return product(Sparse(np.arange(len(a_groups) + 1), a_groups), Sparse(tokens, np.arange(len(b_groups))))


def _byte_signs() -> dict[str, int]:
    """The signs that byte-level vocabularies write bytes as: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """A byte-level vocabulary and a SentencePiece model. It travels to executors with the job.

    Both paths default to files in the folder that TOKENIZER_DIR names.
    """

    def __init__(self, byte_path: str | None = None, piece_path: str | None = None):
        folder = os.environ.get("TOKENIZER_DIR", "")
        with open(byte_path or os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as file:
            read = json.load(file)
        signs, special = _byte_signs(), {t["content"] for t in read["added_tokens"]}
        self.ranks = {bytes(signs[s] for s in token): i for token, i in read["model"]["vocab"].items() if token not in special}
        with open(piece_path or os.path.join(folder, PIECE_TOKENIZER), "rb") as file:
            self.model = file.read()
        self._loaded = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_loaded": None}

    def _load(self) -> tuple:
        if self._loaded is None:
            encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})
            model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
            a_sizes, b_sizes = np.zeros(max(self.ranks.values()) + 1, np.int32), np.array([len(t) for t in b], np.int32)
            a_sizes[list(self.ranks.values())] = [len(t) for t in self.ranks]
            splits = not any(regex.search(r"[^▁]▁", p) for p in pieces)
            self._loaded = encoding.encode_to_numpy, model.encode, b, (a_sizes, b_sizes), splits
        return self._loaded

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes each id of either vocabulary stands for."""
        return self._load()[3]

    def ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the text the tokens of either side end."""
        return tuple(np.cumsum(size[ids], dtype=np.int32) for size, ids in zip(self.sizes(), (a, b), strict=True))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by both, of the text with a space before it; none if the pieces don't add up to that.

        Byte-level tokens always do.
        """
        byte_ids, piece_ids, b_bytes, _, splits = self._load()
        none, text, start, found = np.zeros(0, np.int32), f" {text}", 0, []
        while start < len(text) > 1:
            cut = _SAFE.search(text, start + _PART_CHARS) if splits else None
            part = text[start:cut.start() if cut else len(text)]
            b = piece_ids(part[1:])
            if b"".join(map(b_bytes.__getitem__, b)) != part.encode():
                return none, none
            found.append((byte_ids(part).astype(np.int32), np.array(b, np.int32)))
            start += len(part)
        return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (none, none)


def _squeezed(ids: np.ndarray) -> bytes:
    return pa.Codec("zstd", 3).compress(ids.tobytes(), asbytes=True)


def _ids(squeezed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(squeezed, 4 * n), np.int32)


@functools.cache
def _names(size: int) -> np.ndarray:
    """The digits of each id below ``size``, filled up with zero bytes, and room for a sign."""
    return np.array([f"{i}" for i in range(size)], f"S{len(str(size)) + 1}").view(np.uint8).reshape(size, -1)


def _group_texts(ids: tuple, in_groups: tuple, bounds: tuple, sizes: tuple) -> pa.Array:
    """For each text its ids, group by group, as ``a1,a2|b1;a3|b2``."""
    n_texts, width = len(bounds[0]) - 1, max(_names(len(s)).shape[1] for s in sizes)
    signs = np.zeros((sum(map(len, ids)), width), np.uint8)
    for side, (own, other, last) in enumerate(((*in_groups, b"|"), (*in_groups[::-1], b";"))):
        names = _names(len(sizes[side]))
        before = np.append(0, np.cumsum(np.bincount(other, minlength=int(own.max(initial=-1)) + 1))).astype(np.int32)
        at = np.arange(len(own), dtype=np.int32) + before[own + side]
        signs[at, :names.shape[1]] = names[ids[side]]
        signs[at, -1] = np.where(np.diff(own, append=-1) != 0, last[0], ord(","))
    ends = bounds[0] + bounds[1]
    signs[ends[1:][np.diff(ends) > 0] - 1, -1] = 0
    written = signs != 0
    lengths = np.append(0, np.cumsum(written.sum(1)))[ends]
    return pa.StringArray.from_buffers(n_texts, pa.py_buffer(lengths.astype(np.int32)), pa.py_buffer(signs[written]))


def aligned_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Align the tokens of each document, and say how common its links are in the whole corpus.

    Returns the documents without their text, with ``groups`` (as ``a1,a2|b1;a3|b2``: the ids of either tokenizer, group
    by group), and with the numbers ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens whose bytes overlap),
    ``n_shared`` (pairs that share a group), ``count_sum`` (over the links: how many links of the corpus join the same two
    ids) and ``n_best`` (links that are the most common ones of their B id, ties included).

    A text has no tokens if it is null or empty, or if the tokens of either side don't add up to it: then all numbers
    are 0 and ``groups`` is empty. Repeated rows count each time. Columns named as the new ones are replaced.
    """
    def links(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return overlaps(*pair.ends(a, b))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in blocks(batches, _BLOCK_BYTES):
            ids = [pair.encode(t.as_py()) for t in part["text"]]
            n_a, n_b = (pa.array([len(x) for x in side], pa.int32()) for side in zip(*ids, strict=True))
            a, b = (np.concatenate(side) for side in zip(*ids, strict=True))
            joined = [a[i].astype(np.int64) << 32 | b[j] for i, j in links(a, b)]
            kinds, often = np.unique(np.concatenate([np.zeros(0, np.int64), *joined]), return_counts=True)
            pairs = pa.StructArray.from_arrays([pa.array((kinds >> 32).astype(np.int32)), pa.array(kinds.astype(np.int32)), pa.array(often)],
                                               ["a", "b", "links"])
            docs = pa.StructArray.from_arrays([part["doc"], n_a, n_b], ["doc", "n_a", "n_b"])
            yield pa.RecordBatch.from_arrays([on_first_row(1, docs), number[:1], pa.array([_squeezed(a)]), pa.array([_squeezed(b)]), on_first_row(1, pairs)],
                                             ["docs", "block", "a", "b", "pairs"])

    def align(block: pa.Table, counts: pa.Table) -> pa.Table:
        docs = block["docs"].combine_chunks().flatten()
        n = [pc.struct_field(docs, c).to_numpy() for c in ("n_a", "n_b")]
        bounds = [np.append(0, np.cumsum(x, dtype=np.int64)) for x in n]
        a, b = (_ids(block[c][0].as_py(), int(x[-1])) for c, x in zip(("a", "b"), bounds, strict=True))
        in_groups = groups(*pair.ends(a, b))
        kinds = counts["a"].to_numpy().astype(np.int64) << 32 | counts["b"].to_numpy()
        order = np.argsort(kinds)
        kinds, often, best = kinds[order], counts["links"].to_numpy()[order], counts["best"].to_numpy()[order]
        sums = np.zeros((3, len(docs)), np.int64)
        for i, j in links(a, b):
            kind, row = np.searchsorted(kinds, a[i].astype(np.int64) << 32 | b[j]), np.searchsorted(bounds[0], i, "right") - 1
            edges = np.flatnonzero(np.diff(row, prepend=-1))
            for k, values in enumerate((np.ones(len(i), np.int64), best[kind].astype(np.int64), often[kind])):
                sums[k, row[edges]] += np.add.reduceat(values, edges)
        last = np.append(in_groups[0], in_groups[0][-1:] + 1 if len(a) else 0)
        shared = np.append(0, np.cumsum(np.bincount(in_groups[1], minlength=1)[in_groups[0]]))
        numbers = [*n, np.diff(last[bounds[0]]), sums[0], np.diff(shared[bounds[0]]), sums[1], sums[2]]
        return pa.table([pc.struct_field(docs, "doc"), _group_texts((a, b), in_groups, bounds, pair.sizes()), *(pa.array(x, pa.int64()) for x in numbers)],
                        ["doc", "groups", *NUMBERS])

    rows = packed(docs, "groups", *NUMBERS)
    each = T.ArrayType(extended(rows.select("doc").schema, "n_a int, n_b int"))
    schema = extended(T.StructType([T.StructField("docs", each)]), f"block long, a binary, b binary, pairs {_PAIRS}")
    tokens = stored(rows.mapInArrow(encode, schema), "token-blocks")
    pairs = tokens.select(F.col("block").alias("asking"), F.inline("pairs"))
    counts = pairs.groupBy("b", "a").agg(F.sum("links").alias("links"))
    ranked = counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))
    answers = pairs.drop("links").join(ranked.hint("merge"), ["b", "a"])
    both = tokens.drop("pairs").groupBy("block").cogroup(answers.groupBy("asking"))
    new = ", ".join(f"{c} long" for c in NUMBERS)
    return unpacked(both.applyInArrow(align, extended(tokens.select(F.col("docs")[0]["doc"].alias("doc")).schema, f"groups string, {new}")))
