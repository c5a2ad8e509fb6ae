"""Remove lines that many documents share, such as menus, notices and licence headers.

An index says in how many documents a line stands. It is cut into shards, each a minimal perfect hash with two compact
arrays, fingerprints and counts. Blocks of documents probe the shards with the hashes of their distinct lines, so
neither the lines themselves nor a row for each line of each document are joined.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import perfect_hash
from encore.llm.blocks import blocks, extended, on_first_row, packed, unpacked
from encore.llm.store import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHARD_LINES = 1 << 19
_LINES = "array<struct<low: long, high: long, documents: long>>"
_INDEX = "shard long, sizes array<long>, slots binary, fingerprints binary, counts binary"


def line_key(line: bytes) -> bytes:
    """Lines with equal keys count as one: white space at both ends and the case of A-Z don't matter."""
    return line.strip(WHITE_SPACE).lower()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the blocks, and put the hashes of a block's lines in its first row, with how many of its documents hold each."""
    for number, docs in blocks(batches):
        found = Counter()
        for text in docs["text"].cast(pa.large_binary()):
            found.update({line_key(line) for line in text.as_py().split(b"\n")} - {b""})
        keys = np.frombuffer(b"".join(map(_digest, found)), np.int64).reshape(-1, 2)
        lines = pa.StructArray.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(found.values()), pa.int64())],
                                           ["low", "high", "documents"])
        yield pa.RecordBatch.from_arrays([docs["doc"], docs["text"], number, on_first_row(len(docs), lines)], ["doc", "text", "block", "lines"])


def _keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() for c in ("low", "high")]).view(np.uint64)


def _indexed(lines: pa.Table) -> pa.Table:
    """One shard: the hash, and by place each line's fingerprint and number of documents."""
    keys = _keys(lines)
    sizes, slots = perfect_hash.build(keys)
    order = np.argsort(perfect_hash.places(sizes, slots, keys))
    counts = np.minimum(lines["documents"].to_numpy()[order], 2**32 - 1).astype(np.uint32)
    return pa.table({"shard": lines["shard"][:1], "sizes": [sizes.tolist()], "slots": [slots.tobytes()],
                     "fingerprints": [keys[order, 1].tobytes()], "counts": [counts.tobytes()]})


def documents_with(index: pa.Table, keys: np.ndarray) -> np.ndarray:
    """How many documents hold each line, by one shard of the index; 1 for lines that it doesn't have."""
    held = np.ones(len(keys), np.int64)
    for shard in index.to_pylist():
        place = perfect_hash.places(np.array(shard["sizes"]), np.frombuffer(shard["slots"], np.uint8), keys)
        known = np.flatnonzero(place >= 0)
        known = known[np.frombuffer(shard["fingerprints"], np.uint64)[place[known]] == keys[known, 1]]
        held[known] = np.frombuffer(shard["counts"], np.uint32)[place[known]]
    return held


def without_common_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """Drop all lines, in every document, that stand in at least ``min_documents`` documents.

    Returns the documents with what is left as ``text``, and with ``n_lines`` (before) and ``n_dropped``. Lines end at
    ``\\n``; those of white space alone always stay. A null text becomes an empty one, which has one line. Each row
    counts as a document, repeated ones too. Columns named as the new ones are replaced.

    Lines are told apart by hashes of 128 bits.
    """
    rows = packed(docs, "n_lines", "n_dropped")
    kept = stored(rows.mapInArrow(_in_blocks, extended(rows.schema, f"block long, lines {_LINES}")), "line-blocks")
    shards = (kept.agg(F.sum(F.size("lines"))).first()[0] or 0) // SHARD_LINES + 1
    lines = kept.select("block", F.inline("lines")).withColumn("shard", F.pmod("low", F.lit(shards)))
    repeated = lines.groupBy("shard", "low", "high").agg(F.sum("documents").alias("documents")).where("documents > 1")
    index = repeated.groupBy("shard").applyInArrow(_indexed, _INDEX)

    def probe(asked: pa.Table, shard: pa.Table) -> pa.Table:
        return asked.select(["block", "low", "high"]).filter(pa.array(documents_with(shard, _keys(asked)) >= min_documents))

    def drop(docs: pa.Table, common: pa.Table) -> pa.Table:
        gone, known = {k.tobytes() for k in _keys(common)}, {b"": False}
        texts, n_lines, n_dropped = [], [], []
        for text in docs["text"].cast(pa.large_binary()):
            lines, left = text.as_py().split(b"\n"), []
            for line in lines:
                key = line_key(line)
                if key not in known:
                    known[key] = _digest(key) in gone
                if not known[key]:
                    left.append(line)
            texts.append(b"\n".join(left))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
        return pa.table({"doc": docs["doc"], "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())})

    common = lines.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(probe, "block long, low long, high long")
    texts = kept.drop("lines").groupBy("block").cogroup(common.groupBy("block"))
    return unpacked(texts.applyInArrow(drop, extended(kept.select("doc", "text").schema, "n_lines long, n_dropped long")))
