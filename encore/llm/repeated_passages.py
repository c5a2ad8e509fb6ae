"""Cut out passages that occur elsewhere in the corpus, by sorting suffixes.

Only text that can be repeated is sorted. Each string of 400 bytes chooses the smallest hash among its
substrings of 64 bytes as its anchor; equal strings choose alike. Strings in a row with one anchor form a
stretch. A stretch whose anchor occurs once holds nothing repeated, and stretches equal to
another are repeated as a whole. The rest meets by anchor, in blocks whose suffixes are then sorted
(see ``suffix_ranks``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.store import stored
from encore.llm.suffix_ranks import repeated_substrings
from encore.llm.textbytes import prefix_hashes, span_hashes, text_slices

_ANCHOR = 64
_SEGMENT = 1 << 20
_PLACE_BITS = np.uint64(21)
_STRETCHES = "doc_id long, content long, anchor long, inner long, start int, n int"


def _anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of ``data``: anchor hash, hash of the stretch's text, first start and number of starts."""
    sums = prefix_hashes(data)
    places = np.arange(len(data) - _ANCHOR + 1)
    hashes = span_hashes(sums, places, places + _ANCHOR)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)
    have, width = 1, length - _ANCHOR + 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    n = np.diff(np.append(start, len(anchor)))
    inner = span_hashes(sums, start, start + n + length - 1) + (anchor[start] - start).astype(np.uint64)
    return hashes[anchor[start]], inner, start, n


def _stretches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, bounds in text_slices(batch):
                found = []
                for k in np.flatnonzero(np.diff(bounds) >= length).tolist():
                    for a in range(int(bounds[k]), int(bounds[k + 1]) - length + 1, _SEGMENT):
                        anchor, inner, start, n = _anchored(data[a:min(int(bounds[k + 1]), a + _SEGMENT + length - 1)], length)
                        found.append((np.full(len(n), row + k), anchor.view(np.int64), inner.view(np.int64), start + a - bounds[k], n))
                if found:
                    of, anchor, inner, start, n = map(np.concatenate, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)), pa.array(anchor), pa.array(inner),
                        pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["doc_id", "content", "anchor", "inner", "start", "n"])
    return stretches


def _sorter(length: int) -> Callable[[pa.Table], pa.Table]:
    def repeated(block: pa.Table) -> pa.Table:
        """Runs of starts whose string occurs more than once among the stretches of a block."""
        texts = block.column("passage").combine_chunks()
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)
        n = block.column("n").to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        found = repeated_substrings(data, bounds[owner] + offset, length) & (block.column("copies").to_numpy()[owner] == 1)
        opens = found & ~np.concatenate([[False], found[:-1] & (owner[1:] == owner[:-1])])
        first, run = np.flatnonzero(opens), np.bincount(np.cumsum(opens)[found] - 1)
        rows = block.take(pa.array(owner[first]))
        return pa.table({"doc_id": rows["doc_id"], "content": rows["content"],
                         "start": pa.array((rows["start"].to_numpy() + offset[first]).astype(np.int32)), "n": pa.array(run.astype(np.int32))})
    return repeated


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["content"] == b["content"])


def repeated_runs(docs: DataFrame, length: int, block_bytes: int, most_stretches: int) -> DataFrame:
    """(doc_id, content, start, n): runs of n starts, counted in bytes, of repeated strings of ``length`` bytes.

    ``docs`` has (doc_id, content, text). An anchor with more than ``most_stretches`` different stretches does not
    enter a block: its strings are counted one by one, by their hash of 128 bits.
    """
    stretches = stored(docs.mapInArrow(_stretches(length), _STRETCHES), "stretches")
    first = F.min_by(F.struct("doc_id", "content", "start", "n"), F.struct("doc_id", "content", "start")).alias("first")
    different = stretches.groupBy("anchor", "inner").agg(F.count(F.lit(1)).alias("copies"), first)
    different = stored(different, "different")
    copied = stretches.join(different.where("copies > 1").select("anchor", "inner"), ["anchor", "inner"], "left_semi")
    often = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unclear = different.join(often, "anchor").select("anchor", "kinds", "copies", "first.*")

    lists = unclear.groupBy("doc_id", "content").agg(F.collect_list(F.struct("anchor", "kinds", "copies", "start", "n")).alias("x"))
    raw = docs.withColumn("raw", F.encode("text", "utf-8"))
    passages = raw.join(lists.hint("merge"), _same(raw, lists)).select(lists["doc_id"], lists["content"], "raw", F.explode("x").alias("x"))
    passages = stored(passages.select("doc_id", "content", "x.*", F.substring("raw", F.col("x.start") + 1, F.col("x.n") + length - 1).alias("passage")), "passages")
    total = passages.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    usual = passages.where(F.col("kinds") <= most_stretches).withColumn("block", F.pmod("anchor", F.lit(total // block_bytes + 1)))
    sorted_runs = usual.groupBy("block").applyInArrow(_sorter(length), "doc_id long, content long, start int, n int")

    hashes = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.md5(F.substring("passage", k + 1, F.lit(length))))
    single = passages.where(F.col("kinds") > most_stretches).select("doc_id", "content", "copies", "start", F.posexplode(hashes).alias("at", "hash"))
    counted = single.groupBy("hash").agg(F.count(F.lit(1)).alias("c")).where("c > 1")
    hot_runs = single.where("copies = 1").join(counted, "hash", "left_semi").select(
        "doc_id", "content", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("n"))
    return copied.select("doc_id", "content", "start", "n").unionByName(sorted_runs).unionByName(hot_runs)


def _cut(length: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    @F.arrow_udf("n_removed long, n_spans long, kept_sha256 string, spans array<struct<start: int, end: int>>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, runs.to_pylist(), strict=True):
            raw, spans = text.as_buffer().to_pybytes() if text.is_valid else b"", []
            for start, n in sorted((r["start"], r["n"]) for r in found or ()):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], start + n + length - 1)
                else:
                    spans.append({"start": start, "end": start + n + length - 1})
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(raw)]
            kept = hashlib.sha256()
            for a, b in zip(edges[::2], edges[1::2], strict=True):
                kept.update(memoryview(raw)[a:b])
            out.append({"n_removed": sum(s["end"] - s["start"] for s in spans), "n_spans": len(spans), "kept_sha256": kept.hexdigest(), "spans": spans})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
                                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
    return cut


def without_repeated_passages(docs: DataFrame, length: int = 400, block_bytes: int = 8 << 20, most_stretches: int = 10_000) -> DataFrame:
    """For documents (doc_id, text), the bytes that no string of ``length`` bytes found elsewhere covers.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans). ``spans`` are the maximal removed runs of UTF-8
    bytes [start, end). Strings are judged on the whole input, also within one document, but never across
    documents. A null text counts as empty. Rows equal in doc_id and text are copies of each other.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_runs(docs, length, block_bytes, most_stretches).groupBy("doc_id", "content").agg(
        F.collect_list(F.struct("start", "n")).alias("runs"))
    cut = docs.join(found.hint("merge"), _same(docs, found), "left").select(
        docs["doc_id"], F.octet_length("text").cast("long").alias("n_bytes"), _cut(length)(F.encode("text", "utf-8"), "runs").alias("x"))
    return cut.select("doc_id", "n_bytes", "x.*")
