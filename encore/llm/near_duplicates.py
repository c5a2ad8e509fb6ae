"""Groups of nearly equal documents, found with fast similarity sketches.

A document is the set of its distinct five-word shingles. Its sketch has 128
coordinates. In each round every shingle is hashed to one coordinate with a value that
is larger than all values of earlier rounds, and each coordinate keeps its smallest; later
rounds visit the coordinates in turn, so all of them fill. Two sets agree in a
coordinate with the probability of their Jaccard similarity.

Sketches are cut into 32 bands of four coordinates. Two documents with a similarity of
0.75 share no band with a probability of 5e-6. Documents that share a band meet at the
band's smallest document, its hub, so a band of m documents gives m - 1 rows, not all its pairs.
Links are then confirmed on the full sets of each hub's documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.store import stored
from encore.llm.textbytes import mixed, shingles, text_slices

COORDINATES, BAND = 128, 4
_ROUND = np.uint64(0xA24BAED4963EE407)
_ROUNDS = np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * _ROUND
_ROUND_BITS = np.uint64(9)


def similarity_sketches(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One sketch (row) for each set; sets are given as consecutive shares of ``elements``.

    The rounds end for a set once all its coordinates are filled. An empty set keeps
    the largest value everywhere.
    """
    counts, size = np.diff(bounds), COORDINATES
    sketch = np.full(len(counts) * size, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    for step in range(2 * size):
        h = mixed(elements + _ROUNDS[step])
        place = (h % np.uint64(size)).astype(np.int64) if step < size else step - size
        value = (np.uint64(step) << (np.uint64(64) - _ROUND_BITS)) | (mixed(h) >> _ROUND_BITS)
        np.minimum.at(sketch, owner * size + place, value)
        unfilled = (sketch.reshape(-1, size) == np.iinfo(np.uint64).max).any(1)
        active = unfilled[owner]
        if not active.any():
            break
        elements, owner = elements[active], owner[active]
    return sketch.reshape(-1, size)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One hash for each band of each sketch; it also covers the band's number."""
    parts = sketches.reshape(len(sketches), -1, BAND)
    keys = np.arange(parts.shape[1], dtype=np.uint64) * _ROUND
    for k in range(BAND):
        keys = mixed(keys + parts[:, :, k])
    return keys


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_slices(batch):
            sets, sizes = shingles(data, bounds)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(sets + _ROUND), dtype=np.uint64)])
            keys = band_keys(similarity_sketches(sets, sizes)).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[row:end], pa.array(np.diff(sizes)), pa.array((sums[sizes[1:]] - sums[sizes[:-1]]).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32), keys.ravel()),
            ], ["id", "n_shingles", "content", "bands"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_slices(batch):
            sets, sizes = shingles(data, bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[row:end], pa.ListArray.from_arrays(sizes.astype(np.int32), sets.view(np.int64))],
                ["id", "shingles"])


def _linker(percent: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    def links(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        """Links that connect all documents of ``members`` that are similar enough, directly or through others.

        Documents already connected to the hub are compared only with those that are not.
        """
        ids = members.column("id").to_numpy()
        sets = members.column("shingles").combine_chunks()
        bounds = sets.offsets.to_numpy() - sets.offsets[0].as_py()
        names, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        sizes, group, found = np.diff(bounds), np.arange(len(ids)), []
        hub = int(np.flatnonzero(ids == key[0].as_py())[0])
        here = np.zeros(len(names), np.int32)
        for x in [hub, *(k for k in range(len(ids)) if k != hub)]:
            if x != hub and group[x] == group[hub]:
                continue
            own = codes[bounds[x]:bounds[x + 1]]
            here[own] = 1
            shared = np.add.reduceat(here[codes], bounds[:-1])
            here[own] = 0
            near = np.flatnonzero(100 * shared >= percent * (sizes[x] + sizes - shared))
            joined, first = np.unique(group[near], return_index=True)
            found += [(ids[x], ids[near[k]]) for g, k in zip(joined, first, strict=True) if g != group[x]]
            group[np.isin(group, joined)] = group[hub] if group[hub] in joined else group[x]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 75, block_shingles: int = 2_000_000) -> DataFrame:
    """Group documents (doc_id, text) linked by a similarity of at least ``percent`` / 100.

    Returns (doc_id, n_shingles, component_id, kept) for each row: the size of its set, the
    smallest doc_id it can reach over links, and whether that is its own. A text without
    words is linked with nothing. Rows that share a doc_id count as one document. A row without a
    doc_id takes no part: it has no component and is kept.

    Sets of one hub are compared in blocks of about ``block_shingles`` shingles, so no task holds
    a whole large group.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    sketched = stored(docs.mapInArrow(_sketched, "id long, n_shingles long, content long, bands array<long>"), "sketches")
    alike = (sketched.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "content")
             .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")))
    distinct = stored(alike, "distinct")
    banded = distinct.select("id", "n_shingles", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(banded.join(hubs, "band").select("hub", "id", "n_shingles").distinct(), "members")

    blocks = members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    meets = F.when(F.col("id") == F.col("hub"), F.flatten(F.transform(every, lambda p: F.transform(
        F.sequence(p, F.col("blocks") - 1), lambda q: F.struct(p.alias("p"), q.alias("q")))))).otherwise(
        F.transform(every, lambda k: F.struct(F.least(own, k).alias("p"), F.greatest(own, k).alias("q"))))
    tasks = members.join(blocks, "hub").select("hub", "id", F.explode(meets).alias("block"))
    candidates = docs.join(members.select("id").distinct().hint("merge"), "id", "left_semi")
    sets = candidates.mapInArrow(_shingled, "id long, shingles array<long>")
    links = (tasks.join(sets.where(F.size("shingles") > 0), "id").groupBy("hub", "block")
             .applyInArrow(_linker(percent), "a long, b long"))

    moved = components(links).where("node <> component").withColumnRenamed("node", "id")
    labels = (distinct.join(moved, "id", "left").where("copies > 1 or component is not null")
              .select("n_shingles", "content", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketched.join(labels, ["n_shingles", "content"], "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
