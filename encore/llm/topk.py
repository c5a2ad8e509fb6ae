"""Exact search for the vectors with the largest inner products, over length buckets.

Candidates are sorted into buckets of similar length. For a query that already knows a
score it must beat, a bucket whose longest vector is too short is skipped; in the others
the score, divided by both lengths, is a least cosine. A low one prunes by length alone. A
high one also bounds each candidate by its largest coordinates: the product over these, plus
the product of the lengths of what remains. The survivors' products are then computed in full.

Components are whole numbers: floor(256 * x).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.store import stored

BLOCK_ROWS = 1024
_FOCUS = 8
_HIGH_COSINE = 0.5
_EXACT = 2.0**53


def _whole(vectors: DataFrame) -> DataFrame:
    """(vec_id, v, norm) of the rows that take part: no null or non-finite component, an id, and a value."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    v = F.transform(x, lambda c: F.floor(c * 256).cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & finite).select("vec_id", v.alias("v"))
            .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of up to BLOCK_ROWS vectors."""
    for batch in batches:
        for k in range(0, len(batch), BLOCK_ROWS):
            part = batch[k:k + BLOCK_ROWS]
            ids, v = part.column("vec_id").to_numpy(), part.column("v")
            yield pa.RecordBatch.from_arrays([
                pa.array([part.column("norm")[0].as_py()]), pa.array([ids]), pa.array([np.diff(v.offsets.to_numpy())]),
                pa.array([v.flatten().to_numpy()])], ["norm", "ids", "widths", "values"])


def _matrix(widths: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
    """Vectors as rows; what a shorter one lacks counts as zero."""
    rows = np.zeros((len(widths), width))
    rows[np.arange(width) < widths[:, None]] = values
    return rows


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, for each query (row) and candidate (column)."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest < _EXACT:
        return (queries @ rows.T).astype(np.int64)
    exact = [[sum(int(a) * int(b) for a, b in zip(q, r, strict=True)) for r in rows.tolist()] for q in queries.tolist()]
    return np.array(exact, object).reshape(len(queries), len(rows))


def search_bucket(query: np.ndarray, floor: float, rows: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Candidates of a bucket (sorted by falling length) whose product with ``query`` can reach ``floor``."""
    length = float(np.sqrt(query @ query))
    slack = 1e-9 * (1 + abs(floor))
    reach = length * norms
    alive = np.arange(int(np.searchsorted(-reach, -(floor - slack), "right")))
    if len(alive) and floor > _HIGH_COSINE * reach[0]:
        focus = np.argsort(-np.abs(query))[:_FOCUS]
        near = rows[np.ix_(alive, focus)]
        rest = np.sqrt(np.maximum(norms[alive] ** 2 - (near * near).sum(1), 0))
        away = np.sqrt(max(length**2 - float(query[focus] @ query[focus]), 0.0))
        alive = alive[near @ query[focus] + rest * away >= floor - slack - 1e-9 * reach[alive]]
    return alive


def _best(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best candidates of each pair of blocks, among those that reach the query's floor."""
        for batch in batches:
            for pair in range(len(batch)):
                get = lambda name: batch.column(name)[pair].values.to_numpy()
                width = int(max(get("q_widths").max(initial=0), get("widths").max(initial=0)))
                queries, rows = _matrix(get("q_widths"), get("q_values"), width), _matrix(get("widths"), get("values"), width)
                ids, norms, out = get("ids"), np.sqrt((rows * rows).sum(1)), []
                for query, own, floor in zip(queries, get("q_ids"), get("floors"), strict=True):
                    alive = search_bucket(query, floor, rows, norms)
                    alive = alive[ids[alive] != own]
                    scores = products(query[None], rows[alive])[0]
                    top = np.lexsort((ids[alive], -scores))[:k]
                    out += [(own, i, s) for i, s in zip(ids[alive][top], scores[top], strict=True) if s >= floor]
                yield pa.RecordBatch.from_pylist([dict(zip(("query_id", "vec_id", "score"), x, strict=True)) for x in out], _SCORES)
    return best


_SCORES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def top_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, the k others with the largest inner products.

    ``vectors`` has (vec_id, embedding). Returns (query_id, rank, vec_id, score); ties go to the smaller
    vec_id. Rows without a vec_id, and vectors that are null or hold null or non-finite components,
    take no part. What a shorter vector lacks counts as zero.

    The bucket of the longest vectors is searched first; the k-th score found there is the
    floor that prunes the others. Queries and candidates meet in blocks.
    """
    whole = _whole(vectors)
    pack = "norm double, ids array<long>, widths array<int>, values array<double>"
    buckets = stored(whole.repartitionByRange(F.desc("norm")).sortWithinPartitions(F.desc("norm")).mapInArrow(_packed, pack), "buckets")
    queries = whole.where(F.col("vec_id") % every == 0).mapInArrow(_packed, pack).select(
        F.monotonically_increasing_id().alias("block"), *(F.col(c).alias(f"q_{c}") for c in ("ids", "widths", "values")))
    queries = stored(queries, "queries")
    longest = buckets.orderBy(F.desc("norm"), F.element_at("ids", 1)).limit(1)
    scores = "query_id long, vec_id long, score long"
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    low = F.transform("q_ids", lambda q: F.lit(float("-inf")))
    first = queries.withColumn("floors", low).crossJoin(F.broadcast(longest)).mapInArrow(_best(k), scores)
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score").cast("double")).alias("floor"))
    known = (queries.select("block", F.posexplode("q_ids").alias("at", "query_id")).join(floors, "query_id", "left")
             .groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct(
                 "at", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))), lambda x: x["floor"]).alias("floors")))
    blocks = queries.join(known, "block")
    found = buckets.crossJoin(blocks).mapInArrow(_best(k), scores)
    return found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
