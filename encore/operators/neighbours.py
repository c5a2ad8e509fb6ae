"""Exact nearest neighbours by cosine, without comparing every vector with every other.

Vectors lie in cells around pivots. By the triangle inequality for angles, no vector of a cell is closer to a seed than the
angle between seed and pivot less the angle to the cell's farthest vector. Each seed first searches the cells around it; then
it visits only those that could still hold one of its k nearest.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from encore.operators.topk import top_k_per_group

#: Pivots travel to every task, so there are never more, however many vectors there are.
MAX_PIVOTS = 1024
#: About as many vectors as are worth a matrix product of their own.
CELL_ROWS = 512
FIRST_CELLS = 16
_ROUNDING = 1e-9


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors of length 1; those of length 0 stay, and are similar to nothing."""
    rows = np.vstack(vectors.to_numpy()).astype(float)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _top_neighbours(k: int):
    def run(seeds: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(seeds) and len(items):
            similar = np.round(_units(seeds["v"]) @ _units(items["v"]).T, 12)
            ids = items["track_id"].to_numpy()
            for seed, row in zip(seeds["seed_track_id"], similar, strict=True):
                row[ids == seed] = -np.inf
                cut = np.partition(row, -k)[-k] if len(row) > k else -np.inf
                near = np.flatnonzero((row >= cut) & (row > -np.inf))
                found += [(seed, ids[i], row[i]) for i in near[np.lexsort((ids[near], -row[near]))[:k]]]
        return pd.DataFrame(found, columns=["seed_track_id", "track_id", "similarity"])
    return run


def _searched(asked: DataFrame, items: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The best ``k`` of each cell for the seeds that visit it; cells with many seeds or items are shared by tasks."""
    parts = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))
    shares = parts(asked, "seed_parts").join(parts(items, "item_parts"), "cell").checkpoint()
    mine = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    seeds = asked.join(shares, "cell").select("cell", "seed_track_id", "v", mine("seed_track_id", "seed_parts").alias("a"), each("item_parts").alias("b"))
    others = items.join(shares, "cell").select(F.col("cell").alias("cell"), "track_id", F.col("v").alias("v"), mine("track_id", "item_parts").alias("b"), each("seed_parts").alias("a"))
    keys = ["cell", "a", "b"]
    return seeds.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(
        _top_neighbours(k), "seed_track_id string, track_id string, similarity double")


def visits(seeds: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = 2048, cell_rows: int = CELL_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Neighbours found in the cells nearest to each seed, the other cells it has to visit, and the vectors with their cells."""
    vectors = vectors.checkpoint()
    wanted = min(MAX_PIVOTS, vectors.count() // cell_rows + 1)
    chosen = vectors.orderBy(F.xxhash64("track_id"), "track_id").limit(wanted).toPandas()
    pivots = _units(chosen["v"]) if len(chosen) else np.zeros((1, 1))

    @pandas_udf("cell int, cosine double")
    def placed(v: pd.Series) -> pd.DataFrame:
        cosines = _units(v) @ pivots.T
        cell = cosines.argmax(1)
        return pd.DataFrame({"cell": cell.astype(np.int32), "cosine": cosines[np.arange(len(cell)), cell]})

    items = vectors.withColumn("p", placed("v")).select("track_id", "v", "p.cell", "p.cosine").checkpoint()
    reach = np.full(len(pivots), np.nan)
    for cell, cosine in items.groupBy("cell").agg(F.min("cosine")).collect():
        reach[cell] = math.acos(min(1.0, max(-1.0, cosine)))

    @pandas_udf("array<int>")
    def first(v: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-(_units(v) @ pivots.T), axis=1, kind="stable")[:, :FIRST_CELLS]))

    @pandas_udf("array<int>")
    def others(v: pd.Series, seen: pd.Series, least: pd.Series) -> pd.Series:
        nearest = np.maximum(0, np.arccos(np.clip(_units(v) @ pivots.T, -1, 1)) - reach)
        possible = np.cos(nearest) >= least.to_numpy()[:, None] - _ROUNDING
        for row, cells in zip(possible, seen, strict=True):
            row[cells] = False
        return pd.Series([np.flatnonzero(row) for row in possible])

    asked = seeds.select("seed_track_id", "v", first("v").alias("seen")).checkpoint()
    found = _searched(asked.select("seed_track_id", "v", F.explode("seen").alias("cell")), items, k, block_rows).checkpoint()
    best = F.sort_array(F.collect_list("similarity"), asc=False)
    least = found.groupBy("seed_track_id").agg(F.get(best, k - 1).alias("least"))
    more = asked.join(least, "seed_track_id", "left").withColumn("least", F.coalesce("least", F.lit(-1.0)))
    return found, more.select("seed_track_id", "v", F.explode(others("v", "seen", "least")).alias("cell")), items


def nearest_by_vector(seeds: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = 2048, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Exact top-``k`` cosine neighbours of each seed (seed_track_id, v) among ``vectors`` (track_id, v), seed excluded.

    Ties go to the lower id. Vectors of length 0 have similarity 0.
    """
    near, more, items = visits(seeds, vectors, k, block_rows, cell_rows)
    found = near.unionByName(_searched(more.checkpoint(), items, k, block_rows))
    ranked = top_k_per_group(found, k, ["seed_track_id"], [F.desc("similarity"), F.asc("track_id")])
    return ranked.select("seed_track_id", "rank", "track_id", "similarity")
