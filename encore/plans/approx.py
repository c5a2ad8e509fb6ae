"""Approximate aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx as ops
from encore.operators.plays import unique_plays
from encore.sources.tables import Tables


def approx_distinct_listeners(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct listeners per track and month."""
    s = Tables(spark, base).scrobbles
    plays = s.filter(F.col("played_at").isNotNull() & F.col("track_id").isNotNull())
    return ops.approx_distinct_listeners(plays)


def approx_play_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Sketch quantiles of listened duration per genre."""
    t = Tables(spark, base)
    s = t.scrobbles.filter(F.col("ms_played").isNotNull())
    values = unique_plays(s, cols=("track_id", "ms_played"), require_played=False)
    return ops.approx_play_quantiles(values, t.track_catalog)


def approx_top_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Tracks holding at least 1% of plays, with their counts."""
    return ops.heavy_hitters(unique_plays(Tables(spark, base).scrobbles, cols=("track_id",)))
