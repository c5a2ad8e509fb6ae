"""Approximate aggregates for very large play tables: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.plays import track_genres

# log2 of the HLL sketch size: about 0.8% relative error on large counts; small
# cardinalities are kept as exact coupon lists inside the sketch.
HLL_LG_K = 14
# Accuracy parameter of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


# Size of the sketches of response times: quantiles are right to about half a percent of ranks, merged ones too.
DURATION_K = 800
DURATION_SKETCHES = "source string, day date, calls long, timed long, sketch binary"


def duration_sketches(responses: DataFrame) -> DataFrame:
    """Calls and a mergeable sketch of response times per (source, day); a response landed again counts once."""
    day = F.to_date("fetched_at").alias("day")
    return responses.dropDuplicates(["response_id"]).groupBy("source", day).agg(
        F.count(F.lit(1)).alias("calls"), F.count("duration_ms").alias("timed"),
        F.kll_sketch_agg_bigint("duration_ms", DURATION_K).alias("sketch"))


def duration_quantiles(sketches: DataFrame, units: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Calls and response times (p50, p95, p99) per source and week or month, from the sketches of their days."""
    periods = F.explode(F.array(*[F.struct(F.lit(u).alias("unit"), F.trunc("day", u).alias("period_start")) for u in units]))
    merged = sketches.select("*", periods.alias("p")).groupBy("source", "p.unit", "p.period_start").agg(
        F.sum("calls").alias("calls"), F.sum("timed").alias("timed"),
        F.kll_merge_agg_bigint(F.when(F.col("timed") > 0, F.col("sketch")), DURATION_K).alias("sketch"))
    at = lambda share: F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)))
    return merged.select("source", "unit", "period_start", "calls", at(0.5).alias("p50_ms"), at(0.95).alias("p95_ms"), at(0.99).alias("p99_ms"))


def listener_sketches(plays: DataFrame) -> DataFrame:
    """Mergeable HLL sketches of listeners per (track, month), for storing and rolling up."""
    month = F.trunc(F.to_date("played_at"), "month")
    return (plays.groupBy("track_id", month.alias("month"))
                 .agg(F.hll_sketch_agg("listener_id", HLL_LG_K).alias("sketch")))


def approx_distinct_listeners(plays: DataFrame) -> DataFrame:
    """Estimated distinct listeners per (track, month) from HLL sketches."""
    return listener_sketches(plays).select(
        "track_id", "month", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("listeners_est"))


def approx_play_quantiles(values: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exact count and sketch quantiles (p50, p90, p99) of ms_played per genre.

    The quantile sketch is merged partially on the map side, so a hot track or genre
    never sends its raw values to one task.
    """
    by_genre = values.select("track_id", "ms_played").join(track_genres(catalog), "track_id")
    q = F.percentile_approx("ms_played", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = by_genre.groupBy("genre").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("genre", "n", F.col("q")[0].cast("bigint").alias("p50"),
                      F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def heavy_hitters(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks with at least ``share`` of all plays. Counts are summed on the map side, so they are exact at little cost."""
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays_est")).checkpoint()
    total = counts.agg(F.sum("plays_est")).first()[0] or 0
    return counts.filter(F.col("plays_est") >= share * total)
