"""Analytics-layer jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import modelling as ops
from encore.operators.plays import unique_plays
from encore.session import output_root
from encore.sources.tables import Tables

FACT_COLUMNS = ["event_id", "listener_id", "track_id", "artist", "genres", "played_at", "play_month", "ms_played"]


def build_star_schema(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write dim_tracks, dim_artists and the play fact (partitioned by month); return the fact.

    The count of plays dropped for unknown tracks is written beside the tables.
    """
    t = Tables(spark, base)
    root = target or f"{output_root(spark)}/star-{time.time_ns()}"
    tracks = ops.dim_tracks(t.track_catalog)
    tracks.write.mode("overwrite").parquet(f"{root}/dim_tracks")
    dim_t = spark.read.parquet(f"{root}/dim_tracks")
    ops.dim_artists(dim_t).write.mode("overwrite").parquet(f"{root}/dim_artists")
    fact = ops.play_fact(t.scrobbles, dim_t)
    fact.write.mode("overwrite").partitionBy("play_month").parquet(f"{root}/fct_plays")
    known = dim_t.select("track_id")
    per_track = unique_plays(t.scrobbles, cols=("track_id",)).groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    dropped = (per_track.join(known, "track_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("plays_dropped_unknown_track")))
    dropped.write.mode("overwrite").parquet(f"{root}/load_report")
    return spark.read.parquet(f"{root}/fct_plays").select(*FACT_COLUMNS)


def listener_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-listener model features."""
    t = Tables(spark, base)
    return ops.listener_features(unique_plays(t.scrobbles), t.track_catalog)


def listener_engagement_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily active listeners and plays."""
    t = Tables(spark, base)
    plays = unique_plays(t.scrobbles, cols=("listener_id", "played_at"), require_track=False)
    return ops.listener_engagement_daily(plays, t.listeners)


def market_genre_share(spark: SparkSession, base: str) -> DataFrame:
    """Monthly genre share of plays per listener country."""
    t = Tables(spark, base)
    return ops.market_genre_share(unique_plays(t.scrobbles), t.listeners, t.track_catalog)


# Expected-result SQL (DuckDB dialect) stating what the analytics jobs return; tests compare them.
_CREDITED = r"""
credited AS (
  SELECT track_id, arg_min(artist, row_id) AS artist FROM (
    SELECT track_id, row_id,
           coalesce(nullif(regexp_extract(artists, '^\s*\[\s*''([^''\\]*)''', 1), ''),
                    nullif(regexp_extract(artists, '^\s*\[\s*"([^"\\]*)"', 1), '')) AS artist
    FROM track_catalog)
  WHERE artist IS NOT NULL GROUP BY track_id)
"""

BUILD_STAR_SCHEMA_SQL = f"""
WITH {_CREDITED},
genres AS (SELECT track_id, list_sort(list_distinct(list(track_genre))) AS genres FROM track_catalog GROUP BY track_id),
firsts AS (SELECT event_id, arg_min(struct_pack(listener_id, track_id, played_at, ms_played), received_at) AS p
           FROM scrobbles WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY event_id)
SELECT f.event_id, f.p.listener_id AS listener_id, f.p.track_id AS track_id, c.artist, g.genres,
       f.p.played_at AS played_at, CAST(date_trunc('month', f.p.played_at) AS DATE) AS play_month,
       f.p.ms_played AS ms_played
FROM firsts f JOIN genres g ON g.track_id = f.p.track_id LEFT JOIN credited c ON c.track_id = f.p.track_id
"""

LISTENER_ENGAGEMENT_DAILY_SQL = """
WITH plays AS (SELECT DISTINCT event_id, listener_id, CAST(played_at AS DATE) AS day FROM scrobbles
               WHERE played_at IS NOT NULL)
SELECT day, count(*) AS plays, count(DISTINCT listener_id) AS active_listeners,
       count(*) / count(DISTINCT listener_id) AS plays_per_listener,
       count(DISTINCT CASE WHEN l.plan IN ('premium', 'family', 'student') THEN p.listener_id END) AS premium_active
FROM plays p LEFT JOIN listeners l USING (listener_id) GROUP BY day
"""

MARKET_GENRE_SHARE_SQL = """
WITH plays AS (SELECT DISTINCT s.event_id, s.listener_id, s.track_id, s.played_at FROM scrobbles s
               WHERE s.played_at IS NOT NULL AND s.track_id IS NOT NULL
                 AND s.track_id IN (SELECT track_id FROM track_catalog)),
mp AS (SELECT p.*, l.country AS market, CAST(date_trunc('month', p.played_at) AS DATE) AS month
       FROM plays p JOIN listeners l USING (listener_id) WHERE l.country IS NOT NULL),
totals AS (SELECT market, month, count(DISTINCT event_id) AS total FROM mp GROUP BY ALL),
genres AS (SELECT DISTINCT track_id, track_genre AS genre FROM track_catalog WHERE track_genre IS NOT NULL)
SELECT market, month, genre, count(DISTINCT event_id) AS plays, count(DISTINCT event_id) / any_value(total) AS share
FROM mp JOIN genres USING (track_id) JOIN totals USING (market, month) GROUP BY market, month, genre
"""


def listening_sessions(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Listening sessions per listener (a new session after more than 30 minutes without a play)."""
    t = Tables(spark, base)
    return ops.listening_sessions(unique_plays(t.scrobbles), gap_minutes)
