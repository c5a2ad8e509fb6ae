"""Lookup and search jobs answering every landed request in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import fold, parse_list_literal
from encore.operators import lookups as ops
from encore.operators import search, spelling
from encore.operators.plays import track_artist, track_first_line, unique_plays
from encore.sources.tables import Tables


def _requests(t: Tables, method: str, source: str | None = None) -> DataFrame:
    r = t.api_responses.filter(F.col("method") == method)
    if source is not None:
        r = r.filter(F.col("source") == source)
    return r


def artist_info(spark: SparkSession, base: str) -> DataFrame:
    """Artist profile for every artist name requested by landed getinfo calls."""
    t = Tables(spark, base)
    return ops.artist_info(_requests(t, "artist.getinfo"), unique_plays(t.scrobbles), t.track_catalog)


def track_info(spark: SparkSession, base: str) -> DataFrame:
    """Best catalog track for every (artist, track) name pair seen in plays."""
    t = Tables(spark, base)
    pairs = t.scrobbles.filter(F.col("artist_name").isNotNull() & F.col("track_name").isNotNull())
    return ops.track_info(pairs, unique_plays(t.scrobbles), t.track_catalog)


def search_tracks(spark: SparkSession, base: str, limit: int = 30) -> DataFrame:
    """Up to 30 catalog tracks per landed track search, exact before prefix before infix."""
    t = Tables(spark, base)
    queries = search.query_keys(_requests(t, "track.search"))
    items = (track_first_line(t.track_catalog, ["track_name"])
             .filter(F.col("track_name").isNotNull())
             .withColumn("item_key", fold("track_name")))
    plays = (unique_plays(t.scrobbles, cols=("track_id",)).groupBy("track_id")
             .agg(F.count(F.lit(1)).alias("plays")))
    matches = (search.substring_matches(queries, items)
               .join(plays, "track_id", "left")
               .withColumn("plays", F.coalesce("plays", F.lit(0)).cast("bigint")))
    ranked = search.rank_matches(matches, limit, "track_id")
    return ranked.select("query", "rank", "track_id", "track_name", "match_type", "plays")


def _artist_names(t: Tables) -> DataFrame:
    """Distinct names anywhere in the catalog's artist lists."""
    return t.track_catalog.select(F.explode(parse_list_literal(F.col("artists"))).alias("artist")).filter(F.col("artist").isNotNull()).distinct()


def _artist_matches(t: Tables) -> DataFrame:
    queries = search.query_keys(_requests(t, "search", "spotify"))
    names = _artist_names(t).withColumn("item_key", fold("artist"))
    per_track = unique_plays(t.scrobbles, cols=("track_id",)).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n"))
    credited = (per_track.join(track_artist(t.track_catalog), "track_id")
                .groupBy("artist").agg(F.sum("n").alias("plays")))
    return (search.substring_matches(queries, names)
            .join(credited, "artist", "left")
            .withColumn("plays", F.coalesce("plays", F.lit(0)).cast("bigint")))


def search_artists(spark: SparkSession, base: str, limit: int = 30) -> DataFrame:
    """Up to 30 artists per landed artist search, exact before prefix before infix."""
    t = Tables(spark, base)
    ranked = search.rank_matches(_artist_matches(t), limit, "artist")
    return ranked.select("query", "rank", "artist", "match_type", "plays")


def best_artist_match(spark: SparkSession, base: str) -> DataFrame:
    """The single best artist per landed artist search, or a null row on a miss."""
    t = Tables(spark, base)
    best = search.rank_matches(_artist_matches(t), 1, "artist").select("query", "artist", "match_type", "plays")
    queries = _requests(t, "search", "spotify").select(F.col("request_key").alias("query")).distinct()
    return queries.join(best, "query", "left").select("query", "artist", "match_type", "plays")


def tolerant_artist_search(spark: SparkSession, base: str, limit: int = 30) -> DataFrame:
    """For each name that people typed, up to 30 artists at most two typing errors away."""
    t = Tables(spark, base)
    plays = unique_plays(t.scrobbles, cols=("track_id",), require_track=False).groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    credited = plays.join(track_artist(t.track_catalog), "track_id").groupBy("artist").agg(F.sum("n").alias("plays"))
    artists = _artist_names(t).join(credited, "artist", "left").fillna(0, ["plays"])
    return spelling.tolerant_search(t.artist_searches, artists, limit)


def lookup_artists_by_ids(spark: SparkSession, base: str) -> DataFrame:
    """Batch lookup of artist profiles by service id, in request order."""
    t = Tables(spark, base)
    return ops.lookup_by_ids(_requests(t, "artists", "spotify"), t.artist_profiles)


def top_artist_details(spark: SparkSession, base: str) -> DataFrame:
    """Top-10 chart artists with their profile details."""
    t = Tables(spark, base)
    return ops.top_artist_details(unique_plays(t.scrobbles), t.track_catalog, t.artist_profiles)


def latest_readings(spark: SparkSession, base: str) -> DataFrame:
    """Newest reading of each sensor and measure."""
    t = Tables(spark, base)
    return ops.latest_readings(t.air_readings)



# Expected-result SQL (DuckDB dialect) for the lookups that need no Unicode normalisation.
LOOKUP_ARTISTS_BY_IDS_SQL = """
WITH req AS (SELECT DISTINCT response_id, request_key FROM api_responses
             WHERE source = 'spotify' AND method = 'artists'),
ids AS (SELECT response_id, CAST(generate_subscripts(string_split(request_key, ','), 1) AS INTEGER) AS pos,
               unnest(string_split(request_key, ',')) AS artist_id FROM req),
latest AS (SELECT artist_id, arg_max(struct_pack(name, popularity, f := followers.total), (fetched_at, fetch_id)) AS p
           FROM artist_profiles WHERE source = 'spotify' GROUP BY artist_id)
SELECT response_id, pos, artist_id, p.name AS name, p.popularity AS popularity, p.f AS followers_total
FROM ids LEFT JOIN latest USING (artist_id)
"""

LATEST_READINGS_SQL = """
WITH long AS (UNPIVOT air_readings ON pm25, pm10, co, no2, o3, temperature, humidity
              INTO NAME parameter VALUE value)
SELECT sensor_id, parameter, arg_max(value, (timestamp, value)) AS value, max(timestamp) AS measured_at
FROM long WHERE value IS NOT NULL GROUP BY sensor_id, parameter
"""
