"""Lookups keyed by a DataFrame of requests: one job answers every key at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.text import first_listed, match_key
from encore.operators.plays import (artist_counts, listener_track_counts, track_artist, track_counts,
                                    track_first_line)
from encore.operators.topk import top_k, top_k_per_group

MEASURES = ("pm25", "pm10", "co", "no2", "o3", "temperature", "humidity")


def artist_stats(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per credited artist: plays, listeners (both may be 0), catalog tracks and tags."""
    lines = (catalog.select("track_id", "track_genre", first_listed(F.col("artists")).alias("artist"))
             .filter(F.col("artist").isNotNull()))
    cat = lines.groupBy("artist").agg(F.count_distinct("track_id").alias("tracks"),
                                      F.array_sort(F.collect_set("track_genre")).alias("tags"))
    tla = listener_track_counts(plays).join(track_artist(catalog), "track_id")
    per_listener = tla.groupBy("artist", "listener_id").agg(F.sum("n").alias("n"))
    totals = per_listener.groupBy("artist").agg(F.sum("n").alias("plays"),
                                                F.count(F.lit(1)).alias("listeners"))
    return (cat.join(totals, "artist", "left")
               .select("artist", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"),
                       F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"),
                       "tracks", "tags"))


def artist_info(requests: DataFrame, plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile of each requested artist name; keys that match no artist give no row.

    A key may match several spellings of one artist; the most played wins, then the
    byte-wise smallest name.
    """
    keys = requests.select("request_key").distinct().withColumn("k", match_key("request_key"))
    stats = artist_stats(plays, catalog)
    names = stats.select("artist").withColumn("k", match_key("artist"))
    matched = keys.join(names, "k").join(stats, "artist")
    best = top_k_per_group(matched, 1, ["request_key"], [F.desc("plays"), F.asc("artist")], "_r")
    return best.select("request_key", "artist", "plays", "listeners", "tracks", "tags")


def track_info(pairs: DataFrame, plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Best catalog track for each (artist_name, track_name) key, or no row on a miss."""
    keys = (pairs.select("artist_name", "track_name").distinct()
                 .withColumn("ak", match_key("artist_name")).withColumn("tk", match_key("track_name")))
    first = track_first_line(catalog, ["album_name", "duration_ms", "track_name"])
    artist = track_artist(catalog)
    tracks = (first.join(artist, "track_id")
                   .withColumn("ak", match_key("artist")).withColumn("tk", match_key("track_name"))
                   .select("track_id", "ak", "tk", "album_name", "duration_ms"))
    counts = track_counts(plays)
    genres = catalog.groupBy("track_id").agg(F.array_sort(F.collect_set("track_genre")).alias("genres"))
    cand = (keys.join(tracks, ["ak", "tk"])
                .join(counts, "track_id", "left")
                .withColumn("plays", F.coalesce("plays", F.lit(0)).cast("bigint"))
                .withColumn("listeners", F.coalesce("listeners", F.lit(0)).cast("bigint")))
    best = top_k_per_group(cand, 1, ["artist_name", "track_name"],
                           [F.desc("plays"), F.asc("track_id")], "_r")
    return best.join(genres, "track_id").select(
        "artist_name", "track_name", "track_id", "album_name", "duration_ms", "plays", "listeners",
        "genres")


def latest_profile_per_key(profiles: DataFrame, key_cols) -> DataFrame:
    """The latest fetch per key, ties broken by the higher fetch_id."""
    w = Window.partitionBy(*key_cols).orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    return profiles.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def lookup_by_ids(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per (response_id, position) of each comma-separated id list.

    Unknown ids keep their position with null details; no cap on list length.
    """
    req = (requests.select("response_id", "request_key").dropDuplicates(["response_id"])
                   .select("response_id", F.posexplode(F.split("request_key", ",")).alias("p0", "artist_id"))
                   .select("response_id", (F.col("p0") + 1).cast("int").alias("pos"), "artist_id"))
    spotify = latest_profile_per_key(profiles.filter(F.col("source") == "spotify"), ["artist_id"])
    found = spotify.select("artist_id", "name", "popularity",
                           F.col("followers.total").alias("followers_total"))
    return req.join(found, "artist_id", "left").select(
        "response_id", "pos", "artist_id", "name", "popularity", "followers_total")


def top_artist_details(plays: DataFrame, catalog: DataFrame, profiles: DataFrame,
                       top: int = 10) -> DataFrame:
    """The top chart artists (blank names dropped after the cut) with profile details."""
    chart = top_k(artist_counts(plays, catalog), top, [F.desc("plays"), F.asc("artist")])
    chart = (chart.filter(F.length(F.trim("artist")) > 0).select("rank", "artist", "plays")
                  .withColumn("k", match_key("artist")))
    prof = profiles.withColumn("k", match_key("name")).join(chart.select("k"), "k", "left_semi")
    latest = latest_profile_per_key(prof, ["k", "source"])
    lastfm_listeners = F.trim("listeners").try_cast("bigint")
    details = latest.groupBy("k").agg(
        F.max(F.when(F.col("source") == "spotify", F.col("followers.total"))).alias("followers_total"),
        F.max(F.when(F.col("source") == "lastfm", lastfm_listeners)).alias("listeners"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(
            F.transform("genres", lambda g: F.lower(g)))))).alias("tags"))
    return chart.join(details, "k").select("rank", "artist", "plays", "followers_total", "listeners", "tags")


def unpivot_readings(readings: DataFrame) -> DataFrame:
    """(sensor_id, timestamp, parameter, value) for the seven measures, nulls dropped."""
    long = readings.unpivot(["sensor_id", "timestamp"], list(MEASURES), "parameter", "value")
    return long.filter(F.col("value").isNotNull())


def latest_readings(readings: DataFrame) -> DataFrame:
    """Value at the latest timestamp per (sensor, measure); the largest value on ties."""
    latest = (unpivot_readings(readings).groupBy("sensor_id", "parameter")
              .agg(F.max(F.struct("timestamp", "value")).alias("m")))
    return latest.select("sensor_id", "parameter", F.col("m.value").alias("value"),
                         F.col("m.timestamp").alias("measured_at"))
