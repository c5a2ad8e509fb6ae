"""Analytics layer: star schema, listener features, engagement and market shares.

Plays are pre-aggregated to (listener, track) or (day, listener) before they meet the
catalog-sized dimensions, so the largest table is shuffled once and joins see
collapsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.plays import (first_deliveries, listener_track_counts, track_artist, track_first_line,
                                    track_genres)

# Genres with a share column in the listener features, and the column suffix for each.
FEATURE_GENRES = {"rock": "rock", "pop": "pop", "electronic": "electronic", "hip-hop": "hip_hop",
                  "jazz": "jazz", "classical": "classical"}
MEAN_FEATURES = ("danceability", "energy", "valence", "tempo")
PREMIUM_PLANS = ("premium", "family", "student")


def dim_tracks(catalog: DataFrame) -> DataFrame:
    """One row per track: credited artist, sorted genres and the lowest line's attributes."""
    first = track_first_line(catalog, ["track_name", "album_name", "release_date", "duration_ms", "explicit"])
    genres = catalog.groupBy("track_id").agg(F.array_sort(F.collect_set("track_genre")).alias("genres"))
    return (first.join(track_artist(catalog), "track_id", "left").join(genres, "track_id")
                 .withColumn("track_key", F.xxhash64("track_id")))


def dim_artists(tracks: DataFrame) -> DataFrame:
    """One row per credited artist name with its track count."""
    return (tracks.filter(F.col("artist").isNotNull()).groupBy("artist")
                  .agg(F.count(F.lit(1)).alias("tracks"))
                  .withColumn("artist_key", F.xxhash64("artist")))


def play_fact(scrobbles: DataFrame, tracks: DataFrame) -> DataFrame:
    """One row per event with a known track and a play time, keyed to the dimensions."""
    plays = first_deliveries(scrobbles, ["listener_id", "track_id", "played_at", "ms_played"],
                             require_track=True, require_played=True)
    fact = plays.join(tracks.select("track_id", "artist", "genres"), "track_id")
    return fact.select("event_id", "listener_id", "track_id", "artist", "genres", "played_at",
                       F.trunc(F.to_date("played_at"), "month").alias("play_month"), "ms_played")


def listener_features(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per listener: activity counts, genre shares and mean audio features over plays."""
    known = catalog.select("track_id").distinct()
    lt = listener_track_counts(plays).join(known, "track_id", "left_semi")
    flags = (track_genres(catalog, list(FEATURE_GENRES)).groupBy("track_id")
             .agg(*[F.max(F.col("genre") == g).alias(f"g_{s}") for g, s in FEATURE_GENRES.items()]))
    feats = track_first_line(catalog, list(MEAN_FEATURES)).withColumn(
        "tempo", F.when(F.col("tempo") != 0, F.col("tempo")))
    per = (lt.join(flags, "track_id", "left").join(feats, "track_id", "left")
             .join(track_artist(catalog), "track_id", "left"))
    n = F.col("n")
    aggs = [F.sum(n).alias("plays"), F.count(F.lit(1)).alias("tracks"), F.count_distinct("artist").alias("artists")]
    aggs += [F.sum(F.when(F.col(f"g_{s}"), n).otherwise(0)).alias(f"_g_{s}") for s in FEATURE_GENRES.values()]
    for f in MEAN_FEATURES:
        aggs += [F.sum(F.col(f) * n).alias(f"_s_{f}"), F.sum(F.when(F.col(f).isNotNull(), n)).alias(f"_n_{f}")]
    agg = per.groupBy("listener_id").agg(*aggs)
    days = (plays.select("listener_id", "track_id", F.to_date("played_at").alias("d")).distinct()
                 .join(known, "track_id", "left_semi").select("listener_id", "d").distinct()
                 .groupBy("listener_id").agg(F.count(F.lit(1)).alias("active_days")))
    out = agg.join(days, "listener_id")
    return out.select(
        "listener_id", "plays", "tracks", "artists", "active_days",
        *[(F.col(f"_g_{s}") / F.col("plays")).alias(f"share_{s}") for s in FEATURE_GENRES.values()],
        *[(F.col(f"_s_{f}") / F.col(f"_n_{f}")).alias(f"mean_{f}") for f in MEAN_FEATURES])


def listener_engagement_daily(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per UTC day: plays, active listeners, plays per listener, premium listeners active."""
    per = plays.groupBy(F.to_date("played_at").alias("day"), "listener_id").agg(F.count(F.lit(1)).alias("n"))
    plans = listeners.select("listener_id", F.col("plan").isin(*PREMIUM_PLANS).alias("premium"))
    j = per.join(plans, "listener_id", "left")
    daily = j.groupBy("day").agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("active_listeners"),
                                 F.count_if(F.coalesce(F.col("premium"), F.lit(False))).alias("premium_active"))
    return daily.select("day", "plays", "active_listeners",
                        (F.col("plays") / F.col("active_listeners")).alias("plays_per_listener"), "premium_active")


def market_genre_share(plays: DataFrame, listeners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly plays per genre in each listener country, as a share of that market's plays."""
    known = catalog.select("track_id").distinct()
    countries = listeners.select("listener_id", F.col("country").alias("market")).filter(F.col("market").isNotNull())
    per = (plays.select("listener_id", "track_id", F.trunc(F.to_date("played_at"), "month").alias("month"))
                .groupBy("listener_id", "track_id", "month").agg(F.count(F.lit(1)).alias("n"))
                .join(known, "track_id", "left_semi")
                .join(countries, "listener_id")
                .groupBy("market", "month", "track_id").agg(F.sum("n").alias("n")))
    totals = per.groupBy("market", "month").agg(F.sum("n").alias("total"))
    by_genre = (per.join(track_genres(catalog), "track_id")
                   .groupBy("market", "month", "genre").agg(F.sum("n").alias("plays")))
    return by_genre.join(totals, ["market", "month"]).select(
        "market", "month", "genre", F.col("plays").cast("bigint").alias("plays"),
        (F.col("plays") / F.col("total")).alias("share"))


def listening_sessions(plays: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per listener, runs of plays with no gap longer than ``gap_minutes`` between them
    (a play exactly ``gap_minutes`` after the previous one continues the session).

    One row per (listener, session): start (first play), end (last play), plays and
    distinct tracks. No window spans a listener's whole history: gaps are found within
    (listener, UTC day), day boundaries are stitched from each day's first and last
    play, and session numbers are a per-day offset plus a within-day running count.
    """
    gap = int(gap_minutes) * 60 * 1_000_000
    t = F.unix_micros("played_at")
    p = plays.select("listener_id", "track_id", "played_at", F.to_date("played_at").alias("day"), t.alias("t"))
    in_day = Window.partitionBy("listener_id", "day").orderBy("t")
    p = p.withColumn("prev_t", F.lag("t").over(in_day))
    days = p.groupBy("listener_id", "day").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                                                F.count_if(F.col("t") - F.col("prev_t") > gap).alias("inner"))
    over_days = Window.partitionBy("listener_id").orderBy("day")
    days = days.withColumn("prev_last", F.lag("last_t").over(over_days))
    days = days.withColumn("opens", (F.col("prev_last").isNull()
                                     | (F.col("first_t") - F.col("prev_last") > gap)).cast("int"))
    days = days.withColumn("before", F.coalesce(F.sum(F.col("opens") + F.col("inner")).over(
        over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = (F.col("prev_t").isNull() & (F.col("opens") == 1)) | (F.col("t") - F.col("prev_t") > gap)
    tagged = (p.join(days.select("listener_id", "day", "opens", "before"), ["listener_id", "day"])
               .withColumn("_new", F.coalesce(starts, F.lit(False)).cast("int")))
    # By range: plays at the same second share a session, whichever of them opens it.
    numbered = tagged.withColumn("session", F.col("before") + F.sum("_new").over(
        in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    agg = numbered.groupBy("listener_id", "session").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("track_id").alias("tracks"),
        F.min("played_at").alias("session_start"), F.max("played_at").alias("session_end"))
    return agg.select("listener_id", "session_start", "session_end", "plays", "tracks")
