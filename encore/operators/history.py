"""Which catalog track a play is of, and the play history built from recent-play responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import first_listed, match_key
from encore.operators.plays import catalog_tracks, first_deliveries


#: Seconds since 1970 that lie in the years 1 to 9999.
UTS_RANGE = (-62_135_596_800, 253_402_300_799)


def tracks_by_name(names: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``found_id`` to distinct names (artist, track, album); names without a track drop out.

    Artist and track must match a line of the catalog, whatever their case, padding and Unicode
    form. Tracks whose line also has the album come first, then the lowest id.
    """
    keys = ["artist_key", "track_key"]
    lines = catalog.select("track_id", first_listed(F.col("artists")).alias("artist"), "track_name", "album_name").distinct().select(
        "track_id", match_key("artist").alias("artist_key"), match_key("track_name").alias("track_key"),
        match_key("album_name").alias("album_key"))
    by_name = lines.groupBy(*keys).agg(F.min("track_id").alias("named"))
    by_album = lines.groupBy(*keys, "album_key").agg(F.min("track_id").alias("on_album"))
    keyed = names.withColumns({"artist_key": match_key("artist"), "track_key": match_key("track"), "album_key": match_key("album")})
    return (keyed.join(by_name, keys).join(by_album, [*keys, "album_key"], "left")
            .select(*names.columns, F.coalesce("on_album", "named").alias("found_id")))


def resolve_play_tracks(scrobbles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each event once, with the catalog track it is of and how that was found: id, name or none.

    Names are looked up once for each distinct spelling, and only for plays whose id the catalog lacks.
    """
    plays = first_deliveries(scrobbles, ["listener_id", "played_at", "track_id", "artist_name", "track_name", "album_name"])
    plays = plays.withColumnRenamed("track_id", "sent_track_id")
    known = catalog_tracks(catalog).where("track_id is not null").withColumnRenamed("track_id", "known_id")
    marked = plays.join(known, F.col("sent_track_id") == F.col("known_id"), "left")
    names = marked.where("known_id is null and artist_name is not null and track_name is not null").select(
        F.col("artist_name").alias("artist"), F.col("track_name").alias("track"), F.col("album_name").alias("album")).distinct()
    found = tracks_by_name(names, catalog)
    same = (F.col("known_id").isNull() & (F.col("artist_name") == F.col("artist")) & (F.col("track_name") == F.col("track"))
            & F.col("album_name").eqNullSafe(F.col("album")))
    matched_by = F.when(F.col("known_id").isNotNull(), "id").when(F.col("found_id").isNotNull(), "name").otherwise("none")
    return marked.join(found, same, "left").select(
        "event_id", "listener_id", "played_at", "sent_track_id", F.coalesce("known_id", "found_id").alias("track_id"),
        matched_by.alias("matched_by"))


def user_history(flat: DataFrame, listeners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Finished plays of flattened responses, each once, with listener account and catalog track.

    Polls overlap, so the same play comes in several responses. One whose time no calendar has isn't finished. Of equal user names and of
    tracks with equal names, the lowest id counts.
    """
    plays = flat.where(F.col("played_uts").between(*UTS_RANGE)).select(
        "username", F.timestamp_seconds("played_uts").alias("played_at"), "artist", "track").distinct()
    accounts = listeners.groupBy("username").agg(F.min("listener_id").alias("listener_id"))
    names = plays.select("artist", "track", F.lit(None).cast("string").alias("album")).distinct()
    tracks = tracks_by_name(names, catalog).select("artist", "track", F.col("found_id").alias("track_id"))
    return plays.join(accounts, "username", "left").join(tracks, ["artist", "track"], "left").select(
        "username", "played_at", "artist", "track", "listener_id", "track_id")


def listener_retention(scrobbles: DataFrame) -> DataFrame:
    """For listeners who first played in the same month, how many play in each month since.

    Only (listener, month) pairs are shuffled, however often somebody plays.
    """
    month = F.trunc(F.to_date("played_at"), "month")
    active = scrobbles.where("played_at is not null and listener_id is not null").select("listener_id", month.alias("month")).distinct()
    first = active.groupBy("listener_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counts = first.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    latest = counts.agg(F.max("month")).first()[0]
    sizes = counts.where("month = cohort").select("cohort", F.col("active").alias("cohort_size"))
    months = sizes.select("*", F.explode(F.sequence("cohort", F.lit(latest).cast("date"), F.expr("interval 1 month"))).alias("month"))
    present = F.coalesce("active", F.lit(0))
    return months.join(counts, ["cohort", "month"], "left").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_after"), "cohort_size", present.alias("active"),
        (present / F.col("cohort_size")).alias("retention"))
