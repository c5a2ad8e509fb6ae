"""Building blocks shared by the charts: unique plays, credited artists, genres.

A play event can be delivered several times. "One row per event" means: apply the
row filter first, then keep the earliest-received remaining copy of each event_id. The
dedup is a hash aggregate on event_id, which spreads evenly however skewed tracks or
listeners are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import first_listed


def unique_plays(scrobbles: DataFrame, cols: Sequence[str] = ("listener_id", "track_id", "played_at"),
                 require_track: bool = True, require_played: bool = True) -> DataFrame:
    """One row per event_id among rows with played_at (and track_id) set.

    Once rows without a track or play time are dropped, redelivered copies of an event
    agree on listener, track and play time, so a hash distinct on (event_id, cols) is
    exact and avoids a sort. A copy may lack the track another copy has, so when
    tracks are not required the earliest delivery decides (``first_deliveries``).
    """
    cols = [c for c in cols if c != "event_id"]
    if not require_track and "track_id" in cols:
        firsts = first_deliveries(scrobbles, cols, require_track=False, require_played=require_played)
        return firsts.select("event_id", *cols)
    df = scrobbles
    if require_played:
        df = df.filter(F.col("played_at").isNotNull())
    if require_track:
        df = df.filter(F.col("track_id").isNotNull())
    return df.select("event_id", *cols).distinct()


def first_deliveries(scrobbles: DataFrame, cols: Sequence[str], require_track: bool = False,
                     require_played: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """One row per event_id: the earliest-received copy among rows passing the filter.

    ``received_at`` of the kept copy is returned as ``first_received_at``, and
    ``copies`` counts the rows of that event that passed the filter. ``by`` adds
    grouping columns that copies share (such as listener_id) so that an existing
    partitioning on them is reused instead of shuffling on event_id.
    """
    df = scrobbles
    if require_played:
        df = df.filter(F.col("played_at").isNotNull())
    if require_track:
        df = df.filter(F.col("track_id").isNotNull())
    keys = ["event_id", *by]
    cols = [c for c in cols if c not in ("event_id", "received_at", *by)]
    return (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_p"),
                   F.min("received_at").alias("first_received_at"),
                   F.count(F.lit(1)).alias("copies"))
              .select(*keys, *[F.col(f"_p.{c}").alias(c) for c in cols],
                      "first_received_at", "copies"))


def catalog_tracks(catalog: DataFrame) -> DataFrame:
    """Distinct track ids of the catalog."""
    return catalog.select("track_id").distinct()


def track_artist(catalog: DataFrame) -> DataFrame:
    """track_id -> credited artist: first name of the artists list, exactly as written.

    Lines of one track agree; the lowest row_id line with a parsable list decides.
    """
    lines = (catalog.select("track_id", "row_id", first_listed(F.col("artists")).alias("artist"))
                    .filter(F.col("artist").isNotNull()))
    return lines.groupBy("track_id").agg(F.min_by("artist", "row_id").alias("artist"))


def track_genres(catalog: DataFrame, genres: Sequence[str] | None = None) -> DataFrame:
    """Distinct (track_id, genre): a track carries every genre any of its lines names."""
    df = catalog.select("track_id", F.col("track_genre").alias("genre"))
    if genres is not None:
        df = df.filter(F.col("genre").isin(list(genres)))
    return df.filter(F.col("genre").isNotNull()).distinct()


def track_first_line(catalog: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns of each track's lowest row_id line."""
    return (catalog.groupBy("track_id")
                   .agg(F.min_by(F.struct(*cols), F.col("row_id")).alias("_l"))
                   .select("track_id", *[F.col(f"_l.{c}").alias(c) for c in cols]))


def listener_track_counts(plays: DataFrame) -> DataFrame:
    """(track_id, listener_id, n): plays pre-aggregated before any join or ranking.

    Partial aggregation collapses a hot (track, listener) pair on the map side.
    """
    return plays.groupBy("track_id", "listener_id").agg(F.count(F.lit(1)).alias("n"))


def track_counts(plays: DataFrame) -> DataFrame:
    """(track_id, plays, listeners) from unique plays."""
    return (listener_track_counts(plays)
            .groupBy("track_id")
            .agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners")))


def credited(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the credited artist; plays of tracks missing from the catalog drop out."""
    return plays.join(track_artist(catalog), "track_id")


def artist_counts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """(artist, plays, listeners, tracks) with plays pre-aggregated per (track, listener)."""
    tla = listener_track_counts(plays).join(track_artist(catalog), "track_id")
    per_listener = tla.groupBy("artist", "listener_id").agg(F.sum("n").alias("n"))
    totals = per_listener.groupBy("artist").agg(F.sum("n").alias("plays"),
                                                F.count(F.lit(1)).alias("listeners"))
    tracks = tla.select("artist", "track_id").distinct().groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"))
    return totals.join(tracks, "artist")
