"""Cleaning and deduplication of plays, profiles and the catalog."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from encore.functions.text import (_clean, collapsed_key, is_list_literal, match_key, nfc_trim,
                                   parse_list_literal)
from encore.operators.lookups import latest_profile_per_key
from encore.operators.plays import first_deliveries

PLAY_COLUMNS = ["listener_id", "track_id", "artist_name", "track_name", "album_name", "played_at", "source",
                "ms_played"]

# Characters Python treats as white space inside ASCII text.
_ASCII_SPACE = "[ \\t\\n\\r\\x0B\\f\\x1C-\\x1F]+"
_ASCII_ONLY = "^[\\x00-\\x7F]*\\z"

_CLEANED = StructType([StructField(n, StringType()) for n in
                       ("artist_name", "track_name", "album_name", "artist_key", "track_key")])


def dedup_scrobbles(scrobbles: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One row per event: first delivery's columns, copy count and a late-arrival flag."""
    firsts = first_deliveries(scrobbles, PLAY_COLUMNS)
    lag = F.unix_micros("first_received_at") - F.unix_micros("played_at")
    late = F.when(F.col("played_at").isNotNull(), lag > int(late_after.total_seconds() * 1_000_000))
    return firsts.select("event_id", "listener_id", "track_id", "artist_name", "track_name", "album_name",
                         "played_at", "first_received_at", "source", "ms_played", "copies", late.alias("late"))


def _clean_row(a, t, al):
    ca, ct, cal = _clean(a), _clean(t), _clean(al)
    return (ca, ct, cal, None if ca is None else ca.casefold(), None if ct is None else ct.casefold())


@pandas_udf(_CLEANED)
def _clean_names(a: pd.Series, t: pd.Series, al: pd.Series) -> pd.DataFrame:
    rows = [_clean_row(x if isinstance(x, str) else None, y if isinstance(y, str) else None,
                       z if isinstance(z, str) else None) for x, y, z in zip(a, t, al)]
    return pd.DataFrame(rows, columns=[f.name for f in _CLEANED.fields])


def _ascii_clean(c: Column) -> Column:
    out = F.trim(F.regexp_replace(c, _ASCII_SPACE, " "))
    return F.when(out != "", out)


def clean_scrobbles(scrobbles: DataFrame) -> DataFrame:
    """Standardised play rows: NFC, trimmed and collapsed names, empty as null, match keys.

    ASCII-only rows (the bulk) are cleaned JVM-side, where NFC is the identity and case
    folding is ``lower``; only rows with other characters go through the Python helper.
    """
    names = ["artist_name", "track_name", "album_name"]
    ascii_row = F.lit(True)
    for n in names:
        ascii_row = ascii_row & F.coalesce(F.col(n).rlike(_ASCII_ONLY), F.lit(True))
    tagged = scrobbles.withColumn("_ascii", ascii_row)
    fast = tagged.filter(F.col("_ascii")).select(
        "*", *[_ascii_clean(F.col(n)).alias(f"_c_{n}") for n in names])
    fast = fast.select("*", F.lower("_c_artist_name").alias("_k_artist"), F.lower("_c_track_name").alias("_k_track"))
    slow = tagged.filter(~F.col("_ascii")).withColumn("_r", _clean_names(*[F.col(n) for n in names]))
    slow = slow.select("*", *[F.col(f"_r.{n}").alias(f"_c_{n}") for n in names],
                       F.col("_r.artist_key").alias("_k_artist"), F.col("_r.track_key").alias("_k_track")).drop("_r")
    both = fast.unionByName(slow)
    ms = F.when(F.col("ms_played") >= 0, F.col("ms_played"))
    return both.select("event_id", "listener_id", "track_id",
                       F.col("_c_artist_name").alias("artist_name"), F.col("_c_track_name").alias("track_name"),
                       F.col("_c_album_name").alias("album_name"), F.col("_k_artist").alias("artist_key"),
                       F.col("_k_track").alias("track_key"), "played_at", "received_at", "source",
                       ms.alias("ms_played"))


def dedup_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Newest fetch per (source, artist_id), or per (source, name key) when the id is empty."""
    key = F.when(F.coalesce(F.col("artist_id"), F.lit("")) != "", F.concat(F.lit("id:"), F.col("artist_id")))
    keyed = profiles.withColumn("_k", key)
    by_name = keyed.filter(F.col("_k").isNull()).withColumn("_k", F.concat(F.lit("name:"), match_key("name")))
    keyed = keyed.filter(F.col("_k").isNotNull()).unionByName(by_name)
    latest = latest_profile_per_key(keyed, ["source", "_k"])
    return latest.select("fetch_id", "source", "artist_id", "name", "popularity", "listeners", "fetched_at")


def profile_history(profiles: DataFrame) -> DataFrame:
    """Every version of each artist's figures and genres, per source, with the time from which and until which it held.

    A version lasts while fetches bring the same values; null ``valid_to`` marks the current one. Of fetches at one time
    the highest fetch_id counts.
    """
    artist, values = ["source", "name_key"], ["followers", "popularity", "listeners", "plays", "genres"]
    whole = lambda c: F.when(F.col(c).rlike(r"^[0-9]+\z"), F.col(c).try_cast("long"))
    genres = F.array_sort(F.array_distinct(F.transform("genres", lambda g: F.trim(F.lower(g)))))
    fetched = profiles.select("source", collapsed_key("name").alias("name_key"), "fetched_at", "fetch_id", F.struct(
        F.col("followers.total").alias("followers"), F.col("popularity").cast("int").alias("popularity"), whole("listeners").alias("listeners"),
        whole("playcount").alias("plays"), genres.alias("genres")).alias("now"))
    counted = fetched.groupBy(*artist, "fetched_at").agg(F.max_by("now", "fetch_id").alias("now"))
    in_time = Window.partitionBy(*artist).orderBy("fetched_at")
    changed = (~F.lag("now").over(in_time).eqNullSafe(F.col("now"))).cast("int")
    versions = counted.withColumn("changed", changed).withColumn("version", F.sum("changed").over(in_time)).groupBy(*artist, "version").agg(
        F.min("fetched_at").alias("valid_from"), F.first("now").alias("now"), F.count(F.lit(1)).alias("fetches"))
    until = F.lead("valid_from").over(Window.partitionBy(*artist).orderBy("valid_from"))
    return versions.select(*artist, "valid_from", until.alias("valid_to"), *[f"now.{v}" for v in values], "fetches")


MERGE_SCHEMA = ("event_id long, listener_id long, track_id string, played_at timestamp, received_at timestamp, source string, "
                "ms_played long")
MERGE_COLUMNS = [column.split()[0] for column in MERGE_SCHEMA.split(", ")]


def latest_delivery(df: DataFrame) -> DataFrame:
    """One row per event_id: the latest-received copy."""
    cols = [c for c in MERGE_COLUMNS if c != "event_id"]
    return (df.groupBy("event_id").agg(F.max_by(F.struct(*cols), "received_at").alias("_r"))
              .select("event_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def merge_plays(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target`` by event_id; the batch wins when not older."""
    t = target.select(*MERGE_COLUMNS)
    b = latest_delivery(batch.select(*MERGE_COLUMNS))
    t_s = t.select("event_id", F.struct(*[c for c in MERGE_COLUMNS if c != "event_id"]).alias("t"))
    b_s = b.select("event_id", F.struct(*[c for c in MERGE_COLUMNS if c != "event_id"]).alias("b"))
    j = t_s.join(b_s, "event_id", "full_outer")
    pick = F.when(F.col("b").isNotNull() & (F.col("t").isNull() | (F.col("b.received_at") >= F.col("t.received_at"))),
                  F.col("b")).otherwise(F.col("t"))
    return j.select("event_id", pick.alias("_w")).select(
        "event_id", *[F.col(f"_w.{c}").alias(c) for c in MERGE_COLUMNS if c != "event_id"])


def _count(c: Column) -> Column:
    return F.trim(c).try_cast("bigint")


def reconcile_artist_sources(profiles: DataFrame) -> DataFrame:
    """Join the two services' latest profiles by normalised name; fill gaps, flag conflicts."""
    keyed = profiles.withColumn("name_key", collapsed_key("name"))
    latest = latest_profile_per_key(keyed, ["source", "name_key"])
    low = F.array_sort(F.array_distinct(F.transform("genres", lambda g: F.lower(g))))
    sp = latest.filter(F.col("source") == "spotify").select(
        "name_key", nfc_trim("name").alias("sp_name"), F.col("followers.total").alias("followers"),
        low.alias("sp_genres"))
    lf = latest.filter(F.col("source") == "lastfm").select(
        "name_key", nfc_trim("name").alias("lf_name"), _count(F.col("listeners")).alias("listeners"),
        low.alias("lf_genres"))
    j = sp.join(lf, "name_key", "full_outer")
    g_sp = F.coalesce("sp_genres", F.array().cast("array<string>"))
    g_lf = F.coalesce("lf_genres", F.array().cast("array<string>"))
    conflict = (F.size(g_sp) > 0) & (F.size(g_lf) > 0) & (g_sp != g_lf)
    return j.select("name_key", F.coalesce("sp_name", "lf_name").alias("name"),
                    F.col("sp_name").isNotNull().alias("in_spotify"), F.col("lf_name").isNotNull().alias("in_lastfm"),
                    "followers", "listeners", F.array_sort(F.array_distinct(F.concat(g_sp, g_lf))).alias("genres"),
                    conflict.alias("conflict"))


def flatten_artist_payloads(profiles: DataFrame) -> DataFrame:
    """Typed profile rows: numeric counts, cleaned genres, largest image, Spotify link."""
    genres = F.array_sort(F.array_distinct(F.transform("genres", lambda g: F.lower(F.trim(g)))))
    ranked = F.transform("images", lambda img, i: F.struct(
        img["width"].isNotNull().alias("has_w"), F.coalesce(img["width"], F.lit(0)).alias("w"),
        (-i).alias("order"), img["url"].alias("url")))
    best = F.when(F.size("images") > 0, F.array_max(ranked)["url"])
    return profiles.select(
        "fetch_id", "source", "artist_id", nfc_trim("name").alias("name_clean"),
        F.col("followers.total").alias("followers"), "popularity",
        _count(F.col("listeners")).alias("listeners"), _count(F.col("playcount")).alias("plays"),
        genres.alias("genres"), best.alias("image_url"),
        F.try_element_at("external_urls", F.lit("spotify")).alias("spotify_url"), "fetched_at")


CATALOG_COLUMNS = ["row_id", "track_id", "artists", "album_name", "track_name", "release_date",
                   "release_precision", "popularity", "duration_ms", "explicit", "danceability", "energy", "key",
                   "loudness", "mode", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
                   "tempo", "time_signature", "track_genre"]


def load_track_catalog(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed catalog lines, quarantined lines with a reason)."""
    d = F.col("release_date")
    precision = (F.when(d.rlike(r"^[0-9]{4}\z"), F.lit("year"))
                  .when(d.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z"), F.lit("month"))
                  .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(d, "yyyy-MM-dd").isNotNull(),
                        F.lit("day")))
    date = (F.when(precision == "year", F.try_to_date(F.concat(d, F.lit("-01-01")), "yyyy-MM-dd"))
             .when(precision == "month", F.try_to_date(F.concat(d, F.lit("-01")), "yyyy-MM-dd"))
             .when(precision == "day", F.try_to_date(d, "yyyy-MM-dd")))
    parsed = parse_list_literal(F.col("artists"))
    reason = (F.when(F.col("artists").isNull(), F.lit("artists_missing"))
               .when(~is_list_literal(F.col("artists")) | parsed.isNull(), F.lit("artists_unparsable"))
               .when(F.col("track_name").isNull(), F.lit("track_name_missing")))
    staged = catalog.withColumn("_reason", reason)
    good = staged.filter(F.col("_reason").isNull()).select(
        "row_id", "track_id", parsed.alias("artists"), "album_name", "track_name", date.alias("release_date"),
        precision.alias("release_precision"), "popularity",
        F.when(F.col("duration_ms") != 0, F.col("duration_ms")).alias("duration_ms"), "explicit",
        "danceability", "energy", "key", "loudness", "mode", "speechiness", "acousticness", "instrumentalness",
        "liveness", "valence", F.when(F.col("tempo") != 0, F.col("tempo")).alias("tempo"), "time_signature",
        "track_genre")
    bad = staged.filter(F.col("_reason").isNotNull()).select("row_id", "track_id", "artists",
                                                             F.col("_reason").alias("reason"))
    return good, bad
