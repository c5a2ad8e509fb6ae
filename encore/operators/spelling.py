"""Names that differ by a few typing errors, found without comparing each with each.

Two names at most e edits apart share a piece: if one is cut into e + 1 pieces, one of them stands unchanged in the other,
moved by no more places than the edits left and right of it allow. So names are joined on pieces, whatever their length, and
only pairs that share one are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import match_key
from encore.operators.plays import track_first_line
from encore.operators.topk import top_k_per_group

EDITS = 2


def _piece(size: Column, k: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``k`` of a name of ``size`` characters; the last pieces take the rest."""
    short, longer = F.floor(size / (edits + 1)), k - (edits + 1 - size % (edits + 1))
    return k * short + F.greatest(F.lit(0), longer), short + (longer >= 0).cast("int")


def near_names(left: DataFrame, right: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (left, right, edits) of names at most ``edits`` insertions, deletions or replacements apart.

    Both sides have one column, ``name``, without repeats or nulls.
    """
    size, k = F.length("name"), F.explode(F.sequence(F.lit(0), F.lit(edits)))
    start, length = _piece(F.col("size"), F.col("k"), edits)
    pieces = right.withColumn("size", size).withColumn("k", k).select(
        F.col("name").alias("right"), "size", "k", F.substring("name", (start + 1).cast("int"), length.cast("int")).alias("piece"))
    sizes = F.explode(F.sequence(F.greatest(F.lit(0), size - edits), size + edits))
    grown = size - F.col("size")
    lowest = F.greatest(F.lit(0), start - F.col("k"), start + grown - (edits - F.col("k")))
    highest = F.least(size - length, start + F.col("k"), start + grown + (edits - F.col("k")))
    places = left.withColumn("size", sizes).withColumn("k", k).where(lowest <= highest).withColumn("at", F.explode(F.sequence(lowest, highest)))
    asked = places.select(F.col("name").alias("left"), "size", "k", F.substring("name", (F.col("at") + 1).cast("int"), length.cast("int")).alias("piece"))
    distance = F.levenshtein("left", "right", edits)
    return asked.distinct().join(pieces, ["size", "k", "piece"]).select("left", "right", distance.alias("edits")).where("edits >= 0").distinct()


def tolerant_search(queries: DataFrame, artists: DataFrame, limit: int = 30) -> DataFrame:
    """The artists (artist, plays) spelt most like each ``query``, whatever the case, padding and Unicode form of both.

    Fewest edits come first, then most plays, then names in order. Queries without any text find nothing.
    """
    asked = queries.select("query").distinct().withColumn("left", match_key("query")).where("`left` <> ''").checkpoint()
    known = artists.withColumn("right", match_key("artist")).checkpoint()
    pairs = near_names(asked.select(F.col("left").alias("name")).distinct(), known.select(F.col("right").alias("name")).distinct())
    best = top_k_per_group(pairs.join(known, "right"), limit, ["left"], [F.asc("edits"), F.desc("plays"), F.asc("artist")])
    return asked.join(best, "left").select("query", "rank", "artist", "edits", "plays")


def reconcile_catalogs(items: DataFrame, lines: DataFrame, tolerance_ms: int = 2000) -> DataFrame:
    """The catalog track of each item of another list, however artist and title are misspelt, with its release year.

    ``items`` has item_id, artist, title, duration_s and release_year; ``lines`` are catalog lines with their main
    ``artist``. Names may be two edits apart and lengths ``tolerance_ms``; of several tracks the one with the fewest
    edits wins, then the lowest id. A known year of the catalog comes before the item's; ``conflict`` says that both are
    known and differ.
    """
    step = 2 * tolerance_ms + 1
    listed = lines.where("artist is not null and track_name is not null and duration_ms is not null").select(
        "track_id", match_key("artist").alias("line_artist"), match_key("track_name").alias("right"), "duration_ms",
        F.floor(F.col("duration_ms") / step).alias("slot")).distinct().checkpoint()
    length = F.col("duration_s") * 1000
    asked = items.where("artist is not null and title is not null and duration_s is not null").select(
        "item_id", match_key("artist").alias("item_artist"), match_key("title").alias("left"), length.alias("length")).checkpoint()
    slots = F.explode(F.sequence(F.floor((F.col("length") - tolerance_ms) / step), F.floor((F.col("length") + tolerance_ms) / step)))
    titles = near_names(asked.select(F.col("left").alias("name")).distinct(), listed.select(F.col("right").alias("name")).distinct())
    pairs = asked.join(titles, "left").withColumn("slot", slots).join(listed, ["right", "slot"]).where(
        F.abs(F.col("length") - F.col("duration_ms")) <= tolerance_ms).withColumn("artist_edits", F.levenshtein("item_artist", "line_artist", EDITS))
    edits = (F.col("edits") + F.col("artist_edits")).cast("int")
    best = pairs.where("artist_edits >= 0").groupBy("item_id").agg(F.min(F.struct(edits.alias("edits"), "track_id")).alias("best"))
    year = F.substring("release_date", 1, 4)
    years = track_first_line(lines, ["release_date"]).select("track_id", F.when(year.rlike(r"^[0-9]{4}\z"), year.cast("int")).alias("year"))
    matched = items.join(best, "item_id", "left").withColumn("track_id", F.col("best.track_id")).join(years, "track_id", "left")
    return matched.select("item_id", "track_id", "best.edits", F.coalesce("year", F.col("release_year").cast("int")).alias("release_year"),
                          F.coalesce(F.col("year") != F.col("release_year"), F.lit(False)).alias("conflict"))
