"""Streams over delivered play events: deduplication, five-minute charts, track totals.

Charts and totals follow the table that ``start_dedup`` writes, so no event counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.operators.plays import track_artist
from encore.sources.schemas import SCROBBLES
from encore.streaming.common import batches, file_stream, started, to_batches

DEDUP_COLUMNS = ["event_id", "listener_id", "track_id", "played_at", "received_at", "source"]
WINDOW = "5 minutes"
# Plays may arrive up to ten days after they happened.
LATENESS = "11 days"


def start_dedup(spark: SparkSession, source_dir: str, plays: str, checkpoint: str, tracked: bool = False,
                available_now: bool = True, files_per_batch: int | None = None, lateness: str = LATENESS) -> StreamingQuery:
    """Append each event's first delivery once to the table ``plays``; with ``tracked``, of deliveries that name a track.

    Copies of an event share its play time. The state store holds an event until ``lateness`` after it; what comes
    later than that is dropped. An event is new in the micro-batch that saw it first, by the time at which that
    batch began: the clocks of machines that take over from each other must not differ by more than a restart takes.
    """
    rows = file_stream(spark, source_dir, SCROBBLES, files_per_batch).where("played_at is not null")
    if tracked:
        rows = rows.where("track_id is not null")
    others = [c for c in DEDUP_COLUMNS if c not in ("event_id", "played_at")]
    seen = rows.withColumn("seen_at", F.current_timestamp()).withWatermark("played_at", lateness)
    events = seen.groupBy("event_id", "played_at").agg(F.min_by(F.struct(*others), "received_at").alias("first"), F.min("seen_at").alias("seen_at"))
    new = events.where(F.col("seen_at") == F.current_timestamp()).select("event_id", "played_at", "first.*").select(*DEDUP_COLUMNS)
    return started(spark, to_batches(new, plays), checkpoint, available_now)


def deduplicated(spark: SparkSession, plays: str) -> DataFrame:
    return spark.read.parquet(plays).select(*DEDUP_COLUMNS)


def _new_plays(spark: SparkSession, plays: str, files_per_batch: int | None) -> DataFrame:
    return file_stream(spark, batches(plays), T.StructType([SCROBBLES[c] for c in DEDUP_COLUMNS]), files_per_batch)


def _window_counts(spark: SparkSession, plays: str, catalog: DataFrame, files_per_batch: int | None, lateness: str) -> DataFrame:
    """Plays per five-minute window and credited artist, as a stream."""
    credited = _new_plays(spark, plays, files_per_batch).withWatermark("played_at", lateness).join(track_artist(catalog), "track_id")
    counts = credited.groupBy(F.window("played_at", WINDOW), "artist").agg(F.count(F.lit(1)).alias("plays"))
    return counts.select(F.col("window.start").alias("window_start"), "artist", "plays")


def start_trending(spark: SparkSession, plays: str, catalog: DataFrame, target: str, checkpoint: str,
                   available_now: bool = True, files_per_batch: int | None = None, lateness: str = LATENESS) -> StreamingQuery:
    """Follow the table ``plays``, and write the new counts of all windows that changed; ``trending`` reads them."""
    counts = _window_counts(spark, plays, catalog, files_per_batch, lateness)
    return started(spark, to_batches(counts, target), checkpoint, available_now)


def start_closed_windows(spark: SparkSession, plays: str, catalog: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None, lateness: str = LATENESS) -> StreamingQuery:
    """Follow the table ``plays``, and append each window once, when no more plays of it can come; ``trending`` reads them."""
    counts = _window_counts(spark, plays, catalog, files_per_batch, lateness)
    return started(spark, counts.writeStream.format("parquet").option("path", target), checkpoint, available_now)


def trending(spark: SparkSession, target: str) -> DataFrame:
    """The five-minute charts: plays per (window, artist), latest count, and the artist's rank within the window."""
    counts = spark.read.parquet(target).groupBy("window_start", "artist").agg(F.max("plays").alias("plays"))
    order = Window.partitionBy("window_start").orderBy(F.desc("plays"), "artist")
    return counts.withColumn("rank", F.row_number().over(order))


def start_track_totals(spark: SparkSession, plays: str, target: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Follow the table ``plays``, and write the new totals of all tracks that were played; ``track_totals`` reads them."""
    totals = _new_plays(spark, plays, files_per_batch).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("plays"), F.max("played_at").alias("last_played_at"))
    return started(spark, to_batches(totals, target), checkpoint, available_now)


def track_totals(spark: SparkSession, target: str) -> DataFrame:
    """Running totals per track: distinct events and latest play."""
    return spark.read.parquet(target).groupBy("track_id").agg(
        F.max("plays").alias("plays"), F.max("last_played_at").alias("last_played_at"))
