"""Cleaning, deduplication and merge jobs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import first_listed
from encore.operators import cleaning as ops
from encore.operators.spelling import reconcile_catalogs
from encore.plans.params import as_utc
from encore.session import output_root
from encore.sources.parts import read_parts, replace_parts
from encore.sources.schemas import TRACK_CATALOG
from encore.sources.tables import Tables

DEFAULT_CUTOFF = "2024-07-01T00:00:00+00:00"


def dedup_scrobbles(spark: SparkSession, base: str) -> DataFrame:
    """One row per play event with copy count and late flag."""
    return ops.dedup_scrobbles(Tables(spark, base).scrobbles)


def clean_scrobbles(spark: SparkSession, base: str) -> DataFrame:
    """Standardised play rows with match keys."""
    return ops.clean_scrobbles(Tables(spark, base).scrobbles)


def dedup_latest_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Newest fetch of each artist profile per source."""
    return ops.dedup_latest_profiles(Tables(spark, base).artist_profiles)


def artist_profile_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write every version of each artist profile, with its period of validity, to ``target``."""
    target = target or f"{output_root(spark)}/profile-history-{time.time_ns()}"
    ops.profile_history(Tables(spark, base).artist_profiles).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def reconcile_artist_sources(spark: SparkSession, base: str) -> DataFrame:
    """Both services' artist profiles cross-referenced by normalised name."""
    return ops.reconcile_artist_sources(Tables(spark, base).artist_profiles)


def reconcile_track_catalogs(spark: SparkSession, base: str) -> DataFrame:
    """A partner's track list linked to the catalog, with release years filled in and conflicting ones marked."""
    t = Tables(spark, base)
    return reconcile_catalogs(t.partner_catalog, t.track_catalog.withColumn("artist", first_listed(F.col("artists"))))


def flatten_artist_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Fetched artist profiles as typed rows."""
    return ops.flatten_artist_payloads(Tables(spark, base).artist_profiles)


def incremental_merge_plays(spark: SparkSession, base: str, cutoff=DEFAULT_CUTOFF,
                            target: str | None = None) -> DataFrame:
    """Upsert the deliveries received from ``cutoff`` on into the play table as of then.

    Both loads are batches of ``merge_batch``, and the second replaces only the months it has plays of. Merging a batch
    again changes nothing.
    """
    when = as_utc(cutoff)
    s = Tables(spark, base).scrobbles.select(*ops.MERGE_COLUMNS)
    root = target or f"{output_root(spark)}/plays-{time.time_ns()}"
    merge_batch(s.filter(F.col("received_at") < F.lit(when)), root)
    merge_batch(s.filter(F.col("received_at") >= F.lit(when)), root)
    return read_parts(spark, root, ops.MERGE_SCHEMA)


def merge_batch(batch: DataFrame, root: str) -> int:
    """Merge delivered plays into the table under ``root``, by event; returns the number of the table's new version.

    Only months that the batch has plays of are read and written; plays without a time are a part of their own. Copies
    of an event must agree on its time.
    """
    month = F.coalesce(F.date_format("played_at", "yyyy-MM"), F.lit("none"))
    touched = [r[0] for r in batch.select(month).distinct().collect()]
    before = read_parts(batch.sparkSession, root, ops.MERGE_SCHEMA, touched)
    return replace_parts(ops.merge_plays(before, batch).withColumn("month", month), root, "month")


def load_track_catalog(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Typed catalog lines written as a table; unusable lines go to quarantine."""
    good, bad = ops.load_track_catalog(Tables(spark, base).read("track_catalog", TRACK_CATALOG))
    root = target or f"{output_root(spark)}/catalog"
    good.write.mode("overwrite").parquet(f"{root}/tracks")
    bad.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/tracks").select(*ops.CATALOG_COLUMNS)


# Expected-result SQL (DuckDB dialect) for the deduplicated play table.
DEDUP_SCROBBLES_SQL = """
SELECT event_id, p.listener_id AS listener_id, p.track_id AS track_id, p.artist_name AS artist_name,
       p.track_name AS track_name, p.album_name AS album_name, p.played_at AS played_at,
       first_received_at, p.source AS source, p.ms_played AS ms_played, copies,
       CASE WHEN p.played_at IS NULL THEN NULL ELSE first_received_at - p.played_at > INTERVAL 1 HOUR END AS late
FROM (SELECT event_id, arg_min(struct_pack(listener_id, track_id, artist_name, track_name, album_name, played_at,
                                           source, ms_played), received_at) AS p,
             min(received_at) AS first_received_at, count(*) AS copies
      FROM scrobbles GROUP BY event_id)
"""
