"""Jobs on listeners' play histories: loading them, finding their tracks, and who stays."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import history
from encore.operators.plays import first_deliveries
from encore.operators.responses import flatten_scrobbles
from encore.session import output_root
from encore.sources import files
from encore.sources.tables import Tables


def resolve_play_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Every play with its catalog track, by id or else by name, so that charts lose no plays."""
    t = Tables(spark, base)
    return history.resolve_play_tracks(t.scrobbles, t.track_catalog)


def load_user_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the play history found in recent-play responses to ``target``, replacing what it held."""
    t = Tables(spark, base)
    target = target or f"{output_root(spark)}/user-history-{time.time_ns()}"
    history.user_history(flatten_scrobbles(t.api_responses), t.listeners, t.track_catalog).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


PLAY_FIELDS = "event_id long, listener_id long, track_id string, artist_name string, track_name string, album_name string, played_at timestamp, ms_played long"


def export_play_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Hand over all plays as JSON files, one list per day, and return what reading them back gives.

    Files in ``target`` are replaced; those of days without plays are left alone.
    """
    schema = T.StructType.fromDDL(PLAY_FIELDS)
    target = target or f"{output_root(spark)}/play-history-{time.time_ns()}"
    plays = first_deliveries(Tables(spark, base).scrobbles, schema.names, require_played=True).select(schema.names)
    named = plays.withColumn("file_name", F.date_format("played_at", "'plays_'yyyy-MM-dd'.json'"))
    files.write_json_arrays(named, target, "file_name", ["played_at", "event_id"])
    return files.read_json_arrays(spark, target, schema)


def listener_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each month's new listeners who play again in later months."""
    return history.listener_retention(Tables(spark, base).scrobbles)


LISTENER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT listener_id, date_trunc('month', played_at)::DATE AS month FROM scrobbles
                WHERE played_at IS NOT NULL AND listener_id IS NOT NULL),
firsts AS (SELECT listener_id, min(month) AS cohort FROM active GROUP BY listener_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
months AS (SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH))::DATE AS month
           FROM sizes)
SELECT months.cohort, datediff('month', months.cohort, months.month)::INTEGER AS months_after, cohort_size,
       count(listener_id) AS active, count(listener_id) / cohort_size AS retention
FROM months LEFT JOIN (SELECT * FROM active JOIN firsts USING (listener_id)) AS seen
     ON seen.cohort = months.cohort AND seen.month = months.month
GROUP BY months.cohort, months.month, cohort_size
"""
