"""Quality gate jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import quality as ops
from encore.plans.params import as_utc
from encore.session import output_root
from encore.sources.tables import Tables

# Key of each raw table for the duplicate check.
DUPLICATE_KEYS = {
    "scrobbles": ["event_id"],
    "api_responses": ["response_id"],
    "payments": ["transaction_id"],
    "air_readings": ["sensor_id", "timestamp"],
    "track_catalog": ["track_id"],
}

# Arrival-time column of each data set for the freshness check.
ARRIVAL_COLUMNS = {
    "scrobbles": "received_at",
    "api_responses": "fetched_at",
    "artist_profiles": "fetched_at",
    "staging_raw": "loaded_at",
}


# Tables that services and people fill; saved charts and partners' lists have checks of their own.
COMPLETE_TABLES = ("track_catalog", "artist_profiles", "listeners", "scrobbles", "api_responses", "staging_raw",
                   "staging_changes", "air_readings", "payments")


class QualityGateError(RuntimeError):
    """Raised when a quality gate run has failing checks."""


def check_schema(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the catalog's data contract, per rule."""
    t = Tables(spark, base)
    return ops.check_schema(t.track_catalog, t.scrobbles)


def check_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Missing-value share of every column of the nine collected tables."""
    t = Tables(spark, base)
    return ops.check_completeness({name: getattr(t, name) for name in COMPLETE_TABLES})


def check_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Keys that occur more than once, with copy counts."""
    t = Tables(spark, base)
    out = None
    for name, keys in DUPLICATE_KEYS.items():
        part = ops.duplicates(getattr(t, name), name, keys)
        out = part if out is None else out.unionByName(part)
    return out


def check_freshness(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Age of the newest arrival and missed days per data set."""
    t = Tables(spark, base)
    when = as_utc(as_of)
    out = None
    for name, col in ARRIVAL_COLUMNS.items():
        part = ops.freshness(getattr(t, name).select(F.col(col).alias("t")), name, when)
        out = part if out is None else out.unionByName(part)
    return out


def check_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Sensor readings over three standard deviations from their sensor's mean."""
    return ops.check_anomalies(Tables(spark, base).air_readings)


def daily_quality_report(spark: SparkSession, base: str, as_of=None, target: str | None = None,
                         fail_on_error: bool = False) -> DataFrame:
    """Daily gate over the play table, written as a dated report table.

    With ``fail_on_error`` the run raises ``QualityGateError`` after writing the report
    when any check fails (the scheduled gate); by default it only reports.
    """
    t = Tables(spark, base)
    when = as_utc(as_of)
    report = ops.daily_quality_report(t.scrobbles, t.listeners, t.track_catalog, when)
    target = target or f"{output_root(spark)}/quality_report"
    path = f"{target}/report_date={when.date().isoformat()}"
    report.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if fail_on_error:
        failed = [r["check_name"] for r in written.filter(~F.col("passed")).select("check_name").collect()]
        if failed:
            raise QualityGateError(f"failing checks: {', '.join(sorted(failed))}")
    return written
