"""Jobs over landed API responses."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx
from encore.operators import responses as ops
from encore.session import output_root
from encore.sources.parts import part_folders, read_parts, replace_parts
from encore.sources.schemas import API_RESPONSES
from encore.sources.tables import Tables

LANDING_COLUMNS = ["response_id", "source", "method", "request_key", "fetched_at", "fetch_date",
                   "status", "reason", "error_message"]


def split_api_errors(spark: SparkSession, base: str) -> DataFrame:
    """Every landed response classified as good or failed."""
    return ops.split_api_errors(Tables(spark, base).api_responses)


def unwrap_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Records of every accepted response at its method's path."""
    return ops.unwrap_envelope(Tables(spark, base).api_responses)


def flatten_scrobbles(spark: SparkSession, base: str) -> DataFrame:
    """Recent-play responses flattened into play rows."""
    return ops.flatten_scrobbles(Tables(spark, base).api_responses)


def json_path_query(spark: SparkSession, base: str) -> DataFrame:
    """Artist counts read straight from stored getinfo bodies."""
    return ops.json_path_query(Tables(spark, base).api_responses)


def profile_response_fields(spark: SparkSession, base: str) -> DataFrame:
    """The schema of the raw bodies as it was sent: fields, types, frequency and period per source and method."""
    return ops.response_fields(Tables(spark, base).api_responses)


def ingest_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Daily ingestion health per source."""
    return ops.ingest_metrics(Tables(spark, base).api_responses)


def response_time_trends(spark: SparkSession, base: str, target: str | None = None, until: str | None = None) -> DataFrame:
    """Calls and response times per source, by week and by month.

    Sketches of finished days are kept in ``target``, and a run reads only the responses of days since the last run, up to
    ``until`` (a date, itself left out; default: all days).
    """
    target = target or f"{output_root(spark)}/response-times-{time.time_ns()}"
    done = max(part_folders(spark, target), default="0001-01-01")
    until = until or "9999-12-31"
    if done < until:
        new = Tables(spark, base).api_responses.where((F.col("fetched_at") >= F.lit(done).cast("timestamp")) & (F.col("fetched_at") < F.lit(until).cast("timestamp")))
        sketches = approx.duration_sketches(new).checkpoint()
        last = sketches.agg(F.max("day")).first()[0]
        if last:
            replace_parts(sketches.withColumn("until", F.lit(min(until, str(last + dt.timedelta(days=1))))), target, "until")
    return approx.duration_quantiles(read_parts(spark, target, approx.DURATION_SKETCHES))


def write_landing(classified: DataFrame, target: str) -> tuple[str, str, str]:
    """Write accepted bodies (unchanged) to ``target/raw`` partitioned by source, method and
    fetch date, rejected responses with their reason to ``target/quarantine``, and the
    landing log (one row per response with status and reason) to ``target/log``.

    A day with many bodies is split over several tasks and files. All three tables are replaced on every run, so a rerun never duplicates rows.
    """
    raw, quarantine, log = f"{target}/raw", f"{target}/quarantine", f"{target}/log"
    classified = classified.persist()
    (classified.filter(F.col("status") == "ok")
               .select("response_id", "request_key", "fetched_at", "http_status", "duration_ms", "body",
                       "source", "method", "fetch_date")
               .hint("rebalance", "source", "method", "fetch_date")
               .write.mode("overwrite").partitionBy("source", "method", "fetch_date").parquet(raw))
    (classified.filter(F.col("status") == "rejected")
               .select("response_id", "source", "method", "request_key", "fetched_at", "fetch_date",
                       "http_status", "duration_ms", "reason", "error_message", "body")
               .write.mode("overwrite").parquet(quarantine))
    classified.select(*LANDING_COLUMNS).write.mode("overwrite").parquet(log)
    classified.unpersist()
    return raw, quarantine, log


def land_api_responses(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Land every response once: accepted to the raw table, rejected to quarantine.

    Returns the landing log written beside the two tables.
    """
    target = target or f"{output_root(spark)}/landing"
    responses = Tables(spark, base).read("api_responses", API_RESPONSES)
    _, _, log = write_landing(ops.classify_landing(responses), target)
    return spark.read.parquet(log).select(*LANDING_COLUMNS)
