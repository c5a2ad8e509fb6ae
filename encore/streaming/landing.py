"""Continuous landing of API responses: accepted bodies as they are, the rest in quarantine with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.operators.responses import classify_landing
from encore.sources.schemas import API_RESPONSES
from encore.streaming.common import file_stream, started

RESULT_COLUMNS = ["response_id", "source", "method", "fetched_at", "status", "reason"]


def start_landing(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Land each response of ``source_dir`` once in ``target``, accepted and rejected ones in folders of their own.

    The state store remembers every response id, so a response landed again is recognised however late it comes.
    """
    rows = classify_landing(file_stream(spark, source_dir, API_RESPONSES, files_per_batch))
    return started(spark, rows.writeStream.format("parquet").partitionBy("status", "fetch_date").option("path", target), checkpoint, available_now)


def landed(spark: SparkSession, target: str) -> DataFrame:
    """The landing log: one row per landed response with status and reason."""
    return spark.read.parquet(target).select(*RESULT_COLUMNS)


def accepted(spark: SparkSession, target: str) -> DataFrame:
    """The raw table: accepted responses with their bodies unchanged."""
    return spark.read.parquet(target).where("status = 'ok'").drop("status", "reason", "error_message")


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Rejected responses, each with its reason."""
    return spark.read.parquet(target).where(F.col("status") == "rejected").drop("status")
