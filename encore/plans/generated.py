"""Jobs that rebuild the project's paged and generated inputs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from encore.operators import generate, paging
from encore.session import output_root
from encore.sources.snapshots import write_snapshot
from encore.sources.tables import Tables


def gen_tracks(spark: SparkSession, base: str, count: int | None = None, seed: int = 42) -> DataFrame:
    """A reproducible stand-in catalog; by default as many lines as the real catalog,
    drawing genres from the catalog's own labels."""
    catalog = Tables(spark, base).track_catalog
    n = catalog.count() if count is None else count
    return generate.gen_tracks(spark, n, seed, catalog.select("track_genre"))


def collect_paged_records(spark: SparkSession, base: str, page_size: int = 10, max_records: int = 100,
                          target: str | None = None) -> DataFrame:
    """Records of the generic paged source, written as one epoch-stamped snapshot."""
    records = paging.collect_paged_records(Tables(spark, base).api_responses, page_size, max_records)
    root = target or f"{output_root(spark)}/paged"
    path = write_snapshot(records, root, "records", int(time.time()))
    return spark.read.parquet(path).select("pos", "page_start", "id", "user_id", "title")
