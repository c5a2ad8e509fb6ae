"""Reading the raw tables of the listening service.

Each table is one Parquet dataset named ``<name>.parquet`` inside a base folder. Reads
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "track_catalog", "artist_profiles", "listeners", "scrobbles", "api_responses",
    "staging_raw", "staging_changes", "air_readings", "payments",
    "chart_manifests", "chart_files", "artist_searches", "partner_catalog",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema=None) -> DataFrame:
    """Read one raw table from ``base``, with a declared schema when one is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).scrobbles`` reads ``scrobbles.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        from encore.session import checkpoint_dir, prepare
        self.spark = prepare(spark)
        self.base = base
        checkpoint_dir(spark)

    def read(self, name: str, schema=None) -> DataFrame:
        """Read ``name`` with a declared schema."""
        return read_table(self.spark, self.base, name, schema)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
