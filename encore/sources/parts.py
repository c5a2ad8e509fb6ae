"""Tables in parts, such as months, of which a batch replaces only those that it touches.

A version writes its parts to folders of their own, and then the list of all parts with the folder that holds each.
Readers follow the newest list, so they never see half a version, and earlier ones stay readable. One job writes at a
time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from encore.sources import snapshots

LIST = "parts"


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table, oldest first."""
    return snapshots.finished_snapshots(spark, root, LIST)


def part_folders(spark: SparkSession, root: str, version: int | None = None) -> dict[str, str]:
    """The folder of each part in the newest version, or in the given one."""
    known = versions(spark, root)
    if not known:
        return {}
    listed = spark.read.parquet(snapshots.snapshot_path(root, LIST, known[-1] if version is None else version))
    return {r.part: r.folder for r in listed.collect()}


def read_parts(spark: SparkSession, root: str, schema: str, wanted: Iterable[str] | None = None, version: int | None = None) -> DataFrame:
    """Rows of the wanted parts (default: all); no other part is read."""
    folders = part_folders(spark, root, version)
    found = [f for part, f in folders.items() if wanted is None or part in wanted]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def replace_parts(df: DataFrame, root: str, by: str) -> int:
    """Write a new version in which the parts found in column ``by`` of ``df`` hold its rows; returns its number.

    The other parts stay where they are. Large parts are written by several tasks.
    """
    spark = df.sparkSession
    version = max(versions(spark, root), default=0) + 1
    folder = f"{root.rstrip('/')}/data/{version}-{uuid.uuid4().hex}"
    df.hint("rebalance", by).write.partitionBy(by).parquet(folder)
    written = {name.split("=", 1)[1]: f"{folder}/{name}" for name in snapshots.folders(spark, folder)}
    rows = sorted({**part_folders(spark, root), **written}.items())
    snapshots.write_snapshot(spark.createDataFrame(rows, "part string, folder string").coalesce(1), root, LIST, version)
    return version
