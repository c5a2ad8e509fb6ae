"""Staging table jobs: reads, change application and point-in-time reconstruction.

A run of ``staging_apply_changes`` writes a new snapshot folder holding the table, the
rejected changes and a one-row meta table with the id high-water mark and the row
count. The snapshot that was read is never overwritten.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import staging as ops
from encore.plans.params import as_utc
from encore.session import output_root
from encore.sources import snapshots
from encore.sources.tables import Tables

DATASET = "staging_raw"


def staging_read(spark: SparkSession, base: str) -> DataFrame:
    """The staging table in id order with a content preview."""
    return ops.staging_read(Tables(spark, base).staging_raw)


def staging_count(spark: SparkSession, base: str) -> DataFrame:
    """Row count of the staging table."""
    return ops.staging_count(Tables(spark, base).staging_raw)


def staging_insert(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The table after the requested inserts (over-long names rejected).

    The new ids by change_id and the rejected inserts with their reason are written
    under ``target``.
    """
    t = Tables(spark, base)
    table, ids, rejected = ops.staging_insert(t.staging_raw, t.staging_changes)
    target = target or f"{output_root(spark)}/staging-insert-{time.time_ns()}"
    ids.write.mode("overwrite").parquet(f"{target}/new_ids")
    (rejected.select("change_id", "batch_id", "file_name", F.col("reject_reason").alias("reason"))
             .write.mode("overwrite").parquet(f"{target}/rejected"))
    return table


def staging_update(spark: SparkSession, base: str) -> DataFrame:
    """The table after the requested content updates."""
    t = Tables(spark, base)
    return ops.staging_update(t.staging_raw, t.staging_changes)


def staging_delete(spark: SparkSession, base: str) -> DataFrame:
    """The table after the requested deletes."""
    t = Tables(spark, base)
    return ops.staging_delete(t.staging_raw, t.staging_changes)


def snapshot_metas(spark: SparkSession, root: str) -> list[dict]:
    """The meta row and folder of each finished snapshot, oldest first."""
    folders = [snapshots.snapshot_path(root, DATASET, stamp)
               for stamp in snapshots.finished_snapshots(spark, root, DATASET, marker="meta/_SUCCESS")]
    return [spark.read.parquet(f"{folder}/meta").first().asDict() | {"folder": folder} for folder in folders]


def load_current(spark: SparkSession, root: str, raw: DataFrame) -> tuple[DataFrame, int | None]:
    """The latest finished snapshot under ``root`` with its stored high-water mark, or ``raw``."""
    stamps = snapshots.finished_snapshots(spark, root, DATASET, marker="meta/_SUCCESS")
    if not stamps:
        return raw, None
    folder = snapshots.snapshot_path(root, DATASET, stamps[-1])
    meta = spark.read.parquet(f"{folder}/meta").first()
    return spark.read.parquet(f"{folder}/table"), int(meta["high_water_mark"])


def apply_and_write(spark: SparkSession, raw: DataFrame, changes: DataFrame, root: str,
                    hwm: int | None = None) -> tuple[str, DataFrame]:
    """Apply ``changes`` to ``raw`` and write a new snapshot under ``root``.

    The snapshot's meta table names the last batch it holds and that batch's time.
    """
    before = snapshot_metas(spark, root)
    last = changes.agg(F.max("batch_id"), F.max("requested_at")).first()
    if last[0] is None and before:
        last = (before[-1]["last_batch"], before[-1]["applied_until"])
    final, rejected, new_hwm = ops.apply_changes(raw, changes, hwm=hwm)
    stamp = time.time_ns() // 1000
    folder = snapshots.snapshot_path(root, DATASET, stamp)
    final.write.mode("overwrite").parquet(f"{folder}/table")
    (rejected.select("change_id", "batch_id", "op", "target_id", "file_name", "requested_at",
                     F.col("reject_reason").alias("reason"))
             .write.mode("overwrite").parquet(f"{folder}/rejected"))
    written = spark.read.parquet(f"{folder}/table")
    meta = spark.range(1).select(F.lit(new_hwm).cast("bigint").alias("high_water_mark"),
                                 F.lit(written.count()).cast("bigint").alias("row_count"),
                                 F.lit(last[0]).cast("bigint").alias("last_batch"),
                                 F.lit(last[1]).cast("timestamp").alias("applied_until"))
    meta.write.mode("overwrite").parquet(f"{folder}/meta")
    return folder, written


def staging_apply_changes(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Apply all batched change requests and return the new snapshot of the table."""
    t = Tables(spark, base)
    root = root or f"{output_root(spark)}/staging-{time.time_ns()}"
    _, written = apply_and_write(spark, t.staging_raw, t.staging_changes, root)
    return written.select(*ops.COLUMNS)


def staging_as_of(spark: SparkSession, base: str, as_of=None, root: str | None = None) -> DataFrame:
    """The table as it stood at ``as_of``: only batches finished by then are applied.

    Without ``as_of`` every batch counts. With ``root`` the starting table is the newest
    finished snapshot there that holds no later batch, and only the batches after it are
    applied; without one it is ``staging_raw``. Snapshots must have taken the batches in order.
    """
    t = Tables(spark, base)
    when = as_utc(as_of) if as_of is not None else None
    start, hwm, changes = t.staging_raw, None, t.staging_changes
    for meta in reversed(snapshot_metas(spark, root) if root else []):
        until = meta["applied_until"]
        if until is None or when is None or until.timestamp() <= when.timestamp():
            start, hwm = spark.read.parquet(f"{meta['folder']}/table"), int(meta["high_water_mark"])
            if meta["last_batch"] is not None:
                changes = changes.filter(F.col("batch_id") > meta["last_batch"])
            break
    final, _, _ = ops.apply_changes(start, changes, as_of=when, hwm=hwm)
    return final


# Expected-result SQL (DuckDB dialect) for the read-only staging views.
STAGING_READ_SQL = """
SELECT id, file_name, substr(data_content, 1, 30) || '...' AS preview, loaded_at FROM staging_raw ORDER BY id
"""

STAGING_COUNT_SQL = "SELECT count(*) AS row_count FROM staging_raw"

STAGING_DELETE_SQL = """
SELECT id, data_content, file_name, loaded_at FROM staging_raw
WHERE id NOT IN (SELECT target_id FROM staging_changes
                 WHERE lower(trim(op)) = 'delete' AND target_id IS NOT NULL)
"""

STAGING_UPDATE_SQL = """
WITH ups AS (SELECT target_id AS id, arg_max(struct_pack(c := data_content), (batch_id, change_id)) AS u
             FROM staging_changes WHERE lower(trim(op)) = 'update' AND target_id IS NOT NULL GROUP BY target_id)
SELECT r.id, CASE WHEN ups.id IS NOT NULL THEN ups.u.c ELSE r.data_content END AS data_content, r.file_name,
       r.loaded_at
FROM staging_raw r LEFT JOIN ups USING (id)
"""
