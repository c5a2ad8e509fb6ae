"""Epoch-stamped snapshots: ``<root>/<dataset>/snapshot_ts=<epoch>/``.

Each snapshot is written straight into its own folder, so each carries its own
``_SUCCESS`` marker; readers take only finished snapshots. Writing the same
``snapshot_ts`` again replaces that snapshot (idempotent rerun) and never touches others.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder another name on the same storage."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.rename(jpath, jvm.org.apache.hadoop.fs.Path(new_path)):
        raise OSError(f"{path} could not be moved to {new_path}")


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    fs, jpath, _ = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    fs, jpath, _ = _fs(spark, path)
    fs.delete(jpath, True)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that match ``pattern``."""
    fs, jpath, _ = _fs(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(jpath)]


def replace_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Give files other names on the same storage, each at once in place of one that has that name."""
    if not moves:
        return
    fs, _, jvm = _fs(spark, moves[0][1])
    path, rename = jvm.org.apache.hadoop.fs.Path, getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    for old, new in moves:
        # Some storages rename onto a file that exists only when told to.
        if not fs.rename(path(old), path(new)):
            context.rename(path(old), path(new), how)


def snapshot_path(root: str, dataset: str, snapshot_ts: int) -> str:
    return f"{root.rstrip('/')}/{dataset}/snapshot_ts={int(snapshot_ts)}"


def now_ts() -> int:
    return int(time.time())


def write_snapshot(df: DataFrame, root: str, dataset: str, snapshot_ts: int | None = None,
                   fmt: str = "parquet") -> str:
    """Write ``df`` as one snapshot of ``dataset``; returns its folder."""
    path = snapshot_path(root, dataset, snapshot_ts if snapshot_ts is not None else now_ts())
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def finished_snapshots(spark: SparkSession, root: str, dataset: str, marker: str = "_SUCCESS") -> list[int]:
    """Snapshot stamps of ``dataset`` whose folder holds a finished write, oldest first.

    ``marker`` may name a file inside a sub-folder (for example ``table/_SUCCESS``).
    """
    base = f"{root.rstrip('/')}/{dataset}"
    fs, jpath, jvm = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    stamps = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("snapshot_ts="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)
            if fs.exists(done):
                stamps.append(int(name.split("=", 1)[1]))
    return sorted(stamps)
