"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from encore.sources import snapshots

# State on executors' disks, with only its changes written to the checkpoint after each batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of ``source_dir`` as a stream, oldest file first.

    ``files_per_batch`` caps the files taken by one micro-batch (default: all that
    have arrived).
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def started(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``writer`` with its state on disk: over all that has arrived, or every five minutes."""
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")).start()


def to_batches(rows: DataFrame, path: str) -> DataStreamWriter:
    """Write what each micro-batch changed to ``path/batch_id=<id>``.

    A folder appears complete or not at all, and stays as it is when a batch runs again after a crash. So other
    streams can follow the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, done, attempt = batch.sparkSession, f"{path}/batch_id={batch_id}", f"{path}/_attempts/{uuid.uuid4().hex}"
        if not snapshots.exists(spark, done):
            batch.write.parquet(attempt)
            snapshots.move(spark, attempt, done)
    return rows.writeStream.outputMode("update").foreachBatch(write)


def batches(path: str) -> str:
    """The folders that ``to_batches`` has written."""
    return f"{path}/batch_id=*"
