"""JSON and CSV files: writers that round-trip every value, and a per-file JSON writer.

CSV is written the way Python's csv module writes it: fields quoted when they hold the
delimiter, quotes or line breaks, quotes doubled, a header row, CRLF line ends, and
empty text quoted. Readers use the same options plus ``multiLine`` so quoted line
breaks survive. A missing field is null and a quoted empty one is empty text: the reader's
own mark for null is a word between control characters, so it can't be taken for either.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources import snapshots

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\r\n", "emptyValue": '""',
             "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0001null\u0001",
            "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST", "encoding": "UTF-8"}
JSON_WRITE = {"ignoreNullFields": "false", "timestampFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}
JSON_READ = {"timestampFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST", "encoding": "UTF-8"}


class EmptyInputError(ValueError):
    """Raised when a CSV export is asked to write an empty table."""


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as CSV with a header; empty input is an error."""
    if df.isEmpty():
        raise EmptyInputError(f"no rows to write to {path}")
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def write_json(df: DataFrame, path: str) -> str:
    """Overwrite ``path`` with ``df`` as JSON Lines, null fields kept, text unescaped."""
    df.write.mode("overwrite").options(**JSON_WRITE).json(path)
    return path


def write_json_arrays(df: DataFrame, folder: str, name: str, order: list[str]) -> None:
    """Write one JSON array to ``folder`` for each file name in column ``name``, with its rows in ``order``.

    Nulls are kept and text is unescaped. The arrays are written elsewhere first and then take the place of files of
    their name, each at once, so a run that fails leaves none incomplete. A file comes from one task, row by row.
    """
    spark, attempt = df.sparkSession, f"{folder.rstrip('/')}/_attempts/{uuid.uuid4().hex}"
    rows = Window.partitionBy(name).orderBy(*order)
    opening = F.when(F.row_number().over(rows) == 1, "[").otherwise(",")
    closing = F.when(F.lead(F.lit(True)).over(rows).isNull(), "]").otherwise("")
    record = F.to_json(F.struct(*[c for c in df.columns if c != name]), JSON_WRITE)
    df.select(name, F.concat(opening, record, closing).alias("line")).write.partitionBy(name).text(attempt)
    written = snapshots.matching(spark, f"{attempt}/{name}=*/part-*")
    snapshots.replace_files(spark, [(path, f"{folder.rstrip('/')}/{path.split('/')[-2].split('=', 1)[1]}") for path in written])
    snapshots.remove_own(spark, attempt)


def read_json_arrays(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The elements of all arrays in ``folder``, with their ``file_name`` and their position in it, ``pos``, from 1."""
    found = spark.read.schema(schema).options(**JSON_READ, multiLine="true", pathGlobFilter="*.json").json(folder)
    placed = found.select(F.col("_metadata.file_name").alias("file_name"), "*", F.monotonically_increasing_id().alias("_at"))
    order = Window.partitionBy("file_name").orderBy("_at")
    return placed.select("file_name", F.row_number().over(order).cast("long").alias("pos"), *schema.names)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_READ).json(path)


def arrow_uri(path: str) -> str:
    """A URI pyarrow understands: ``file:/x`` and bare paths become ``file:///x``."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if "://" not in path:
        return "file://" + path
    return path


def _body_writer(folder: str, suffix: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        filesystem, root = fs.FileSystem.from_uri(arrow_uri(folder))
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            names, sizes = [], []
            for rid, body in zip(pdf["id"], pdf["body"]):
                name = f"{int(rid)}{suffix}"
                data = b"" if body is None else body.encode("utf-8")
                with filesystem.open_output_stream(f"{root}/{name}") as out:
                    out.write(data)
                names.append(name)
                sizes.append(len(data))
            yield pd.DataFrame({"file_name": names, "bytes": sizes})
    return write


def write_bodies(bodies: DataFrame, folder: str, suffix: str = ".json") -> DataFrame:
    """Write each text of (id, body) unchanged to ``<folder>/<id><suffix>`` from the executors.

    Returns (file_name, bytes) per file written, kept as a table beside the folder. ``folder``
    must be a URI or absolute path on storage every executor can reach.
    """
    listing = f"{folder.rstrip('/')}-files"
    bodies.select("id", "body").mapInPandas(_body_writer(folder, suffix), "file_name string, bytes long").write.mode(
        "overwrite").parquet(listing)
    return bodies.sparkSession.read.parquet(listing)


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """(file_name, path, bytes) of the files in ``folder`` ending in ``suffix``.

    Zero-byte files are listed too (file scans skip them). The listing is file-system
    metadata, as Spark's own file index gathers it.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isFile() and name.endswith(suffix):
                rows.append((name, status.getPath().toString(), int(status.getLen())))
    return spark.createDataFrame(rows, "file_name string, path string, bytes long")


def read_json_documents(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Whole-file JSON documents (one value per file, possibly indented) with their file name."""
    df = spark.read.schema(schema).option("multiLine", "true").option("pathGlobFilter", "*.json").json(folder)
    return df.withColumn("file_name", F.col("_metadata.file_name"))
