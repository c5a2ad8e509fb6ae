"""Relational tables over JDBC: copy a DataFrame in, read it back in parallel by id range.

Reads are split into ``num_partitions`` ranges of the numeric key between its
minimum and maximum, so each executor runs one bounded ``WHERE key >= a AND key < b``
query instead of one task reading the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite",
                batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table`` at ``url`` (rows are inserted in batches from every partition)."""
    (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
       .option("batchsize", batch_size).options(**(properties or {})).save())


def range_read_options(lower: int, upper: int, num_partitions: int, column: str = "id") -> dict:
    """Options of a partitioned JDBC read over ``column`` in [lower, upper]."""
    if upper < lower:
        raise ValueError("upper bound below lower bound")
    parts = max(1, min(int(num_partitions), upper - lower + 1))
    return {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper + 1),
            "numPartitions": str(parts)}


def read_table(spark: SparkSession, url: str, table: str, column: str = "id", num_partitions: int = 8,
               bounds: tuple[int, int] | None = None, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in parallel by ranges of ``column``.

    ``bounds`` defaults to the column's min and max, fetched with one small query.
    """
    base = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if bounds is None:
        row = (base.option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load()
                   .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
        if row is None or row[0] is None:
            return base.option("dbtable", table).load()
        bounds = (int(row[0]), int(row[1]))
    opts = range_read_options(bounds[0], bounds[1], num_partitions, column)
    return base.option("dbtable", table).options(**opts).load()


def copy_round_trip(df: DataFrame, url: str, table: str, column: str = "id", num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Copy ``df`` into ``table`` and read it back by id range."""
    write_table(df, url, table, properties)
    bounds = df.agg(F.min(column), F.max(column)).first()
    if bounds[0] is None:
        return read_table(df.sparkSession, url, table, column, 1, (0, 0), properties)
    return read_table(df.sparkSession, url, table, column, num_partitions, (int(bounds[0]), int(bounds[1])),
                      properties)
