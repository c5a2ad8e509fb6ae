"""Dense serial ids without a global single-partition window.

Rows are range-partitioned and sorted on the ordering key, materialised once with a
reliable checkpoint (so every later read sees the same partitioning), then numbered as
offset-of-partition + position-in-partition. Only one row per partition reaches the
offset computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

_LOCAL_BITS = 33


def dense_ids(df: DataFrame, order_by: Sequence[Column], start: int, id_col: str = "id") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order (order keys must be unique)."""
    checkpoint_dir(df.sparkSession)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
                    .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(id_col, (F.lit(start) + F.col("_off") + F.col("_local")).cast("bigint"))
                    .drop("_mid", "_part", "_local", "_off"))
