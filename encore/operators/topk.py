"""Top-k helpers.

Per-group top-k uses ``row_number`` with a rank filter; Spark plans this as a
``WindowGroupLimit`` that keeps only k rows per group on the map side, before the
shuffle, so a hot group never ships all its rows to one task. A global top-k becomes
``TakeOrderedAndProject``: each partition keeps its k best rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, k: int, partition_by: Sequence[str | Column],
                    order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_by``, numbered from 1."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, k: int, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Global top-k with a gap-free rank. Only ``k`` rows reach the final numbering."""
    limited = df.orderBy(*order_by).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def numbered_in_groups(df: DataFrame, group: str, order_by: Sequence[Column], name: str = "pos") -> DataFrame:
    """Number the rows of each group from 1, in an order without ties, however large a group is.

    Rows are dealt to tasks by ranges of (group, order), so several tasks share a large group. Each
    numbers its own rows and adds how many rows of the group lie in the ranges before.
    """
    dealt = df.repartitionByRange(F.col(group), *order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_range")) - F.col("_rows")
    own = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order_by))
    numbered = dealt.withColumn("_own", own).join(sizes.select(group, "_range", before.alias("_before")), [group, "_range"])
    return numbered.withColumn(name, (F.col("_own") + F.col("_before")).cast("int")).drop("_range", "_own", "_before")
