"""The staging table: a mutable table kept as immutable snapshots.

Changes arrive as rows (insert / update / delete requests grouped in batches) and are
applied as joins and aggregates over the whole change table, never one statement at a
time. Ids are serial and never reused: inserts continue from the high-water mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ids import dense_ids

COLUMNS = ["id", "data_content", "file_name", "loaded_at"]
MAX_FILE_NAME = 255
PREVIEW_CHARS = 30


def normalised_op(c: str = "op") -> Column:
    return F.lower(F.trim(c))


def staging_read(raw: DataFrame) -> DataFrame:
    """Rows in id order with a 30-character preview followed by '...'."""
    preview = F.concat(F.substring("data_content", 1, PREVIEW_CHARS), F.lit("..."))
    return raw.select("id", "file_name", preview.alias("preview"), "loaded_at").orderBy("id")


def staging_count(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add ``kind`` (normalised op) and ``reject_reason`` (null for usable changes)."""
    op = normalised_op()
    reason = (F.when(~op.isin("insert", "update", "delete") | op.isNull(), F.lit("unknown_op"))
               .when((op == "insert") & (F.length("file_name") > MAX_FILE_NAME), F.lit("file_name_too_long"))
               .when(op.isin("update", "delete") & F.col("target_id").isNull(), F.lit("missing_target")))
    return changes.withColumn("kind", op).withColumn("reject_reason", reason)


def batch_times(changes: DataFrame) -> DataFrame:
    """Latest requested_at of each batch: the load time of the rows it inserts."""
    return changes.groupBy("batch_id").agg(F.max("requested_at").alias("batch_at"))


def high_water_mark(raw: DataFrame) -> int:
    """Highest id of the table (one scalar; 0 for an empty table)."""
    top = raw.agg(F.max("id")).first()[0]
    return int(top) if top is not None else 0


def assign_insert_ids(inserts: DataFrame, hwm: int, changes: DataFrame) -> DataFrame:
    """Give accepted inserts ids above the high-water mark, in (batch_id, change_id) order."""
    numbered = dense_ids(inserts, [F.col("batch_id"), F.col("change_id")], hwm + 1)
    return (numbered.join(batch_times(changes), "batch_id")
                    .select("id", "data_content", "file_name", F.col("batch_at").alias("loaded_at"),
                            "batch_id", "change_id"))


def staging_insert(raw: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(table with inserts, new ids by change_id, rejected inserts with a reason)."""
    checked = validate_changes(changes).filter(F.col("kind") == "insert")
    ok = checked.filter(F.col("reject_reason").isNull())
    inserted = assign_insert_ids(ok, high_water_mark(raw), changes)
    table = raw.select(*COLUMNS).unionByName(inserted.select(*COLUMNS))
    return table, inserted.select("change_id", "id"), checked.filter(F.col("reject_reason").isNotNull())


def staging_update(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace content of targeted rows; the last change per target wins."""
    ups = (validate_changes(changes).filter((F.col("kind") == "update") & F.col("target_id").isNotNull())
           .groupBy(F.col("target_id").alias("id"))
           .agg(F.max_by(F.struct("data_content"), F.struct("batch_id", "change_id")).alias("u")))
    joined = raw.join(ups, "id", "left")
    content = F.when(F.col("u").isNotNull(), F.col("u.data_content")).otherwise(F.col("data_content"))
    return joined.select("id", content.alias("data_content"), "file_name", "loaded_at")


def staging_delete(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Drop rows targeted by a delete request."""
    dels = (validate_changes(changes).filter((F.col("kind") == "delete") & F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("id")))
    return raw.join(dels, "id", "left_anti").select(*COLUMNS)


def apply_changes(raw: DataFrame, changes: DataFrame, as_of: dt.datetime | None = None,
                  hwm: int | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Apply batches in order; returns (final table, rejected changes, new high-water mark).

    ``hwm`` is the stored high-water mark of the snapshot; it defaults to max(id).

    Sequential semantics without a sequential loop: ids only grow, so every insert's id
    is known up front. An id then exists from its creation point (the start for rows
    already in the table) until the first delete after it; its content is the last
    update between the two. Changes naming an id that does not exist at that point have
    no effect.
    """
    if as_of is not None:
        counting = batch_times(changes).filter(F.col("batch_at") <= F.lit(as_of)).select("batch_id")
        changes = changes.join(counting, "batch_id", "left_semi")
    checked = validate_changes(changes)
    rejected = checked.filter(F.col("reject_reason").isNotNull())
    good = checked.filter(F.col("reject_reason").isNull())
    hwm = high_water_mark(raw) if hwm is None else hwm
    ins = good.filter(F.col("kind") == "insert")
    inserted = assign_insert_ids(ins, hwm, changes)
    never = F.struct(F.lit(-1).cast("bigint").alias("batch_id"), F.lit(-1).cast("bigint").alias("change_id"))
    rows = (raw.select(*COLUMNS, never.alias("born"))
               .unionByName(inserted.select(*COLUMNS, F.struct("batch_id", "change_id").alias("born"))))
    events = (good.filter(F.col("kind").isin("update", "delete"))
                  .select(F.col("target_id").alias("id"), "kind", "data_content",
                          F.struct("batch_id", "change_id").alias("at")))
    live = events.join(rows.select("id", "born"), "id").filter(F.col("at") > F.col("born"))
    deleted = live.filter(F.col("kind") == "delete").groupBy("id").agg(F.min("at").alias("gone"))
    updates = (live.filter(F.col("kind") == "update").join(deleted, "id", "left")
                   .filter(F.col("gone").isNull() | (F.col("at") < F.col("gone")))
                   .groupBy("id").agg(F.max_by(F.struct("data_content"), "at").alias("u")))
    final = (rows.join(deleted, "id", "left_anti").join(updates, "id", "left")
                 .select("id", F.when(F.col("u").isNotNull(), F.col("u.data_content"))
                               .otherwise(F.col("data_content")).alias("data_content"),
                         "file_name", "loaded_at"))
    return final, rejected, hwm + ins.count()
