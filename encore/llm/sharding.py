"""Cut a table of documents into shards of bounded size by extendible hashing.

A shard holds the documents whose hash starts with the shard's bits. The directory
begins with one shard; only a shard above the byte limit is split, on its next bit. A
document therefore stays where it is while other shards grow.

Sizes are summed for twelve bits at a time: all splits within these bits are found in one
pass, and only documents in cells that are still too large enter the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.store import stored
from encore.operators.ids import dense_ids

HASH_BITS, _STEP = 60, 12


def _leaves(cells: DataFrame, deepest: int, limit: int) -> DataFrame:
    """(cell, shard): the shortest prefix of each cell that fits, or null where not even the cell does."""
    least = max(0, deepest - _STEP) + (deepest > _STEP)
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(deepest)))).withColumn(
        "prefix", F.substring("cell", F.lit(1), F.col("depth")))
    sizes = levels.groupBy("prefix").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    fitting = levels.join(sizes, "prefix").groupBy("cell").agg(F.min_by("prefix", "depth").alias("shard"))
    return cells.select("cell").join(fitting, "cell", "left")


def assign_shards(docs: DataFrame, limit_bytes: int = 128 << 20) -> DataFrame:
    """Add to each document (doc_id, text) its ``n_bytes``, ``shard`` and ``page``.

    ``shard`` is the string of hash bits that its documents share. The texts of a shard and page
    have at most ``limit_bytes`` bytes of UTF-8 together, except for a single longer text, which has a
    page of its own. Rows equal in doc_id and text have the same hash; where these alone exceed the
    limit, they are dealt to several pages. Otherwise the page is 0. A null text has 0 bytes.
    """
    bits = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)), HASH_BITS, "0")
    docs = docs.withColumns({"_bits": bits, "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")})
    left, placed, found = docs.select("_bits", "n_bytes"), docs, []
    for deepest in range(_STEP, HASH_BITS + 1, _STEP):
        cells = left.groupBy(F.substring("_bits", 1, deepest).alias("cell")).agg(F.sum("n_bytes").alias("bytes"))
        leaves = stored(_leaves(cells, deepest, limit_bytes), "shards")
        name = f"_shard{deepest}"
        placed = placed.join(leaves.where("shard is not null").select(F.col("cell").alias(f"_cell{deepest}"), F.col("shard").alias(name)),
                             F.substring("_bits", 1, deepest) == F.col(f"_cell{deepest}"), "left").drop(f"_cell{deepest}")
        found.append(name)
        large = leaves.where("shard is null").select("cell")
        if large.isEmpty():
            return placed.withColumns({"shard": F.coalesce(*found), "page": F.lit(0).cast("long")}).drop("_bits", *found)
        left = left.join(large, F.substring("_bits", 1, deepest) == F.col("cell"), "left_semi")
    placed = placed.withColumn("shard", F.coalesce(*found)).drop(*found)
    numbered = dense_ids(placed.where("shard is null").withColumn("_deal", F.rand(7)), [F.col("_bits"), F.col("_deal")], 0, "_row")
    first = numbered.groupBy("_bits").agg(F.min("_row").alias("_first"))
    per_page = F.greatest(F.lit(1), F.floor(F.lit(limit_bytes) / F.col("n_bytes")))
    paged = numbered.join(first, "_bits").withColumns({
        "shard": F.col("_bits"), "page": F.floor((F.col("_row") - F.col("_first")) / per_page)})
    return placed.where("shard is not null").withColumn("page", F.lit(0).cast("long")).unionByName(
        paged.drop("_deal", "_row", "_first")).drop("_bits")
