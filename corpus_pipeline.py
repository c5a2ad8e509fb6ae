"""From raw documents to ids for training: five stages, each a table of its own.

Poor documents go, one document of each group of near copies stays, credentials are blacked out, sources are
mixed to their target weights, and the texts become ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.mixing import mixed_order
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.pieces import encoded, load_pieces
from encore.llm.quality_classifier import scored_quality
from encore.llm.secret_scan import find_secrets, redacted
from encore.llm.store import stored


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns ``needed``, and the whole row in ``row``, where no column that a stage adds can replace the row's own."""
    return docs.select(*needed, F.struct(*docs.columns).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return scored_quality(_packed(docs, "doc_id", "text")).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near copies: the document with the smallest id of each group stays, one without an id only if none has one.

    Rows with the same id and text are one document, of which one row stays; different texts under one id are
    different documents. A hash of 64 bits tells them apart.
    """
    keyed = _packed(docs, "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    chosen = (keyed.select("key", "doc_id").distinct().join(groups.distinct().hint("merge"), "key")
              .groupBy("component_id").agg(first.alias("key")).select("key"))
    return keyed.select("key", "row").dropDuplicates(["key"]).join(chosen.hint("merge"), "key", "left_semi").select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Black out credentials and bring the length up to date."""
    return redacted(docs, find_secrets(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that holds the sources at their target weights."""
    mixed = mixed_order(_packed(docs, "doc_id", "text", "source")).select("slot", "offset", "row")
    return mixed.repartitionByRange("slot", "offset").sortWithinPartitions("slot", "offset").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into SentencePiece ids, in the order of the table's files.

    A scan reads files in any order, so ``position`` counts the rows from 0 in the order they were written in.
    """
    rows = docs.select("doc_id", "source", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    written = Window.orderBy(F.regexp_extract("file", r"^part-(\d+)", 1).try_cast("long"), "file")
    starts = files.select("file", (F.sum("n").over(written) - F.col("n")).alias("start"))
    placed = rows.join(F.broadcast(starts), "file").withColumn("position", F.col("start") + F.col("row"))
    ordered = placed.repartitionByRange("position").sortWithinPartitions("position")
    return ordered.select("position", "doc_id", "source", encoded("text", load_pieces()).alias("ids"))


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each_group), ("secrets", remove_secrets),
          ("mixing", mix_sources), ("ids", encode_texts)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each starts from the table that the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
