"""The corpus operators applied to the tables of a base folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common_lines import without_common_lines
from encore.llm.fill_in_middle import restored, with_gaps
from encore.llm.mixing import mixed_order
from encore.llm.near_duplicates import near_duplicate_groups
from encore.llm.pieces import encoded_with_proof, load_pieces
from encore.llm.quality_classifier import scored_quality
from encore.llm.quality_rules import judged_by_rules
from encore.llm.repeated_passages import without_repeated_passages
from encore.llm.secret_scan import find_secrets
from encore.llm.sharding import assign_shards
from encore.llm.token_alignment import TokenizerPair, aligned_tokens
from encore.llm.topk import top_products

SHARD_BYTES = 16 << 20


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Where credentials stand in the documents, and how sure that is."""
    return find_secrets(_read(spark, base, "documents")).drop("content")


def quality_votes(spark: SparkSession, base: str) -> DataFrame:
    """Documents with their counts and the joint verdict of all quality rules."""
    judged = judged_by_rules(_read(spark, base, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of each document."""
    return assign_shards(_read(spark, base, "documents"), SHARD_BYTES).select("doc_id", "n_bytes", "shard", "page")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere."""
    return without_repeated_passages(_read(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Documents with the group of near copies that each belongs to."""
    return near_duplicate_groups(_read(spark, base, "documents"))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """The place of each document in a stream that mixes the sources."""
    return mixed_order(_read(spark, base, "documents")).select("doc_id", "source", "block", "slot", "offset")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Documents with the score of the trained quality classifier."""
    return scored_quality(_read(spark, base, "documents")).select("doc_id", "quality", "kept")


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    found = _read(spark, base, "documents").select("doc_id", encoded_with_proof("text", load_pieces()).alias("found"))
    return found.select("doc_id", "found.ids", F.size("found.ids").alias("n_ids"), F.coalesce("found.exact", F.lit(True)).alias("exact"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    return top_products(_read(spark, base, "embeddings"))


def texts_with_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document with its middle at the end, and of the text rebuilt from that."""
    texts = with_gaps(_read(spark, base, "documents").select("doc_id", "text"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))


def common_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of each document stand in ten documents or more, and a digest of the others."""
    kept = without_common_lines(_read(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common its links are in the corpus."""
    aligned = aligned_tokens(_read(spark, base, "documents").select("doc_id", "text"), TokenizerPair())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_shared")
