"""Reassembling a paged record source from landed page responses, as the pager reads it.

The pager asks for offsets 0, page_size, 2*page_size, ... It keeps a short page and
stops after it, stops before a missing or empty page, and keeps the first
``max_records`` records. Pages beyond index ceil(max_records / page_size) can never be
reached (every earlier page holds at least page_size records), so only that bounded
prefix of pages is ordered in a single window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.jsonbody import is_array
from encore.operators.responses import with_facts


def usable_pages(responses: DataFrame, page_size: int = 10) -> DataFrame:
    """Latest usable landing per offset: (page_start, items array<variant>)."""
    pages = responses.filter((F.col("source") == "generic") & (F.col("method") == "records")
                             & (F.col("http_status") == 200))
    start = F.regexp_extract("request_key", r"(?:^|&)_start=([0-9]+)", 1)
    pages = with_facts(pages.dropDuplicates(["response_id"])).withColumn("_v", F.try_parse_json("body"))
    pages = pages.filter(F.col("_f.valid") & is_array(F.col("_v")) & (start != ""))
    pages = pages.withColumn("page_start", start.try_cast("int"))
    w = Window.partitionBy("page_start").orderBy(F.desc("fetched_at"), F.desc("response_id"))
    latest = pages.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return latest.select("page_start", F.try_variant_get("_v", "$", "array<variant>").alias("items"))


def collect_paged_records(responses: DataFrame, page_size: int = 10, max_records: int = 100) -> DataFrame:
    """(pos, page_start, id, user_id, title) of the records the pager would return."""
    reachable = math.ceil(max_records / page_size)
    pages = (usable_pages(responses, page_size)
             .filter((F.col("page_start") % page_size == 0) & (F.col("page_start") < reachable * page_size))
             .withColumn("idx", (F.col("page_start") / page_size).cast("int"))
             .withColumn("n", F.size("items")))
    order = Window.orderBy("idx")
    upto = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, -1)
    scan = (pages.withColumn("rn", F.row_number().over(order) - 1)
                 .withColumn("contiguous", F.col("rn") == F.col("idx"))
                 .withColumn("gap_before", F.coalesce(F.max(F.when(~F.col("contiguous") | (F.col("n") == 0), 1))
                                                      .over(upto), F.lit(0)))
                 .withColumn("short_before", F.coalesce(F.max(F.when(F.col("n") < page_size, 1)).over(upto),
                                                        F.lit(0)))
                 .filter(F.col("contiguous") & (F.col("n") > 0) & (F.col("gap_before") == 0)
                         & (F.col("short_before") == 0))
                 .withColumn("offset", F.coalesce(F.sum("n").over(upto), F.lit(0))))
    recs = scan.select("page_start", "offset", F.posexplode("items").alias("j", "rec"))
    pos = (F.col("offset") + F.col("j") + 1).cast("int")
    return (recs.select(pos.alias("pos"), "page_start",
                        F.try_variant_get("rec", "$.id", "bigint").alias("id"),
                        F.try_variant_get("rec", "$.userId", "bigint").alias("user_id"),
                        F.try_variant_get("rec", "$.title", "string").alias("title"))
                .filter(F.col("pos") <= max_records))
