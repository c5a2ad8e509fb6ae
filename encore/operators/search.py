"""Substring search of tracks and artists for many queries at once.

Matching is a literal substring test on NFC-normalised, case-folded text. Instead of
comparing every query with every name (a nested-loop join), names are indexed by their
character n-grams: each query joins, on equality, only the names that contain its
rarest n-gram (n = 3, or the query length when shorter), and the candidates are then
verified with ``contains``. The join emits only plausible pairs, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import fold
from encore.operators.topk import top_k_per_group

GRAM = 3


def match_order(c: Column) -> Column:
    """Sort key of a match type: exact, then prefix, then infix."""
    return F.when(c == "exact", 0).when(c == "prefix", 1).otherwise(2)


def _grams(key: Column, n: int) -> Column:
    """All substrings of length n of ``key`` (empty when key is shorter)."""
    return F.when(F.length(key) >= n, F.transform(
        F.sequence(F.lit(1), F.length(key) - n + 1), lambda i: F.substring(key, i, n))).otherwise(
        F.array().cast("array<string>"))


def _tagged_grams(key: Column, n: int) -> Column:
    """The n-grams of ``key`` as structs (n, gram)."""
    size = F.lit(n)
    return F.transform(_grams(key, n), lambda g: F.struct(size.alias("n"), g.alias("gram")))


def substring_matches(queries: DataFrame, items: DataFrame, item_key: str = "item_key") -> DataFrame:
    """Pairs (query, item) where the item's folded key contains the query's folded key.

    ``queries`` has columns ``query`` and ``query_key``; ``items`` has ``item_key`` and
    any payload columns. Adds ``match_type`` (exact, prefix, infix). Empty queries
    match nothing. Only the gram sizes some query needs (at most three, collected as a
    tiny set) are generated for the items.
    """
    q = (queries.filter(F.length("query_key") > 0)
                .withColumn("n", F.least(F.length("query_key"), F.lit(GRAM))))
    sizes = sorted(r[0] for r in q.select("n").distinct().collect()) or [GRAM]
    items = items.checkpoint()
    keyed = items.select("*", F.explode(F.array_distinct(F.concat(
        *[_tagged_grams(F.col(item_key), n) for n in sizes]))).alias("_g"))
    keyed = keyed.select("*", F.col("_g.n").alias("n"), F.col("_g.gram").alias("gram")).drop("_g")
    common = keyed.groupBy("n", "gram").agg(F.count(F.lit(1)).alias("_names"))
    starts = F.sequence(F.lit(1), F.length("query_key") - F.col("n") + 1)
    grams = q.select("*", F.explode(F.transform(starts, lambda i: F.substring(F.col("query_key"), i, F.col("n")))).alias("gram"))
    rarest = grams.join(common, ["n", "gram"], "left").groupBy(*q.columns).agg(
        F.min_by("gram", F.struct(F.coalesce("_names", F.lit(0)), "gram")).alias("gram"))
    pairs = (rarest.join(keyed, ["n", "gram"])
              .filter(F.col(item_key).contains(F.col("query_key")))
              .drop("n", "gram"))
    match_type = (F.when(F.col(item_key) == F.col("query_key"), F.lit("exact"))
                   .when(F.col(item_key).startswith(F.col("query_key")), F.lit("prefix"))
                   .otherwise(F.lit("infix")))
    return pairs.withColumn("match_type", match_type)


def rank_matches(matches: DataFrame, limit: int, tie_col: str) -> DataFrame:
    """Order per query: exact, prefix, infix; then plays descending; then ``tie_col``."""
    return top_k_per_group(matches, limit, ["query"],
                           [match_order(F.col("match_type")), F.desc("plays"), F.asc(tie_col)])


def query_keys(requests: DataFrame) -> DataFrame:
    """Distinct query texts with their folded matching key."""
    return requests.select(F.col("request_key").alias("query")).distinct().withColumn(
        "query_key", fold(F.col("query")))
