"""Implicit-feedback matrix factorisation (alternating least squares) with holdout checks.

Listener and track factors come from Spark ML's ALS on per-(listener, track) play
counts. Listeners are scored against blocks of tracks, from the most promising on: ``applyInPandas``
tasks mask the listener's training plays and keep only each listener's best ``k`` per block. Blocks
that cannot hold one of a listener's best are skipped.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from encore.operators.ids import dense_ids
from encore.operators.plays import listener_track_counts
from encore.operators.recommend import precision_at_k
from encore.operators.topk import top_k_per_group

#: Each block's bounds travel to every task, so there are never more, however many items there are.
MAX_BLOCKS = 4096


def index_ids(df: DataFrame, col: str, idx: str) -> DataFrame:
    """Dense integer index per distinct id (ALS needs int ids); deterministic order."""
    return dense_ids(df.select(col).distinct(), [F.col(col)], 0, idx).withColumn(idx, F.col(idx).cast("int"))


def train_als(counts: DataFrame, rank: int = 8, reg: float = 5.0, alpha: float = 2.0, iterations: int = 10,
              seed: int = 7) -> ALSModel:
    als = ALS(userCol="u", itemCol="i", ratingCol="n", implicitPrefs=True, rank=rank, regParam=reg,
              alpha=alpha, maxIter=iterations, seed=seed, coldStartStrategy="drop", nonnegative=False)
    return als.fit(counts)


def _best_unplayed(k: int):
    def run(users: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        items = right[right["kind"] == "item"].sort_values("i")
        seen = right[right["kind"] == "seen"]
        if users.empty or items.empty:
            return pd.DataFrame({"u": [], "i": [], "score": []})
        uf = np.vstack(users["features"].to_numpy()).astype(float)
        itf = np.vstack(items["features"].to_numpy()).astype(float)
        scores = np.round(uf @ itf.T, 9)
        uids, iids = users["u"].to_numpy(), items["i"].to_numpy()
        rows, cols = pd.Index(uids).get_indexer(seen["u"]), pd.Index(iids).get_indexer(seen["i"])
        both = (rows >= 0) & (cols >= 0)
        scores[rows[both], cols[both]] = -np.inf
        cut = np.partition(scores, -k, axis=1)[:, -k, None] if len(iids) > k else -np.inf
        above, level = scores > cut, scores == cut
        # Among equal scores the first ids go first.
        best = above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))
        r, c = np.nonzero(best & (scores > -np.inf))
        return pd.DataFrame({"u": uids[r], "i": iids[c], "score": scores[r, c]})
    return run


def blended_factors(model: ALSModel, item_pop: DataFrame, weight: float) -> tuple[DataFrame, DataFrame]:
    """Factors whose dot product is ALS score + weight * normalised item popularity."""
    users = model.userFactors.select(F.col("id").alias("u"), F.concat(
        F.col("features"), F.array(F.lit(weight).cast("float"))).alias("features"))
    items = (model.itemFactors.select(F.col("id").alias("i"), "features").join(item_pop, "i")
             .select("i", F.concat(F.col("features"), F.array(F.col("pop").cast("float"))).alias("features")))
    return users, items


def _sizes(v: str) -> tuple[Column, Column]:
    """Length of a vector without its last component, and that component's size."""
    squares = F.aggregate(F.slice(v, 1, F.size(v) - 1), F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return F.sqrt(squares).alias("size"), F.abs(F.element_at(v, -1)).cast("double").alias("last")


def _searched(asked: DataFrame, items: DataFrame, seen: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The best ``k`` unplayed items of each block for the users that visit it; tasks share the users of a block.

    ``asked`` has (u, features, block), ``items`` (i, features, block) and ``seen`` (u, i, block).
    """
    parts = asked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("parts")).checkpoint()
    part = F.pmod(F.xxhash64("u"), F.col("parts")).cast("int").alias("part")
    users = asked.join(parts, "block").select("block", part, "u", "features")
    item_side = items.join(parts, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(None).cast("int").alias("u"), "i",
        "features", F.lit("item").alias("kind"))
    seen_side = seen.join(parts, "block").select("block", part, "u", "i", F.lit(None).cast("array<float>").alias("features"),
                                                 F.lit("seen").alias("kind"))
    return (users.groupBy("block", "part").cogroup(item_side.unionByName(seen_side).groupBy("block", "part"))
                 .applyInPandas(_best_unplayed(k), "u int, i int, score double"))


def unplayed_visits(users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10,
                    block_rows: int = 1024) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The best of the first block for each user, the other blocks it has to visit, and the items with their blocks.

    Items lie in blocks by the highest score that any user could give them, then by id. No score exceeds the product of
    both vectors' lengths, the last component (the popularity prior) taken by itself.
    """
    users = users.select("u", "features", *_sizes("features"))
    items = items.select("i", "features", *_sizes("features"))
    size, last = users.agg(F.max("size"), F.max("last")).first()
    highest = F.round(F.col("size") * F.lit(size or 0.0) + F.col("last") * F.lit(last or 0.0), 9)
    width = max(block_rows, -(-items.count() // MAX_BLOCKS))
    placed = dense_ids(items.withColumn("highest", highest), [F.desc("highest"), F.asc("i")], 0, "place")
    placed = placed.withColumn("block", F.floor(F.col("place") / width).cast("int"))
    blocks = placed.groupBy("block").agg(F.max("size"), F.max("last"), F.min("i")).orderBy("block").toPandas().to_numpy(float)

    @pandas_udf("array<int>")
    def others(size: pd.Series, last: pd.Series, score: pd.Series, worst: pd.Series) -> pd.Series:
        found = []
        for a in range(0, len(size), 1024):
            own, prior, least, i = (x.to_numpy()[a:a + 1024, None] for x in (size, last, score, worst))
            most = np.round((own * blocks[:, 1] + prior * blocks[:, 2]) * (1 + 1e-12), 9)
            possible = (most > least) | (most == least) & (blocks[:, 3] < i)
            found += [np.flatnonzero(row[1:]) + 1 for row in possible]
        return pd.Series(found)

    first = placed.where("block = 0")
    heard = seen.join(F.broadcast(first.select("i", "block")), "i")
    found = _searched(users.select("u", "features", F.lit(0).alias("block")), first, heard, k, block_rows).checkpoint()
    kept = found.groupBy("u").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(-F.col("score"), "i")).alias("w")).where(F.col("n") == k)
    kept = kept.select("u", (-F.col("w.col1")).alias("score"), F.col("w.i").cast("double").alias("worst"))
    asked = users.join(kept, "u", "left").withColumns({"score": F.coalesce("score", F.lit(-math.inf)), "worst": F.coalesce("worst", F.lit(math.inf))})
    more = asked.select("u", "features", F.explode(others("size", "last", "score", "worst")).alias("block")).checkpoint()
    return found, more, placed


def recommend_unplayed(users: DataFrame, items: DataFrame, seen: DataFrame, k: int = 10,
                       block_rows: int = 1024) -> DataFrame:
    """(u, i, score, rank): best ``k`` unplayed items per user by factor dot product.

    Each user is scored against the block of the most promising items, and then only against blocks that could
    still hold one of its best. Ties go to the lower id.
    """
    found, more, placed = unplayed_visits(users, items, seen, k, block_rows)
    if not more.isEmpty():
        heard = (seen.join(more.select("u").distinct(), "u", "left_semi").join(placed.select("i", "block"), "i")
                     .join(more.select("u", "block"), ["u", "block"], "left_semi"))
        found = found.unionByName(_searched(more, placed, heard, k, block_rows))
    return top_k_per_group(found, k, ["u"], [F.desc("score"), F.asc("i")])


def popular_unplayed(counts: DataFrame, k: int = 10) -> DataFrame:
    """Baseline: each listener's ``k`` most played (overall) tracks it has not played.

    Tracks are ranked once (range-partitioned numbering, no single-partition window);
    each listener joins, on rank, only the first k + (its distinct tracks) positions.
    """
    from encore.operators.ids import dense_ids
    popular = counts.groupBy("track_id").agg(F.sum("n").alias("score"))
    ranked = dense_ids(popular, [F.desc("score"), F.asc("track_id")], 1, "pos")
    played = counts.select("listener_id", "track_id")
    need = (played.groupBy("listener_id").agg(F.count(F.lit(1)).alias("h"))
                  .select("listener_id", F.explode(F.sequence(F.lit(1), F.col("h") + k)).alias("pos")))
    cand = need.join(ranked, "pos").join(played, ["listener_id", "track_id"], "left_anti")
    return top_k_per_group(cand, k, ["listener_id"], [F.asc("pos")]).select(
        "listener_id", "rank", "track_id", F.col("score").cast("double").alias("score"))


# Weights of the popularity prior tried on the validation month; the largest is
# effectively the popularity ranking itself.
BLEND_WEIGHTS = (0.0, 0.5, 2.0, 1000.0)


def _fit(counts: DataFrame, seed: int):
    users = index_ids(counts, "listener_id", "u")
    items = index_ids(counts, "track_id", "i")
    coded = (counts.join(users, "listener_id").join(items, "track_id")
                   .select("u", "i", F.col("n").cast("float").alias("n")).checkpoint())
    pop = coded.groupBy("i").agg(F.sum("n").alias("pop")).checkpoint()
    top = pop.agg(F.max("pop")).first()[0] or 1.0
    pop = pop.select("i", (F.col("pop") / F.lit(float(top))).alias("pop"))
    return train_als(coded, seed=seed), coded, users, items, pop


def _recommend(model, coded, users, items, pop, weight: float, k: int) -> DataFrame:
    uf, itf = blended_factors(model, pop, weight)
    return (recommend_unplayed(uf, itf, coded.select("u", "i"), k)
            .join(users, "u").join(items, "i").select("listener_id", "rank", "track_id", "score"))


def choose_weight(train: DataFrame, validation_days: int, k: int, seed: int) -> float:
    """Popularity weight with the best precision on the last ``validation_days`` of training."""
    import datetime as dt
    end = train.agg(F.max("played_at")).first()[0]
    if end is None:
        return BLEND_WEIGHTS[-1]
    cut = end - dt.timedelta(days=validation_days)
    fit, valid = train.filter(F.col("played_at") < F.lit(cut)), train.filter(F.col("played_at") >= F.lit(cut))
    model, coded, users, items, pop = _fit(listener_track_counts(fit), seed)
    best_w, best_p = BLEND_WEIGHTS[-1], -1.0
    for w in BLEND_WEIGHTS:
        recs = _recommend(model, coded, users, items, pop, w, k)
        p = precision_at_k(recs, fit, valid, k).first()[f"precision_at_{k}"] or 0.0
        if p > best_p + 1e-12:
            best_w, best_p = w, p
    return best_w


def factor_recommendations(plays: DataFrame, split, k: int = 10, seed: int = 7, model_path: str | None = None,
                           validation_days: int = 30) -> tuple[DataFrame, DataFrame]:
    """(recommendations, holdout report) from ALS trained on plays before ``split``.

    Scores are the ALS preference plus a popularity prior whose weight is chosen on the
    last ``validation_days`` of the training period (never on the holdout). The report
    gives precision at k on plays from ``split`` on, for the model and for recommending
    each listener the most played training tracks it has not played.
    """
    from encore.operators.recommend import precision_at_k
    train = plays.filter(F.col("played_at") < F.lit(split))
    test = plays.filter(F.col("played_at") >= F.lit(split))
    weight = choose_weight(train, validation_days, k, seed)
    counts = listener_track_counts(train)
    model, coded, users, items, pop = _fit(counts, seed)
    if model_path:
        model.write().overwrite().save(model_path)
    recs = _recommend(model, coded, users, items, pop, weight, k).checkpoint()
    baseline = popular_unplayed(counts, k)
    model_q = precision_at_k(recs, train, test, k).select(F.lit("als").alias("method"), "*",
                                                          F.lit(weight).alias("popularity_weight"))
    base_q = precision_at_k(baseline, train, test, k).select(F.lit("popularity").alias("method"), "*",
                                                             F.lit(None).cast("double").alias("popularity_weight"))
    return recs, model_q.unionByName(base_q)
