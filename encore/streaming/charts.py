"""Follow polled track charts: what entered, climbed, fell or left since the poll before."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from encore.functions.jsonbody import is_array, is_object, parsed
from encore.operators.responses import with_facts
from encore.sources.schemas import API_RESPONSES
from encore.streaming.common import file_stream, started

METHODS = ("chart.gettoptracks", "tag.gettoptracks")
_MOVES = "response_id long, method string, request_key string, at long, artist string, track string, change string, rank int, previous_rank int"
_LAST_POLL = "at long, response_id long, artists array<string>, tracks array<string>, ranks array<int>"


def polls(responses: DataFrame) -> DataFrame:
    """Usable chart polls, each with its tracks and their ranks; elements without a name keep their place, but are left out."""
    usable = with_facts(responses.where(F.col("method").isin(*METHODS) & (F.col("http_status") == 200)))
    body = parsed(F.col("body"), F.col("_f.valid"))
    listed = F.try_variant_get(body, "$.tracks.track", "variant")
    elements = F.when(is_array(listed), F.try_variant_get(listed, "$", "array<variant>")).when(is_object(listed), F.array(listed))
    text = lambda element, path: F.try_variant_get(element, path, "string")
    chart = F.transform(elements, lambda x, k: F.struct(text(x, "$.artist.name").alias("artist"), text(x, "$.name").alias("track"), (k + 1).alias("rank")))
    named = F.filter(chart, lambda x: x["artist"].isNotNull() & x["track"].isNotNull())
    return usable.where(F.col("_f.valid") & ~F.col("_f.has_error") & is_object(body)).select(
        "response_id", "method", "request_key", F.unix_micros("fetched_at").alias("at"), F.coalesce(named, F.array()).alias("chart"))


def moves(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Compare each new poll of one chart with the poll before it, which ``state`` keeps over micro-batches and restarts."""
    *last, artists, tracks, ranks = state.get if state.exists else (-1 << 63, 0, [], [], [])
    before = dict(zip(zip(artists, tracks, strict=True), ranks, strict=True))
    new = {(at, i): chart for batch in batches for at, i, chart in zip(batch["at"], batch["response_id"], batch["chart"], strict=True)}
    for poll in sorted(p for p in new if p > tuple(last)):
        now = {}
        for x in new[poll]:
            now.setdefault((x["artist"], x["track"]), x["rank"])
        found = []
        for track in now | before:
            rank, previous = now.get(track), before.get(track)
            change = "new" if previous is None else "out" if rank is None else "up" if rank < previous else "down" if rank > previous else "same"
            found.append((poll[1], *key, poll[0], *track, change, rank, previous))
        if found:
            yield pd.DataFrame(found, columns=[c.split()[0] for c in _MOVES.split(", ")]).astype({"rank": "Int32", "previous_rank": "Int32"})
        last, before = poll, now
    state.update((int(last[0]), int(last[1]), [a for a, _ in before], [t for _, t in before], [int(r) for r in before.values()]))


def start_chart_movements(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                          available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append the movements of each new poll to ``target``.

    Polls of a chart are compared by fetch time, then response_id. One that arrives in a later micro-batch than its
    successor is left out, as is one that lands again.
    """
    found = polls(file_stream(spark, source_dir, API_RESPONSES, files_per_batch)).groupBy("method", "request_key").applyInPandasWithState(
        moves, _MOVES, _LAST_POLL, "append", GroupStateTimeout.NoTimeout)
    rows = found.withColumn("fetched_at", F.timestamp_micros("at")).drop("at")
    return started(spark, rows.writeStream.format("parquet").option("path", target), checkpoint, available_now)


def chart_movements(spark: SparkSession, target: str) -> DataFrame:
    """One row per poll and track in either chart."""
    return spark.read.parquet(target).select("response_id", "method", "request_key", "fetched_at", "artist", "track", "change", "rank", "previous_rank")
