"""Streams over made-up deliveries that land in several files, with a restart after each."""

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.sources.schemas import API_RESPONSES, SCROBBLES
from encore.streaming import charts, landing, plays
from tests import brute

START = dt.datetime(2024, 3, 1)


def _land(spark, rows, schema, folder):
    """Write each list of rows to a folder of its own, one after another."""
    for k, part in enumerate(rows):
        table = [tuple(r.get(f.name) for f in schema.fields) for r in part]
        spark.createDataFrame(table, schema).repartition(2).write.parquet(f"{folder}/part={k}")
        yield f"{folder}/*"


def _deliveries():
    """300 events over 40 days, each delivered up to four times within ten days, in order of arrival."""
    rng, rows = random.Random(6), []
    for event in range(300):
        played = START + dt.timedelta(minutes=rng.randrange(40 * 24 * 12) * 5 + rng.randrange(5))
        play = dict(event_id=event, listener_id=event % 7, track_id=f"t{event % 5}", played_at=played if event % 50 else None, source="lastfm")
        for delay in sorted(rng.sample([0, 1, 60, 3000, 14_000], rng.randrange(1, 5))):
            rows.append(play | {"received_at": played + dt.timedelta(minutes=delay), "ms_played": delay})
            if rng.random() < 0.2:
                rows.append(dict(rows[-1]))
    rows.sort(key=lambda r: r["received_at"])
    return [rows[k:k + len(rows) // 4 + 1] for k in range(0, len(rows), len(rows) // 4 + 1)]


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    """Deliveries by part, and the folder in which all streams have written their tables, restarted after each part."""
    root, parts = str(tmp_path_factory.mktemp("streams")), _deliveries()
    catalog = spark.createDataFrame([(f"t{k}", k, f"['A{k % 2}', 'B']") for k in range(4)], "track_id string, row_id long, artists string")
    closed = []
    for source in _land(spark, parts, SCROBBLES, f"{root}/landing"):
        plays.start_dedup(spark, source, f"{root}/plays", f"{root}/c1").awaitTermination()
        for query in (plays.start_trending(spark, f"{root}/plays", catalog, f"{root}/windows", f"{root}/c2"),
                      plays.start_closed_windows(spark, f"{root}/plays", catalog, f"{root}/closed", f"{root}/c3"),
                      plays.start_track_totals(spark, f"{root}/plays", f"{root}/totals", f"{root}/c4")):
            query.awaitTermination()
        closed.append({tuple(r) for r in plays.trending(spark, f"{root}/closed").collect()})
    return [r for part in parts for r in part if r["played_at"]], root, closed


def _firsts(rows):
    first = {}
    for r in rows:
        first.setdefault(r["event_id"], r)
    return first


def test_each_event_comes_once_with_its_first_delivery(spark, followed):
    rows, root, _ = followed
    got = plays.deduplicated(spark, f"{root}/plays").collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r[c] for c in plays.DEDUP_COLUMNS) for r in _firsts(rows).values())


def test_charts_and_totals_equal_counts_of_all_events(spark, followed):
    rows, root, closed = followed
    windows, totals = {}, {}
    for r in _firsts(rows).values():
        t, k = r["played_at"], int(r["track_id"][1])
        n, last = totals.get(k, (0, t))
        totals[k] = n + 1, max(last, t)
        if k < 4:
            key = t - dt.timedelta(minutes=t.minute % 5), f"A{k % 2}"
            windows[key] = windows.get(key, 0) + 1
    assert {(r.window_start, r.artist): r.plays for r in plays.trending(spark, f"{root}/windows").collect()} == windows
    assert {int(r.track_id[1]): (r.plays, r.last_played_at) for r in plays.track_totals(spark, f"{root}/totals").collect()} == totals
    final = {tuple(r) for r in plays.trending(spark, f"{root}/windows").collect()}
    assert closed[0] <= closed[1] <= closed[2] <= closed[3] <= final and closed[3]


def test_a_batch_written_before_a_crash_stays(spark, tmp_path):
    rows = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 3).load()
    for checkpoint in ("one", "two"):
        plays.to_batches(rows.select(F.lit(checkpoint).alias("run")), str(tmp_path / "out")).trigger(once=True).option(
            "checkpointLocation", str(tmp_path / checkpoint)).start().awaitTermination()
    assert {r.run for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"one"}


def test_responses_land_once(spark, tmp_path):
    bodies = ["{}", "<html>", json.dumps({"error": None}), "[1]"]
    response = lambda k: dict(response_id=k, source="lastfm", method="m", request_key="", fetched_at=START + dt.timedelta(days=k),
                              http_status=500 if k % 9 == 0 else 200, duration_ms=1, body=bodies[k % 4])
    target = str(tmp_path / "landed")
    for source in _land(spark, [[response(k) for k in part] for part in ([0, 1, 2, 2], [3, 1, 4], [*range(12), 0])], API_RESPONSES, str(tmp_path / "in")):
        landing.start_landing(spark, source, target, str(tmp_path / "checkpoint")).awaitTermination()
    reason = lambda k: "http_status" if k % 9 == 0 else (None, "invalid_json", "error_key", None)[k % 4]
    assert sorted((r.response_id, r.reason) for r in landing.landed(spark, target).collect()) == [(k, reason(k)) for k in range(12)]
    assert {r.response_id: r.body for r in landing.accepted(spark, target).collect()} == {k: bodies[k % 4] for k in range(12) if not reason(k)}
    assert landing.quarantined(spark, target).count() == sum(bool(reason(k)) for k in range(12))


def test_chart_movements_equal_comparisons_of_all_polls(spark, tmp_path):
    rng, rows = random.Random(8), []
    name = lambda k: {"name": f"T{k % 3}", "artist": {"name": f"A{k % 2}"}}
    for k in range(60):
        found = [rng.choice([name(rng.randrange(9)), name(k), None, {"name": "no artist"}, {"name": None, "artist": {}}])
                 for _ in range(rng.randrange(12))]
        tracks = rng.choice([found] * 6 + [name(k), None])
        body = rng.choice([json.dumps({"tracks": {"track": tracks}})] * 16 + ["{}", "[1]", "cut {", json.dumps({"error": None, "tracks": {"track": found}})])
        rows.append(dict(response_id=k, source="lastfm", method=rng.choice([*charts.METHODS, "other"]), request_key=rng.choice(["", "tag=a"]),
                         fetched_at=START + dt.timedelta(hours=k // 2), http_status=rng.choice([200] * 9 + [500]), duration_ms=1, body=body))
    target = str(tmp_path / "moves")
    for source in _land(spark, [rows[:20], rows[20:44] + rows[30:35], rows[40:]], API_RESPONSES, str(tmp_path / "in")):
        charts.start_chart_movements(spark, source, target, str(tmp_path / "checkpoint")).awaitTermination()
    got = charts.chart_movements(spark, target).collect()
    assert sorted(((r.response_id, r.artist, r.track, r.change, r.rank, r.previous_rank) for r in got), key=str) == brute.chart_movements(pd.DataFrame(rows))
    assert {r.fetched_at for r in got} <= {r["fetched_at"] for r in rows} and len({r.change for r in got}) == 5
