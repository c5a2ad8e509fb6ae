import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.functions.filetext import records_of
from encore.operators.history import user_history
from encore.operators.topk import numbered_in_groups
from encore.plans import files, history
from tests import brute


def _lines(base):
    """(artist, track) and (artist, track, album) keys of the catalog, each with the lowest track id."""
    named, on_album = {}, {}
    for r in brute.load(base, "track_catalog").itertuples():
        artist = brute.first_artist(r.artists)
        if artist is None or r.track_name is None:
            continue
        k = brute.key(artist), brute.key(r.track_name)
        named[k] = min(named.get(k, r.track_id), r.track_id)
        if r.album_name is not None:
            k = *k, brute.key(r.album_name)
            on_album[k] = min(on_album.get(k, r.track_id), r.track_id)
    return named, on_album


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_plays_get_their_track_by_id_or_name(spark, request, which):
    base = request.getfixturevalue(which)
    named, on_album = _lines(base)
    ids = set(brute.load(base, "track_catalog")["track_id"])
    got = {r.event_id: (r.track_id, r.matched_by) for r in history.resolve_play_tracks(spark, base).collect()}
    plays = brute.load(base, "scrobbles").sort_values("received_at").drop_duplicates("event_id")
    assert len(got) == len(plays)
    for r in plays.itertuples():
        k = brute.key(r.artist_name), brute.key(r.track_name)
        found = on_album.get((*k, brute.key(r.album_name)), named.get(k))
        expected = (r.track_id, "id") if r.track_id in ids else (found, "name" if found else "none")
        assert got[r.event_id] == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_holds_each_finished_play_once(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    named, _ = _lines(base)
    accounts = brute.load(base, "listeners").groupby("username")["listener_id"].min().to_dict()
    expected = set()
    for r in brute.load(base, "api_responses").itertuples():
        body = brute.parses(r.body)
        if r.method != "user.getrecenttracks" or r.http_status != 200 or not isinstance(body, dict) or "error" in body:
            continue
        found = (body.get("recenttracks") or {}).get("track") or []
        for x in found if isinstance(found, list) else [found]:
            when = ((x or {}).get("date") or {}).get("uts")
            if when is not None:
                artist = (x.get("artist") or {}).get("#text")
                artist, track = "Unknown Artist" if artist is None else artist, "Unknown Track" if x.get("name") is None else x["name"]
                user = r.request_key.split("&")[0]
                expected.add((user, int(when), artist, track, accounts.get(user), named.get((brute.key(artist), brute.key(track)))))
    for _ in range(2):
        got = history.load_user_history(spark, base, f"{scratch}/history").withColumn("played_at", F.unix_seconds("played_at"))
        rows = [tuple(r) for r in got.collect()]
        assert len(rows) == len(set(rows)) and set(rows) == expected


def test_records_of_files():
    # Made-up files: quotes, all line ends, missing and surplus fields, blank lines, repeated names.
    text = 'a,b,a\r\n1,"x ""y""\nz",3\n\r4\r   ,5,6,7\n"open, to the end\n'
    reason, found = records_of(text, "csv")
    assert reason is None and [json.loads(x) for x in found] == [
        {"a": "3", "b": 'x "y"\nz'}, {"a": None, "b": None}, {"a": "6", "b": "5"}, {"a": None, "b": None}]
    assert records_of("\n1\n", "csv") == (None, ["{}"])
    assert records_of(' [ 1e400,[1, 2] , null ]\n', "json") == (None, ["1e400", "[1, 2]", None])
    assert records_of("[]", "json") == ("no_records", [])
    assert records_of('[1, null, {"a": "\\ud800"}]', "json") == (None, ["1", None, '{"a": "\\ud800"}'])
    for text, kind, why in [(None, "csv", "no_content"), ("", "csv", "no_records"), ("a,b\n", "csv", "no_records"), ("[]", "json", "no_records"),
                            ("{}", "json", "not_a_list"), ("[1", "json", "invalid_json"), ("[NaN]", "json", "invalid_json")]:
        assert records_of(text, kind) == (why, [])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_staged_files_become_records_or_go_to_quarantine(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    got = files.load_staged_records(spark, base, scratch).groupBy("id").agg(F.count("*").alias("n"), F.max("pos").alias("last")).collect()
    staged = brute.load(base, "staging_raw")
    usable = {r.id: len(records_of(r.data_content, r.file_name.lower().rsplit(".")[-1])[1]) for r in staged.itertuples()
              if r.file_name and r.file_name.lower().endswith((".json", ".csv"))}
    assert {r.id: r.n for r in got} == {k: n for k, n in usable.items() if n} and all(r.n == r.last for r in got)
    assert {r.id for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {k for k, n in usable.items() if not n}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_files_are_landed_and_audited(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    got = {r.file_name: tuple(r)[1:] for r in files.audit_csv_files(spark, base, f"{scratch}/csv").collect()}
    staged = [r for r in brute.load(base, "staging_raw").itertuples() if r.file_name and r.file_name.endswith(".csv")]
    assert got.pop("*.csv") == (None, len(staged), bool(staged))
    for r in staged:
        rows = len(records_of(r.data_content, "csv")[1])
        assert got[f"{r.id}.csv"] == (len((r.data_content or "").encode()), rows, rows > 0)


def test_positions_in_a_group_that_fills_many_tasks(spark):
    """One group holds nearly all rows."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).otherwise("hot").alias("g"),
                                      F.xxhash64("id").alias("score"), "id")
    got = numbered_in_groups(rows.repartition(8), "g", [F.desc("score"), F.asc("id")]).toPandas()
    expected = got.sort_values(["score", "id"], ascending=[False, True]).groupby("g").cumcount() + 1
    pd.testing.assert_series_equal(got["pos"].astype("int64").sort_index(), expected.sort_index(), check_names=False)


def test_plays_at_times_beyond_any_calendar_are_not_finished(spark):
    """Made up for the test."""
    flat = spark.createDataFrame([("a", 10**16, "x", "y"), ("a", 1, "x", "y"), ("a", None, "x", "y")], "username string, played_uts long, artist string, track string")
    listeners = spark.createDataFrame([], "username string, listener_id long")
    catalog = spark.createDataFrame([], "track_id string, artists string, track_name string, album_name string")
    assert user_history(flat, listeners, catalog).count() == 1
