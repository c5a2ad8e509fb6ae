import json

import pytest

from encore.operators import responses as ops
from encore.plans import responses
from tests import brute

PATHS = {m: p for m, p in ops.ENVELOPE_PATHS.items()}


def _get(v, path):
    if path == "$":
        return v
    for part in path[2:].split("."):
        if not isinstance(v, dict) or part not in v:
            return None
        v = v[part]
    return v


def _message(v):
    if not isinstance(v, dict):
        return None
    m = v.get("message")
    if m is None or isinstance(m, str):
        return m
    return json.dumps(m, ensure_ascii=False, separators=(",", ":"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_split_api_errors_matches_python_model(spark, request, which):
    base = request.getfixturevalue(which)
    resp = brute.load(base, "api_responses")
    expected = []
    for r in resp.itertuples():
        v = brute.parses(r.body)
        if 400 <= r.http_status <= 599:
            kind, msg = "http", str(r.http_status)
        elif v is brute._BAD or r.body is None:
            kind, msg = "parse", None
        elif isinstance(v, dict) and "error" in v:
            kind, msg = "api", _message(v)
        else:
            kind, msg = None, None
        expected.append((r.response_id, kind is not None, kind, msg))
    got = [(r.response_id, r.failed, r.kind, r.message) for r in responses.split_api_errors(spark, base).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unwrap_envelope_matches_python_model(spark, request, which):
    base = request.getfixturevalue(which)
    resp = brute.load(base, "api_responses").drop_duplicates("response_id")
    expected = {}
    for r in resp.itertuples():
        if r.http_status != 200:
            continue
        v = brute.parses(r.body)
        if v is brute._BAD or (isinstance(v, dict) and "error" in v) or r.method not in PATHS:
            continue
        at = _get(v, PATHS[r.method])
        items = at if isinstance(at, list) else [at] if isinstance(at, dict) else []
        for i, e in enumerate(items, 1):
            expected[(r.response_id, i)] = e
    got = {}
    for r in responses.unwrap_envelope(spark, base).collect():
        got[(r.response_id, r.pos)] = None if r.record is None else json.loads(r.record)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == v, k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flatten_scrobbles_matches_python_model(spark, request, which):
    base = request.getfixturevalue(which)
    resp = brute.load(base, "api_responses").drop_duplicates("response_id")
    expected = {}
    for r in resp.itertuples():
        if r.method != "user.getrecenttracks" or r.http_status != 200:
            continue
        v = brute.parses(r.body)
        if v is brute._BAD or (isinstance(v, dict) and "error" in v):
            continue
        at = _get(v, "$.recenttracks.track")
        items = at if isinstance(at, list) else [at] if isinstance(at, dict) else []
        for i, e in enumerate(items, 1):
            e = e if isinstance(e, dict) else {}

            def text(obj, k, default):
                x = obj.get(k) if isinstance(obj, dict) else None
                if x is None:
                    return default
                return x if isinstance(x, str) else json.dumps(x)

            artist = text(e.get("artist"), "#text", "Unknown Artist")
            track = e.get("name")
            track = "Unknown Track" if track is None else track if isinstance(track, str) else json.dumps(track)
            album = text(e.get("album"), "#text", "Unknown Album")
            uts = (e.get("date") or {}).get("uts") if isinstance(e.get("date"), dict) else None
            try:
                uts = int(str(uts).strip()) if uts is not None else None
            except ValueError:
                uts = None
            attr = e.get("@attr") if isinstance(e.get("@attr"), dict) else {}
            now = attr.get("nowplaying") == "true"
            expected[(r.response_id, i)] = (r.request_key.split("&")[0], artist, track, album, uts, now,
                                            f"{i}. {artist} - {track}")
    got = {(r.response_id, r.pos): (r.username, r.artist, r.track, r.album, r.played_uts, r.now_playing, r.line)
           for r in responses.flatten_scrobbles(spark, base).collect()}
    assert got == expected


def test_body_checks_on_made_up_bodies(spark):
    # Made-up response bodies covering the failure shapes a landing has to classify.
    rows = [(1, 200, '{"a":1}'), (2, 200, '{"a":1} trailing'), (3, 200, ""), (4, 200, '{"error": null}'),
            (5, 200, '{"error": 6, "message": "Invalid"}'), (6, 500, "<html>"), (7, 200, "[1, 2"),
            (8, 301, "[]"), (9, 200, '{"a":1,"a":2}'), (10, 200, "NaN")]
    df = spark.createDataFrame([(i, "lastfm", "m", "k", None, s, None, b) for i, s, b in rows],
                               "response_id long, source string, method string, request_key string, "
                               "fetched_at timestamp, http_status int, duration_ms long, body string")
    got = {r.response_id: (r.failed, r.kind, r.message) for r in ops.split_api_errors(df).collect()}
    assert got == {1: (False, None, None), 2: (True, "parse", None), 3: (True, "parse", None),
                   4: (True, "api", None), 5: (True, "api", "Invalid"), 6: (True, "http", "500"),
                   7: (True, "parse", None), 8: (False, None, None), 9: (False, None, None),
                   10: (True, "parse", None)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_land_api_responses_is_idempotent(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    first = responses.land_api_responses(spark, base, target=scratch)
    a = sorted(map(tuple, first.collect()), key=str)
    second = responses.land_api_responses(spark, base, target=scratch)
    b = sorted(map(tuple, second.collect()), key=str)
    assert a == b
    resp = brute.load(base, "api_responses")
    assert len(a) == resp["response_id"].nunique()
    raw = spark.read.parquet(f"{scratch}/raw")
    bodies = {r.response_id: r.body for r in raw.select("response_id", "body").collect()}
    src = dict(zip(resp["response_id"], resp["body"]))
    assert all(bodies[k] == src[k] for k in bodies)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ingest_metrics_matches_python_model(spark, request, which):
    import math
    base = request.getfixturevalue(which)
    resp = brute.load(base, "api_responses")
    resp["day"] = resp["fetched_at"].dt.tz_convert("UTC").dt.date
    expected = {}
    for (src, day), g in resp.groupby(["source", "day"]):
        failed = 0
        for r in g.itertuples():
            v = brute.parses(r.body)
            if r.http_status >= 400 or v is brute._BAD or r.body is None or (isinstance(v, dict) and "error" in v):
                failed += 1
        d = sorted(int(x) for x in g["duration_ms"].dropna())

        def rank(p):
            return d[max(0, math.ceil(p * len(d)) - 1)] if d else None
        expected[(src, day)] = (len(g), failed, rank(0.5), rank(0.95), d[-1] if d else None)
    got = {(r.source, r.day): (r.calls, r.failed, r.p50_ms, r.p95_ms, r.max_ms)
           for r in responses.ingest_metrics(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_json_path_query_never_errors(spark, request, which):
    base = request.getfixturevalue(which)
    rows = responses.json_path_query(spark, base).collect()
    resp = brute.load(base, "api_responses")
    assert len(rows) == resp.loc[resp["method"] == "artist.getinfo", "response_id"].nunique()
    for r in rows:
        if not r.parses:
            assert (r.name, r.listeners, r.plays, r.tag_count) == (None, None, None, None)


def test_flatten_defaults_on_made_up_bodies(spark):
    # Made-up recent-play bodies: missing, null and empty fields, an object in place of a list.
    bodies = [
        (1, 'u1&limit=50', json.dumps({"recenttracks": {"track": [
            {"artist": {"#text": ""}, "name": None, "date": {"uts": "17"}},
            {"album": {"#text": "Alb"}, "@attr": {"nowplaying": "true"}, "date": {"uts": "x"}},
            None]}})),
        (2, 'u2', json.dumps({"recenttracks": {"track": {"artist": {"#text": "A"}, "name": "T"}}})),
        (3, 'u3', json.dumps({"recenttracks": {}})),
        (4, 'u4', json.dumps({"error": 6, "message": "User not found"})),
    ]
    df = spark.createDataFrame([(i, "lastfm", "user.getrecenttracks", k, None, 200, None, b) for i, k, b in bodies],
                               "response_id long, source string, method string, request_key string, "
                               "fetched_at timestamp, http_status int, duration_ms long, body string")
    got = {(r.response_id, r.pos): (r.username, r.artist, r.track, r.album, r.played_uts, r.now_playing, r.line)
           for r in ops.flatten_scrobbles(df).collect()}
    assert got == {
        (1, 1): ("u1", "", "Unknown Track", "Unknown Album", 17, False, "1.  - Unknown Track"),
        (1, 2): ("u1", "Unknown Artist", "Unknown Track", "Alb", None, True, "2. Unknown Artist - Unknown Track"),
        (1, 3): ("u1", "Unknown Artist", "Unknown Track", "Unknown Album", None, False,
                 "3. Unknown Artist - Unknown Track"),
        (2, 1): ("u2", "A", "T", "Unknown Album", None, False, "1. A - T"),
    }


def test_strict_unwrap_raises_on_missing_records(spark):
    # Made-up Spotify bodies: one with its records, one without.
    rows = [(1, "spotify", "top-tracks", "k", None, 200, None, '{"tracks": [{"id": "a"}]}'),
            (2, "spotify", "top-tracks", "k", None, 200, None, '{"other": 1}')]
    df = spark.createDataFrame(rows, "response_id long, source string, method string, request_key string, "
                                     "fetched_at timestamp, http_status int, duration_ms long, body string")
    assert [r.pos for r in ops.unwrap_envelope(df.filter("response_id = 1"), strict=True).collect()] == [1]
    assert [r.response_id for r in ops.unwrap_envelope(df).collect()] == [1]
    with pytest.raises(Exception, match="records missing"):
        ops.unwrap_envelope(df, strict=True).collect()


@pytest.mark.parametrize("which", ["sf001"])
def test_landing_log_matches_written_tables(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    log = {r.response_id: (r.status, r.reason) for r in responses.land_api_responses(spark, base, scratch).collect()}
    raw = {r.response_id for r in spark.read.parquet(f"{scratch}/raw").collect()}
    rejected = {r.response_id: r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert raw == {k for k, v in log.items() if v[0] == "ok"}
    assert rejected == {k: v[1] for k, v in log.items() if v[0] == "rejected"}
