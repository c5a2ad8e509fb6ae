import pytest

from encore.plans import lookups
from tests import brute


def _plays(base):
    s = brute.load(base, "scrobbles")
    return brute.chart_plays(s)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_artist_info_matches_python_model(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog")
    resp = brute.load(base, "api_responses")
    plays = _plays(base)
    ta = brute.track_artists(cat)
    plays["artist"] = plays["track_id"].map(ta)
    stats = {}
    for a in set(ta.values()):
        p = plays[plays["artist"] == a]
        lines = cat[cat["artists"].map(brute.first_artist) == a]
        stats[a] = (len(p), p["listener_id"].nunique(), lines["track_id"].nunique(),
                    tuple(sorted(set(lines["track_genre"].dropna()))))
    expected = {}
    for k in set(resp.loc[resp["method"] == "artist.getinfo", "request_key"]):
        cands = [a for a in stats if brute.key(a) == brute.key(k)]
        if cands:
            best = sorted(cands, key=lambda a: (-stats[a][0], a.encode()))[0]
            expected[k] = (best,) + stats[best]
    got = {r.request_key: (r.artist, r.plays, r.listeners, r.tracks, tuple(r.tags))
           for r in lookups.artist_info(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_track_info_matches_python_model(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog").sort_values("row_id")
    s = brute.load(base, "scrobbles")
    plays = brute.chart_plays(s)
    counts = plays.groupby("track_id").agg(plays=("event_id", "size"), listeners=("listener_id", "nunique"))
    ta = brute.track_artists(cat)
    first = cat.drop_duplicates("track_id", keep="first").set_index("track_id")
    index = {}
    for tid, row in first.iterrows():
        a = ta.get(tid)
        if a is None or row["track_name"] is None:
            continue
        index.setdefault((brute.key(a), brute.key(row["track_name"])), []).append(tid)
    genres = cat.groupby("track_id")["track_genre"].apply(lambda g: tuple(sorted(set(g.dropna()))))
    expected = {}
    pairs = s[s["artist_name"].notna() & s["track_name"].notna()][["artist_name", "track_name"]].drop_duplicates()
    for a, t in pairs.itertuples(index=False):
        c = index.get((brute.key(a), brute.key(t)))
        if not c:
            continue
        def score(tid):
            return (-(counts["plays"].get(tid, 0)), tid.encode())
        tid = sorted(c, key=score)[0]
        row = first.loc[tid]
        expected[(a, t)] = (tid, row["album_name"], None if row["duration_ms"] != row["duration_ms"] else int(row["duration_ms"]),
                            int(counts["plays"].get(tid, 0)), int(counts["listeners"].get(tid, 0)), genres[tid])
    got = {(r.artist_name, r.track_name): (r.track_id, r.album_name, r.duration_ms, r.plays, r.listeners, tuple(r.genres))
           for r in lookups.track_info(spark, base).collect()}
    assert got == expected


def _search_model(base, method, source, items, plays_of, limit=30):
    resp = brute.load(base, "api_responses")
    sel = resp["method"] == method
    if source:
        sel &= resp["source"] == source
    out = {}
    for q in set(resp.loc[sel, "request_key"]):
        qk = brute.fold(q)
        if not qk:
            continue
        hits = []
        for item_id, name in items:
            nk = brute.fold(name)
            if qk in nk:
                mt = 0 if nk == qk else 1 if nk.startswith(qk) else 2
                hits.append((mt, -plays_of(item_id), item_id.encode(), item_id))
        hits.sort()
        for rank, h in enumerate(hits[:limit], 1):
            out[(q, rank)] = (h[3], ["exact", "prefix", "infix"][h[0]], -h[1])
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_tracks_matches_python_model(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog").sort_values("row_id").drop_duplicates("track_id")
    items = [(r.track_id, r.track_name) for r in cat.itertuples() if r.track_name is not None]
    plays = brute.chart_plays(brute.load(base, "scrobbles"))
    counts = plays.groupby("track_id").size()
    expected = _search_model(base, "track.search", None, items, lambda t: int(counts.get(t, 0)))
    got = {(r.query, r.rank): (r.track_id, r.match_type, r.plays) for r in lookups.search_tracks(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_and_best_artist_match(spark, request, which):
    import ast
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog")
    names = set()
    for a in cat["artists"].dropna():
        try:
            v = ast.literal_eval(a)
        except (ValueError, SyntaxError):
            continue
        if isinstance(v, list) and all(isinstance(x, str) for x in v):
            names.update(v)
    plays = brute.chart_plays(brute.load(base, "scrobbles"))
    ta = brute.track_artists(cat)
    counts = plays["track_id"].map(ta).value_counts()
    items = [(n, n) for n in names]
    expected = _search_model(base, "search", "spotify", items, lambda a: int(counts.get(a, 0)))
    got = {(r.query, r.rank): (r.artist, r.match_type, r.plays) for r in lookups.search_artists(spark, base).collect()}
    assert got == expected
    best = {r.query: (r.artist, r.match_type, r.plays) for r in lookups.best_artist_match(spark, base).collect()}
    resp = brute.load(base, "api_responses")
    queries = set(resp.loc[(resp["method"] == "search") & (resp["source"] == "spotify"), "request_key"])
    assert set(best) == queries
    for q in queries:
        assert best[q] == expected.get((q, 1), (None, None, None))


def test_search_treats_wildcards_literally_and_ranks_exact_first(spark):
    from encore.operators import search
    q = spark.createDataFrame([("50%",), ("a_b",), ("",)], "request_key string")
    items = spark.createDataFrame([("t1", "50% Off"), ("t2", "500 Days"), ("t3", "a_b"), ("t4", "axb"),
                                   ("t5", "Ca_b")], "track_id string, name string")
    from encore.functions.text import fold
    got = search.substring_matches(search.query_keys(q), items.withColumn("item_key", fold("name")))
    rows = {(r.query, r.track_id, r.match_type) for r in got.collect()}
    assert rows == {("50%", "t1", "prefix"), ("a_b", "t3", "exact"), ("a_b", "t5", "infix")}
