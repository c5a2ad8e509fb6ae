import datetime as dt

import pandas as pd
import pytest
from encore.plans import  lookups, modelling
from tests import brute


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_listener_features_match_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog")
    plays = brute.chart_plays(brute.load(base, "scrobbles"))
    plays = plays[plays["track_id"].isin(set(cat["track_id"]))].copy()
    first = cat.sort_values("row_id").drop_duplicates("track_id").set_index("track_id")
    genres = cat.groupby("track_id")["track_genre"].apply(set)
    ta = brute.track_artists(cat)
    got = {r.listener_id: r for r in modelling.listener_features(spark, base).collect()}
    assert set(got) == set(plays["listener_id"])
    for lid, g in plays.groupby("listener_id"):
        r = got[lid]
        n = len(g)
        assert (r.plays, r.tracks, r.artists) == (n, g["track_id"].nunique(),
                                                  len({ta[t] for t in g["track_id"] if t in ta}))
        assert r.active_days == g["played_at"].dt.tz_convert("UTC").dt.date.nunique()
        for label, col in (("rock", "share_rock"), ("hip-hop", "share_hip_hop"), ("classical", "share_classical")):
            share = sum(1 for t in g["track_id"] if label in genres[t]) / n
            assert abs(getattr(r, col) - share) < 1e-12
        tempos = [first.loc[t, "tempo"] for t in g["track_id"]]
        tempos = [x for x in tempos if x == x and x != 0]
        if tempos:
            assert abs(r.mean_tempo - sum(tempos) / len(tempos)) < 1e-9
        else:
            assert r.mean_tempo is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_artist_details_matches_model(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog")
    ta = brute.track_artists(cat)
    plays = brute.chart_plays(brute.load(base, "scrobbles"))
    plays["artist"] = plays["track_id"].map(ta)
    counts = plays.dropna(subset=["artist"]).groupby("artist").size()
    chart = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    prof = brute.load(base, "artist_profiles")
    prof["k"] = prof["name"].map(brute.key)
    expected = {}
    for rank, (artist, n) in enumerate(chart, 1):
        if not artist.strip():
            continue
        rows = prof[prof["k"] == brute.key(artist)]
        if rows.empty:
            continue
        latest = rows.sort_values(["fetched_at", "fetch_id"], ascending=False).drop_duplicates("source")
        sp = latest[latest["source"] == "spotify"]
        lf = latest[latest["source"] == "lastfm"]
        fol = None if sp.empty or sp.iloc[0]["followers"] is None else sp.iloc[0]["followers"]["total"]
        try:
            lis = int(lf.iloc[0]["listeners"].strip()) if not lf.empty and lf.iloc[0]["listeners"] else None
        except ValueError:
            lis = None
        tags = sorted({g.lower() for gs in latest["genres"] for g in gs})
        expected[rank] = (artist, n, None if fol != fol else fol, lis, tags)
    got = {r.rank: (r.artist, r.plays, r.followers_total, r.listeners, list(r.tags))
           for r in lookups.top_artist_details(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_listening_sessions_match_a_sequential_scan(spark, request, which):
    base = request.getfixturevalue(which)
    plays = brute.chart_plays(brute.load(base, "scrobbles"))
    gap = pd.Timedelta(minutes=30)
    expected = set()
    for lid, g in plays.sort_values("played_at").groupby("listener_id"):
        times, tracks = list(g["played_at"]), list(g["track_id"])
        start, last, n, seen = times[0], times[0], 1, {tracks[0]}
        for t, tr in zip(times[1:], tracks[1:]):
            if t - last > gap:
                expected.add((lid, start, last, n, len(seen)))
                start, n, seen = t, 0, set()
            last, n = t, n + 1
            seen.add(tr)
        expected.add((lid, start, last, n, len(seen)))
    expected = {(a, b.tz_convert("UTC").tz_localize(None).to_pydatetime(),
                 c.tz_convert("UTC").tz_localize(None).to_pydatetime(), d, e) for a, b, c, d, e in expected}
    got = {(r.listener_id, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.plays, r.tracks)
           for r in modelling.listening_sessions(spark, base).collect()}
    assert got == expected


def test_top_artist_details_drops_blank_names_without_refill(spark):
    # Made-up catalog, plays and profiles: eleven artists, the second one's name is blank.
    from encore.operators.lookups import top_artist_details
    from encore.sources.schemas import SCROBBLES, TRACK_CATALOG
    names = [f"Artist {i:02d}" for i in range(11)]
    names[1] = "   "
    cat_rows = []
    for i, n in enumerate(names):
        row = {f.name: None for f in TRACK_CATALOG.fields}
        row.update(row_id=i, track_id=f"t{i:02d}", artists=f"['{n}']", popularity=1, track_genre="rock")
        cat_rows.append(tuple(row[f.name] for f in TRACK_CATALOG.fields))
    catalog = spark.createDataFrame(cat_rows, TRACK_CATALOG)
    t0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    plays, eid = [], 0
    for i in range(11):
        for _ in range(20 - i):
            eid += 1
            plays.append((eid, 1, f"t{i:02d}", "a", "b", None, t0, t0, "lastfm", None))
    scrobbles = spark.createDataFrame(plays, SCROBBLES)
    from encore.operators.plays import unique_plays
    prof = [(i, "spotify", f"id{i}", n.upper(), ["Rock"], {"href": None, "total": 10 * i}, 5, None, None, [], {},
             None, t0) for i, n in enumerate(names)]
    profiles = spark.createDataFrame(prof, "fetch_id long, source string, artist_id string, name string, "
                                           "genres array<string>, followers struct<href:string,total:bigint>, "
                                           "popularity int, listeners string, playcount string, "
                                           "images array<struct<url:string,height:int,width:int>>, "
                                           "external_urls map<string,string>, bio string, fetched_at timestamp")
    got = [(r.rank, r.artist, r.plays, r.followers_total, list(r.tags))
           for r in top_artist_details(unique_plays(scrobbles), catalog, profiles).orderBy("rank").collect()]
    assert [g[0] for g in got] == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert got[0] == (1, "Artist 00", 20, 0, ["rock"])
    assert all(g[1] != "Artist 10" for g in got)
