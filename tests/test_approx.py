import math

import pytest

from encore.plans import approx, responses
from encore.sources.parts import part_folders
from tests import brute


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_listener_estimates_within_bounds(spark, request, which):
    base = request.getfixturevalue(which)
    s = brute.load(base, "scrobbles")
    s = s[s["played_at"].notna() & s["track_id"].notna()].copy()
    s["month"] = s["played_at"].dt.tz_convert("UTC").dt.to_period("M").dt.start_time.dt.date
    exact = s.groupby(["track_id", "month"])["listener_id"].nunique().to_dict()
    got = {(r.track_id, r.month): r.listeners_est for r in approx.approx_distinct_listeners(spark, base).collect()}
    assert got.keys() == exact.keys()
    loose = 0
    for k, e in exact.items():
        err = abs(got[k] - e)
        if e <= 10:
            assert err == 0
        assert err <= 0.10 * e + 2
        loose += err > 0.05 * e + 2
    assert loose <= 0.01 * len(exact)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog")
    s = brute.load(base, "scrobbles")
    s = s[s["ms_played"].notna() & s["track_id"].notna()].sort_values(["event_id", "received_at"])
    s = s.drop_duplicates("event_id")
    tg = cat[["track_id", "track_genre"]].drop_duplicates()
    v = s.merge(tg, on="track_id")
    got = {r.genre: r for r in approx.approx_play_quantiles(spark, base).collect()}
    for g, grp in v.groupby("track_genre"):
        vals = sorted(int(x) for x in grp["ms_played"])
        n = len(vals)
        r = got[g]
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < est)
            hi = sum(1 for x in vals if x <= est)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_hitters_contract(spark, request, which):
    base = request.getfixturevalue(which)
    plays = brute.chart_plays(brute.load(base, "scrobbles"))
    n = len(plays)
    counts = plays.groupby("track_id").size()
    got = {r.track_id: r.plays_est for r in approx.approx_top_tracks(spark, base).collect()}
    for t, c in counts.items():
        if c >= 0.01 * n:
            assert t in got
    for t, est in got.items():
        true = counts[t]
        assert true >= 0.009 * n
        assert true - 0.001 * n <= est <= true


def test_heavy_hitters_count_exactly(spark):
    from pyspark.sql import functions as F
    from encore.operators.approx import heavy_hitters
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 4 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("track_id")).repartition(7)
    assert [tuple(r) for r in heavy_hitters(df, share=0.2).collect()] == [("hot", 5000)]
    assert heavy_hitters(df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_response_times_by_period_come_from_stored_days(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    responses.response_time_trends(spark, base, scratch, until="2024-07-10")
    before = part_folders(spark, scratch)
    got = {(r.source, r.unit, r.period_start): r for r in responses.response_time_trends(spark, base, scratch).collect()}
    after = part_folders(spark, scratch)
    assert len(after) == 2 and before.items() < after.items()
    df = brute.load(base, "api_responses").drop_duplicates("response_id")
    at, periods = df["fetched_at"].dt.tz_convert("UTC").dt.tz_localize(None), set()
    for unit, period in (("week", "W"), ("month", "M")):
        for (source, start), rows in df.groupby(["source", at.dt.to_period(period).dt.start_time.dt.date]):
            r, times = got[source, unit, start], sorted(rows["duration_ms"].dropna())
            periods.add((source, unit, start))
            assert r.calls == len(rows)
            for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
                assert (value is None) == (not times)
                if times:
                    below, upto = sum(t < value for t in times), sum(t <= value for t in times)
                    assert below - 1 - 0.015 * len(times) <= share * len(times) <= upto + 1 + 0.015 * len(times)
    assert got.keys() == periods
