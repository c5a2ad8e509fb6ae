import datetime as dt
import re

import pandas as pd
import pytest

from encore.operators import quality as ops
from encore.plans import quality
from tests import brute

AS_OF = pd.Timestamp("2025-01-01", tz="UTC")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_completeness_matches_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.table_name, r.column_name): (r.rows, r.missing, r.passed)
           for r in quality.check_completeness(spark, base).collect()}
    expected = {}
    for name in ("track_catalog", "artist_profiles", "listeners", "scrobbles", "api_responses", "staging_raw", "staging_changes",
                 "air_readings", "payments"):
        df = brute.load(base, name)
        for c in df.columns:
            col = df[c]
            miss = col.isna()
            if col.dtype == object:
                miss = miss | col.map(lambda v: isinstance(v, str) and v.strip() == "")
            m = int(miss.sum())
            expected[(name, c)] = (len(df), m, (100.0 * m / len(df)) < 5 if len(df) else True)
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicates_match_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.table_name, r.key_value): (r.copies, r.exact) for r in quality.check_duplicates(spark, base).collect()}
    expected = {}
    for name, keys in quality.DUPLICATE_KEYS.items():
        df = brute.load(base, name)
        hashable = df.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v) \
            if hasattr(df, "map") else df
        for k, g in hashable.groupby(keys, dropna=False):
            if len(g) < 2:
                continue
            k = k if isinstance(k, tuple) else (k,)
            text = "|".join(v.tz_convert("UTC").strftime("%Y-%m-%dT%H:%M:%S.%fZ") if isinstance(v, pd.Timestamp)
                            else str(v) for v in k)
            exact = len(g.astype(str).drop_duplicates()) == 1
            expected[(name, text)] = (len(g), exact)
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_freshness_matches_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.table_name: (r.latest.replace(tzinfo=None), round(r.age_hours, 6), r.fresh, r.missed_days)
           for r in quality.check_freshness(spark, base).collect()}
    for name, col in quality.ARRIVAL_COLUMNS.items():
        t = brute.load(base, name)[col].dropna()
        t = t[t <= AS_OF]
        latest = t.max()
        age = (AS_OF - latest).total_seconds() / 3600
        days = set(t.dt.date)
        last = (AS_OF - pd.Timedelta(days=1)).date()
        span = pd.date_range(min(days), last, freq="D").date
        missed = sum(1 for d in span if d not in days)
        assert got[name] == (latest.tz_convert("UTC").tz_localize(None).to_pydatetime(), round(age, 6), age <= 24,
                             missed)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_anomalies_match_pandas(spark, request, which):
    base = request.getfixturevalue(which)
    air = brute.load(base, "air_readings").drop_duplicates()
    long = air.melt(id_vars=["sensor_id", "timestamp"], value_vars=list(ops.MEASURES), var_name="parameter")
    long = long.dropna(subset=["value"])
    expected = set()
    for (s, p), g in long.groupby(["sensor_id", "parameter"]):
        if len(g) < 2:
            continue
        m, sd = g["value"].mean(), g["value"].std(ddof=1)
        if not sd > 0:
            continue
        for r in g.itertuples():
            if abs(r.value - m) > 3 * sd:
                expected.add((s, p, r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime(), r.value))
    got = {(r.sensor_id, r.parameter, r.measured_at.replace(tzinfo=None), r.value)
           for r in quality.check_anomalies(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_schema_rules_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.load(base, "track_catalog")
    s = brute.load(base, "scrobbles")

    def outside(col, lo, hi):
        v = cat[col]
        return v.notna() & ((v < lo) | (v > hi))

    unit = outside(ops.UNIT_FEATURES[0], 0, 1)
    for f in ops.UNIT_FEATURES[1:]:
        unit |= outside(f, 0, 1)

    def date_ok(d):
        if re.fullmatch(r"[0-9]{4}", d) or re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", d):
            return True
        try:
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d)) and dt.date.fromisoformat(d) is not None
        except ValueError:
            return False

    def artists_ok(a):
        import ast
        try:
            v = ast.literal_eval(a)
        except (ValueError, SyntaxError):
            return False
        return isinstance(v, list) and all(isinstance(x, str) for x in v)

    known = set(cat["track_id"])
    expected = {
        "popularity_range": int(outside("popularity", 0, 100).sum()),
        "unit_range": int(unit.sum()),
        "key_range": int(outside("key", -1, 11).sum()),
        "mode_enum": int((cat["mode"].notna() & ~cat["mode"].isin([0, 1])).sum()),
        "duration_positive": int((cat["duration_ms"] <= 0).sum()),
        "release_date_format": int(sum(1 for d in cat["release_date"].dropna() if not date_ok(d))),
        "artists_parse": int(sum(1 for a in cat["artists"].dropna() if not artists_ok(a))),
        "scrobble_source_enum": int((~s["source"].isin(["lastfm", "spotify", "import"])).sum()),
        "scrobble_track_known": int(sum(1 for t in s["track_id"].dropna() if t not in known)),
    }
    got = {r.rule: r.violations for r in quality.check_schema(spark, base).collect()}
    assert got == expected


def test_schema_rules_catch_planted_faults(spark):
    # Made-up catalog lines, each breaking one rule.
    from encore.sources.schemas import TRACK_CATALOG
    good = dict(row_id=0, track_id="t", artists="['A']", album_name="x", track_name="y", release_date="2020-02-29",
                popularity=5, duration_ms=1, explicit=False, danceability=0.5, energy=0.5, key=1, loudness=-5.0,
                mode=1, speechiness=0.1, acousticness=0.1, instrumentalness=0.1, liveness=0.1, valence=0.1,
                tempo=100.0, time_signature=4, track_genre="rock")
    bad = [dict(good, row_id=1, popularity=101), dict(good, row_id=2, energy=1.5), dict(good, row_id=3, key=12),
           dict(good, row_id=4, mode=2), dict(good, row_id=5, duration_ms=0),
           dict(good, row_id=6, release_date="2021-02-29"), dict(good, row_id=7, artists="['A', 1]")]
    cat = spark.createDataFrame([tuple(d[f.name] for f in TRACK_CATALOG.fields) for d in [good] + bad], TRACK_CATALOG)
    s = spark.createDataFrame([(1, "t", "radio"), (2, "zzz", "lastfm")], "event_id long, track_id string, source string")
    got = {r.rule: r.violations for r in ops.check_schema(cat, s).collect()}
    assert got == {"popularity_range": 1, "unit_range": 1, "key_range": 1, "mode_enum": 1, "duration_positive": 1,
                   "release_date_format": 1, "artists_parse": 1, "scrobble_source_enum": 1, "scrobble_track_known": 1}


def test_completeness_limit_is_strict(spark):
    rows = [(None,)] + [("x",)] * 19
    df = spark.createDataFrame(rows, "a string")
    r = ops.completeness(df, "t").first()
    assert (r.missing, r.missing_pct, r.passed) == (1, 5.0, False)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_report_is_written_and_gates(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    report = {r.check_name: (r.value, r.passed) for r in
              quality.daily_quality_report(spark, base, target=scratch).collect()}
    s = brute.load(base, "scrobbles")
    assert report["duplicate_events"][0] == len(s) - s["event_id"].nunique()
    for c in s.columns:
        assert abs(report[f"missing_{c}"][0] - 100.0 * s[c].isna().mean()) < 1e-9
    if not all(p for _, p in report.values()):
        with pytest.raises(quality.QualityGateError):
            quality.daily_quality_report(spark, base, target=scratch, fail_on_error=True)


def test_rows_a_microsecond_apart_are_not_exact_copies(spark):
    from encore.operators.quality import duplicates
    rows = spark.sql("SELECT * FROM VALUES (1, timestamp'2024-01-01 00:00:00.000001'), (1, timestamp'2024-01-01 00:00:00.000002'),"
                     " (2, timestamp'2024-01-01'), (2, timestamp'2024-01-01') AS t(k, at)")
    assert {r.key_value: r.exact for r in duplicates(rows, "t", ["k"]).collect()} == {"1": False, "2": True}
