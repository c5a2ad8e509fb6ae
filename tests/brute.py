"""Plain-Python models of what the jobs compute, over the raw tables, for comparison."""

from __future__ import annotations

import ast
import json
import os
import unicodedata

import pandas as pd
import pyarrow.parquet as pq


def load(base: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pandas()


def key(s):
    return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()


def fold(s):
    return None if s is None else unicodedata.normalize("NFC", s).casefold()


def artist_names(artists):
    """Names of a list literal; none if it is no list of strings."""
    try:
        v = ast.literal_eval(artists or "[]")
    except (ValueError, SyntaxError):
        return []
    return v if isinstance(v, list) and all(isinstance(x, str) for x in v) else []


def first_artist(artists):
    return next(iter(artist_names(artists)), None)


def track_artists(catalog: pd.DataFrame) -> dict:
    out = {}
    for row in catalog.sort_values("row_id").itertuples():
        a = first_artist(row.artists)
        if a is not None and row.track_id not in out:
            out[row.track_id] = a
    return out


def chart_plays(scrobbles: pd.DataFrame, require_track=True) -> pd.DataFrame:
    s = scrobbles[scrobbles["played_at"].notna()]
    if require_track:
        s = s[s["track_id"].notna()]
    s = s.sort_values(["event_id", "received_at"])
    return s.drop_duplicates("event_id", keep="first")


def parses(body):
    if body is None:
        return None
    try:
        return json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return _BAD


class _Bad:
    pass


_BAD = _Bad()


def is_valid(body):
    return body is not None and parses(body) is not _BAD


def chart_movements(responses: pd.DataFrame) -> list[tuple]:
    """(response_id, artist, track, change, rank, previous_rank) of each poll of a track chart against the one before."""
    out, charts = [], {}
    for r in responses.drop_duplicates("response_id").sort_values(["fetched_at", "response_id"]).itertuples():
        body = parses(r.body)
        if r.method not in ("chart.gettoptracks", "tag.gettoptracks") or r.http_status != 200 or not isinstance(body, dict) or "error" in body:
            continue
        found, now = (body.get("tracks") or {}).get("track") or [], {}
        for rank, x in enumerate(found if isinstance(found, list) else [found], 1):
            names = ((x or {}).get("artist") or {}).get("name"), (x or {}).get("name")
            if None not in names:
                now.setdefault(names, rank)
        before = charts.get((r.method, r.request_key), {})
        for names in now | before:
            a, b = now.get(names), before.get(names)
            out.append((r.response_id, *names, "new" if b is None else "out" if a is None else ("same", "down", "up")[(a > b) - (a < b)], a, b))
        charts[r.method, r.request_key] = now
    return sorted(out, key=str)
