import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from encore.operators.paging import collect_paged_records
from encore.sources import files as io
from tests.test_paging import _responses

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def page_layouts(draw):
    n_pages = draw(st.integers(min_value=0, max_value=14))
    landings, next_id = [], 0
    for i in range(n_pages):
        size = draw(st.sampled_from([0, 3, 9, 10, 10, 10, 12]))
        status = draw(st.sampled_from([200, 200, 200, 500]))
        body = json.dumps([{"id": next_id + j, "userId": j, "title": "t"} for j in range(size)])
        next_id += size
        landings.append((i * 10, status, body))
    return landings


@SETTINGS
@given(layout=page_layouts())
def test_pager_takes_whole_pages_in_a_row(spark, layout):
    """Pages come without a gap, only the last may be short, and reading ends for a reason."""
    sizes = {start: len(json.loads(body)) for start, status, body in layout if status == 200}
    got = sorted(tuple(r) for r in collect_paged_records(_responses(spark, layout)).collect()) if layout else []
    taken = Counter(r[1] for r in got)
    last = max(taken, default=-10)
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    assert sorted(taken) == list(range(0, last + 1, 10))
    assert all(n >= 10 for page, n in taken.items() if page < last)
    assert all(n == sizes[page] for page, n in taken.items() if len(got) < 100 or page < last)
    assert len(got) == 100 or 0 < taken[last] < 10 or not sizes.get(last + 10)


text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
                                    min_size=1, max_size=12))


@SETTINGS
@given(rows=st.lists(st.tuples(text, text), min_size=1, max_size=20))
def test_csv_round_trip_of_arbitrary_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "t")
    df = spark.createDataFrame(rows, "a string, b string")
    io.write_csv(df, path)
    back = io.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@st.composite
def deliveries(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(n):
        eid = draw(st.integers(min_value=1, max_value=8))
        day = draw(st.integers(min_value=1, max_value=28))
        rows.append((eid, 7, "t", f"2024-06-{day:02d} 00:00:00", f"2024-06-{day:02d} 00:00:00", "lastfm", i))
    return rows


@SETTINGS
@given(target=deliveries(), batch=deliveries())
def test_merge_is_idempotent_and_newer_wins(spark, target, batch):
    from pyspark.sql import functions as F
    from encore.operators.cleaning import latest_delivery, merge_plays
    schema = ("event_id long, listener_id long, track_id string, played_at string, received_at string, "
              "source string, ms_played long")

    def frame(rows):
        return spark.createDataFrame(rows, schema).select(
            "event_id", "listener_id", "track_id", F.col("played_at").cast("timestamp").alias("played_at"),
            F.col("received_at").cast("timestamp").alias("received_at"), "source", "ms_played")

    t = latest_delivery(frame(target))
    once = merge_plays(t, frame(batch))
    twice = merge_plays(once, frame(batch))
    a = sorted(map(tuple, once.collect()))
    assert a == sorted(map(tuple, twice.collect()))
    latest = {}
    for r in target + batch:
        latest[r[0]] = max(latest.get(r[0], r[4]), r[4])
    assert {(r[0], r[4].strftime("%Y-%m-%d %H:%M:%S")) for r in a} == set(latest.items())
