import json
import pathlib

import pytest
from pyspark.sql import functions as F

from encore.plans.files import audit_folder
from encore.plans.history import export_play_history
from encore.sources.files import write_json_arrays
from tests import brute


def arrays(folder):
    return {p.name: json.loads(p.read_text("utf-8")) for p in pathlib.Path(folder).glob("*.json")}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_play_history_has_one_list_per_day(spark, request, which, scratch):
    base = request.getfixturevalue(which)
    s = brute.load(base, "scrobbles")
    plays = s[s["played_at"].notna()].sort_values("received_at").drop_duplicates("event_id").sort_values(["played_at", "event_id"])
    fields = ["event_id", "listener_id", "track_id", "artist_name", "track_name", "album_name", "played_at", "ms_played"]
    for _ in range(2):
        got = export_play_history(spark, base, scratch).collect()
    day = plays["played_at"].dt.strftime("plays_%Y-%m-%d.json")
    whole = lambda x: None if x != x else x
    expected = [(name, pos, r.event_id, r.artist_name, r.album_name, whole(r.ms_played))
                for name, pos, r in zip(day, plays.groupby(day).cumcount() + 1, plays.itertuples(), strict=True)]
    assert sorted((r.file_name, r.pos, r.event_id, r.artist_name, r.album_name, r.ms_played) for r in got) == sorted(expected)
    written = arrays(scratch)
    assert len(written) == plays["played_at"].dt.date.nunique()
    assert all(list(row) == fields for rows in written.values() for row in rows)
    audit = audit_folder(spark, scratch)
    assert audit.where("not ok").count() == 0 and audit.count() == len(written) + 1


def test_a_failed_run_leaves_the_files_as_they_were(spark, scratch):
    rows = spark.createDataFrame([("a.json", k, "é\n\"x\"" if k else None) for k in range(3)], "name string, k int, text string")
    write_json_arrays(rows, scratch, "name", ["k"])
    before = arrays(scratch)
    assert before == {"a.json": [{"k": 0, "text": None}, {"k": 1, "text": "é\n\"x\""}, {"k": 2, "text": "é\n\"x\""}]}
    with pytest.raises(Exception, match="broken"):
        write_json_arrays(rows.withColumn("text", F.when(F.col("k") == 2, F.raise_error(F.lit("broken"))).otherwise("new")), scratch, "name", ["k"])
    assert arrays(scratch) == before
