import re

from encore.operators.generate import gen_tracks
from encore.plans import generated
from encore.functions.text import parse_list_literal
from pyspark.sql import functions as F


def test_gen_tracks_is_reproducible_and_valid(spark, sf001):
    genres = ["rock", "pop", "jazz"]
    labels = spark.createDataFrame([(g,) for g in [*genres, "pop", None]], "track_genre string")
    a = gen_tracks(spark, 3000, 11, labels)
    b = gen_tracks(spark, 3000, 11, labels).repartition(5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(map(tuple, gen_tracks(spark, 3000, 12, labels).collect())) != sorted(map(tuple, a.collect()))
    rows = a.withColumn("parsed", parse_list_literal(F.col("artists"))).collect()
    assert [r.row_id for r in sorted(rows, key=lambda r: r.row_id)] == list(range(3000))
    for r in rows:
        assert re.fullmatch(r"[0-9A-Za-z]{22}", r.track_id)
        assert r.parsed and all(r.parsed)
        assert re.fullmatch(r"[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?", r.release_date)
        assert 0 <= r.popularity <= 100 and r.duration_ms > 0 and r.tempo > 0
        assert 0 <= r.danceability <= 1 and 0 <= r.energy <= 1 and -1 <= r.key <= 11 and r.mode in (0, 1)
        assert r.track_genre in genres
        assert None not in tuple(r)
    full = generated.gen_tracks(spark, sf001)
    assert full.count() == spark.read.parquet(f"{sf001}/track_catalog.parquet").count()
