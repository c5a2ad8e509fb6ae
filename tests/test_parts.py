import pytest

from encore.operators.cleaning import MERGE_SCHEMA
from encore.plans.cleaning import merge_batch
from encore.sources.parts import part_folders, read_parts, versions

COLUMNS = "event_id, 1L AS listener_id, 't' AS track_id, CAST(played_at AS TIMESTAMP) AS played_at, CAST(received_at AS TIMESTAMP) AS received_at, 'lastfm' AS source, 5L AS ms_played"


def deliveries(spark, *rows):
    return spark.createDataFrame(rows, "event_id long, played_at string, received_at string").selectExpr(*COLUMNS.split(", "))


@pytest.fixture()
def table(spark, scratch):
    first = deliveries(spark, (1, "2024-01-05", "2024-01-05"), (2, "2024-02-05", "2024-02-06"), (3, "2024-03-05", "2024-03-05"), (4, None, "2024-03-06"))
    assert merge_batch(first, scratch) == 1
    return scratch


def times(df):
    return {r.event_id: str(r.received_at)[:10] for r in df.collect()}


def test_a_batch_touches_only_its_months(spark, table):
    before = part_folders(spark, table)
    assert set(before) == {"2024-01", "2024-02", "2024-03", "none"}
    batch = deliveries(spark, (2, "2024-02-05", "2024-02-09"), (2, "2024-02-05", "2024-02-08"), (5, "2024-04-01", "2024-04-01"))
    merge_batch(batch, table)
    after = part_folders(spark, table)
    assert {part for part in after if after[part] != before.get(part)} == {"2024-02", "2024-04"}
    expected = {1: "2024-01-05", 2: "2024-02-09", 3: "2024-03-05", 4: "2024-03-06", 5: "2024-04-01"}
    assert times(read_parts(spark, table, MERGE_SCHEMA)) == expected
    merge_batch(batch, table)
    assert times(read_parts(spark, table, MERGE_SCHEMA)) == expected


def test_older_deliveries_and_empty_batches_change_nothing(spark, table):
    merge_batch(deliveries(spark, (2, "2024-02-05", "2024-02-05")), table)
    merge_batch(deliveries(spark, (9, "2024-02-05", "2024-02-05")).limit(0), table)
    assert times(read_parts(spark, table, MERGE_SCHEMA)) == {1: "2024-01-05", 2: "2024-02-06", 3: "2024-03-05", 4: "2024-03-06"}
    assert versions(spark, table) == [1, 2, 3]
    assert times(read_parts(spark, table, MERGE_SCHEMA, ["2024-02"], version=1)) == {2: "2024-02-06"}
