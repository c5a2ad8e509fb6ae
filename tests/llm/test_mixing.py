import pytest

from encore.llm.mixing import mixed_order, schedule, target_parts


@pytest.mark.parametrize("weights", [{"a": 7, "b": 2, "c": 1}, {"a": 3, "b": 3, "c": 3, "d": 1}, {"only": 10}])
def test_schedule_stays_within_one_block(spark, weights):
    parts = spark.createDataFrame(list(weights.items()), "source string, parts long")
    order = {r.slot: (r.source, r.turn) for r in schedule(parts, 10).collect()}
    had = dict.fromkeys(weights, 0)
    for slot in range(10):
        source, turn = order[slot]
        assert turn == had[source]
        had[source] += 1
        assert all(abs(had[s] - w * (slot + 1) / 10) < 1 for s, w in weights.items())


def test_target_parts_sum_to_the_period(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 100), ("c", 0)], "source string, size long")
    parts = {r.source: r.parts for r in target_parts(sizes, period=100).collect()}
    assert sum(parts.values()) == 100 and parts["a"] > parts["b"] > parts["c"] >= 1


def test_stream_follows_the_weights_until_a_source_ends(spark):
    rows = [(i, "x" * 10, "big" if i % 4 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    parts = spark.createDataFrame([("big", 5), ("", 5)], "source string, parts long")
    stream = sorted((r.slot, r.offset, r.source, r.doc_id) for r in mixed_order(docs, parts, block_bytes=100, period=10).collect())
    assert sorted(x[3] for x in stream) == list(range(2000))
    had = {"big": 0, "": 0}
    for _, _, source, _ in stream[:900]:
        had[source] += 10
        assert abs(had["big"] - had[""]) <= 200


def test_odd_rows(spark):
    kind = "doc_id long, text string, source string, block string, size int"
    docs = spark.createDataFrame([(None, None, None, "x", 1), (1, "", "a", None, 2), (1, "", "a", None, 2)], kind)
    assert mixed_order(docs).count() == 3
    assert mixed_order(spark.createDataFrame([], kind)).count() == 0


def test_more_sources_than_parts(spark):
    """1200 small sources of three blocks each, and a large one with a tenth of the weight."""
    rows = [(i, "x" * 100, f"s{i % 1200}") for i in range(3600)] + [(9999, "x" * 5_400_000, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixed_order(docs, block_bytes=100).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    slots = {(r.source, r.block): r.slot for r in found}
    assert len(set(slots.values())) == len(slots) == 3601
    turn = 1200 / 0.9
    assert all(abs(slot - (block + 0.5) * turn) < 1.5 * turn for (source, block), slot in slots.items() if source != "big")
