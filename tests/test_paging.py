import json
from collections import Counter

from encore.operators.paging import collect_paged_records
from encore.plans import generated


def _responses(spark, landings):
    rows = [(i, "generic", "records", f"_start={s}&_limit=10", f"2024-01-01 00:00:{i:02d}", status, 5, body)
            for i, (s, status, body) in enumerate(landings)]
    return spark.createDataFrame(rows, "response_id long, source string, method string, request_key string, "
                                       "fetched_at string, http_status int, duration_ms long, body string") \
        .selectExpr("response_id", "source", "method", "request_key", "CAST(fetched_at AS TIMESTAMP) AS fetched_at",
                    "http_status", "duration_ms", "body")


def _page(a, b):
    return json.dumps([{"id": i, "userId": i % 3, "title": f"t{i}"} for i in range(a, b)])


def test_pager_edge_cases(spark):
    """Each case: the landed pages, and the (page, first id, last id) runs that must come out."""
    cases = [
        ([(0, 200, "[]")], []),
        ([(0, 200, _page(0, 4)), (10**12, 200, _page(0, 4))], [(0, 0, 4)]),
        ([(0, 200, _page(0, 4)), (10, 200, _page(10, 20))], [(0, 0, 4)]),
        ([(0, 200, _page(0, 12)), (10, 200, _page(10, 15))], [(0, 0, 12), (10, 10, 15)]),
        ([(0, 200, _page(0, 10)), (10, 500, "oops"), (20, 200, _page(20, 30))], [(0, 0, 10)]),
        ([(0, 200, _page(0, 10)), (10, 200, _page(10, 20)), (10, 200, _page(100, 103))], [(0, 0, 10), (10, 100, 103)]),
        ([(s, 200, _page(s, s + 10)) for s in range(0, 150, 10)], [(s, s, s + 10) for s in range(0, 100, 10)]),
    ]
    for landings, runs in cases:
        ids = [(page, i) for page, first, end in runs for i in range(first, end)]
        expected = [(pos, page, i, i % 3, f"t{i}") for pos, (page, i) in enumerate(ids, 1)]
        got = sorted(tuple(r) for r in collect_paged_records(_responses(spark, landings)).collect())
        assert got == expected, landings


def test_records_come_from_whole_pages_in_a_row(spark, sf001, scratch):
    got = sorted(tuple(r) for r in generated.collect_paged_records(spark, sf001, target=scratch).collect())
    assert 0 < len(got) <= 100
    assert [r[0] for r in got] == list(range(1, len(got) + 1))
    sizes = Counter(r[1] for r in got)
    assert sorted(sizes) == list(range(0, 10 * len(sizes), 10))
    assert all(n >= 10 for page, n in sizes.items() if page < max(sizes))
