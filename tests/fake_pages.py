"""Made-up paged API used by the paged-scan tests (no network)."""

import json

CALLS: dict = {}


def _page(start, limit, total):
    return json.dumps([{"id": i, "userId": i % 7, "title": f"record {i}"} for i in range(start, min(start + limit, total))])


def short_after_25(start, limit):
    return _page(start, limit, 25)


def flaky_then_fine(start, limit):
    CALLS[start] = CALLS.get(start, 0) + 1
    if start == 10 and CALLS[start] <= 2:
        raise ConnectionError("temporary failure")
    return _page(start, limit, 1000)


def broken_beyond_end(start, limit):
    if start >= 30:
        raise ConnectionError("server down")
    return _page(start, limit, 25)


def broken_needed_page(start, limit):
    if start == 20:
        raise ConnectionError("server down")
    return _page(start, limit, 1000)


def oversized(start, limit):
    return _page(start, limit + 2, 1000) if start == 0 else _page(start, limit, 1000)


def grown_to_67(start, limit):
    return flaky_page(start, limit, 67)


def grown_to_90(start, limit):
    return flaky_page(start, limit, 90)


def flaky_page(start, limit, total):
    CALLS[start, total] = CALLS.get((start, total), 0) + 1
    if start % 20 == 0 and CALLS[start, total] == 1:
        raise ConnectionError("temporary failure")
    return _page(start, limit, total)
