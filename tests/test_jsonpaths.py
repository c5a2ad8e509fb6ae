from collections import Counter

import pytest

from encore.functions.jsonpaths import typed_paths
from encore.plans.responses import profile_response_fields
from tests import brute


def walk(value, path="$"):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    yield path, kind
    for name, x in value.items() if kind == "object" else ():
        yield from walk(x, f"{path}.{name}")
    for x in value if kind == "array" else ():
        yield from walk(x, f"{path}[]")


def test_paths_of_made_up_texts():
    assert typed_paths('{"a": [1, true, {"b": "2"}], "a": [null, 1.5, {}]}') == {
        ("$", "object"): 1, ("$.a", "array"): 1, ("$.a[]", "null"): 1, ("$.a[]", "number"): 1, ("$.a[]", "object"): 1}
    assert typed_paths("null") == {("$", "null"): 1}
    assert not typed_paths("") and not typed_paths("[NaN]") and not typed_paths("{} x")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fields_of_all_bodies(spark, request, which):
    base = request.getfixturevalue(which)
    occurrences, responses, totals, seen = Counter(), Counter(), Counter(), {}
    for r in brute.load(base, "api_responses").drop_duplicates("response_id").itertuples():
        if brute.is_valid(r.body):
            found = Counter((r.source, r.method, *x) for x in walk(brute.parses(r.body)))
            occurrences += found
            responses += Counter(found.keys())
            totals[r.source, r.method] += 1
            at = r.fetched_at.tz_convert("UTC").tz_localize(None).to_pydatetime()
            for k in found:
                seen[k] = min(seen.get(k, (at, at))[0], at), max(seen.get(k, (at, at))[1], at)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in profile_response_fields(spark, base).collect()}
    assert got == {k: (n, responses[k], responses[k] / totals[k[:2]], *seen[k]) for k, n in occurrences.items()}
