import json

import pytest

from encore.functions.jsonbody import body_facts

# Made up for the test: complete values, cut ones, and texts that only look like JSON.
BODIES = ["", " ", "{}", "[]", " [1, 2] ", "null", "true", "1", "-0.5e3", '"x"', '"x', "{", "[1", "[1,]", "1 2", "1,2", "1],[2", '1,"w":2',
          '1},{"v":1', "{'a': 1}", "NaN", "[NaN]", "<html></html>", '{"error": null}', '{"error": 6, "message": "no such page"}',
          '{"a": {"error": 1}}', '[{"error": 1}]', '{"message": "fine"}', '{"a": 1, "a": 2}', '{"a": 1} x', "01", '{a: 1}', "[[], {}, null]",
          '{"message": null, "error": 1}', '"\\u00e9\\n"', "\n{\"error\":\t1}\r\n", '{"a":1}}', "[1]]", "// c\n1", '{"message": "a", "message": "b"}', "[" * 900 + "]" * 900]


def _expected(body):
    def reject(name):
        raise ValueError(name)
    try:
        value = json.loads(body, parse_constant=reject)
    except (TypeError, ValueError):
        return False, False, False, None, None
    keys = value if isinstance(value, dict) else {}
    return True, isinstance(value, list), "error" in keys, keys.get("message"), len(value) if isinstance(value, list) else None


def test_facts_agree_with_a_strict_parser(spark):
    rows = spark.createDataFrame([(b,) for b in [*BODIES, None]], "body string").repartition(3)
    for r in rows.select("body", body_facts(rows.body).alias("f")).collect():
        assert tuple(r.f) == _expected(r.body), r.body


@pytest.mark.parametrize("end,valid", [("", True), ("]", False)])
def test_long_numbers_are_valid(spark, end, valid):
    """Made up for the test: more digits than a parser takes by default."""
    bodies = ["1" * 1500, f'[{"7" * 1500}]']
    rows = spark.createDataFrame([(b + end,) for b in bodies], "body string")
    assert [r.f.valid for r in rows.select(body_facts(rows.body).alias("f")).collect()] == [valid] * 2


@pytest.mark.parametrize("end,valid", [("]", True), ("", False)])
def test_long_bodies_are_read_whole(spark, end, valid):
    """40 MB: more than a VARIANT was once allowed to hold."""
    row = spark.range(1).selectExpr(f"concat('[\"', repeat('a', 40000000), '\", 1{end}') AS body")
    facts = row.select(body_facts(row.body).alias("f")).first().f
    assert (facts.valid, facts.length) == (valid, 2 if valid else None)
