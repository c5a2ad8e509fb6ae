from pyspark.sql import functions as F

from encore.functions.text import parse_list_literal


def test_list_literals_of_any_length_and_escape(spark):
    cells = {
        "['" + "a" * 100_000 + "']": ["a" * 100_000],
        r"['a\xa0b', 'c\\x41', 'é\U000000e8']": ["a b", "c\\x41", "éè"],
        r"""['it\'s', "B'c"]""": ["it's", "B'c"],
        "['open": None,
    }
    rows = spark.createDataFrame([(c,) for c in cells], "c string").select("c", parse_list_literal(F.col("c")).alias("x")).collect()
    assert {r.c: r.x for r in rows} == cells
