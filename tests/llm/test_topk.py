import math
import random

import pytest

from encore.llm.topk import top_products

KIND = "vec_id long, embedding array<float>"


def brute(rows, every, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, rows, every=5, k=3):
    return sorted(map(tuple, top_products(spark.createDataFrame(rows, KIND), every, k).collect()))


@pytest.mark.parametrize("scale", [0.0, 1.5])
def test_equals_brute_force(spark, scale):
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0, 1), 3) * math.exp(scale * (i % 7 - 3)) for _ in range(6)]) for i in range(3000)]
    spark_rows = spark.createDataFrame(rows, KIND)
    stored = [(r.vec_id, r.embedding) for r in spark_rows.collect()]
    assert found(spark, rows, 500) == brute(stored, 500, 3)


def test_ties_odd_and_huge_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(12)] + [
        (20, None), (25, [None, 1.0]), (30, [float("nan"), 1.0]), (35, [float("inf"), 0.0]), (None, [9.0, 9.0]),
        (40, [0.0, 0.0]), (45, [-1.0, -2.0]), (50, []), (55, [3.0e4, 3.0e5]), (56, [2.0**20, -7.0])]
    assert found(spark, rows) == brute(rows, 5, 3)


def test_few_or_no_vectors(spark):
    assert found(spark, [(0, [1.0])]) == []
    assert found(spark, [(0, [1.0]), (1, [2.0])]) == [(0, 1, 1, 256 * 512)]
    assert found(spark, []) == []
