import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.factors import recommend_unplayed, unplayed_visits


def factors(spark, weight, scale, n_users=60, n_items=500):
    """Made-up factors: popular items, then many that hardly differ; user 0 played nearly everything."""
    rng = np.random.default_rng(3)
    u = np.hstack([rng.normal(size=(n_users, 3)) * scale, np.full((n_users, 1), weight)]).astype(np.float32)
    popularity = np.round(1 / np.arange(1, n_items + 1), 2)[:, None]
    v = np.hstack([rng.normal(size=(n_items, 3)) * scale * popularity, popularity])[rng.permutation(n_items)].astype(np.float32)
    played = rng.random((n_users, n_items)) < 0.05
    played[0] = np.arange(n_items) % 100 != 7
    frame = lambda x, name: spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], f"{name} int, features array<float>")
    seen = spark.createDataFrame([(int(a), int(b)) for a, b in np.argwhere(played)], "u int, i int")
    scores = np.round(u.astype(float) @ v.astype(float).T, 9)
    scores[played] = -np.inf
    return frame(u, "u"), frame(v, "i"), seen, scores


@pytest.mark.parametrize("weight, scale", [(0.0, 1.0), (0.0, 1e-6), (0.5, 1e-6), (2.0, 1.0)])
def test_best_unplayed_items_equal_brute_force(spark, weight, scale):
    users, items, seen, scores = factors(spark, weight, scale)
    got = {(r.u, r.rank): (r.i, r.score) for r in recommend_unplayed(users, items, seen, 10, 32).collect()}
    expected = {}
    for u, row in enumerate(scores):
        best = [i for i in np.lexsort((np.arange(len(row)), -row))[:10] if row[i] > -np.inf]
        expected |= {(u, rank): (i, row[i]) for rank, i in enumerate(best, 1)}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == i and abs(got[k][1] - s) < 2e-9 for k, (i, s) in expected.items())


@pytest.mark.parametrize("weight", [0.0, 0.5])
def test_items_that_cannot_win_are_not_scored(spark, weight):
    users, items, seen, _ = factors(spark, weight, 1e-6)
    _, more, _ = unplayed_visits(users, items, seen, 10, 32)
    assert more.where(F.col("u") > 0).isEmpty()
