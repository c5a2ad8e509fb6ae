import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.neighbours import nearest_by_vector


def brute(ids, vectors, seeds, k):
    length = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.where(length > 0, length, 1)[:, None]
    similar, found = np.round(unit @ unit.T, 12), {}
    for i in seeds:
        best = sorted((-similar[i, j], ids[j]) for j in range(len(ids)) if j != i)[:k]
        found |= {(ids[i], rank): (t, -s) for rank, (s, t) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("n, block_rows, cell_rows", [(400, 2048, 8), (400, 7, 4), (400, 2048, 512), (5, 2048, 1), (1, 2048, 8)])
def test_neighbours_equal_brute_force(spark, n, block_rows, cell_rows):
    rng = np.random.default_rng(n)
    vectors = np.round(rng.normal(size=(n, 3)) * rng.choice([0.5, 3], (n, 1)), 1)
    vectors[n // 2:n // 2 + 15], vectors[-1:] = vectors[0], 0
    ids = [f"t{k:03}" for k in range(n)]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors, strict=True)], "track_id string, v array<double>")
    seeds = items.where(F.pmod(F.substring("track_id", 2, 3).cast("int"), F.lit(3)) == 0).withColumnRenamed("track_id", "seed_track_id")
    got = {(r.seed_track_id, r.rank): (r.track_id, r.similarity) for r in nearest_by_vector(seeds, items, 10, block_rows, cell_rows).collect()}
    expected = brute(ids, vectors, range(0, n, 3), 10)
    assert got.keys() == expected.keys()
    assert all(got[k][0] == t and abs(got[k][1] - s) < 1e-9 for k, (t, s) in expected.items())
