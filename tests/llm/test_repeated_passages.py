import hashlib
import random
from collections import Counter

import pytest

from encore.llm.repeated_passages import without_repeated_passages


def brute(rows, length):
    raw = [(i, (t or "").encode()) for i, t in rows]
    often = Counter(t[k:k + length] for _, t in raw for k in range(len(t) - length + 1))
    out = []
    for i, t in raw:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if often[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i or 0, len(t), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def found(df):
    return sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in df.collect())


@pytest.mark.parametrize("most", [10_000, 2])
def test_equals_brute_force(documents, most):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(rng.randrange(300, 900)) for _ in range(6)]
    rows = [(i, text(rng.randrange(200)) + rng.choice(passages)[rng.randrange(60):] + text(rng.randrange(200)) + rng.choice(passages)) for i in range(40)]
    rows += [(100, "ab" * 700), (101, "x" * 401), (102, "x" * 400), (103, passages[0]), (104, passages[0])]
    assert found(without_repeated_passages(documents(rows), block_bytes=20_000, most_stretches=most)) == brute(rows, 400)


def test_odd_rows(documents):
    rows = [(None, "n" * 450), (1, None), (2, ""), (3, "short"), (4, "q" * 399), (5, "é1" * 300), (5, "é1" * 300)]
    assert found(without_repeated_passages(documents(rows))) == brute(rows, 400)


def test_small_tables(spark, documents, sf0001):
    assert without_repeated_passages(documents([])).count() == 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert found(without_repeated_passages(docs)) == brute([(r.doc_id, r.text) for r in docs.collect()], 400)
