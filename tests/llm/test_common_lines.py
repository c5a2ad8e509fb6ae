import random
from collections import Counter

import numpy as np
import pytest

from encore.llm import common_lines, perfect_hash
from encore.llm.common_lines import without_common_lines


def brute(rows, least):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))
    held = Counter(k for _, t in rows for k in {key(line) for line in (t or "").split("\n")} if k)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        left = [line for line in lines if held[key(line)] < least]
        out.append((str(i), "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out)


def found(df):
    return sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in df.collect())


@pytest.mark.parametrize("shard_lines", [1 << 19, 20])
def test_equals_brute_force(documents, monkeypatch, shard_lines):
    monkeypatch.setattr(common_lines, "SHARD_LINES", shard_lines)
    rng = random.Random(4)
    lines = [f"{a} {b}" for a in ("Menu", "menu ", "É", "é", "\tnext", "") for b in ("", " ", "x", "Y", "y", "\r", " ")]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(8)))) for i in range(200)]
    rows += [(None, None), (None, ""), (7, "\n\n"), (7, "\n\n"), (8, "x\n" * 30), (9, "long " * 50_000 + "\nMenu x")]
    for least in (1, 2, 10, 60):
        assert found(without_common_lines(documents(rows), least)) == brute(rows, least)


def test_whole_table_and_clashing_columns(spark, documents, sf0001):
    assert without_common_lines(documents([])).count() == 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = without_common_lines(docs.withColumns({"block": docs.lang, "lines": docs.lang, "doc": docs.lang, "n_lines": docs.lang}))
    assert set(kept.columns) == {*docs.columns, "block", "lines", "doc", "n_lines", "n_dropped"}
    assert kept.where("block <> lang or lines <> lang or doc <> lang").count() == 0
    assert found(kept) == brute([(r.doc_id, r.text) for r in docs.collect()], 10)


def test_perfect_hash_gives_each_key_a_place():
    keys = np.random.default_rng(1).integers(0, 2**64, (5000, 2), np.uint64)
    keys[:2500, 0] = 5
    sizes, bits = perfect_hash.build(keys)
    assert sorted(perfect_hash.places(sizes, bits, keys).tolist()) == list(range(5000))
    assert len(bits) * 8 < 5 * 5000
    sizes, bits = perfect_hash.build(keys[:0])
    assert perfect_hash.places(sizes, bits, keys).tolist() == [-1] * 5000
