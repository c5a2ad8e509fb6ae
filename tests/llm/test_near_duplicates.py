import random
import re

import numpy as np
import pytest

from encore.llm.components import components
from encore.llm.near_duplicates import near_duplicate_groups, similarity_sketches

LOWER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    label = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def edited_copies(seed, groups, copies, words=60):
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        base = [f"w{rng.randrange(5000)}" for _ in range(words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(words)] = f"x{rng.randrange(9999)}"
            rows.append((len(rows), " ".join(text)))
    return rows


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


@pytest.mark.parametrize("block", [2_000_000, 300])
def test_groups_equal_brute_force(documents, block):
    rows = edited_copies(1, groups=6, copies=12)
    assert result(near_duplicate_groups(documents(rows), block_shingles=block)) == smallest_reachable(rows)


def test_odd_texts(documents):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\ttwo "), (6, "one two three"),
            (7, "ÄB c d e f"), (8, "äB c d e f"), (9, "a " * 40_000), (10, "A a a a a")]
    assert result(near_duplicate_groups(documents(rows))) == smallest_reachable(rows)


def test_missing_and_repeated_ids(documents):
    got = near_duplicate_groups(documents([(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (5, "A b c d e")]))
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got.collect()) == [
        (0, None, True), (3, 3, True), (3, 3, True), (5, 3, False)]


def test_no_documents(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_sketches_fill_and_estimate_similarity():
    numbers = np.random.default_rng(3).integers(0, 2**63, 1500).astype(np.uint64)
    sets = [numbers[:1000], numbers[250:1250], numbers[:1], numbers[1:3]]
    sketch = similarity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    assert (sketch < np.iinfo(np.uint64).max).all()
    assert abs((sketch[0] == sketch[1]).mean() - 0.6) < 0.15


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}
