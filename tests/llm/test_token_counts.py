import random

import pytest
from pyspark.sql import functions as F

from encore.llm.token_counts import Encoder, edited_tree, replaced, segments, summed, token_tree


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


def test_segments_do_not_change_the_count(encoder):
    rng = random.Random(1)
    text = "".join(rng.choice(["word", " ", "  ", "\n", " the", "é", "9", "!?", "'s", " a"]) for _ in range(6000))
    assert "".join(segments(text)) == text and len(segments(text)) > 5
    assert sum(map(encoder.count, segments(text))) == encoder.count(text)


def test_edits_equal_counting_again(encoder):
    rng = random.Random(2)
    text = " ".join(rng.choice(["alpha", "beta", "x", "12", "long-ish", "\n"]) for _ in range(20_000))
    chars, sums = [len(p) for p in segments(text)], summed([encoder.count(p) for p in segments(text)])
    touched = whole = 0
    for _ in range(60):
        start = rng.randrange(len(text) + 1)
        new = rng.choice(["", " ", "word", "  two  words ", " w" * 900])
        after, chars, sums, encoded = replaced(text, chars, sums, start, start + rng.choice([0, 1, 5, 1500]), new, encoder)
        text, touched = after, touched + encoded
        whole += len(text)
        assert sums[1] == encoder.count(text) and sum(chars) == len(text)
    assert touched < whole / 10


def test_columns(documents, encoder):
    rows = [(1, None), (2, ""), (3, "some words here"), (4, "z" * 3000)]
    edit = F.array(F.struct(F.lit(2).alias("start"), F.lit(4).alias("end"), F.lit(" new").alias("text")))
    trees = documents(rows).withColumn("tree", token_tree("text", encoder)).withColumn("edits", F.when(F.col("doc_id") != 3, edit))
    got = trees.select("doc_id", "tree", edited_tree("text", "tree", "edits", encoder).alias("new")).collect()
    assert {r.doc_id: r.tree.sums[1] for r in got} == {i: encoder.count(t or "") for i, t in rows}
    assert all(r.new.sums[1] == encoder.count(r.new.text) for r in got)
    assert {r.doc_id: r.new.text for r in got if r.doc_id < 4} == {1: " new", 2: " new", 3: "some words here"}
