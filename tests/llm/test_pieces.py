import math
import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm.pieces import DEFAULT_MODEL, decoded, encoded, encoded_with_proof, load_pieces

ODD = ["", " ", "  a  b ", "a\nb\tc\r\n\n", "▁x ▁", "日本語 🎉 é", "x" * 5000, "\x00", " \n ", "Ünïcödé and plain words."]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def best_score(pieces, text):
    """Best total over the whole text, with no window and no early output."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        starts = range(max(0, end - pieces.longest), end)
        best.append(max([best[end - 1] + pieces.unknown] + [best[k] + pieces.scores[text[k:end]] for k in starts if text[k:end] in pieces.scores]))
    return best[-1]


def test_split_is_the_best_one(pieces):
    rng = random.Random(2)
    for _ in range(60):
        text = "".join(rng.choice("aeinrst hod é") for _ in range(rng.randrange(1, 400)))
        cut = list(pieces.split(text))
        assert "".join(cut) == text
        assert math.isclose(sum(pieces.scores.get(p, pieces.unknown) for p in cut), best_score(pieces, text), abs_tol=1e-6)


def test_stretches_do_not_change_the_result(pieces):
    text = "The cat  sat on\nthe   mat, nothing else. " * 5
    whole = [pieces.ids[p] if p in pieces.ids else pieces.bytes[ord(p)] for p in pieces.split(" " + text)]
    assert pieces.encode(text).tolist() == whole


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=200))
def test_round_trip(pieces, text):
    table = pieces.decoder()
    assert b"".join(table[i] for i in pieces.encode(text).tolist())[1:].decode() == text


def test_the_library_decodes_the_ids(pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    text = "Plain words, and déjà vu.\nA second line"
    assert model.decode(pieces.encode(text).tolist()) == text


def test_columns(documents, pieces):
    rows = [*enumerate(ODD), (99, None)]
    ids = documents(rows).withColumn("ids", encoded("text", pieces))
    got = ids.withColumn("back", decoded("ids", pieces)).collect()
    assert {r.doc_id: r.back for r in got} == dict(rows)
    assert next(r.ids for r in got if r.text == "") == []
    assert documents([]).select(encoded("text", pieces)).count() == 0
    proven = {r.text: r.found for r in documents(rows).select("text", encoded_with_proof("text", pieces).alias("found")).collect()}
    assert {t: (f.ids, f.exact) for t, f in proven.items()} == {r.text: (r.ids, None if r.text is None else True) for r in got}
