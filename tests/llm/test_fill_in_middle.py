import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import fill_in_middle
from encore.llm.fill_in_middle import put_back, rearranged, restored, with_gaps


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def compare(df, rows):
    found = df.withColumn("back", restored("output", "form")).collect()
    assert sorted((str(r.doc_id), r.form, r.prefix_chars, r.middle_chars, r.output, r.back, r.n) for r in found) == \
        sorted((str(i), *expected(i, t), t or "", len(t or "")) for i, t in rows)


def test_odd_rows(documents):
    texts = [None, "", "a", "é", "日本語のテキスト", "<P", "S>", "x<P>y", "<", "<<>>", "a<S", "\n", "🙂🙃" * 30, "word " * 5000, "ends with <"]
    rows = [(i, t) for i, t in enumerate(texts * 8)] + [(None, "no id"), (7, "same id"), (7, "same id")]
    compare(with_gaps(documents(rows)), rows)


def test_whole_table(spark, documents, sf0001):
    assert with_gaps(documents([])).count() == 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    compare(with_gaps(docs.withColumn("output", docs.source)), [(r.doc_id, r.text) for r in docs.collect()])


@pytest.mark.parametrize("step, scan", [(1 << 20, 1 << 12), (7, 5)])
def test_round_trip_in_any_form(monkeypatch, step, scan):
    monkeypatch.setattr(fill_in_middle, "_STEP", step)
    monkeypatch.setattr(fill_in_middle, "_SCAN", scan)
    parts = st.text("a<PSM>é🙂", max_size=8).filter(lambda t: not any(m in t for m in ("<P>", "<S>", "<M>")))
    row = st.tuples(parts, st.sampled_from(["plain", "psm", "spm"]), st.floats(0, 1), st.floats(0, 1))

    @settings(max_examples=150, deadline=None)
    @given(st.lists(row, max_size=6))
    def check(rows):
        texts, forms = pa.array([r[0] for r in rows], pa.string()), np.array([r[1] for r in rows], object)
        points = np.array([sorted(int(x * len(r[0])) for x in r[2:]) for r in rows], np.int64).reshape(-1, 2)
        out = rearranged(texts, forms, points)
        assert put_back(out, forms).to_pylist() == texts.to_pylist()
        for (text, form, *_), (a, b), made in zip(rows, points.tolist(), out.to_pylist(), strict=True):
            assert made == {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}",
                            "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
    check()
