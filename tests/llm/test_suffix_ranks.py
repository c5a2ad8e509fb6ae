from collections import Counter

import numpy as np
import pytest

from encore.llm import suffix_ranks
from encore.llm.suffix_ranks import COVER, PERIOD, repeated_substrings


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length", [96, 100, 400])
@pytest.mark.parametrize("bucket", [50, 1 << 19])
def test_equals_counting(monkeypatch, length, bucket):
    monkeypatch.setattr(suffix_ranks, "_BUCKET", bucket)
    rng = np.random.default_rng(length)
    base = rng.integers(97, 100, 900)
    parts = [base, rng.integers(97, 100, 300), base[100:700], np.full(700, 97), base[450:], np.tile([97, 98, 99], 200), base[: length + 3]]
    text = np.concatenate(parts).astype(np.uint8)
    starts = np.arange(0, len(text) - length + 1)
    starts = starts[rng.random(len(starts)) < 0.9]
    raw = text.tobytes()
    often = Counter(raw[i:i + length] for i in starts)
    assert repeated_substrings(text, starts, length).tolist() == [often[raw[i:i + length]] > 1 for i in starts]


def test_nothing_to_sort():
    assert repeated_substrings(np.zeros(0, np.uint8), np.zeros(0, np.int64), 400).tolist() == []
