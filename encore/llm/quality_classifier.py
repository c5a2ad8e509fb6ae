"""A quality classifier trained without hand-made labels.

Overlapping labellers, each a plain heuristic, vote on every document. Their accuracies are
estimated from how they agree (see ``votes``), and the probabilities that follow
are the labels of a linear scorer on hashed features of the text's form: which kinds of
characters follow each other, and how often a word repeats the one before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.store import stored
from encore.llm.textbytes import LOWER, prefix_hashes, span_hashes, text_slices, words
from encore.llm.votes import ABSTAIN, BAD, GOOD, learn, posterior

BUCKETS = 1024
GRAM = 4
LABELLERS = ("capitals", "shouts", "marks", "marked_words", "repeats", "variety")

#: Kinds of bytes: 1 lower case, 2 upper case, 3 digit, 4 space, 5 line break, 6 sentence mark, 7 exclamation,
#: 8 symbol, 9 beyond ASCII, 0 anything else.
_KINDS = np.zeros(256, np.uint8)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r",
                                b".,;:?'\"()-", b"!", b"#*$%&|<>=+@^~_{}[]\\/"), 1):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = 9


def _features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of hashed features for each text; the last column holds repeated words."""
    rows, kinds = len(bounds) - 1, _KINDS[data].astype(np.int64)
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    grams = np.zeros(max(0, len(data) - GRAM + 1), np.int64)
    for k in range(GRAM):
        grams = grams * 10 + kinds[k:k + len(grams)]
    inside = owner[:len(grams)] == owner[GRAM - 1:] if len(grams) else np.zeros(0, bool)
    bucket = grams[inside] * 2654435761 % 2**32 % (BUCKETS - 1)
    counts = np.bincount(owner[:len(grams)][inside] * BUCKETS + bucket, minlength=rows * BUCKETS).reshape(rows, BUCKETS).astype(np.float64)
    counts /= np.maximum(1, np.diff(bounds))[:, None]
    counts[:, -1] = _word_shares(data, bounds)[0]
    return np.log1p(100 * counts)


def _word_shares(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Share of words equal to the one before, share of distinct words, and number of words, for each text."""
    starts, ends, first = words(data, bounds)
    hashes = span_hashes(prefix_hashes(LOWER[data]), starts, ends)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    per = lambda rows: np.bincount(rows, minlength=len(n)) / np.maximum(1, n)
    return per(owner[1:][again]), per(owner[order][new]), n


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_slices(batch):
            owner = np.repeat(np.arange(end - row), np.diff(bounds))
            kinds = np.bincount(owner * 10 + _KINDS[data], minlength=10 * (end - row)).reshape(-1, 10)
            again, distinct, n = _word_shares(data, bounds)
            letters, many = np.maximum(1, kinds[:, 1] + kinds[:, 2]), np.maximum(1, n)
            vote = lambda bad, good: np.where(n < 5, ABSTAIN, np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)))
            votes = [vote(kinds[:, 2] > 0.4 * letters, kinds[:, 2] < 0.1 * letters),
                     vote(kinds[:, 7] > 0.3 * many, False),
                     vote(kinds[:, 8] > 0.04 * np.diff(bounds), kinds[:, 8] < 0.01 * np.diff(bounds)),
                     vote(kinds[:, 8] > 0.3 * many, kinds[:, 8] < 0.05 * many),
                     vote(again > 0.3, again < 0.05),
                     vote(distinct < 0.2, distinct > 0.4)]
            yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], pa.array(n), *(pa.array(v.astype(np.int32)) for v in votes)],
                                             ["doc_id", "n_words", *LABELLERS])


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, bounds in text_slices(batch):
            x = _features(data, bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[row:end], pa.ListArray.from_arrays(np.arange(0, x.size + 1, BUCKETS, dtype=np.int32), x.ravel())],
                ["weights", "features"])


def _scorer(weights: np.ndarray, bias: float) -> Callable[[pa.Array], pa.Array]:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for _, _, data, bounds in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            p = 1 / (1 + np.exp(-np.clip(_features(data, bounds) @ weights + bias, -500, 500)))
            found.append(np.where(words(data, bounds)[2][1:] > words(data, bounds)[2][:-1], p, 0.0))
        return pa.array(np.concatenate(found))
    return score


def scored_quality(docs: DataFrame, least: float = 0.5, most_examples: int = 10_000) -> DataFrame:
    """Add ``quality`` (0 to 1) and ``kept`` (quality of at least ``least``) to documents (doc_id, text).

    Accuracies are estimated over all documents; the scorer is fitted to at most about ``most_examples``
    of them, and judges all. Half of these are drawn by hash for each class, by the probability of belonging to it, so
    a rare class is not missed; weights restore the true shares. A text without words has quality 0. Where the
    votes over all documents show only one class, all other texts have the quality 1.
    """
    texts = docs.select("doc_id", "text")
    votes = stored(texts.mapInArrow(_voted, "doc_id long, n_words long, " + ", ".join(f"{x} int" for x in LABELLERS)), "labels")
    patterns = stored(votes.groupBy(*LABELLERS).agg(F.count(F.lit(1)).alias("n")), "patterns")
    good, rates = learn(patterns, LABELLERS)
    usable = votes.where("n_words >= 5 and doc_id is not null")
    judged = usable.select("doc_id", posterior(LABELLERS, good, rates).alias("good"))
    seen = judged.agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("poor"), F.min("good").alias("least"), F.max("good").alias("most")).first()
    weights, bias = np.zeros(BUCKETS), 500.0
    if seen.least is not None and seen.least < 0.5 <= seen.most:
        def drawn(p: Column, total: float, seed: int) -> Column:
            """Weight of a document as an example of a class that it belongs to with probability ``p``, or 0."""
            share = F.least(F.lit(1.0), p * (most_examples / 2 / total))
            return F.when(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30) < share, p / share).otherwise(0.0)

        labels = judged.select("doc_id", F.array(drawn(1 - F.col("good"), seen.poor, 0), drawn(F.col("good"), seen.good, 1)).alias("weights"))
        examples = texts.join(F.broadcast(labels.where("weights[0] + weights[1] > 0")), "doc_id").select("weights", "text").mapInArrow(
            _sampled, "weights array<double>, features array<double>")
        both = stored(examples.select(array_to_vector("features").alias("features"), F.posexplode("weights").alias("label", "weight"))
                      .where("weight > 0").withColumn("label", F.col("label").cast("double")), "examples")
        # The penalty shrinks with the share of a rare class, whose few examples it would outweigh otherwise.
        rare = min(1.0, 10 * min(seen.good, seen.poor) / (seen.good + seen.poor))
        model = LogisticRegression(weightCol="weight", regParam=0.001 * rare, maxIter=50).fit(both)
        weights, bias = model.coefficients.toArray(), model.intercept
    return docs.withColumn("quality", _scorer(weights, bias)("text")).withColumn("kept", F.col("quality") >= least)
