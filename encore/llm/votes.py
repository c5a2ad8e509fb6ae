"""Weak supervision: how far rules that vote or abstain can be trusted, learnt without labels.

Each rule says GOOD, BAD or ABSTAIN about a document. Expectation-maximisation finds, for each
rule, how often it gives each answer on good and on bad documents, so that the answers of
all rules together become most likely; Bayes' rule then turns a document's votes into the
probability that it is good.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
_ANSWERS = (GOOD, ABSTAIN, BAD)
#: What is assumed before the first round: the share of good documents, and how often a rule
#: gives each answer on good and on bad ones. The latter also counts as PRIOR_VOTES documents.
START_GOOD = 0.8
START = {True: (0.45, 0.54, 0.01), False: (0.3, 0.4, 0.3)}
PRIOR_VOTES = 20.0
#: Rules are set so that hardly any good document trips them. Without this bound, good documents and
#: one kind of poor ones could form a class against the other kinds.
MOST_WRONG = 0.01


def posterior(rules: Sequence[str], good: float, rates: dict[str, dict[bool, tuple[float, ...]]]) -> Column:
    """Probability that a document with the votes in the columns ``rules`` is good."""
    weights = [math.log(good / (1 - good))]
    weights += [math.log(g / b) for rule in rules for g, b in zip(rates[rule][True], rates[rule][False], strict=True)]
    table = F.array(*map(F.lit, weights))
    odds = F.get(table, F.lit(0))
    for k, rule in enumerate(rules):
        odds += F.get(table, 3 * k + 2 - F.col(rule))
    return 1 / (1 + F.exp(-odds))


def learn(votes: DataFrame, rules: Sequence[str], rounds: int = 12) -> tuple[float, dict[str, dict[bool, tuple[float, ...]]]]:
    """The share of good documents and each rule's rate of answers, as ``posterior`` takes them.

    ``votes`` may be grouped, with a column ``n`` of how many documents have these votes; it has at most
    3 ** len(rules) rows then. Each round sends one row of sums to the driver.
    """
    good, rates = START_GOOD, {rule: START for rule in rules}
    for _ in range(rounds):
        p = posterior(rules, good, rates)
        weighted = votes.withColumns({"_good": p * F.col("n"), "_bad": (1 - p) * F.col("n")})
        sums = weighted.agg(F.sum("n").alias("n"), F.sum("_good").alias("good"), *(
            F.sum(F.when(F.col(rule) == answer, F.col(side)).otherwise(0.0)).alias(f"{rule}{side}{k}")
            for rule in rules for side in ("_good", "_bad") for k, answer in enumerate(_ANSWERS))).first()
        if not sums["n"]:
            break
        good = (sums["good"] + START_GOOD * PRIOR_VOTES) / (sums["n"] + PRIOR_VOTES)
        rates = {rule: {kind: _smoothed([sums[f"{rule}{side}{k}"] for k in range(3)], START[kind], most)
                        for kind, side, most in ((True, "_good", MOST_WRONG), (False, "_bad", 1.0))} for rule in rules}
    return good, rates


def _smoothed(counts: list[float], start: tuple[float, ...], most_bad: float) -> tuple[float, ...]:
    total = sum(counts) + PRIOR_VOTES
    good, abstain, bad = ((c + PRIOR_VOTES * s) / total for c, s in zip(counts, start, strict=True))
    scale = (1 - min(bad, most_bad)) / (1 - bad)
    return good * scale, abstain * scale, min(bad, most_bad)
