"""Quality rules that vote on documents instead of each being able to reject them.

Counts and votes are built-in column functions; a document never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.store import stored
from encore.llm.votes import ABSTAIN, BAD, GOOD, learn, posterior

SEPARATORS = " \t\n\v\f\r"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of five words that is found twice or more in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda rows, x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
        repeated = _let(ordered, lambda rows: F.filter(rows, lambda x, k: same(rows, x, k + 1) | same(rows, x, F.greatest(k - 1, F.lit(0))) & (k > 0)))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts of its words, symbols, repeated lines and repeated words, and of capitals."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    split = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
    length = F.octet_length(text)
    without = lambda pattern: length - F.octet_length(F.regexp_replace(text, pattern, ""))
    return split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": without("[#*$%&|<>]+").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_distinct_words": F.size(F.array_distinct("_words")).cast("long"),
        "n_capitals": without("[A-Z]+").cast("long"),
        "n_shouts": without("!+").cast("long"),
    }).drop("_words", "_lines", "text")


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote, from the columns of ``text_counts``. Between its two limits a rule abstains."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols": _vote(F.col("n_symbols") > 0.3 * words, F.col("n_symbols") < 0.05 * words),
        "symbol_share": _vote(F.col("n_symbols") > 0.04 * chars, F.col("n_symbols") < 0.01 * chars),
        "capitals": _vote(F.col("n_capitals") > 0.4 * chars, F.col("n_capitals") < 0.1 * chars),
        "shouts": _vote(F.col("n_shouts") > 0.3 * words, F.lit(False)),
        "variety": _vote(F.col("n_distinct_words") < 0.2 * words, F.col("n_distinct_words") > 0.4 * words),
        "repeats": _vote(F.col("n_repeat_words") > 0.1 * words, F.lit(False)),
        "lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"), F.lit(False)),
        "word_length": _vote((chars < 2 * words) | (chars > 15 * words), (chars > 3 * words) & (chars < 10 * words)),
    }


def judged_by_rules(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge documents (doc_id, text): counts, votes, ``quality`` (probability), ``base_failed`` and ``kept``.

    A document fails the base test with fewer than ten words, or with more than a fifth of its words in
    repeated windows of five. Any other is kept if its quality is at least ``least``. A null text has no
    words. Other columns than the text stay, unless they have the name of a new one.
    """
    rules = rule_votes()
    voted = stored(text_counts(docs).withColumns(rules), "votes")
    good, rates = learn(stored(voted.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")), "patterns"), list(rules))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return voted.withColumns({"quality": posterior(list(rules), good, rates), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least))
