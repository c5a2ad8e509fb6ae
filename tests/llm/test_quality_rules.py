import re
from collections import Counter

from encore.llm.quality_rules import judged_by_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def measured(df):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in df.collect()}


def test_counts_equal_brute_force(spark, documents, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows += list(enumerate([None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "a " * 3000, "x\ny\nx\n\n\n x\n",
                            "é\x85b c #*$", "a b c d e f g a b c d e z c d e f g", "\x0bq\x0cq\rq"], -20))
    assert measured(judged_by_rules(documents(rows))) == {i: counts(t) for i, t in rows}


def test_clean_documents_stay_and_most_poor_ones_go(spark, sf001):
    judged = judged_by_rules(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = judged.join(labels, "doc_id").where("not base_failed").select("kept", labels.quality.alias("label")).collect()
    share = lambda label: sum(r.kept for r in rows if r.label == label) / max(1, sum(r.label == label for r in rows))
    assert share(1) > 0.98 and share(0) < 0.1


def test_no_documents(documents):
    assert judged_by_rules(documents([])).count() == 0
