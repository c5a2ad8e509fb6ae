"""Find credentials in text, with a random forest that removes false alarms.

Candidates are whole values that follow a credential's name or a login's colon in a URL, of any length,
and elsewhere runs of at least 16 characters as keys and tokens have them; long words, ids and
hashes look the same. The forest judges each by its length, how often it changes between kinds of
characters, how much of it frequent words of the same documents cover, the path it comes from and the
words around it. It is trained on labelled findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from operator import methodcaller

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.store import stored

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NAMES = r"(?:passw(?:or)?d|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credential|bearer)"
#: A text without any of these holds no such name, and no login; looking for them first is fast.
_HINTS = ("passw", "pwd", "secret", "token", "key", "auth", "credential", "bearer", "://")
#: What assigns a value to a name: a sign, with a type before it or a scheme after it.
_SIGN = r"\\?[\"'`]?[ \t]*(?::[ \t]*\w+[ \t]*(?==))?(?:=>|:=|={1,3}|:)[ \t]*(?:(?:basic|bearer|token)[ \t]+)?"
#: Names that credentials are assigned to, and words of made-up ones.
SECRET_NAMES = re.compile(rf"(?i){_NAMES}[\"']?\s*(=|:|=>|\s)\s*[\"']?$")
ASSIGNED = re.compile(rf"(?i)(?:{_NAMES}{_SIGN}\\?[\"'`]?|://[^\s/:@]*:)$")
#: The whole value after a name, quoted or up to a space or separator, and the password of a URL. Where only a space
#: stands between ("a secret place"), the value must be quoted or have a digit.
VALUE = re.compile(rf"""(?i)(?=[:abcpst])(?:://[^\s/:@]*:(?P<login>[^\s/?#"<>]+)(?=@)|{_NAMES}(?:{_SIGN}|[ \t]+(?=["'`]|[^\s\d]*\d))"""
                   rf"""(?!{_NAMES}\\?["'`]?[=:])(?:(?P<quote>\\?["'`])(?P<quoted>(?:\\.|[^\\\n])+?)(?P=quote)"""
                   r"""|(?P<reference>[a-z_.]+[(\[]|https?://|<|\$?{|\$\()|(?P<plain>[^\s"'`,;]*[^\s"'`,;.)\]}>])))""")
#: Values that only stand for one: variables and templates, and without quotes also constants, types, calls, fields and links.
STANDS_FOR = re.compile(r"\$[A-Z_]+|\$?\{.*\}?|\$\(.*|<.*|%\(?\w*\)?s|[*.]+")
REFERENCE = re.compile(rf"(?i)none|null|nil|true|false|undefined|str|string|bytes|{_NAMES}|(?:[a-z_]+\.)+[a-z_]+")
EXAMPLES = re.compile(r"(?i)(?<![a-z])(?:examples?|sample|dummy|placeholder|your|tests?|fake)(?![a-z])|xxxx|EXAMPLE$")
#: Prefixes that services give to their keys.
KNOWN_PREFIXES = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-|sk_live_|AIza[A-Za-z0-9_-]{35}$|glpat-")

#: Hex digests by their usual lengths, and UUIDs.
DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
#: Words before a value that say it is a hash or an id, and the part of a link or path before it.
HARMLESS = re.compile(r"(?i)(?:commit|revision|rev|sha-?\d*|md5|checksum|digest|integrity|hash|etag|uuid|guid|id|blob|tree)\W{0,4}$|[\w.~%-]/$|://\S*$")

_WORD = re.compile(r"[a-z]{4,20}")
_PART = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")
_CHANGES = re.compile(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Za-z]|(?<=[0-9])[^0-9]")
_FOUND = "doc_id long, content long, start int, length int, features array<double>, label int"


#: The feature that tells how strongly a name or a service's prefix marks a value as a credential.
MARKED = 6


def described(candidate: str, before: str, after: str, path: str, words: frozenset[str]) -> tuple[list[float], int | None]:
    """Features of a candidate, and 1 or 0 where its form and the words before it prove what it is."""
    n = len(candidate)
    digits, capitals = sum(c.isdigit() for c in candidate), sum(c.isupper() for c in candidate)
    assigned, prefixed = bool(ASSIGNED.search(before)), bool(KNOWN_PREFIXES.match(candidate))
    named = assigned or bool(SECRET_NAMES.search(before))
    example, harmless = bool(EXAMPLES.search(candidate)), bool(HARMLESS.search(before)) and not named
    digest = bool(DIGEST.fullmatch(candidate))
    covered = sum(len(part) for part in _PART.findall(candidate) if part.lower() in words)
    features = [n, len(_CHANGES.findall(candidate)) / n, covered / n, digits / n, capitals / n, len(set(candidate)) / n,
                1.0 if assigned or prefixed else named / 2, harmless, digest, example, bool(EXAMPLES.search(before[-20:] + " " + after)),
                bool(EXAMPLES.search(path)), path.endswith((".md", ".lock", ".svg"))]
    if example:
        label = 0
    elif prefixed or assigned and not (before.rstrip()[-1:] == ":" and candidate.isalpha() and "://" not in before):
        label = 1
    elif not named and (digits in (0, n) or harmless or digest) or not assigned and candidate.isalpha():
        label = 0
    else:
        label = 1 if named and digits and n >= 16 else None
    return [float(x) for x in features], label


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column(0):
            counts.update(map(methodcaller("group"), _WORD.finditer((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def frequent_words(docs: DataFrame, one_in: int = 20_000) -> frozenset[str]:
    """Words of 4 to 20 letters a-z that are at least one in ``one_in`` of all such words in the texts, so at most that many."""
    counts = stored(docs.select("text").mapInArrow(_word_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return frozenset(r.word for r in counts.where(F.col("n") * one_in >= total).select("word").collect())


def _candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Start and end of each candidate, and where the words that name it begin. No two overlap."""
    done = at = 0
    lower = text.lower()
    named = any(x in lower for x in _HINTS)
    while m := named and VALUE.search(text, at):
        kind = m.lastgroup
        at, end = m.span(kind)
        if kind == "reference" or STANDS_FOR.fullmatch(m[kind]) or kind == "plain" and REFERENCE.fullmatch(m[kind]):
            continue
        yield from ((*run.span(), run.start()) for run in CANDIDATE.finditer(text, done, at))
        yield at, end, m.start()
        done = at = end
    yield from ((*run.span(), run.start()) for run in CANDIDATE.finditer(text, done))


def _finder(words: frozenset[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.schema([("doc_id", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("length", pa.int32()),
                      ("features", pa.list_(pa.float64())), ("label", pa.int32())])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, content, text, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for a, b, name in _candidates(text or ""):
                    features, label = described(text[a:b], text[max(0, min(a - 40, name)):a], text[b:b + 20], path or "", words)
                    rows.append((doc, content, a, b - a, features, label))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), kind, strict=True)]
                                             if rows else [pa.array([], f.type) for f in kind], schema=kind)
    return found


def find_secrets(docs: DataFrame, findings: DataFrame | None = None, least: float = 0.5, most_examples: int = 20_000) -> DataFrame:
    """Credentials in documents (doc_id, text, source): (doc_id, content, start, length, probability).

    ``start`` counts characters from 0; ``content`` is a hash of the text, as ``redacted`` needs it. ``source`` counts
    as the path. ``findings`` has reviewed examples (candidate, before, after, path, is_secret). Without it, candidates of
    these documents serve that prove what they are: known key prefixes and values assigned to names of credentials,
    against words, numbers, placeholders, digests, ids and parts of links. Each such credential also serves as a false
    alarm without its name, since a hash may look just like it. The forest is fitted to at most about ``most_examples``
    of each class, drawn by hash, and judges all candidates. While one class has no example, only what
    proves itself is found. Null texts hold nothing.
    """
    words = frequent_words(docs)
    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), "text", "source")
    found = stored(rows.mapInArrow(_finder(words), _FOUND), "candidates")
    if findings is None:
        known = found.where("label is not null").select("features", "label", F.xxhash64("features", "start").alias("draw"))
        unnamed = F.transform("features", lambda x, i: F.when(i == MARKED, 0.0).otherwise(x))
        known = known.union(known.where("label = 1").select(unnamed, F.lit(0), F.xxhash64("draw")))
    else:
        features = _reviewer(words)("candidate", "before", "after", "path")
        known = findings.select(features.alias("features"), F.col("is_secret").cast("int").alias("label"),
                                F.xxhash64("candidate", "before", "after", "path").alias("draw"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    certain = found.where("label = 1").withColumn("probability", F.lit(1.0))
    if min(counts.get(0, 0), counts.get(1, 0)):
        draw = F.pmod("draw", F.lit(1 << 30)) / (1 << 30)
        share = F.when(F.col("label") == 1, most_examples / counts[1]).otherwise(most_examples / counts[0])
        weight = F.when(F.col("label") == 1, max(1.0, counts[0] / counts[1]) ** 0.5).otherwise(1.0)
        examples = known.where(draw < share).select(array_to_vector("features").alias("vector"), F.col("label").cast("double"), weight.alias("weight"))
        forest = RandomForestClassifier(featuresCol="vector", weightCol="weight", numTrees=40, maxDepth=6, seed=7,
                                        featureSubsetStrategy="0.7").fit(examples)
        judged = forest.transform(found.withColumn("vector", array_to_vector("features")))
        certain = judged.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= least)
    return certain.select("doc_id", "content", "start", "length", "probability")


def _reviewer(words: frozenset[str]) -> Callable[..., Column]:
    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def reviewed(candidate: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array) -> pa.Array:
        columns = ([x or "" for x in c.to_pylist()] for c in (candidate, before, after, path))
        return pa.array([described(*row, words)[0] if row[0] else [0.0] * 13 for row in zip(*columns, strict=True)], pa.list_(pa.float64()))
    return reviewed


@F.arrow_udf(T.StringType())
def _marked(text: pa.Array, spans: pa.Array, mark: pa.Array) -> pa.Array:
    """Each text with its spans, in order and without overlap, replaced by its mark."""
    texts = []
    for whole, places, sign in zip(text, spans, mark, strict=True):
        whole, parts, done = whole.as_py(), [], 0
        for place in places.as_py() or ():
            parts += whole[done:place["start"]], sign.as_py()
            done = place["start"] + place["length"]
        texts.append(whole and "".join(parts) + whole[done:])
    return pa.array(texts, pa.string())


def redacted(docs: DataFrame, secrets: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace what ``find_secrets`` found in the texts by ``mark``; all else stays."""
    spans = secrets.select("doc_id", "content", "start", "length").distinct().groupBy(
        F.col("doc_id").alias("_doc"), F.col("content").alias("_content")).agg(
        F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_spans"))
    joined = docs.join(spans.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_content")), "left")
    text = F.coalesce(_marked(F.when(F.col("_spans").isNotNull(), F.col("text")), "_spans", F.lit(mark)), "text")
    return joined.withColumn("text", text).drop("_doc", "_content", "_spans")
