"""Landed API responses: classification, envelope unwrapping, flattening, metrics.

Bodies are kept as raw text. Each body is checked once (``body_facts``); records are
then pulled out JVM-side as VARIANT at each method's fixed path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.jsonbody import body_facts, is_array, is_object, number, parsed, scalar_text
from encore.functions.jsonpaths import json_paths

# Where each API method keeps its records (a JSON path into the body; "$" = the body).
ENVELOPE_PATHS = {
    "chart.gettoptracks": "$.tracks.track",
    "tag.gettoptracks": "$.tracks.track",
    "chart.gettopartists": "$.artists.artist",
    "artist.gettoptracks": "$.toptracks.track",
    "track.search": "$.results.trackmatches.track",
    "artist.search": "$.results.artistmatches.artist",
    "user.getrecenttracks": "$.recenttracks.track",
    "user.gettoptracks": "$.toptracks.track",
    "user.gettopartists": "$.topartists.artist",
    "artist.getinfo": "$.artist",
    "track.getinfo": "$.track",
    "search": "$.artists.items",
    "top-tracks": "$.tracks",
    "artists": "$.artists",
    "albums": "$.items",
    "records": "$",
    "latest": "$.results",
}


def with_facts(responses: DataFrame) -> DataFrame:
    """Add ``_f``: validity, form, error key, message and length of each body."""
    return responses.withColumn("_f", body_facts(F.col("body")))


def landing_reason(status: Column, facts: Column) -> Column:
    """Why a response is rejected at landing; null when it is accepted."""
    return (F.when(status >= 400, F.lit("http_status"))
             .when(~facts["valid"], F.lit("invalid_json"))
             .when(facts["has_error"], F.lit("error_key")))


def accepted(responses: DataFrame) -> DataFrame:
    """Distinct responses with status 200, a valid body and no top-level error key."""
    df = with_facts(responses.filter(F.col("http_status") == 200).dropDuplicates(["response_id"]))
    return df.filter(F.col("_f.valid") & ~F.col("_f.has_error"))


def split_api_errors(responses: DataFrame) -> DataFrame:
    """Every landed row, good or failed, with the failure kind and message."""
    df = with_facts(responses)
    status = F.col("http_status")
    kind = (F.when(status.between(400, 599), F.lit("http"))
             .when(~F.col("_f.valid"), F.lit("parse"))
             .when(F.col("_f.has_error"), F.lit("api")))
    message = (F.when(kind == "http", status.cast("string"))
                .when(kind == "api", F.col("_f.message")))
    return df.select("response_id", "source", "method", "fetched_at",
                     kind.isNotNull().alias("failed"), kind.alias("kind"), message.alias("message"))


def classify_landing(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id with status ok / rejected and the reason."""
    df = with_facts(responses.dropDuplicates(["response_id"]))
    reason = landing_reason(F.col("http_status"), F.col("_f"))
    return df.select(
        "response_id", "source", "method", "request_key", "fetched_at",
        F.to_date("fetched_at").alias("fetch_date"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason == "error_key", F.col("_f.message")).alias("error_message"),
        "body", "http_status", "duration_ms")


def _at_path(v: Column, method: Column) -> Column:
    expr = None
    for name, path in ENVELOPE_PATHS.items():
        got = F.try_variant_get(v, path, "variant")
        expr = F.when(method == name, got) if expr is None else expr.when(method == name, got)
    return expr


def records(accepted_responses: DataFrame) -> DataFrame:
    """(response_id, method, request_key, pos, rec VARIANT) for each record at the path.

    A list gives one row per element (null elements kept); a single object gives one
    row; a missing path gives none.
    """
    df = accepted_responses.withColumn("_v", parsed(F.col("body"), F.col("_f.valid")))
    df = df.withColumn("_at", _at_path(F.col("_v"), F.col("method")))
    arr = F.when(is_array(F.col("_at")), F.try_variant_get(F.col("_at"), "$", "array<variant>")) \
           .when(is_object(F.col("_at")), F.array(F.col("_at")))
    return (df.select("response_id", "method", "request_key", F.posexplode(arr).alias("p0", "rec"))
              .select("response_id", "method", "request_key", (F.col("p0") + 1).cast("int").alias("pos"),
                      "rec"))


# Methods whose client raises, rather than returning no records, when the path is missing.
STRICT_METHODS = ("search", "top-tracks", "artists", "albums")


def unwrap_envelope(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Record list of each accepted response as JSON text, with 1-based positions.

    With ``strict``, an accepted response of a method in ``STRICT_METHODS`` whose path
    is missing fails the job (``raise_error``) instead of yielding no records.
    """
    ok = accepted(responses)
    if strict:
        v = parsed(F.col("body"), F.col("_f.valid"))
        missing = F.col("method").isin(*STRICT_METHODS) & _at_path(v, F.col("method")).isNull()
        failure = F.raise_error(F.concat(F.lit("records missing in response "), F.col("response_id").cast("string")))
        ok = ok.filter(F.when(missing, failure).isNull())
    recs = records(ok)
    text = F.when(~F.is_variant_null(F.col("rec")), F.to_json(F.col("rec")))
    return recs.select("response_id", "method", "pos", text.alias("record"))


def _field_text(rec: Column, path: str) -> Column:
    return F.try_variant_get(rec, path, "string")


def flatten_scrobbles(responses: DataFrame) -> DataFrame:
    """Recent-play responses as play rows, with defaults for missing or null fields."""
    recs = records(accepted(responses.filter(F.col("method") == "user.getrecenttracks")))
    r = F.col("rec")
    artist = F.coalesce(_field_text(r, "$.artist['#text']"), F.lit("Unknown Artist"))
    track = F.coalesce(_field_text(r, "$.name"), F.lit("Unknown Track"))
    album = F.coalesce(_field_text(r, "$.album['#text']"), F.lit("Unknown Album"))
    uts = _field_text(r, "$.date.uts").try_cast("bigint")
    now = F.coalesce(_field_text(r, "$['@attr'].nowplaying") == "true", F.lit(False))
    out = recs.select(
        "response_id", F.substring_index("request_key", "&", 1).alias("username"), "pos",
        artist.alias("artist"), track.alias("track"), album.alias("album"),
        uts.alias("played_uts"), now.alias("now_playing"))
    return out.withColumn("line", F.format_string("%d. %s - %s", F.col("pos"), F.col("artist"),
                                                  F.col("track")))


def json_path_query(responses: DataFrame) -> DataFrame:
    """Artist name, listener and play counts and tag count read from stored bodies."""
    df = with_facts(responses.filter(F.col("method") == "artist.getinfo").dropDuplicates(["response_id"]))
    v = parsed(F.col("body"), F.col("_f.valid"))
    tags = F.try_variant_get(v, "$.artist.tags.tag", "array<variant>")
    return df.select(
        "response_id", F.col("_f.valid").alias("parses"),
        scalar_text(F.try_variant_get(v, "$.artist.name", "variant")).alias("name"),
        number(F.try_variant_get(v, "$.artist.stats.listeners", "variant")).alias("listeners"),
        number(F.try_variant_get(v, "$.artist.stats.playcount", "variant")).alias("plays"),
        F.when(tags.isNotNull(), F.size(tags)).cast("int").alias("tag_count"))


def response_fields(responses: DataFrame) -> DataFrame:
    """Which fields the bodies of each source and method have: path, type, how often, in how many responses, and since when.

    An array element's path ends in ``[]``. Bodies that aren't JSON have no fields and don't count.
    """
    once = responses.dropDuplicates(["response_id"]).select("source", "method", "fetched_at", json_paths("body").alias("found"))
    fields = once.select("source", "method", "fetched_at", F.inline("found")).groupBy("source", "method", "path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("responses"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    # Each body has one value at the top, so the rows for "$" add up to all responses.
    whole = F.sum(F.when(F.col("path") == "$", F.col("responses"))).over(Window.partitionBy("source", "method"))
    return fields.select("source", "method", "path", "type", "occurrences", "responses", (F.col("responses") / whole).alias("share"), "first_seen", "last_seen")


def ingest_metrics(responses: DataFrame) -> DataFrame:
    """Daily calls, failures and latency per source, against the 1% error goal."""
    df = with_facts(responses)
    failed = (F.col("http_status") >= 400) | ~F.col("_f.valid") | F.col("_f.has_error")
    daily = df.groupBy("source", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(failed).alias("failed"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").alias("p95_ms"),
        F.max("duration_ms").alias("max_ms"))
    rate = F.col("failed") / F.col("calls")
    return daily.select("source", "day", "calls", "failed", rate.alias("error_rate"),
                        (rate < 0.01).alias("within_goal"), "first_at", "last_at",
                        F.col("p50_ms").cast("bigint").alias("p50_ms"),
                        F.col("p95_ms").cast("bigint").alias("p95_ms"), "max_ms")
