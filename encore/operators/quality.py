"""Data quality checks. Each check is one aggregate pass per table, unpivoted to rows.

Rules are conditional counts (``count_if``) evaluated together in a single scan; orphan
keys are anti joins. Nothing is collected row by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.text import LIST_LITERAL_OPTIONS, LIST_LITERAL_PATTERN
from encore.operators.lookups import MEASURES

UNIT_FEATURES = ("danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness",
                 "valence")
SCROBBLE_SOURCES = ("lastfm", "spotify", "import")
MISSING_LIMIT_PCT = 5.0
# White space as Python's str.split() sees it within ASCII, plus Unicode spaces.
_BLANK = r"(?U)^[\s\x1C-\x1F]*$"


def _outside(c: Column, lo, hi) -> Column:
    return c.isNotNull() & ((c < lo) | (c > hi))


def release_date_ok(c: Column) -> Column:
    """YYYY, YYYY-MM (valid month) or YYYY-MM-DD (valid calendar date)."""
    return (c.rlike(r"^[0-9]{4}\z")
            | c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
            | (c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(c, "yyyy-MM-dd").isNotNull()))


def _rows(counts: DataFrame, names: list[str]) -> DataFrame:
    return counts.unpivot([], names, "rule", "violations")


def check_schema(catalog: DataFrame, scrobbles: DataFrame) -> DataFrame:
    """Violations per catalog and play rule; passed when a rule has none."""
    unit = F.lit(False)
    for f in UNIT_FEATURES:
        unit = unit | _outside(F.col(f), 0.0, 1.0)
    artists_ok = F.col("artists").rlike(LIST_LITERAL_PATTERN) & F.from_json(
        "artists", "array<string>", LIST_LITERAL_OPTIONS).isNotNull()
    cat = catalog.agg(
        F.count_if(_outside(F.col("popularity"), 0, 100)).alias("popularity_range"),
        F.count_if(unit).alias("unit_range"),
        F.count_if(_outside(F.col("key"), -1, 11)).alias("key_range"),
        F.count_if(F.col("mode").isNotNull() & ~F.col("mode").isin(0, 1)).alias("mode_enum"),
        F.count_if(F.col("duration_ms") <= 0).alias("duration_positive"),
        F.count_if(F.col("release_date").isNotNull() & ~release_date_ok(F.col("release_date"))).alias(
            "release_date_format"),
        F.count_if(F.col("artists").isNotNull() & ~F.coalesce(artists_ok, F.lit(False))).alias("artists_parse"))
    src = scrobbles.agg(F.count_if(F.col("source").isNull() | ~F.col("source").isin(*SCROBBLE_SOURCES))
                        .alias("scrobble_source_enum"))
    known = catalog.select("track_id").distinct()
    unknown = (scrobbles.filter(F.col("track_id").isNotNull()).select("track_id")
               .join(known, "track_id", "left_anti").agg(F.count(F.lit(1)).alias("scrobble_track_known")))
    rules = (_rows(cat, ["popularity_range", "unit_range", "key_range", "mode_enum", "duration_positive",
                         "release_date_format", "artists_parse"])
             .unionByName(_rows(src, ["scrobble_source_enum"]))
             .unionByName(_rows(unknown, ["scrobble_track_known"])))
    return rules.select("rule", F.col("violations").cast("bigint").alias("violations"),
                        (F.col("violations") == 0).alias("passed"))


def missing(c: Column, dtype: T.DataType) -> Column:
    """Null, or for text an empty / all-white-space string."""
    if isinstance(dtype, T.StringType):
        return c.isNull() | c.rlike(_BLANK)
    return c.isNull()


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, rows, missing, missing_pct, passed) for one table."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(missing(F.col(f"`{f.name}`"), f.dataType)).alias(f.name) for f in fields]
    wide = df.agg(*aggs)
    long = wide.unpivot(["__rows"], [f.name for f in fields], "column_name", "missing")
    pct = F.when(F.col("__rows") > 0, 100.0 * F.col("missing") / F.col("__rows"))
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("__rows").cast("bigint").alias("rows"), F.col("missing").cast("bigint").alias("missing"),
                       pct.alias("missing_pct"), F.coalesce(pct < MISSING_LIMIT_PCT, F.lit(True)).alias("passed"))


def check_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = completeness(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def key_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return c.cast("string")


def duplicates(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows; ``exact`` when all those rows are equal.

    Rows are compared through a 64-bit hash of all columns and of which of them are null,
    so the shuffle carries (key, hash) pairs pre-aggregated on the map side instead of whole rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    row_hash = F.xxhash64(*[x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])
    variants = df.groupBy(*keys, row_hash.alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (variants.groupBy(*keys).agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_v"))
                       .filter(F.col("copies") > 1))
    text = F.concat_ws("|", *[F.coalesce(key_text(F.col(k), types[k]), F.lit("")) for k in keys])
    return per_key.select(F.lit(table_name).alias("table_name"), text.alias("key_value"),
                          F.col("copies").cast("bigint").alias("copies"), (F.col("_v") == 1).alias("exact"))


def freshness(arrivals: DataFrame, table_name: str, as_of: dt.datetime) -> DataFrame:
    """Latest arrival at or before ``as_of``, its age, and days without arrivals."""
    last_day = F.date_sub(F.to_date(F.lit(as_of)), 1)
    seen = arrivals.select(F.col("t")).filter(F.col("t").isNotNull() & (F.col("t") <= F.lit(as_of)))
    day = F.to_date("t")
    stats = seen.agg(F.max("t").alias("latest"), F.min(day).alias("first_day"),
                     F.count_distinct(F.when(day <= last_day, day)).alias("seen_days"))
    span = F.datediff(last_day, F.col("first_day")) + 1
    age = (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("latest"))) / 3.6e9
    return stats.select(
        F.lit(table_name).alias("table_name"), "latest", age.alias("age_hours"),
        (age <= 24).alias("fresh"),
        F.greatest(F.coalesce(span, F.lit(0)) - F.col("seen_days"), F.lit(0)).cast("bigint").alias("missed_days"))


def check_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` sample deviations from their sensor's mean."""
    long = (readings.unpivot(["sensor_id", "timestamp"], list(MEASURES), "parameter", "value")
            .filter(F.col("value").isNotNull()).distinct())
    stats = long.groupBy("sensor_id", "parameter").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"), F.count(F.lit(1)).alias("_n"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("stddev") > 0))
    flagged = (long.join(stats, ["sensor_id", "parameter"])
               .filter(F.abs(F.col("value") - F.col("mean")) > threshold * F.col("stddev")))
    return flagged.select("sensor_id", "parameter", F.col("timestamp").alias("measured_at"), "value", "mean",
                          "stddev", ((F.col("value") - F.col("mean")) / F.col("stddev")).alias("z")).distinct()


def daily_quality_report(scrobbles: DataFrame, listeners: DataFrame, catalog: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """One pass/fail row per check of the play table."""
    cols = scrobbles.columns
    latest = F.max(F.when(F.col("received_at") <= F.lit(as_of), F.col("received_at")))
    wide = scrobbles.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("events"), latest.alias("latest"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in cols])
    hours = (F.unix_micros(F.lit(as_of)) - F.unix_micros(F.col("latest"))) / 3.6e9
    metrics = wide.select(
        hours.alias("freshness"),
        *[(100.0 * F.col(f"missing_{c}") / F.col("rows")).alias(f"missing_{c}") for c in cols],
        (F.col("rows") - F.col("events")).cast("double").alias("duplicate_events"))
    orphan_l = (scrobbles.select("listener_id").join(listeners.select("listener_id").distinct(), "listener_id",
                                                     "left_anti")
                .agg(F.count(F.lit(1)).cast("double").alias("orphan_listeners")))
    orphan_t = (scrobbles.filter(F.col("track_id").isNotNull()).select("track_id")
                .join(catalog.select("track_id").distinct(), "track_id", "left_anti")
                .agg(F.count(F.lit(1)).cast("double").alias("orphan_tracks")))
    names = ["freshness"] + [f"missing_{c}" for c in cols] + ["duplicate_events"]
    rows = (metrics.unpivot([], names, "check_name", "value")
            .unionByName(orphan_l.unpivot([], ["orphan_listeners"], "check_name", "value"))
            .unionByName(orphan_t.unpivot([], ["orphan_tracks"], "check_name", "value")))
    v = F.col("value")
    passed = (F.when(F.col("check_name") == "freshness", v <= 24)
               .when(F.col("check_name").startswith("missing_"), v < MISSING_LIMIT_PCT)
               .otherwise(v == 0))
    return rows.select("check_name", v.cast("double").alias("value"), F.coalesce(passed, F.lit(False)).alias("passed"))
