"""Reproducible synthetic tables built from ``spark.range`` and hashes of (seed, column, row).

Every value is a pure function of the seed and the row id, so output does not depend
on partitioning, and any row can be regenerated on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ids import dense_ids

# Alphabet of catalog track ids.
ID_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ID_LENGTH = 22
# Invented words for names of the stand-in catalog.
FIRST_NAMES = ["Aria", "Bram", "Cleo", "Dario", "Elin", "Felix", "Greta", "Hugo", "Ines", "Jonas", "Kira",
               "Luca", "Mina", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Soren", "Tilda"]
LAST_NAMES = ["Ashgrove", "Brightwater", "Coldbrook", "Dunmore", "Evenfall", "Fairlight", "Greymoor",
              "Hollowell", "Ironwood", "Juniper", "Kestrel", "Larkspur", "Marlowe", "Northcott"]
TITLE_WORDS = ["Amber", "Echo", "Harbor", "Lantern", "Meadow", "Neon", "Orbit", "Paper", "Quiet", "Ridge",
               "Silver", "Tide", "Velvet", "Winter", "Yonder", "Zephyr"]


def unit_hash(seed: int, name: str, row: Column) -> Column:
    """Deterministic value in [0, 1) from (seed, column name, row id)."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), row.cast("string"))), 1, 12),
               16, 10).cast("double")
    return h / F.lit(float(16 ** 12))


def pick(values: Sequence[str], u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def gen_tracks(spark: SparkSession, count: int, seed: int, genres: DataFrame) -> DataFrame:
    """A stand-in track catalog of ``count`` lines with the catalog's columns and types.

    ``genres`` holds the labels to draw from (track_genre); they are numbered in their order.
    """
    labels = dense_ids(genres.filter(F.col("track_genre").isNotNull()).distinct(), [F.col("track_genre")], 0, "_label")
    n_labels = labels.count()
    if not n_labels:
        raise ValueError("at least one genre label is needed")
    r = F.col("id")

    def u(name):
        return unit_hash(seed, name, r)

    track_id = F.concat(*[pick(list(ID_ALPHABET), u(f"tid{i}")) for i in range(ID_LENGTH)])
    def name(i):
        return F.concat_ws(" ", pick(FIRST_NAMES, u(f"fn{i}")), pick(LAST_NAMES, u(f"ln{i}")))
    n_artists = (F.floor(u("na") * 3) + 1).cast("int")
    quoted = [F.concat(F.lit("'"), name(i), F.lit("'")) for i in range(3)]
    artists = F.concat(F.lit("["), F.when(n_artists == 1, quoted[0])
                       .when(n_artists == 2, F.concat_ws(", ", quoted[0], quoted[1]))
                       .otherwise(F.concat_ws(", ", *quoted)), F.lit("]"))
    title = F.concat_ws(" ", pick(TITLE_WORDS, u("t1")), pick(TITLE_WORDS, u("t2")))
    year = (F.floor(u("year") * 75) + 1950).cast("int")
    month = (F.floor(u("month") * 12) + 1).cast("int")
    day = (F.floor(u("day") * 28) + 1).cast("int")
    precision = u("prec")
    release = (F.when(precision < 0.1, F.format_string("%04d", year))
                .when(precision < 0.2, F.format_string("%04d-%02d", year, month))
                .otherwise(F.format_string("%04d-%02d-%02d", year, month, day)))
    lines = spark.range(count).select(
        r.alias("row_id"), track_id.alias("track_id"), artists.alias("artists"), title.alias("track_name"),
        release.alias("release_date"), F.floor(u("pop") * 101).cast("int").alias("popularity"),
        (F.floor(u("dur") * 420_000) + 30_000).cast("bigint").alias("duration_ms"),
        F.round(u("dance"), 4).alias("danceability"), F.round(u("energy"), 4).alias("energy"),
        (F.floor(u("key") * 13) - 1).cast("int").alias("key"), F.floor(u("mode") * 2).cast("int").alias("mode"),
        F.round(u("tempo") * 140 + 60, 3).alias("tempo"), F.floor(u("genre") * n_labels).alias("_label"))
    return lines.join(labels, "_label").drop("_label")
