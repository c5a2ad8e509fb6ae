"""File jobs: export of the generated tables, audit of a landing folder, catalog CSV scan."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.filetext import csv_data_rows, file_records
from encore.functions.jsonbody import body_facts
from encore.session import output_root
from encore.sources import files, schemas
from encore.sources.tables import Tables

EXPORTS = {"payments": schemas.PAYMENTS, "air_readings": schemas.AIR_READINGS}


def export_fixture_files(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write payments and sensor readings as CSV and JSON; rows counted by reading back."""
    t = Tables(spark, base)
    root = target or f"{output_root(spark)}/fixtures"
    rows = []
    for name, schema in EXPORTS.items():
        df = getattr(t, name).select(*[f.name for f in schema.fields])
        csv_path = files.write_csv(df, f"{root}/{name}_csv")
        json_path = files.write_json(df, f"{root}/{name}_json")
        rows.append((name, "csv", files.read_csv(spark, csv_path, schema).count()))
        rows.append((name, "json", files.read_json(spark, json_path, schema).count()))
    return spark.createDataFrame(rows, "table_name string, format string, rows_written long")


def _presence(listing: DataFrame, pattern: str, count: str) -> DataFrame:
    """One row that says how many files there are; ok when there is one."""
    return listing.agg(F.count(F.lit(1)).alias(count)).select(
        F.lit(pattern).alias("file_name"), count, (F.col(count) > 0).alias("ok"))


def _contents(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """(file_name, content) of the files that hold anything; file scans skip the others."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
            .select(F.col("_metadata.file_name").alias("file_name"), "content"))


def audit_folder(spark: SparkSession, folder: str, listing: DataFrame | None = None) -> DataFrame:
    """Per JSON file: size, parses, is a list, element count and ok; plus a presence row.

    ``listing`` names the folder's files (file_name, bytes), as ``write_bodies`` returns them; without it the
    folder is listed.
    """
    listing = files.list_files(spark, folder, ".json") if listing is None else listing
    texts = _contents(spark, folder, ".json").select("file_name", F.decode("content", "UTF-8").alias("text"))
    facts = listing.join(texts, "file_name", "left").withColumn("_f", body_facts(F.coalesce("text", F.lit(""))))
    per_file = facts.select("file_name", "bytes", F.col("_f.valid").alias("parses"), "_f.is_list", F.col("_f.length").alias("elements"),
                            F.coalesce(F.col("_f.length") > 0, F.lit(False)).alias("ok"))
    return per_file.unionByName(_presence(listing, "*.json", "elements"), allowMissingColumns=True)


def audit_csv_folder(spark: SparkSession, folder: str, listing: DataFrame | None = None) -> DataFrame:
    """Per CSV file: size, data rows below the header and ok; plus a presence row. For ``listing`` see ``audit_folder``."""
    listing = files.list_files(spark, folder, ".csv") if listing is None else listing
    counted = _contents(spark, folder, ".csv").select("file_name", csv_data_rows("content").alias("data_rows"))
    rows = F.coalesce("data_rows", F.lit(0).cast("bigint"))
    per_file = listing.join(counted, "file_name", "left").select("file_name", "bytes", rows.alias("data_rows"), (rows > 0).alias("ok"))
    return per_file.unionByName(_presence(listing, "*.csv", "data_rows"), allowMissingColumns=True)


def audit_landed_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Land every response body as a file, then audit the folder like the smoke tests do."""
    folder = folder or f"{output_root(spark)}/landed-files-{time.time_ns()}"
    bodies = Tables(spark, base).api_responses.dropDuplicates(["response_id"]).withColumnRenamed("response_id", "id")
    return audit_folder(spark, folder, files.write_bodies(bodies, folder))


def audit_csv_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Land the CSV files of the staging table, then check that there are some and that each holds data."""
    folder = folder or f"{output_root(spark)}/csv-files-{time.time_ns()}"
    staged = Tables(spark, base).staging_raw.where(F.col("file_name").endswith(".csv"))
    return audit_csv_folder(spark, folder, files.write_bodies(staged.select("id", F.col("data_content").alias("body")), folder, ".csv"))


def load_staged_records(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load the records of staged JSON and CSV files as JSON texts.

    Writes them to ``target/records``, and unusable files with the reason to ``target/quarantine``.
    """
    target = target or f"{output_root(spark)}/staged-records-{time.time_ns()}"
    kind = F.lower(F.regexp_extract("file_name", r"(?i)\.(json|csv)$", 1))
    staged = Tables(spark, base).staging_raw.withColumn("format", kind).where("format in ('json', 'csv')")
    parsed = staged.withColumn("_r", file_records("data_content", "format")).checkpoint()
    parsed.where("_r.reason is not null").select("id", "file_name", "loaded_at", "data_content", "_r.reason").write.mode(
        "overwrite").parquet(f"{target}/quarantine")
    records = parsed.select("id", "loaded_at", "format", F.posexplode("_r.records").alias("pos", "record"))
    records.withColumn("pos", F.col("pos") + 1).write.mode("overwrite").parquet(f"{target}/records")
    return spark.read.parquet(f"{target}/records")


def catalog_csv_scan(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the catalog as the documented CSV file and read it back with the declared schema."""
    catalog = Tables(spark, base).track_catalog.select(*[f.name for f in schemas.TRACK_CATALOG.fields])
    as_text = catalog.withColumn("explicit", F.when(F.col("explicit"), F.lit("True"))
                                 .when(~F.col("explicit"), F.lit("False")))
    path = files.write_csv(as_text, target or f"{output_root(spark)}/catalog-csv-{time.time_ns()}")
    back = files.read_csv(spark, path, schemas.TRACK_CATALOG)
    return back.select("row_id", "track_id", "track_name", "artists", "explicit", "popularity", "tempo")
