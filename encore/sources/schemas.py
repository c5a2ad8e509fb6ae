"""Declared schemas of the raw tables, used whenever text files are read back."""

from __future__ import annotations

from pyspark.sql import types as T

TRACK_CATALOG = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("track_id", T.StringType()),
    T.StructField("artists", T.StringType()), T.StructField("album_name", T.StringType()),
    T.StructField("track_name", T.StringType()), T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.IntegerType()), T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()), T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()), T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()), T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()), T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()), T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()), T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()), T.StructField("track_genre", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()), T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("status", T.StringType()),
])

AIR_READINGS = T.StructType([
    T.StructField("sensor_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    *[T.StructField(m, T.DoubleType()) for m in ("pm25", "pm10", "co", "no2", "o3", "temperature", "humidity")],
    T.StructField("quality_flag", T.StringType()),
])

API_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("method", T.StringType()), T.StructField("request_key", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()), T.StructField("body", T.StringType()),
])

SCROBBLES = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("listener_id", T.LongType()),
    T.StructField("track_id", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("track_name", T.StringType()), T.StructField("album_name", T.StringType()),
    T.StructField("played_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("ms_played", T.LongType()),
])
