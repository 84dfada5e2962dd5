"""Streaming jobs over the table folder: the readings table is consumed as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaycast.session import work_path
from quaycast.streaming.hourly import hourly_stream
from quaycast.streaming.ingest import ingest_stream


def stream_ingest_readings_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "stream_ingest_readings", root)
    return ingest_stream(spark, f"{root}/readings.parquet", f"{base}/table", f"{base}/checkpoint")


STREAM_INGEST_READINGS_SQL = """
SELECT unit_id, ts, reading_id, CASE WHEN isnan(delay_minutes) THEN NULL ELSE delay_minutes END
       AS delay_minutes, ingested_at
FROM readings
QUALIFY row_number() OVER (PARTITION BY unit_id, ts ORDER BY ingested_at DESC, reading_id DESC) = 1"""


def stream_hourly_delay_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "stream_hourly_delay", root)
    return hourly_stream(spark, f"{root}/readings.parquet", f"{base}/table", f"{base}/checkpoint")


STREAM_HOURLY_DELAY_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings WHERE ingested_at <= ts + INTERVAL 24 HOUR),
v AS (SELECT terminal_id, date_trunc('hour', ts) AS hour_start,
             CASE WHEN isnan(delay_minutes) THEN NULL ELSE delay_minutes END AS delay FROM d)
SELECT terminal_id, hour_start, count(*) AS n_readings, count(delay) AS n_delay,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM v GROUP BY terminal_id, hour_start"""
