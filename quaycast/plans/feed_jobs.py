"""Jobs on the raw reading feed: curated and quarantine tables, keyed upserts, quality counts,
enrichment with unit and terminal attributes, daily terminal summaries and file exports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaycast.operators import day_summaries, upsert
from quaycast.operators.curate import clean_readings, curate_readings, quarantine_readings
from quaycast.operators.joins import join_null_safe, sized
from quaycast.operators.quantiles import exact_quantiles
from quaycast.plans.sql import CLEAN_READINGS_SQL
from quaycast.session import work_path
from quaycast.sources.files import read_back, write_table
from quaycast.sources.tables import MEASURES, SCHEMAS, read_table

CURATED_SCHEMA = T.StructType([SCHEMAS["readings"][c] for c in
                               ["unit_id", "ts", "reading_id", "terminal_id", *MEASURES, "source",
                                "ingested_at"]])


def ingest(spark: SparkSession, source_root: str, curated_path: str, quarantine_path: str) -> DataFrame:
    """Curate the raw readings under ``source_root``: write the validated, deduplicated table and
    the quarantine of rejected rows, then return the curated table as written.

    Both writes replace their destination, so a re-run (or a run resumed after a stop) leaves
    the same tables.
    """
    raw = read_table(spark, source_root, "readings")
    write_table(curate_readings(raw), curated_path)
    write_table(quarantine_readings(raw), quarantine_path)
    return read_back(spark, curated_path, CURATED_SCHEMA)


def ingest_readings_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_path(spark, "ingest_readings", root)
    return ingest(spark, root, f"{base}/curated", f"{base}/quarantine")


INGEST_READINGS_SQL = """
WITH good AS (
  SELECT * FROM readings
  WHERE NOT (unit_id IS NULL OR ts IS NULL OR coalesce(ingested_at < ts, false)
             OR coalesce(CASE WHEN isnan(workload) THEN NULL ELSE workload END < 0, false)
             OR coalesce(CASE WHEN isnan(resource_allocation) THEN NULL ELSE resource_allocation END < 0, false)
             OR coalesce(CASE WHEN isnan(planned_schedule) THEN NULL ELSE planned_schedule END < 0, false)
             OR coalesce(CASE WHEN isnan(delay_minutes) THEN NULL ELSE delay_minutes END < 0, false)
             OR coalesce(CASE WHEN isnan(congestion) THEN NULL ELSE congestion END NOT BETWEEN 0 AND 1,
                         false))),
w AS (SELECT *, row_number() OVER (PARTITION BY unit_id, ts ORDER BY ingested_at DESC, reading_id DESC)
                AS rn FROM good)
SELECT unit_id, ts, reading_id, terminal_id,
       CASE WHEN isnan(workload) THEN NULL ELSE workload END AS workload,
       CASE WHEN isnan(resource_allocation) THEN NULL ELSE resource_allocation END AS resource_allocation,
       CASE WHEN isnan(congestion) THEN NULL ELSE congestion END AS congestion,
       CASE WHEN isnan(planned_schedule) THEN NULL ELSE planned_schedule END AS planned_schedule,
       CASE WHEN isnan(delay_minutes) THEN NULL ELSE delay_minutes END AS delay_minutes,
       source, ingested_at
FROM w WHERE rn = 1"""


def quarantine_readings_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_readings(read_table(spark, root, "readings"))


def _nn(c):
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


QUARANTINE_READINGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM readings),
f AS (
  SELECT reading_id, unit_id, ts, ingested_at, list_filter([
      CASE WHEN unit_id IS NULL OR ts IS NULL THEN 'missing_key' END,
      CASE WHEN ingested_at < ts THEN 'arrived_before_reading' END,
      CASE WHEN {_nn('workload')} < 0 OR {_nn('resource_allocation')} < 0 OR {_nn('planned_schedule')} < 0
                OR {_nn('delay_minutes')} < 0 THEN 'negative_measure' END,
      CASE WHEN {_nn('congestion')} < 0 OR {_nn('congestion')} > 1 THEN 'congestion_range' END,
      CASE WHEN isnan(workload) OR isnan(resource_allocation) OR isnan(congestion)
                OR isnan(planned_schedule) OR isnan(delay_minutes) THEN 'nan_measure' END],
      lambda x: x IS NOT NULL) AS reasons
  FROM d)
SELECT DISTINCT * FROM f WHERE len(reasons) > 0"""


def upsert_readings_latest(spark: SparkSession, readings: DataFrame, table_path: str,
                           batch_unit: str = "week") -> DataFrame:
    """Merge ``readings`` into the keyed table batch by batch, cut by ``ingested_at`` bucket."""
    bucket = F.date_format(F.date_trunc(batch_unit, "ingested_at"), "yyyyMMddHH")
    tagged = readings.withColumn("_batch", bucket)
    names = sorted(r[0] for r in tagged.select("_batch").distinct().collect())
    for name in names:
        upsert.merge_batch(tagged.where(F.col("_batch") == name), table_path, name)
    return upsert.read_latest(spark, table_path)


def upsert_readings_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_readings_latest(spark, read_table(spark, root, "readings"),
                                  work_path(spark, "upsert_readings_latest", root))


UPSERT_READINGS_LATEST_SQL = """
SELECT unit_id, ts, reading_id, workload, delay_minutes, ingested_at,
       count(*) OVER (PARTITION BY unit_id, ts) AS versions
FROM (SELECT DISTINCT unit_id, ts, reading_id, workload, delay_minutes, ingested_at FROM readings)
QUALIFY row_number() OVER (PARTITION BY unit_id, ts ORDER BY ingested_at DESC, reading_id DESC) = 1"""


def reading_quality(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Per unit of ``units``: repeats, corrections, nulls, late arrivals and missing grid slots.

    Missing slots are counted without building the grid: each reading covers the slot(s) within
    half a step of it, and the unit's missing count is its slot count minus distinct covered slots.
    """
    rows = readings.groupBy("unit_id").agg(F.count("*").alias("n_rows"))
    distinct = readings.dropDuplicates(["reading_id"])
    nan_null = {c: F.col(c).isNull() | F.isnan(c) for c in ["workload", "delay_minutes"]}
    per = distinct.groupBy("unit_id").agg(
        F.count("*").alias("n_distinct"),
        F.count_distinct("ts").alias("n_keys"),
        F.count_if(nan_null["workload"]).alias("n_null_workload"),
        F.count_if(nan_null["delay_minutes"]).alias("n_null_delay"),
        F.count_if(F.col("ingested_at") > F.timestamp_add("HOUR", F.lit(1), F.col("ts"))).alias("n_late"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    step = units.select("unit_id", (F.col("step_minutes") * 60e6).alias("_step"))
    span = per.join(step, "unit_id", "left").withColumn(
        "_slots", F.floor((F.unix_micros(F.col("_last").cast("timestamp"))
                           - F.unix_micros(F.col("_first").cast("timestamp"))) / F.col("_step")) + 1)
    keyed = distinct.select("unit_id", "ts").distinct().join(
        span.select("unit_id", "_first", "_step", "_slots"), "unit_id")
    off = (F.unix_micros(F.col("ts").cast("timestamp"))
           - F.unix_micros(F.col("_first").cast("timestamp"))) / F.col("_step")
    near = F.array_distinct(F.array(F.floor(off + 0.5), F.ceil(off - 0.5)))
    covered = (keyed.select("unit_id", "_slots", F.explode(near).alias("k"), off.alias("off"))
               .where((F.abs(F.col("off") - F.col("k")) <= 0.5) & (F.col("k") >= 0)
                      & (F.col("k") < F.col("_slots")))
               .groupBy("unit_id").agg(F.count_distinct("k").alias("_covered")))
    out = (units.select("unit_id").join(rows, "unit_id", "left").join(span, "unit_id", "left")
           .join(covered, "unit_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "unit_id",
        F.coalesce("n_rows", zero).alias("n_rows"),
        F.coalesce(F.col("n_rows") - F.col("n_distinct"), zero).alias("n_exact_repeats"),
        F.coalesce(F.col("n_distinct") - F.col("n_keys"), zero).alias("n_corrections"),
        F.coalesce("n_null_workload", zero).cast("bigint").alias("n_null_workload"),
        F.coalesce("n_null_delay", zero).cast("bigint").alias("n_null_delay"),
        F.coalesce("n_late", zero).cast("bigint").alias("n_late"),
        F.coalesce((F.col("_slots") - F.coalesce("_covered", zero)).cast("bigint"), zero).alias(
            "n_missing_slots"))


def reading_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reading_quality(read_table(spark, root, "readings"), read_table(spark, root, "units"))


READING_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
per AS (SELECT unit_id, count(*) AS n_distinct, count(DISTINCT ts) AS n_keys,
               count(*) FILTER (WHERE workload IS NULL OR isnan(workload)) AS n_null_workload,
               count(*) FILTER (WHERE delay_minutes IS NULL OR isnan(delay_minutes)) AS n_null_delay,
               count(*) FILTER (WHERE ingested_at > ts + INTERVAL 1 HOUR) AS n_late,
               min(ts) AS f, max(ts) AS l FROM d GROUP BY unit_id),
rows_ AS (SELECT unit_id, count(*) AS n_rows FROM readings GROUP BY unit_id),
grid AS (SELECT p.unit_id, p.f + (k * u.step_minutes) * INTERVAL 1 MINUTE AS slot, u.step_minutes
         FROM per p JOIN units u USING (unit_id),
         LATERAL (SELECT unnest(range(CAST(floor((epoch_us(p.l) - epoch_us(p.f))
                                                 / (u.step_minutes * 60e6)) AS BIGINT) + 1)) AS k)),
miss AS (SELECT g.unit_id, count(*) AS n_missing FROM grid g
         WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.unit_id = g.unit_id
                           AND abs(epoch_us(d.ts) - epoch_us(g.slot)) <= g.step_minutes * 30e6)
         GROUP BY g.unit_id)
SELECT u.unit_id, coalesce(r.n_rows, 0) AS n_rows, coalesce(r.n_rows - p.n_distinct, 0) AS n_exact_repeats,
       coalesce(p.n_distinct - p.n_keys, 0) AS n_corrections,
       coalesce(p.n_null_workload, 0) AS n_null_workload, coalesce(p.n_null_delay, 0) AS n_null_delay,
       coalesce(p.n_late, 0) AS n_late,
       CASE WHEN p.unit_id IS NULL THEN 0 ELSE coalesce(m.n_missing, 0) END AS n_missing_slots
FROM units u LEFT JOIN rows_ r USING (unit_id) LEFT JOIN per p USING (unit_id)
LEFT JOIN miss m USING (unit_id)"""


def enrich(clean: DataFrame, units: DataFrame, terminals: DataFrame) -> DataFrame:
    """Clean readings with unit and terminal attributes (NULL when unknown) and ``in_service``."""
    u = units.select("unit_id", F.upper(F.trim("unit_code")).alias("unit_code"), "kind", "step_minutes",
                     "commissioned_at", "retired_at", F.lit(True).alias("_known"))
    t = terminals.select("terminal_id", F.upper(F.trim("terminal_code")).alias("terminal_code"), "region")
    out = clean.join(sized(u), "unit_id", "left").join(sized(t), "terminal_id", "left")
    in_service = F.when(F.col("_known"), (F.col("ts") >= F.col("commissioned_at")) & (
        F.col("retired_at").isNull() | (F.col("ts") < F.col("retired_at"))))
    return out.withColumn("in_service", F.coalesce(in_service, F.when(F.col("_known"), False)))


def enrich_readings_job(spark: SparkSession, root: str) -> DataFrame:
    c = clean_readings(read_table(spark, root, "readings"))
    return enrich(c, read_table(spark, root, "units"), read_table(spark, root, "terminals")).select(
        "unit_id", "ts", "terminal_id", "unit_code", "kind", "step_minutes", "terminal_code", "region",
        "in_service", "delay_minutes")


ENRICH_READINGS_SQL = "WITH " + CLEAN_READINGS_SQL + """
SELECT c.unit_id, c.ts, c.terminal_id, upper(trim(u.unit_code)) AS unit_code, u.kind, u.step_minutes,
       upper(trim(t.terminal_code)) AS terminal_code, t.region,
       CASE WHEN u.unit_id IS NULL THEN NULL
            ELSE coalesce(c.ts >= u.commissioned_at AND (u.retired_at IS NULL OR c.ts < u.retired_at), false)
       END AS in_service,
       c.delay_minutes
FROM clean c LEFT JOIN units u ON c.unit_id = u.unit_id LEFT JOIN terminals t ON c.terminal_id = t.terminal_id"""


def terminal_daily_delay(clean: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per terminal and day: readings, units, mean and exact p90 delay, share of delays above 30."""
    c = clean.withColumn("day", F.to_date("ts"))
    keys = ["terminal_id", "day"]
    base = c.groupBy(*keys).agg(
        F.count("*").alias("n_readings"), F.count_distinct("unit_id").alias("n_units"),
        F.avg("delay_minutes").alias("mean_delay"),
        F.avg(F.when(F.col("delay_minutes").isNotNull(),
                     F.when(F.col("delay_minutes") > 30, 1.0).otherwise(0.0))).alias("share_over_30"))
    p90 = exact_quantiles(c, keys, "delay_minutes", [0.9], ["p90_delay"])
    t = terminals.select("terminal_id", F.upper(F.trim("terminal_code")).alias("terminal_code"))
    out = join_null_safe(base, p90, keys, "left").join(sized(t), "terminal_id", "left")
    return out.select("terminal_id", "day", "terminal_code", "n_readings", "n_units", "mean_delay",
                      "p90_delay", "share_over_30")


def terminal_daily_delay_job(spark: SparkSession, root: str) -> DataFrame:
    return terminal_daily_delay(clean_readings(read_table(spark, root, "readings")),
                                read_table(spark, root, "terminals"))


TERMINAL_DAILY_DELAY_SQL = "WITH " + CLEAN_READINGS_SQL + """
SELECT c.terminal_id, c.ts::DATE AS day, upper(trim(t.terminal_code)) AS terminal_code,
       count(*) AS n_readings, count(DISTINCT c.unit_id) AS n_units, avg(delay_minutes) AS mean_delay,
       quantile_cont(delay_minutes, 0.9) AS p90_delay,
       avg(CASE WHEN delay_minutes IS NULL THEN NULL WHEN delay_minutes > 30 THEN 1.0 ELSE 0.0 END)
         AS share_over_30
FROM clean c LEFT JOIN terminals t ON c.terminal_id = t.terminal_id
GROUP BY c.terminal_id, c.ts::DATE, upper(trim(t.terminal_code))"""

EXPORT_COLUMNS = {
    "parquet": ["unit_id", "ts", "terminal_id", *MEASURES],
    "csv": ["unit_id", "ts", *MEASURES],
    "json": ["unit_id", "ts", *MEASURES],
}


def export_series(spark: SparkSession, root: str, fmt: str, path: str) -> DataFrame:
    """Write clean series in ``fmt`` (Parquet partitioned by terminal) and read them back."""
    cols = EXPORT_COLUMNS[fmt]
    schema = T.StructType([SCHEMAS["readings"][c] for c in cols])
    clean = clean_readings(read_table(spark, root, "readings")).select(*cols)
    write_table(clean, path, fmt, ["terminal_id"] if fmt == "parquet" else ())
    return read_back(spark, path, schema, fmt)


def export_series_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    return export_series(spark, root, "parquet", work_path(spark, "export_series_parquet", root))


def export_series_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return export_series(spark, root, "csv", work_path(spark, "export_series_csv", root))


def export_series_json_job(spark: SparkSession, root: str) -> DataFrame:
    return export_series(spark, root, "json", work_path(spark, "export_series_json", root))


EXPORT_SERIES_PARQUET_SQL = ("WITH " + CLEAN_READINGS_SQL + "\nSELECT unit_id, ts, terminal_id, workload, "
                             "resource_allocation, congestion, planned_schedule, delay_minutes FROM clean")
EXPORT_SERIES_CSV_SQL = ("WITH " + CLEAN_READINGS_SQL + "\nSELECT unit_id, ts, workload, resource_allocation, "
                         "congestion, planned_schedule, delay_minutes FROM clean")
EXPORT_SERIES_JSON_SQL = EXPORT_SERIES_CSV_SQL


def trailing_delay_quartiles_job(spark: SparkSession, root: str, span: int = 28, late_days: int = 7) -> DataFrame:
    """Delay quartiles per terminal over the ``span`` days up to each day, from stored daily summaries. They are built
    from the readings received until ``late_days`` before the last one, then renewed where later ones changed a day."""
    readings = read_table(spark, root, "readings")
    folder = work_path(spark, "trailing_delay_quartiles", root)
    last = readings.agg(F.max("ingested_at")).first()[0] or datetime(1970, 1, 1)
    before = last - timedelta(days=late_days)
    day_summaries.renew_days(readings, folder, None, before)
    day_summaries.renew_days(readings, folder, before, last)
    return day_summaries.trailing_quartiles(day_summaries.stored_days(spark, folder), span)
