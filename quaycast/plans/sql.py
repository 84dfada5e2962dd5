"""Shared SQL fragments of the reference queries (DuckDB dialect) that test the jobs.

Each view is registered under its table name (``readings``, ``units``, ...).
"""

#: Clean readings: NaN measures as NULL, one row per (unit_id, ts), latest ingested_at then reading_id.
CLEAN_READINGS_SQL = """
clean AS (
  SELECT reading_id, unit_id, terminal_id, ts,
         CASE WHEN isnan(workload) THEN NULL ELSE workload END AS workload,
         CASE WHEN isnan(resource_allocation) THEN NULL ELSE resource_allocation END AS resource_allocation,
         CASE WHEN isnan(congestion) THEN NULL ELSE congestion END AS congestion,
         CASE WHEN isnan(planned_schedule) THEN NULL ELSE planned_schedule END AS planned_schedule,
         CASE WHEN isnan(delay_minutes) THEN NULL ELSE delay_minutes END AS delay_minutes,
         source, ingested_at, note
  FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, ts
                                     ORDER BY ingested_at DESC, reading_id DESC) AS rn
        FROM readings) r
  WHERE rn = 1)"""

#: Persistence forecast over clean readings: y, p = previous delay, lo/hi = min/max of previous four.
FORECAST_SQL = CLEAN_READINGS_SQL + """,
fc_all AS (
  SELECT *, delay_minutes AS y,
         lag(delay_minutes) OVER (PARTITION BY unit_id ORDER BY ts) AS p,
         min(delay_minutes) OVER (PARTITION BY unit_id ORDER BY ts
                                  ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS lo,
         max(delay_minutes) OVER (PARTITION BY unit_id ORDER BY ts
                                  ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS hi
  FROM clean),
fc AS (SELECT * FROM fc_all WHERE p IS NOT NULL),
fcy AS (SELECT * FROM fc WHERE y IS NOT NULL)"""
