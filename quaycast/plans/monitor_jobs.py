"""Monitoring jobs: where series thin out, which hours have no price, where plans exceed a terminal's
limit, and how far inputs have moved since training. Reference SQL (DuckDB dialect) sits beside each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaycast.operators import monitor
from quaycast.operators.curate import clean_readings
from quaycast.operators.requests import valid_requests
from quaycast.operators.series import temporal_split
from quaycast.plans.decision_jobs import REQUESTS_SQL, RULE_ERROR_SQL, RULE_IN_FORCE_SQL_CTE
from quaycast.plans.sql import CLEAN_READINGS_SQL
from quaycast.sources.tables import MEASURES, read_table


def unit_gap_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing grid points per unit and day."""
    return monitor.grid_gaps(read_table(spark, root, "readings"), read_table(spark, root, "units"))


UNIT_GAP_REPORT_SQL = """
WITH span AS (
  SELECT unit_id, step_minutes, min(ts) AS first, max(ts) AS last
  FROM readings JOIN units USING (unit_id) WHERE step_minutes >= 1 GROUP BY ALL),
grid AS (
  SELECT unit_id, to_seconds(30 * step_minutes) AS half, unnest(generate_series(first, last, to_minutes(step_minutes))) AS point
  FROM span),
met AS (
  SELECT g.unit_id, point, count(r.ts) > 0 AS covered
  FROM grid g LEFT JOIN readings r ON r.unit_id = g.unit_id AND r.ts BETWEEN point - half AND point + half
  GROUP BY ALL)
SELECT unit_id, point::DATE AS day, count(*) AS expected_points, count(*) FILTER (NOT covered) AS missing_points,
       count(*) FILTER (NOT covered) / count(*) AS missing_share
FROM met GROUP BY ALL"""


def request_cost_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of each valid request's horizon that has a cost forecast; hours without one are priced at zero."""
    return monitor.cost_coverage(valid_requests(read_table(spark, root, "decision_requests")),
                                 read_table(spark, root, "cost_forecasts"))


REQUEST_COST_COVERAGE_SQL = "WITH " + REQUESTS_SQL + """,
hours AS (
  SELECT request_id, unit_id, horizon_hours,
         date_trunc('hour', requested_at) + unnest(range(horizon_hours)) * INTERVAL 1 HOUR AS hour_start
  FROM valid)
SELECT request_id, unit_id, horizon_hours::INT AS horizon_hours, count(p.unit_id) AS hours_covered,
       count(p.unit_id) / horizon_hours AS coverage
FROM hours LEFT JOIN (SELECT DISTINCT unit_id, hour_start FROM cost_forecasts
                      WHERE action_cost IS NOT NULL AND NOT isnan(action_cost)) p USING (unit_id, hour_start)
GROUP BY request_id, unit_id, horizon_hours"""


def terminal_allocation_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Recommended allocation per terminal and hour against the terminal's hourly limit."""
    return monitor.allocation_totals(valid_requests(read_table(spark, root, "decision_requests")),
                                     read_table(spark, root, "units"), read_table(spark, root, "allocation_rules"))


TERMINAL_ALLOCATION_SUMMARY_SQL = "WITH " + REQUESTS_SQL + "," + RULE_IN_FORCE_SQL_CTE + f""",
hours AS (
  SELECT request_id, unit_id, terminal_id, requested_at, least(greatest(a0, b_min), b_max) AS allocation,
         date_trunc('hour', requested_at) + unnest(range(horizon_hours)) * INTERVAL 1 HOUR AS hour_start
  FROM valid JOIN bounds USING (request_id) JOIN units USING (unit_id)),
totals AS (
  SELECT terminal_id, hour_start, count(*) AS n_units, sum(allocation) AS total_allocation
  FROM (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY unit_id, hour_start
                                                       ORDER BY requested_at DESC, request_id DESC) = 1)
  GROUP BY ALL),
limits AS (
  SELECT t.*, CASE WHEN rule_id IS NOT NULL AND ({RULE_ERROR_SQL}) IS NULL THEN r.resource_limit_per_hour ELSE 100.0 END AS hourly
  FROM totals t LEFT JOIN allocation_rules r ON r.terminal_id = t.terminal_id AND r.valid_from <= t.hour_start
  QUALIFY row_number() OVER (PARTITION BY t.terminal_id, t.hour_start
                             ORDER BY r.valid_from DESC NULLS LAST, r.rule_id DESC NULLS LAST) = 1)
SELECT terminal_id, hour_start, n_units, total_allocation, hourly AS resource_limit_per_hour,
       total_allocation > hourly + 0.000001 AS over_limit
FROM limits"""


def input_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Shift of each measure's test values against the values that models are trained on, per terminal."""
    return monitor.input_drift(temporal_split(clean_readings(read_table(spark, root, "readings"))), MEASURES)


INPUT_DRIFT_SQL = "WITH " + CLEAN_READINGS_SQL + f""",
placed AS (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY ts) - 1 AS i, count(*) OVER (PARTITION BY unit_id) AS n FROM clean),
long AS (
  UNPIVOT (SELECT terminal_id, i < floor(0.7::DOUBLE * n) AS train, {", ".join(MEASURES)} FROM placed
           WHERE i < floor(0.7::DOUBLE * n) OR i >= floor(0.85::DOUBLE * n))
  ON {", ".join(MEASURES)} INTO NAME measure VALUE v),
running AS (
  SELECT *, count(*) FILTER (train) OVER w AS a, count(*) FILTER (NOT train) OVER w AS b,
         count(*) FILTER (train) OVER g AS n_train, count(*) FILTER (NOT train) OVER g AS n_test,
         min(v) FILTER (train) OVER g AS least, max(v) FILTER (train) OVER g AS most
  FROM long WINDOW w AS (PARTITION BY terminal_id, measure ORDER BY v RANGE UNBOUNDED PRECEDING), g AS (PARTITION BY terminal_id, measure))
SELECT terminal_id, measure, n_train, n_test, max(abs(a / n_train - b / n_test)) AS distance,
       count(*) FILTER (NOT train AND (v < least OR v > most)) / n_test AS share_outside
FROM running WHERE n_train > 0 AND n_test > 0 GROUP BY terminal_id, measure, n_train, n_test"""
