"""Stored features kept up to date, features of requests, and interval margins against plain recomputation."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from quaycast.models.calibration import calibrated, terminal_margins
from quaycast.operators.curate import clean_readings
from quaycast.operators.features import engineer_features, with_position
from quaycast.operators.fill import fill_forward
from quaycast.plans import model_jobs as mj
from quaycast.sources.tables import MEASURES, read_table

SCHEMA = ("reading_id long, unit_id long, terminal_id long, ts timestamp_ntz, workload double, resource_allocation double, "
          "congestion double, planned_schedule double, delay_minutes double, source string, ingested_at timestamp_ntz, note string")
T0 = datetime(2024, 1, 1)


def made_up_readings(spark, units=4, rows=60, seed=1):
    """Readings invented for the test: gaps that open a series, late arrivals, corrections and repeated rows."""
    rng, out = random.Random(seed), []
    for unit in range(units):
        for i in range(rows):
            ts = T0 + timedelta(minutes=15 * i + unit)
            late = timedelta(hours=rng.choice([0, 0, 0, 5, 30]))
            value = lambda open_: None if i < open_ or rng.random() < 0.1 else round(rng.uniform(1, 50), 3)
            row = [unit * 1000 + i, unit, unit % 2, ts, value(0), value(3 * unit), 0.5, value(30 if unit == 3 else 0), value(0), "scada", ts + late, None]
            out.append(row)
            if rng.random() < 0.1:
                out.append([unit * 1000 + i + 500, *row[1:4], 9.0, *row[5:8], 3.0, "correction", row[10] + timedelta(hours=rng.choice([1, 40])), None])
            if rng.random() < 0.1:
                out.append(row)
    return spark.createDataFrame(out, SCHEMA)


def whole_build(readings):
    rows = fill_forward(clean_readings(readings), MEASURES).drop("source", "ingested_at", "note")
    features = engineer_features(rows, trim=False)
    return with_position(features).withColumnRenamed("_position", "position").where("position > 8")


def by_key(df, columns):
    return {(r["unit_id"], r["ts"]): [r[c] for c in columns] for r in df.select("unit_id", "ts", *columns).collect()}


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7))


def test_margins_against_sorting(spark):
    rng = random.Random(2)
    rows = [(t, round(rng.expovariate(0.2), 1) if rng.random() > 0.05 else None, 5.0) for t, n in ((1, 500), (2, 9), (3, 8), (None, 40), (4, 1)) for _ in range(n)]
    rows += [(5, None, 5.0), (6, 5.0, 5.0), *[(7, 5.0, 5.0)] * 30]
    scored = spark.createDataFrame(rows, "terminal_id long, delay_minutes double, prediction double").repartition(3)
    margins = {r["terminal_id"]: r["margin"] for r in terminal_margins(scored).collect()}
    for terminal in {r[0] for r in rows} - {5}:
        errors = sorted(abs(y - p) for t, y, p in rows if t == terminal and y is not None)
        k = -(-9 * (len(errors) + 1) // 10)
        assert margins[terminal] == (errors[k - 1] if k <= len(errors) else None), terminal
    out = calibrated(scored, terminal_margins(scored))
    assert out.count() == len(rows) and out.where("terminal_id IN (4, 5) AND lower IS NOT NULL").count() == 0
    assert out.where("lower < 0 OR upper < lower").count() == 0


def test_first_planned_delay_is_the_forecast_of_the_request(spark, small):
    plans = {r["request_id"]: r["expected_delays"] for r in mj.recommend_horizon_job(spark, small).collect()}
    scores = {r["request_id"]: r["prediction"] for r in mj.score_requests_job(spark, small).collect()}
    assert plans.keys() == scores.keys() and all(plans[k][0] == scores[k] for k in scores)


def test_decisions_for_every_valid_request(spark, small):
    decisions = mj.request_decisions(spark, small).cache()
    assert decisions.count() == mj.score_requests_job(spark, small).count() == decisions.select("request_id").distinct().count()
    assert decisions.where("(history_rows < 8) != (prediction IS NULL)").count() == 0
    assert decisions.where("prediction IS NOT NULL AND (lower < 0 OR upper < lower)").count() == 0


def test_readings_table_is_refreshed_like_one_build(spark, small):
    got = mj.refresh_feature_table(spark, small, batches=3)
    want = whole_build(read_table(spark, small, "readings"))
    columns = ["reading_id", "position", "delay_minutes_lag_1", "workload_lag_8", "workload_rolling_mean_6h"]
    a, b = by_key(got, columns), by_key(want, columns)
    assert a.keys() == b.keys() and all(same(x, y) for k in b for x, y in zip(a[k], b[k]))
