"""Series operators on small hand-built rows, checked against plain-Python versions.

The rows include the awkward cases of a real feed: leading and trailing gaps, a series that is
all NULL, a one-row series, NaN, exact repeats and a late correction of the same (unit, ts).
All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from quaycast.operators import curate, features, fill, outliers, series
from quaycast.plans.forecast_jobs import errors_by_quartile

T0 = dt.datetime(2024, 1, 1)


def ts(i: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=15 * i)


SCHEMA = "unit_id bigint, ts timestamp_ntz, workload double, delay_minutes double"
ROWS = [
    # unit 1: leading gap, inner gap, trailing gap
    (1, ts(0), None, 10.0), (1, ts(1), 5.0, None), (1, ts(2), None, 12.0),
    (1, ts(3), 7.0, 11.0), (1, ts(4), None, None),
    # unit 2: all NULL workload
    (2, ts(0), None, 1.0), (2, ts(1), None, 2.0),
    # unit 3: one row
    (3, ts(5), 3.0, 4.0),
]


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_key(df, col):
    return {(r["unit_id"], r["ts"]): r[col] for r in df.collect()}


def test_fill_forward_then_first_later(df):
    got = by_key(fill.fill_forward(df, ["workload"]), "workload")
    assert [got[(1, ts(i))] for i in range(5)] == [5.0, 5.0, 5.0, 7.0, 7.0]
    assert got[(2, ts(0))] is None and got[(2, ts(1))] is None
    assert got[(3, ts(5))] == 3.0


def test_fill_backward_then_last_earlier(df):
    got = by_key(fill.fill_backward(df, ["workload"]), "workload")
    assert [got[(1, ts(i))] for i in range(5)] == [5.0, 5.0, 7.0, 7.0, 7.0]


def test_fill_mean_and_median_per_series(spark):
    rows = [(1, ts(i), v, 0.0) for i, v in enumerate([1.0, None, 2.0, 10.0, 4.0])]
    rows += [(2, ts(0), None, 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    mean = by_key(fill.fill_mean(df, ["workload"]), "workload")
    med = by_key(fill.fill_median(df, ["workload"]), "workload")
    assert mean[(1, ts(1))] == pytest.approx(np.mean([1, 2, 10, 4]))
    assert med[(1, ts(1))] == pytest.approx(np.median([1, 2, 10, 4]))
    assert mean[(2, ts(0))] is None and med[(2, ts(0))] is None


def test_handle_missing_rejects_unknown_strategy(df):
    with pytest.raises(ValueError):
        fill.handle_missing(df, ["workload"], "interpolate")


def test_temporal_split_is_chronological_per_series(spark):
    rows = [(u, ts(i), float(i), 0.0) for u, n in [(1, 20), (2, 7)] for i in range(n)]
    out = series.temporal_split(spark.createDataFrame(rows, SCHEMA)).collect()
    for u, n in [(1, 20), (2, 7)]:
        got = [r["split"] for r in sorted((r for r in out if r["unit_id"] == u), key=lambda r: r["ts"])]
        want = ["train" if i < math.floor(0.7 * n) else "validation" if i < math.floor(0.85 * n)
                else "test" for i in range(n)]
        assert got == want


def test_temporal_split_rejects_bad_fractions(df):
    with pytest.raises(ValueError):
        series.temporal_split(df, train=0.7, validation=0.2, test=0.2)


def test_split_before_the_warmup_is_dropped_equals_split_after(df):
    after = series.temporal_split(series.trim_warmup(df, rows=1))
    before = series.temporal_split(df, warmup=1).where("row_index >= 0")
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


def test_trim_warmup_drops_first_rows_per_series(df):
    out = series.trim_warmup(df, rows=2).collect()
    assert sorted((r["unit_id"], r["ts"]) for r in out) == [(1, ts(2)), (1, ts(3)), (1, ts(4))]


def test_frame_rows_and_suffix():
    assert series.frame_rows(1, 15) == 4 and series.frame_rows(6, 60) == 6
    assert series.window_suffix(1.5) == "90m" and series.window_suffix(3) == "3h"
    with pytest.raises(ValueError):
        series.frame_rows(0.1, 60)


def test_rolling_pass_equals_window_frames(spark):
    rng = np.random.default_rng(5)
    rows = [(u, i, None if rng.random() < 0.2 else float(rng.normal(50, 10)), int(rng.integers(0, 24)))
            for u, n in ((1, 1), (2, 40), (3, 130), (4, 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "unit_id long, ts long, load double, hour int").repartition(3)
    want = df.withColumns(features.rolling_columns(["load", "hour"]))
    placed = features.with_position(df).sortWithinPartitions("unit_id", "ts")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)  # frames reach over several batches
    try:
        got = sorted(features.with_rolling(placed, ["load", "hour"]).drop("_position").collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == sorted(want.collect())


def test_feature_table_never_moves_or_sorts_wide_rows(spark, small):
    clean = features.engineer_features(spark.read.parquet(f"{small}/readings.parquet").drop("source", "ingested_at", "note"))
    plan = clean._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("MapInArrow")]
    assert "Exchange" not in above and "Sort" not in above and "_rolling_" not in plan[plan.index("\n", plan.index("MapInArrow")):]


def test_rolling_lag_and_trend_match_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 30
    w = rng.normal(50, 10, n).round(2)
    w[[4, 11]] = np.nan
    rows = [(1, ts(i), None if math.isnan(w[i]) else float(w[i]), float(i)) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    cols = {**features.rolling_columns(["workload"], windows=(1,)),
            **features.lag_columns(["workload"], lags=(2,))}
    out = sorted(features.with_position(df).withColumns(
        {**cols, **features.trend_columns(["workload"], rows=12)}).collect(), key=lambda r: r["ts"])
    vals = [None if math.isnan(v) else v for v in w]
    for i, r in enumerate(out):
        frame = [v for v in vals[max(0, i - 3): i + 1] if v is not None]
        if frame:
            assert r["workload_rolling_mean_1h"] == pytest.approx(np.mean(frame))
            assert r["workload_rolling_sum_1h"] == pytest.approx(np.sum(frame))
        want_std = float(np.std(frame, ddof=1)) if len(frame) > 1 else 0.0
        assert r["workload_rolling_std_1h"] == pytest.approx(want_std)
        assert r["workload_lag_2"] == (vals[i - 2] if i >= 2 else None)
        pairs = [(j + 1.0, vals[j]) for j in range(max(0, i - 11), i + 1) if vals[j] is not None]
        if len(pairs) >= 2:
            x, y = np.array(pairs).T
            assert r["workload_trend_slope"] == pytest.approx(np.polyfit(x, y, 1)[0], abs=1e-9)
        else:
            assert r["workload_trend_slope"] == 0.0


def test_calendar_and_utilization_columns(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 6, 13, 0), 30.0, 20.0)],
                               "unit_id bigint, ts timestamp_ntz, workload double, resource_allocation double")
    r = df.withColumns({**features.calendar_columns(), **features.utilization_columns()}).first()
    assert (r["hour"], r["day_of_week"], r["is_weekend"], r["month"]) == (13, 5, 1, 1)
    assert r["resource_gap"] == 10.0 and r["resource_deficit"] == 10.0 and r["resource_surplus"] == 0.0
    assert r["utilization_ratio"] == pytest.approx(30.0 / (20.0 + 1e-6))


def test_iqr_outliers_match_brute_force(spark):
    vals = [10.0, 11.0, 12.0, 11.5, 10.5, 200.0, -50.0, 11.2, None]
    df = spark.createDataFrame([(1, ts(i), v, 0.0) for i, v in enumerate(vals)], SCHEMA)
    kept = sorted(r["workload"] for r in outliers.remove_outliers_iqr(df, ["workload"]).collect()
                  if r["workload"] is not None)
    clean = [v for v in vals if v is not None]
    q1, q3 = np.quantile(clean, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert kept == sorted(v for v in clean if lo <= v <= hi)


def test_curation_keeps_latest_correction_and_one_copy(spark):
    schema = ("reading_id bigint, unit_id bigint, terminal_id bigint, ts timestamp_ntz, workload double, "
              "resource_allocation double, congestion double, planned_schedule double, delay_minutes double, "
              "source string, ingested_at timestamp_ntz, note string")
    base = (1, 7, 1, ts(0), 5.0, 5.0, 0.5, 1.0, 9.0, "scada", ts(1), None)
    rows = [base, base,                                                   # exact resend
            (2, 7, 1, ts(0), 6.0, 5.0, 0.5, 1.0, 12.0, "correction", ts(9), "late fix"),
            (3, 7, 1, ts(1), float("nan"), 5.0, 0.5, 1.0, 3.0, "edi", ts(2), ""),
            (4, 7, 1, ts(2), 5.0, 5.0, 1.7, 1.0, 3.0, "manual", ts(3), None)]  # congestion glitch
    raw = spark.createDataFrame(rows, schema)
    clean = {r["ts"]: r for r in curate.clean_readings(raw).collect()}
    assert clean[ts(0)]["reading_id"] == 2 and clean[ts(0)]["delay_minutes"] == 12.0
    assert clean[ts(1)]["workload"] is None
    curated = {r["ts"] for r in curate.curate_readings(raw).collect()}
    assert curated == {ts(0), ts(1)}
    bad = {r["reading_id"]: r["reasons"] for r in curate.quarantine_readings(raw).collect()}
    assert bad == {3: ["nan_measure"], 4: ["congestion_range"]}


def test_quartile_errors_never_gather_a_group_in_one_task(spark):
    df = spark.range(400).selectExpr("1L AS terminal_id", "id * 1.0D AS y", "0.0D AS p", "id * 1.0D AS load")
    out = errors_by_quartile(df, ["terminal_id"], ["load"])
    assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["bin"], r["n_samples"]) for r in out.collect()) == [("Q1", 100), ("Q2", 100), ("Q3", 100), ("Q4", 100)]
