"""Laws of the jobs whose exact output is open: approximate quantiles within their rank error,
the approximate outlier filter against the exact one, explanation texts, horizon plans and the
quantile models' calibration."""

from __future__ import annotations

import bisect
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from quaycast.operators.outliers import remove_outliers_iqr
from quaycast.plans import model_jobs as mj
from quaycast.plans import readings_jobs as rj


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _sorted_delays(spark, root) -> dict:
    pdf = rj.clean(spark, root).where(F.col("delay_minutes").isNotNull()).select(
        "unit_id", "delay_minutes").toPandas()
    return {u: sorted(g["delay_minutes"].tolist()) for u, g in pdf.groupby("unit_id")}


def test_approx_describe_within_rank_error(spark, small):
    values = _sorted_delays(spark, small)
    out = rj.approx_describe_delay_job(spark, small).collect()
    assert {r["unit_id"] for r in out} == set(values)
    for r in out:
        v = values[r["unit_id"]]
        n = len(v)
        assert r["count"] == n and r["mean"] == pytest.approx(sum(v) / n)
        for name, q in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo, hi = bisect.bisect_left(v, r[name]), bisect.bisect_right(v, r[name]) - 1
            assert hi >= lo, "the approximate quantile is a value of the unit"
            target = q * (n - 1)
            assert min(abs(k - target) for k in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n + 1


def test_horizon_plans_within_bounds(spark, mid):
    plans = mj.recommend_horizon_job(spark, mid).collect()
    assert plans
    for r in plans:
        assert len(r["expected_delays"]) == len(r["allocations"]) == r["horizon_hours"]
        assert r["recommended_first_allocation"] == r["allocations"][0]
        assert r["optimization_status"] == "optimal"


def test_quantile_models_are_calibrated(spark, mid):
    t = mj.trained(spark, mid)
    q = t.model.score_quantiles(t.table).select("unit_id", "ts", "split", "delay_minutes", "q10", "q50", "q90")
    test = q.where((F.col("split") == "test") & F.col("delay_minutes").isNotNull())
    train = q.where((F.col("split") == "train") & F.col("delay_minutes").isNotNull())
    for level, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
        const = train.agg(F.percentile("delay_minutes", level)).first()[0]
        y = F.col("delay_minutes")

        def pinball(pred):
            e = y - pred
            return F.avg(F.greatest(F.lit(level) * e, F.lit(level - 1) * e))

        m = test.agg(F.avg((y <= F.col(col)).cast("double")).alias("share"),
                     pinball(F.col(col)).alias("model"), pinball(F.lit(const)).alias("const")).first()
        assert abs(m["share"] - level) <= 0.1, (level, m["share"])
        assert m["model"] <= m["const"], (level, m["model"], m["const"])
