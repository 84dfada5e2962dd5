"""Jobs built on the persistence forecast: bands, tiers, explanations and error metrics.

The persistence forecast (previous reading's delay, banded by the range of the previous four)
stands in for a model so that every downstream operator can be checked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.functions import tiers
from quaycast.functions.explain import explain_prediction as explain_columns
from quaycast.functions.text import format_1dp
from quaycast.operators.curate import clean_readings
from quaycast.operators.forecast import persistence_forecast
from quaycast.operators.joins import join_null_safe, sized
from quaycast.operators.metrics import pinball_losses, regression_metrics
from quaycast.operators.metrics import covered
from quaycast.operators.quantiles import exact_quantiles
from quaycast.plans.sql import FORECAST_SQL
from quaycast.sources.tables import read_table


def forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """Persistence forecast of every clean reading that has a previous reading."""
    return persistence_forecast(clean_readings(read_table(spark, root, "readings")))


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rows with both a target and a prediction."""
    return forecast_rows(spark, root).where(F.col("y").isNotNull())


def banded(df: DataFrame) -> DataFrame:
    return df.where(F.col("lo").isNotNull() & F.col("hi").isNotNull())


def naive_forecast_baseline(spark: SparkSession, root: str) -> DataFrame:
    return forecast_rows(spark, root).select(
        "unit_id", "ts", F.col("p").alias("prediction"), F.col("lo").alias("lower"),
        F.col("hi").alias("upper"))


NAIVE_FORECAST_BASELINE_SQL = "WITH " + FORECAST_SQL + """
SELECT unit_id, ts, p AS prediction, lo AS lower, hi AS upper FROM fc"""


def clamp_interval(lower, upper):
    """Repair an interval: ``lower = max(0, lower)``, then ``upper = max(lower, upper)``."""
    lo = F.greatest(F.lit(0.0), lower)
    return lo, F.greatest(lo, upper)


def interval_clamp(spark: SparkSession, root: str) -> DataFrame:
    lo, hi = clamp_interval(F.col("lo"), F.col("hi"))
    return banded(scored_rows(spark, root)).select(
        "unit_id", "ts", F.col("p").alias("prediction"), lo.alias("lower"), hi.alias("upper"))


INTERVAL_CLAMP_SQL = "WITH " + FORECAST_SQL + """
SELECT unit_id, ts, p AS prediction, greatest(0.0, lo) AS lower,
       greatest(greatest(0.0, lo), hi) AS upper
FROM fcy WHERE lo IS NOT NULL AND hi IS NOT NULL"""


def format_forecasts(df: DataFrame, p="p", lo="lo", hi="hi") -> DataFrame:
    """Add ``predicted_delay``, ``lower_bound``/``upper_bound`` (default to the prediction),
    ``confidence_interval_width`` and ``uncertainty_level``."""
    lower = F.coalesce(F.col(lo), F.col(p))
    upper = F.coalesce(F.col(hi), F.col(p))
    return df.withColumns({
        "predicted_delay": F.col(p), "lower_bound": lower, "upper_bound": upper,
        "confidence_interval_width": upper - lower,
        "uncertainty_level": tiers.uncertainty_level(upper - lower)})


def format_predictions(spark: SparkSession, root: str) -> DataFrame:
    return format_forecasts(forecast_rows(spark, root)).select(
        "unit_id", "ts", "predicted_delay", "lower_bound", "upper_bound",
        "confidence_interval_width", "uncertainty_level")


FORMAT_PREDICTIONS_SQL = "WITH " + FORECAST_SQL + """,
b AS (SELECT unit_id, ts, p, coalesce(lo, p) AS l, coalesce(hi, p) AS u FROM fc)
SELECT unit_id, ts, p AS predicted_delay, l AS lower_bound, u AS upper_bound,
       u - l AS confidence_interval_width,
       CASE WHEN u - l <= 0 THEN NULL WHEN u - l <= 5 THEN 'Low' WHEN u - l <= 10 THEN 'Medium'
            WHEN u - l <= 20 THEN 'High' ELSE 'Very High' END AS uncertainty_level
FROM b"""

_RISK_SQL = """CASE WHEN hi - lo < 5 THEN 'Low' WHEN hi - lo < 10 THEN 'Medium'
            WHEN hi - lo < 20 THEN 'High' ELSE 'Very High' END"""


def risk_level(spark: SparkSession, root: str) -> DataFrame:
    rows = banded(forecast_rows(spark, root))
    return rows.select("unit_id", "ts", (F.col("hi") - F.col("lo")).alias("width"),
                       tiers.risk_level(F.col("hi") - F.col("lo")).alias("risk_level"))


RISK_LEVEL_SQL = "WITH " + FORECAST_SQL + f"""
SELECT unit_id, ts, hi - lo AS width, {_RISK_SQL} AS risk_level
FROM fc WHERE lo IS NOT NULL AND hi IS NOT NULL"""


def delay_severity(spark: SparkSession, root: str) -> DataFrame:
    return forecast_rows(spark, root).select("unit_id", "ts", tiers.delay_severity("p").alias("severity"))


DELAY_SEVERITY_SQL = "WITH " + FORECAST_SQL + """
SELECT unit_id, ts, CASE WHEN p < 5 THEN 'minimal' WHEN p < 15 THEN 'low' WHEN p < 30 THEN 'moderate'
                         WHEN p < 60 THEN 'high' ELSE 'critical' END AS severity
FROM fc"""


def recommended_action(spark: SparkSession, root: str) -> DataFrame:
    rows = banded(forecast_rows(spark, root)).withColumn(
        "risk_level", tiers.risk_level(F.col("hi") - F.col("lo")))
    return rows.select("unit_id", "ts", "risk_level",
                       tiers.recommended_action("p", "risk_level").alias("action"))


RECOMMENDED_ACTION_SQL = "WITH " + FORECAST_SQL + f""",
r AS (SELECT unit_id, ts, p, {_RISK_SQL} AS risk_level FROM fc WHERE lo IS NOT NULL AND hi IS NOT NULL)
SELECT unit_id, ts, risk_level,
       CASE WHEN p < 10 AND risk_level IN ('Low', 'Medium') THEN 'monitor'
            WHEN p < 20 THEN 'minor_adjustment' WHEN p < 40 THEN 'increase_resources'
            ELSE 'intervene' END AS action
FROM r"""


def explain_prediction(spark: SparkSession, root: str) -> DataFrame:
    rows = banded(forecast_rows(spark, root))
    risk = tiers.risk_level(F.col("hi") - F.col("lo"))
    return rows.select("unit_id", "ts", explain_columns("p", "lo", "hi", risk).alias("interpretation"))


def regression_metrics_by_unit(spark: SparkSession, root: str) -> DataFrame:
    return regression_metrics(scored_rows(spark, root), ["unit_id"]).select(
        "unit_id", "n", "mae", "rmse", "mape", "coverage", "mean_interval_width")


_METRICS_SELECT = """count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       100 * avg(abs((y - p) / (y + 1e-8))) AS mape,
       100 * avg(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL
                      THEN CASE WHEN y BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END END) AS coverage,
       avg(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL THEN hi - lo END) AS mean_interval_width"""

REGRESSION_METRICS_SQL = "WITH " + FORECAST_SQL + f"""
SELECT unit_id, {_METRICS_SELECT} FROM fcy GROUP BY unit_id"""


def pinball_loss(spark: SparkSession, root: str) -> DataFrame:
    return pinball_losses(scored_rows(spark, root), ["terminal_id"]).select(
        "terminal_id", "quantile", "n", "loss")


PINBALL_LOSS_SQL = "WITH " + FORECAST_SQL + """,
q AS (SELECT unnest([0.1, 0.5, 0.9])::DOUBLE AS quantile)
SELECT terminal_id, quantile, count(*) AS n,
       avg(greatest(quantile * (y - p), (quantile - 1) * (y - p))) AS loss
FROM fcy CROSS JOIN q GROUP BY terminal_id, quantile"""


def metrics_by_period(df: DataFrame, keys=("unit_id",), unit: str = "day", ts: str = "ts") -> DataFrame:
    """Per calendar bucket: ``n_samples``, ``mae``, ``rmse`` and ``coverage`` as a 0-1 share of all rows."""
    patterns = {"hour": "yyyy-MM-dd HH:00", "day": "yyyy-MM-dd", "month": "yyyy-MM",
                "year": "yyyy", "minute": "yyyy-MM-dd HH:mm"}
    if unit == "week":
        start = F.date_sub(F.to_date(ts), F.weekday(ts))
        label = F.concat_ws("/", F.date_format(start, "yyyy-MM-dd"),
                            F.date_format(F.date_add(start, 6), "yyyy-MM-dd"))
    elif unit == "quarter":
        label = F.format_string("%dQ%d", F.year(ts), F.quarter(ts))
    else:
        label = F.date_format(F.date_trunc(unit, F.col(ts)), patterns[unit])
    return (df.withColumn("period", label).groupBy(*keys, "period").agg(
        F.count("*").alias("n_samples"),
        F.avg(F.abs(F.col("y") - F.col("p"))).alias("mae"),
        F.sqrt(F.avg(F.pow(F.col("y") - F.col("p"), 2))).alias("rmse"),
        F.avg(F.coalesce(covered(), F.lit(0.0))).alias("coverage")))


def metrics_by_day(spark: SparkSession, root: str) -> DataFrame:
    return metrics_by_period(scored_rows(spark, root)).select(
        "unit_id", "period", "n_samples", "mae", "rmse", "coverage")


METRICS_BY_PERIOD_SQL = "WITH " + FORECAST_SQL + """
SELECT unit_id, strftime(ts, '%Y-%m-%d') AS period, count(*) AS n_samples,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(CASE WHEN lo IS NOT NULL AND hi IS NOT NULL AND y BETWEEN lo AND hi THEN 1.0 ELSE 0.0 END)
         AS coverage
FROM fcy GROUP BY unit_id, strftime(ts, '%Y-%m-%d')"""

ERROR_FEATURES = ["workload", "resource_allocation", "congestion", "planned_schedule"]


def errors_by_quartile(df: DataFrame, keys, features) -> DataFrame:
    """Error by quartile bin of each feature per group: Q1 = [min, Q1], Q2 = (Q1, Q2], ...

    A value equal to a cut goes to the lower bin (so tied cuts never fail); NULL values are left out.
    """
    keys = list(keys)
    long = df.select(*keys, (F.col("y") - F.col("p")).alias("e"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
    ])).alias("f")).select(*keys, "e", "f.feature", "f.x").where(F.col("x").isNotNull())
    # Written once, so that the few rows can go to every task and no group has to gather in one.
    cuts = exact_quantiles(long, [*keys, "feature"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).checkpoint()
    binned = join_null_safe(long, sized(cuts), [*keys, "feature"]).withColumn(
        "bin", F.when(F.col("x") <= F.col("q1"), "Q1").when(F.col("x") <= F.col("q2"), "Q2")
        .when(F.col("x") <= F.col("q3"), "Q3").otherwise("Q4"))
    return binned.groupBy(*keys, "feature", "bin").agg(
        F.avg("e").alias("mean_error"), F.avg(F.abs("e")).alias("mean_abs_error"),
        F.count("*").alias("n_samples"))


def errors_by_quartile_per_terminal(spark: SparkSession, root: str) -> DataFrame:
    return errors_by_quartile(scored_rows(spark, root), ["terminal_id"], ERROR_FEATURES).select(
        "terminal_id", "feature", "bin", "mean_error", "mean_abs_error", "n_samples")


ERRORS_BY_QUARTILE_SQL = "WITH " + FORECAST_SQL + """,
long AS (
  SELECT terminal_id, y - p AS e, 'workload' AS feature, workload AS x FROM fcy
  UNION ALL SELECT terminal_id, y - p, 'resource_allocation', resource_allocation FROM fcy
  UNION ALL SELECT terminal_id, y - p, 'congestion', congestion FROM fcy
  UNION ALL SELECT terminal_id, y - p, 'planned_schedule', planned_schedule FROM fcy),
cuts AS (
  SELECT terminal_id, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
         quantile_cont(x, 0.75) AS q3
  FROM long WHERE x IS NOT NULL GROUP BY terminal_id, feature)
SELECT terminal_id, feature,
       CASE WHEN x <= q1 THEN 'Q1' WHEN x <= q2 THEN 'Q2' WHEN x <= q3 THEN 'Q3' ELSE 'Q4' END AS bin,
       avg(e) AS mean_error, avg(abs(e)) AS mean_abs_error, count(*) AS n_samples
FROM long JOIN cuts USING (terminal_id, feature) WHERE x IS NOT NULL
GROUP BY ALL"""


def errors_by_category(df: DataFrame, category: str) -> DataFrame:
    """Error per distinct value of ``category`` (case kept)."""
    e = F.col("y") - F.col("p")
    return df.groupBy(category).agg(F.avg(e).alias("mean_error"), F.avg(F.abs(e)).alias("mean_abs_error"),
                                    F.count("*").alias("n_samples"))


def errors_by_source(spark: SparkSession, root: str) -> DataFrame:
    return errors_by_category(scored_rows(spark, root), "source").select(
        "source", "mean_error", "mean_abs_error", "n_samples")


ERRORS_BY_CATEGORY_SQL = "WITH " + FORECAST_SQL + """
SELECT source, avg(y - p) AS mean_error, avg(abs(y - p)) AS mean_abs_error, count(*) AS n_samples
FROM fcy GROUP BY source"""


def prediction_stats(df: DataFrame, keys, p: str = "p") -> DataFrame:
    """Mean, exact median, population std, min, max and a range label of the forecast per group."""
    keys = list(keys)
    stats = df.groupBy(*keys).agg(F.avg(p).alias("mean"), F.stddev_pop(p).alias("std"),
                                  F.min(p).alias("min"), F.max(p).alias("max"))
    med = exact_quantiles(df, keys, p, [0.5], ["median"])
    out = join_null_safe(stats, med, keys, "left")
    return out.withColumn("range_label", F.concat(format_1dp("min"), F.lit(" - "), format_1dp("max"),
                                                  F.lit(" minutes")))


def prediction_stats_per_terminal(spark: SparkSession, root: str) -> DataFrame:
    return prediction_stats(scored_rows(spark, root), ["terminal_id"]).select(
        "terminal_id", "mean", "median", "std", "min", "max", "range_label")


PREDICTION_STATS_SQL = "WITH " + FORECAST_SQL + """
SELECT terminal_id, avg(p) AS mean, quantile_cont(p, 0.5) AS median, stddev_pop(p) AS std,
       min(p) AS min, max(p) AS max,
       format('{:.1f} - {:.1f} minutes', min(p), max(p)) AS range_label
FROM fcy GROUP BY terminal_id"""


def grade_metrics(spark: SparkSession, root: str) -> DataFrame:
    m = regression_metrics(scored_rows(spark, root), ["unit_id"])
    return m.select("unit_id", tiers.grade_mae("mae").alias("mae_grade"),
                    tiers.grade_rmse("rmse").alias("rmse_grade"),
                    tiers.grade_mape("mape").alias("mape_grade"),
                    tiers.grade_coverage("coverage").alias("coverage_grade"),
                    tiers.grade_width("mean_interval_width").alias("width_grade"))


def _grade_sql(x, cuts, higher=False):
    op = ">=" if higher else "<"
    parts = " ".join(f"WHEN {x} {op} {c} THEN '{t}'"
                     for t, c in zip(["excellent", "good", "moderate"], cuts))
    return f"CASE WHEN {x} IS NULL THEN NULL {parts} ELSE 'needs_improvement' END"


GRADE_METRICS_SQL = "WITH " + FORECAST_SQL + f""",
m AS (SELECT unit_id, {_METRICS_SELECT} FROM fcy GROUP BY unit_id)
SELECT unit_id, {_grade_sql('mae', (2, 5, 10))} AS mae_grade,
       {_grade_sql('rmse', (3, 6, 12))} AS rmse_grade,
       {_grade_sql('mape', (10, 20, 30))} AS mape_grade,
       {_grade_sql('coverage', (90, 80, 70), True)} AS coverage_grade,
       CASE WHEN mean_interval_width IS NULL THEN NULL WHEN mean_interval_width > 10 THEN 'high'
            WHEN mean_interval_width > 5 THEN 'moderate' ELSE 'low' END AS width_grade
FROM m"""


def model_verdict(spark: SparkSession, root: str) -> DataFrame:
    m = regression_metrics(scored_rows(spark, root), ["unit_id"])
    return m.select("unit_id", tiers.model_verdict("mae", "rmse").alias("verdict"),
                    tiers.impact_flags("mae", "rmse", "coverage").alias("impacts"))
