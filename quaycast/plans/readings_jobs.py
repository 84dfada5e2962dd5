"""Jobs over the reading feed: curation, missing values, outliers, splits and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.operators import features as feat
from quaycast.operators.curate import clean_readings
from quaycast.operators.fill import drop_missing, fill_backward, fill_forward, fill_mean, fill_median
from quaycast.operators.joins import join_null_safe
from quaycast.operators.outliers import remove_outliers_iqr, remove_outliers_zscore
from quaycast.operators.quantiles import approx_quantiles, exact_quantiles
from quaycast.operators.series import sampling_step, temporal_split, trim_warmup, with_row_index
from quaycast.plans.sql import CLEAN_READINGS_SQL
from quaycast.sources.tables import MEASURES, read_table, require_columns

SERIES_COLUMNS = ["unit_id", "ts", *MEASURES]
REQUIRED_FOR_TRAINING = ["ts", "workload", "resource_allocation", "congestion", "delay_minutes"]


def clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_readings(read_table(spark, root, "readings"))


def _series(df: DataFrame) -> DataFrame:
    return df.select(*SERIES_COLUMNS)


def fill_forward_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(fill_forward(clean(spark, root), MEASURES))


def fill_backward_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(fill_backward(clean(spark, root), MEASURES))


def fill_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(fill_mean(clean(spark, root), MEASURES))


def fill_median_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(fill_median(clean(spark, root), MEASURES))


def drop_missing_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(drop_missing(clean(spark, root),
                                ["workload", "resource_allocation", "congestion", "delay_minutes"]))


def outliers_iqr_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(remove_outliers_iqr(clean(spark, root), ["workload", "delay_minutes"]))


def outliers_zscore_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(remove_outliers_zscore(clean(spark, root), ["workload", "delay_minutes"]))


def prepare_series(df: DataFrame, keys=("unit_id",), ts: str = "ts", outlier_columns=("delay_minutes",),
                   fill_columns=tuple(MEASURES)) -> DataFrame:
    """Training preparation: required columns, forward-then-backward fill, IQR filter on the
    target, then ``row_index`` from 0 by time per series."""
    require_columns(df, REQUIRED_FOR_TRAINING)
    filled = fill_forward(df, [c for c in fill_columns if c in df.columns], keys, ts)
    kept = remove_outliers_iqr(filled, list(outlier_columns), keys) if outlier_columns else filled
    return with_row_index(kept, keys, ts)


def prepare_series_job(spark: SparkSession, root: str) -> DataFrame:
    return prepare_series(clean(spark, root)).select(*SERIES_COLUMNS, "row_index")


def temporal_split_job(spark: SparkSession, root: str) -> DataFrame:
    return temporal_split(clean(spark, root)).select("unit_id", "ts", "row_index", "split")


def sampling_step_job(spark: SparkSession, root: str) -> DataFrame:
    return sampling_step(clean(spark, root)).select(
        "unit_id", "step_minutes", "rows_1h", "rows_3h", "rows_6h", "consistent")


def trim_warmup_job(spark: SparkSession, root: str) -> DataFrame:
    return _series(trim_warmup(clean(spark, root), 8))


def calendar_features_job(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_features(clean(spark, root)).select("unit_id", "ts", *feat.CALENDAR)


def utilization_features_job(spark: SparkSession, root: str) -> DataFrame:
    return feat.utilization_features(clean(spark, root)).select("unit_id", "ts", *feat.UTILIZATION)


def _rolling(spark, root, stat):
    cols = feat.rolling_columns(feat.OPERATING, stats=(stat,))
    return clean(spark, root).select("unit_id", "ts", *[v.alias(k) for k, v in cols.items()])


def rolling_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return _rolling(spark, root, "mean")


def rolling_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return _rolling(spark, root, "sum")


def rolling_std_job(spark: SparkSession, root: str) -> DataFrame:
    return _rolling(spark, root, "std")


def lag_features_job(spark: SparkSession, root: str) -> DataFrame:
    cols = feat.lag_columns([*feat.OPERATING, "delay_minutes"])
    return clean(spark, root).select("unit_id", "ts", *[v.alias(k) for k, v in cols.items()])


def trend_slope_job(spark: SparkSession, root: str) -> DataFrame:
    cols = feat.trend_columns(feat.OPERATING)
    return feat.with_position(clean(spark, root)).select(
        "unit_id", "ts", *[v.alias(k) for k, v in cols.items()])


def engineer_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The full training feature table of every unit (filled, engineered, warm-up trimmed)."""
    filled = fill_forward(clean(spark, root), MEASURES)
    return feat.engineer_features(filled.drop("source", "ingested_at", "note"))


def describe(df: DataFrame, keys, value: str) -> DataFrame:
    """Count, mean, sample std, min, exact q25/q50/q75 and max of ``value`` per group; groups
    without a non-null value get count 0 and NULLs."""
    keys = list(keys)
    base = df.groupBy(*keys).agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                                 F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                                 F.max(value).alias("max"))
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return join_null_safe(base, q, keys, "left")


def describe_delay_job(spark: SparkSession, root: str) -> DataFrame:
    return describe(clean(spark, root), ["unit_id"], "delay_minutes").select(
        "unit_id", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_describe_delay_job(spark: SparkSession, root: str) -> DataFrame:
    c = clean(spark, root).where(F.col("delay_minutes").isNotNull())
    base = c.groupBy("unit_id").agg(F.count("*").alias("count"), F.avg("delay_minutes").alias("mean"))
    q = approx_quantiles(c, ["unit_id"], "delay_minutes", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return base.join(q, "unit_id").select("unit_id", "count", "mean", "q25", "q50", "q75")


def approx_outliers_iqr_job(spark: SparkSession, root: str) -> DataFrame:
    return remove_outliers_iqr(clean(spark, root), ["delay_minutes"], approximate=True).select(
        "unit_id", "ts", "delay_minutes")


_SERIES_SQL = "unit_id, ts, workload, resource_allocation, congestion, planned_schedule, delay_minutes"


def _fill_sql(expr_for):
    cols = ",\n       ".join(f"{expr_for(c)} AS {c}" for c in MEASURES)
    return f"SELECT unit_id, ts,\n       {cols}\nFROM clean"


FILL_FORWARD_SQL = "WITH " + CLEAN_READINGS_SQL + "\n" + _fill_sql(
    lambda c: f"coalesce(last({c} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts "
              f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
              f"first({c} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts "
              f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))")

FILL_BACKWARD_SQL = "WITH " + CLEAN_READINGS_SQL + "\n" + _fill_sql(
    lambda c: f"coalesce(first({c} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts "
              f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), "
              f"last({c} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts "
              f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))")

FILL_MEAN_SQL = "WITH " + CLEAN_READINGS_SQL + "\n" + _fill_sql(
    lambda c: f"coalesce({c}, avg({c}) OVER (PARTITION BY unit_id))")

FILL_MEDIAN_SQL = "WITH " + CLEAN_READINGS_SQL + "\n" + _fill_sql(
    lambda c: f"coalesce({c}, quantile_cont({c}, 0.5) OVER (PARTITION BY unit_id))")

DROP_MISSING_SQL = "WITH " + CLEAN_READINGS_SQL + f"""
SELECT {_SERIES_SQL} FROM clean
WHERE workload IS NOT NULL AND resource_allocation IS NOT NULL AND congestion IS NOT NULL
  AND delay_minutes IS NOT NULL"""


def _iqr_step(src, col, name, factor=1.5):
    return f"""{name} AS (
  SELECT s.* FROM {src} s JOIN (
    SELECT unit_id, quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3
    FROM {src} WHERE {col} IS NOT NULL GROUP BY unit_id) q USING (unit_id)
  WHERE s.{col} >= q1 - {factor} * (q3 - q1) AND s.{col} <= q3 + {factor} * (q3 - q1))"""


OUTLIERS_IQR_SQL = ("WITH " + CLEAN_READINGS_SQL + ",\n" + _iqr_step("clean", "workload", "s1") + ",\n"
                    + _iqr_step("s1", "delay_minutes", "s2") + f"\nSELECT {_SERIES_SQL} FROM s2")


def _z_step(src, col, name, factor=1.5):
    return f"""{name} AS (
  SELECT s.* FROM {src} s JOIN (
    SELECT unit_id, avg({col}) AS mu, stddev_samp({col}) AS sd FROM {src} GROUP BY unit_id) q
  USING (unit_id)
  WHERE s.{col} IS NOT NULL AND (sd IS NULL OR sd = 0 OR abs(s.{col} - mu) / sd < {factor}))"""


OUTLIERS_ZSCORE_SQL = ("WITH " + CLEAN_READINGS_SQL + ",\n" + _z_step("clean", "workload", "s1") + ",\n"
                       + _z_step("s1", "delay_minutes", "s2") + f"\nSELECT {_SERIES_SQL} FROM s2")

PREPARE_SERIES_SQL = ("WITH " + CLEAN_READINGS_SQL + ",\nfilled AS (" + _fill_sql(
    lambda c: f"coalesce(last({c} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts "
              f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
              f"first({c} IGNORE NULLS) OVER (PARTITION BY unit_id ORDER BY ts "
              f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))").replace("FROM clean", "FROM clean)")
    + ",\n" + _iqr_step("filled", "delay_minutes", "kept")
    + f"\nSELECT {_SERIES_SQL}, row_number() OVER (PARTITION BY unit_id ORDER BY ts) - 1 AS row_index "
      "FROM kept")

TEMPORAL_SPLIT_SQL = "WITH " + CLEAN_READINGS_SQL + """,
n AS (SELECT unit_id, ts, row_number() OVER (PARTITION BY unit_id ORDER BY ts) - 1 AS row_index,
             count(*) OVER (PARTITION BY unit_id)::DOUBLE AS n FROM clean)
SELECT unit_id, ts, row_index,
       CASE WHEN row_index < floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN row_index < floor(n * 0.85::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM n"""

SAMPLING_STEP_SQL = "WITH " + CLEAN_READINGS_SQL + """,
g AS (SELECT unit_id, row_number() OVER (PARTITION BY unit_id ORDER BY ts) AS pos,
             (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY unit_id ORDER BY ts))) / 60e6 AS gap
      FROM clean),
s AS (SELECT unit_id, max(CASE WHEN pos = 2 THEN gap END) AS step_minutes,
             max(gap) AS mx, min(gap) AS mn FROM g GROUP BY unit_id)
SELECT unit_id, step_minutes, floor(60.0 / step_minutes)::INT AS rows_1h,
       floor(180.0 / step_minutes)::INT AS rows_3h, floor(360.0 / step_minutes)::INT AS rows_6h,
       CASE WHEN step_minutes IS NULL THEN true
            ELSE abs(mx - step_minutes) <= 1 AND abs(mn - step_minutes) <= 1 END AS consistent
FROM s"""

TRIM_WARMUP_SQL = "WITH " + CLEAN_READINGS_SQL + f"""
SELECT {_SERIES_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY ts) AS pos FROM clean) t
WHERE pos > 8"""

CALENDAR_FEATURES_SQL = "WITH " + CLEAN_READINGS_SQL + """
SELECT unit_id, ts, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week,
       dayofmonth(ts)::INT AS day_of_month, month(ts)::INT AS month,
       CASE WHEN isodow(ts) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS dow_cos
FROM clean"""

UTILIZATION_FEATURES_SQL = "WITH " + CLEAN_READINGS_SQL + """
SELECT unit_id, ts, workload / (resource_allocation + 1e-6) AS utilization_ratio,
       workload - resource_allocation AS resource_gap,
       CASE WHEN workload IS NOT NULL AND resource_allocation IS NOT NULL
            THEN greatest(0, resource_allocation - workload) END AS resource_surplus,
       CASE WHEN workload IS NOT NULL AND resource_allocation IS NOT NULL
            THEN greatest(0, workload - resource_allocation) END AS resource_deficit
FROM clean"""


def _window_sql(stat_sql):
    cols = []
    for c in feat.OPERATING:
        for h, n in ((1, 4), (3, 12), (6, 24)):
            cols.append(stat_sql(c, n, h))
    return "WITH " + CLEAN_READINGS_SQL + "\nSELECT unit_id, ts,\n  " + ",\n  ".join(cols) + "\nFROM clean"


def _frame(n):
    return f"OVER (PARTITION BY unit_id ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


ROLLING_MEAN_SQL = _window_sql(lambda c, n, h: f"avg({c}) {_frame(n)} AS {c}_rolling_mean_{h}h")
ROLLING_SUM_SQL = _window_sql(lambda c, n, h: f"sum({c}) {_frame(n)} AS {c}_rolling_sum_{h}h")
ROLLING_STD_SQL = _window_sql(
    lambda c, n, h: f"coalesce(stddev_samp({c}) {_frame(n)}, 0) AS {c}_rolling_std_{h}h")

LAG_FEATURES_SQL = ("WITH " + CLEAN_READINGS_SQL + "\nSELECT unit_id, ts,\n  " + ",\n  ".join(
    f"lag({c}, {k}) OVER (PARTITION BY unit_id ORDER BY ts) AS {c}_lag_{k}"
    for c in [*feat.OPERATING, "delay_minutes"] for k in (1, 2, 4, 8)) + "\nFROM clean")

TREND_SLOPE_SQL = ("WITH " + CLEAN_READINGS_SQL + ",\npos AS (SELECT *, row_number() OVER "
                   "(PARTITION BY unit_id ORDER BY ts)::DOUBLE AS rn FROM clean)\nSELECT unit_id, ts,\n  "
                   + ",\n  ".join(
                       f"CASE WHEN regr_count({c}, rn) {_frame(12)} < 2 THEN 0.0 "
                       f"ELSE regr_slope({c}, rn) {_frame(12)} END AS {c}_trend_slope"
                       for c in feat.OPERATING) + "\nFROM pos")

DESCRIBE_DELAY_SQL = "WITH " + CLEAN_READINGS_SQL + """
SELECT unit_id, count(delay_minutes) AS count, avg(delay_minutes) AS mean,
       stddev_samp(delay_minutes) AS std, min(delay_minutes) AS min,
       quantile_cont(delay_minutes, 0.25) AS q25, quantile_cont(delay_minutes, 0.5) AS q50,
       quantile_cont(delay_minutes, 0.75) AS q75, max(delay_minutes) AS max
FROM clean GROUP BY unit_id"""
