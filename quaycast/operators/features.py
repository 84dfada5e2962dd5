"""Feature engineering per series: calendar, utilization, rolling, lag and trend features.

Lags and trends are window functions over one specification (partitioned by series key, ordered by time), so
Spark plans them over a single exchange and sort. Rolling statistics of all columns come last, in one pass over the
sorted rows, so that no wide row is shuffled or sorted. Column names follow fixed templates
(``{col}_rolling_{stat}_{H}h``, ``{col}_lag_{k}``, ``{col}_trend_slope``) that the
interpretation step relies on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaycast.operators.series import frame_rows, window_suffix

DEFAULT_WINDOWS = (1, 3, 6)
DEFAULT_LAGS = (1, 2, 4, 8)
TREND_ROWS = 12
OPERATING = ["workload", "resource_allocation", "congestion"]
CALENDAR = ["hour", "day_of_week", "day_of_month", "month", "is_weekend",
            "hour_sin", "hour_cos", "dow_sin", "dow_cos"]
UTILIZATION = ["utilization_ratio", "resource_gap", "resource_surplus", "resource_deficit"]


def _w(keys, ts):
    return Window.partitionBy(*keys).orderBy(ts)


def calendar_columns(ts: str = "ts") -> dict:
    """Calendar parts (Monday = 0) and their cyclical encodings; no time-zone conversion."""
    t = F.col(ts)
    dow = F.weekday(t)
    return {
        "hour": F.hour(t), "day_of_week": dow, "day_of_month": F.dayofmonth(t), "month": F.month(t),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "hour_sin": F.sin(2 * math.pi * F.hour(t) / 24), "hour_cos": F.cos(2 * math.pi * F.hour(t) / 24),
        "dow_sin": F.sin(2 * math.pi * dow / 7), "dow_cos": F.cos(2 * math.pi * dow / 7),
    }


def calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumns(calendar_columns(ts)) if ts in df.columns else df


def utilization_columns(workload: str = "workload", allocation: str = "resource_allocation") -> dict:
    """Ratio, gap, surplus and deficit of workload against allocation; NULL when either is NULL."""
    w, r = F.col(workload), F.col(allocation)
    known = w.isNotNull() & r.isNotNull()
    return {
        "utilization_ratio": F.try_divide(w, r + F.lit(1e-6)),
        "resource_gap": w - r,
        "resource_surplus": F.when(known, F.greatest(F.lit(0.0), r - w)),
        "resource_deficit": F.when(known, F.greatest(F.lit(0.0), w - r)),
    }


def utilization_features(df: DataFrame) -> DataFrame:
    if "workload" not in df.columns or "resource_allocation" not in df.columns:
        return df
    return df.withColumns(utilization_columns())


def rolling_columns(columns, windows=DEFAULT_WINDOWS, stats=("mean", "sum", "std"), step_minutes=15.0,
                    keys=("unit_id",), ts: str = "ts") -> dict:
    """Trailing ROWS frames of ``int(hours*60/step)`` rows ending at the current row."""
    out = {}
    base = _w(keys, ts)
    for c in columns:
        for h in windows:
            n = frame_rows(h, step_minutes)
            frame = base.rowsBetween(1 - n, 0)
            name = f"{c}_rolling_{{}}_{window_suffix(n * step_minutes / 60)}"
            if "mean" in stats:
                out[name.format("mean")] = F.avg(c).over(frame)
            if "sum" in stats:
                out[name.format("sum")] = F.sum(c).over(frame)
            if "std" in stats:
                out[name.format("std")] = F.coalesce(F.stddev_samp(c).over(frame), F.lit(0.0))
    return out


def trailing_stats(values: np.ndarray, known: np.ndarray, position: np.ndarray, rows: int):
    """Number, sum, and sum of squared distances from the mean of the known values in the last ``rows`` rows of each row's
    series. ``values`` and ``known`` hold ``len(values) - len(position)`` earlier rows first. Values are added from the
    oldest on, one after the other, as a window frame does."""
    before, size = len(values) - len(position), len(position)
    n, total = np.zeros(size), np.zeros(size, values.dtype)
    mean, spread = np.zeros(size), np.zeros(size)
    for back in range(rows - 1, -1, -1):
        at = slice(before - back, before - back + size)
        use = known[at] & (position > back)
        n += use
        total += np.where(use, values[at], 0)
        off = np.where(use, values[at] - mean, 0.0)
        step = off / np.maximum(n, 1)
        mean += step
        spread += off * (off - step)
    return n, total, spread


def with_rolling(df: DataFrame, columns, windows=DEFAULT_WINDOWS, step_minutes: float = 15.0) -> DataFrame:
    """``df`` with the columns of :func:`rolling_columns`, all from one pass over its rows.

    The rows of a series must follow each other in order, and ``_position`` number them from 1. Only the rows that a
    frame reaches back to are held from one batch to the next, however long a series is."""
    frames = [(frame_rows(h, step_minutes), step_minutes) for h in windows]
    reach = max(n for n, _ in frames) - 1
    whole = {f.name for f in df.schema.fields if f.name in columns and f.dataType.typeName() in ("integer", "long")}
    fields = [T.StructField(f"{c}_rolling_{stat}_{window_suffix(n * step / 60)}", T.LongType() if stat == "sum" and c in whole else T.DoubleType())
              for c in columns for n, step in frames for stat in ("mean", "sum", "std")]
    schema = T.StructType([*df.schema.fields, *fields])

    def run(batches):
        held = {c: (np.zeros(reach, np.int64 if c in whole else float), np.zeros(reach, bool)) for c in columns}
        for batch in batches:
            position, out = batch.column("_position").to_numpy(), []
            for c in columns:
                column = batch.column(c)
                new = pc.fill_null(column, 0).to_numpy(zero_copy_only=False).astype(held[c][0].dtype)
                values = np.concatenate([held[c][0], new])
                known = np.concatenate([held[c][1], column.is_valid().to_numpy(zero_copy_only=False)])
                for rows, _ in frames:
                    n, total, spread = trailing_stats(values, known, position, rows)
                    none = n == 0
                    out += [pa.array(total / np.maximum(n, 1), mask=none), pa.array(total, mask=none),
                            pa.array(np.where(n > 1, np.sqrt(spread / np.maximum(n - 1, 1)), 0.0))]
                held[c] = values[len(values) - reach:], known[len(known) - reach:]
            yield pa.RecordBatch.from_arrays([*batch.columns, *out], schema.fieldNames())

    return df.mapInArrow(run, schema)


def lag_columns(columns, lags=DEFAULT_LAGS, keys=("unit_id",), ts: str = "ts") -> dict:
    w = _w(keys, ts)
    return {f"{c}_lag_{k}": F.lag(c, k).over(w) for c in columns for k in lags}


def trend_columns(columns, rows: int = TREND_ROWS, keys=("unit_id",), ts: str = "ts") -> dict:
    """Least-squares slope against row position over the last ``rows`` rows; 0 with < 2 pairs."""
    frame = _w(keys, ts).rowsBetween(1 - rows, 0)
    pos = F.col("_position")
    return {f"{c}_trend_slope": F.coalesce(F.regr_slope(F.col(c), pos).over(frame), F.lit(0.0))
            for c in columns}


def with_position(df: DataFrame, keys=("unit_id",), ts: str = "ts") -> DataFrame:
    return df.withColumn("_position", F.row_number().over(_w(keys, ts)).cast("double"))


def engineer_features(df: DataFrame, target: str = "delay_minutes", keys=("unit_id",), ts: str = "ts",
                      windows=DEFAULT_WINDOWS, lags=DEFAULT_LAGS, step_minutes: float = 15.0,
                      trim: bool = True, exclude=(), order: str | None = None) -> DataFrame:
    """Calendar and utilization columns, then rolling statistics of every numeric column except
    keys and target, lags of the operating measures and the target, trend slopes, and the
    warm-up trim of ``max(lags)`` rows. ``order`` names the
    column that orders a series where its times alone do not."""
    order = order or ts
    base = df.withColumns({**calendar_columns(ts), **utilization_columns()})
    skip = {target, *keys, ts, order, *exclude, "reading_id", "terminal_id", "row_index"}
    numeric = [f.name for f in base.schema.fields
               if f.name not in skip and f.dataType.typeName() in ("double", "integer", "long", "float")]
    lag_cols = [c for c in [*OPERATING, target] if c in base.columns]
    late = {**lag_columns(lag_cols, lags, keys, order),
            **trend_columns([c for c in OPERATING if c in base.columns], keys=keys, ts=order)}
    # The windows leave the rows sorted like this already.
    placed = with_position(base, keys, order).withColumns(late).sortWithinPartitions(*keys, order)
    feats = with_rolling(placed, numeric, windows, step_minutes)
    if trim:
        feats = feats.where(F.col("_position") > max(lags))
    return feats.select(*base.columns, *feats.columns[len(placed.columns):], *late)


def feature_columns(df: DataFrame, target: str = "delay_minutes", exclude=()) -> list[str]:
    """Model inputs: every column in order except time, target, keys, split and bookkeeping."""
    skip = {"ts", "timestamp", target, "delay_minutes", "target", "y", "unit_id", "terminal_id",
            "reading_id", "split", "row_index", "source", "ingested_at", "note", *exclude}
    return [f.name for f in df.schema.fields if f.name not in skip
            and f.dataType.typeName() in ("double", "integer", "long", "float")]
