"""Persistence forecast: the previous reading's delay, banded by the range of the last four."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys=("unit_id",), ts: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


def persistence_forecast(clean: DataFrame, target: str = "delay_minutes", keys=("unit_id",),
                         ts: str = "ts", band_rows: int = 4) -> DataFrame:
    """Add ``y``, ``p`` (previous row's target), ``lo``/``hi`` (min/max of the previous rows' targets).

    Rows without a previous target (``p`` NULL) are dropped; ``lo``/``hi`` are NULL when the
    previous ``band_rows`` rows hold no target.
    """
    w = series_window(keys, ts)
    band = w.rowsBetween(-band_rows, -1)
    return (clean.withColumns({
        "y": F.col(target),
        "p": F.lag(target, 1).over(w),
        "lo": F.min(target).over(band),
        "hi": F.max(target).over(band),
    }).where(F.col("p").isNotNull()))
