"""Missing-value strategies per series. Every strategy keeps series apart (partitioned by key)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaycast.operators.joins import join_null_safe

STRATEGIES = ("forward_fill", "backward_fill", "mean", "median", "drop")


def _carry(keys, ts, ascending: bool):
    order = F.col(ts).asc() if ascending else F.col(ts).desc()
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def fill_forward(df: DataFrame, columns, keys=("unit_id",), ts: str = "ts") -> DataFrame:
    """Last earlier non-null value; the leading gap takes the first later value.

    The carry is a running ``last(ignorenulls)`` frame; the leading gap can only take the series'
    first non-null value, a whole-series frame evaluated once per series. Both use the same
    ascending order, so the series is sorted once and the cost stays linear in its length.
    """
    fwd = _carry(keys, ts, True)
    whole = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding,
                                                              Window.unboundedFollowing)
    return df.withColumns({c: F.coalesce(F.last(c, True).over(fwd), F.first(c, True).over(whole))
                           for c in columns})


def carry_forward(df: DataFrame, columns, keys=("unit_id",), ts: str = "ts") -> DataFrame:
    """Last earlier non-null value; a leading gap stays, so no value comes from a later row."""
    return df.withColumns({c: F.last(c, True).over(_carry(keys, ts, True)) for c in columns})


def fill_backward(df: DataFrame, columns, keys=("unit_id",), ts: str = "ts") -> DataFrame:
    """Next later non-null value; the trailing gap takes the last earlier value."""
    fwd, bwd = _carry(keys, ts, True), _carry(keys, ts, False)
    return df.withColumns({c: F.coalesce(F.last(c, True).over(bwd), F.last(c, True).over(fwd))
                           for c in columns})


def fill_mean(df: DataFrame, columns, keys=("unit_id",)) -> DataFrame:
    """Series mean of the non-null values (an aggregate joined back, not a window)."""
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_fill_{c}") for c in columns])
    out = join_null_safe(df, means, keys, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in columns}).drop(
        *[f"_fill_{c}" for c in columns])


def fill_median(df: DataFrame, columns, keys=("unit_id",)) -> DataFrame:
    """Exact interpolated series median of the non-null values; one aggregation serves all columns. A series
    has a bounded length, so its values fit one task."""
    medians = df.groupBy(*keys).agg(*[F.percentile(F.col(c), F.lit(0.5)).alias(f"_fill_{c}") for c in columns])
    out = join_null_safe(df, medians, keys, "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}")) for c in columns}).drop(
        *[f"_fill_{c}" for c in columns])


def drop_missing(df: DataFrame, columns) -> DataFrame:
    return df.dropna(subset=list(columns))


def handle_missing(df: DataFrame, columns, strategy: str = "forward_fill", keys=("unit_id",),
                   ts: str = "ts") -> DataFrame:
    """Dispatch on ``strategy``; an unknown strategy raises ``ValueError``."""
    if strategy == "forward_fill":
        return fill_forward(df, columns, keys, ts)
    if strategy == "backward_fill":
        return fill_backward(df, columns, keys, ts)
    if strategy == "mean":
        return fill_mean(df, columns, keys)
    if strategy == "median":
        return fill_median(df, columns, keys)
    if strategy == "drop":
        return drop_missing(df, columns)
    raise ValueError(f"unknown missing-value strategy {strategy!r}; use one of {STRATEGIES}")
