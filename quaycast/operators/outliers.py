"""Outlier filters per series, applied column after column on the survivors of the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaycast.operators.joins import join_null_safe
from quaycast.operators.quantiles import approx_quantiles, exact_quantiles

#: Checkpoint between columns once the sequential plan would repeat its input this many times.
CHECKPOINT_EVERY = 3


def _maybe_cut(df: DataFrame, i: int) -> DataFrame:
    return df.checkpoint() if i and i % CHECKPOINT_EVERY == 0 else df


def remove_outliers_iqr(df: DataFrame, columns, keys=("unit_id",), factor: float = 1.5,
                        approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Keep ``Q1 - f*IQR <= x <= Q3 + f*IQR`` per series; NULL values drop.

    ``approximate`` uses sketch quartiles (rank error ``1/accuracy``) instead of exact ones.
    """
    keys = list(keys)
    out = df
    for i, c in enumerate(columns):
        out = _maybe_cut(out, i)
        q = (approx_quantiles(out, keys, c, [0.25, 0.75], ["_q1", "_q3"], accuracy) if approximate
             else exact_quantiles(out, keys, c, [0.25, 0.75], ["_q1", "_q3"]))
        iqr = F.col("_q3") - F.col("_q1")
        out = (join_null_safe(out, q, keys)
               .where((F.col(c) >= F.col("_q1") - factor * iqr) & (F.col(c) <= F.col("_q3") + factor * iqr))
               .drop("_q1", "_q3"))
    return out


def remove_outliers_zscore(df: DataFrame, columns, keys=("unit_id",), factor: float = 1.5) -> DataFrame:
    """Keep ``abs(x - mean) / std < f`` per series (sample std); NULL values drop.

    A series whose std is 0 or undefined keeps all its non-null rows.
    """
    keys = list(keys)
    out = df
    for i, c in enumerate(columns):
        out = _maybe_cut(out, i)
        s = out.groupBy(*keys).agg(F.avg(c).alias("_mu"), F.stddev_samp(c).alias("_sd"))
        z = F.try_divide(F.abs(F.col(c) - F.col("_mu")), F.col("_sd"))
        keep = F.col(c).isNotNull() & (F.col("_sd").isNull() | (F.col("_sd") == 0) | (z < factor))
        out = join_null_safe(out, s, keys, "left").where(keep).drop("_mu", "_sd")
    return out
