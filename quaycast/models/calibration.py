"""Interval margins that hold a stated share of delays, from the errors of readings the model never learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaycast.operators.joins import join_null_safe


def terminal_margins(scored: DataFrame, tenths: int = 9, keys=("terminal_id",)) -> DataFrame:
    """Split-conformal margin per key: with m errors, the k-th smallest ``abs(delay_minutes - prediction)``, k being
    ``tenths`` tenths of m + 1, rounded up. A new error of the same kind stays within it in at least that share of
    cases. NULL where k exceeds m; keys without errors have no row.

    Errors are ranked through counts per distinct error and block of the error's order, so a terminal that holds a
    large share of all readings is not gathered into one task."""
    keys = list(keys)
    errors = scored.where(F.col("delay_minutes").isNotNull()).select(*keys, F.abs(F.col("delay_minutes") - F.col("prediction")).alias("_e"))
    # Blocks of errors in rising order: the exponent and the first bits of the error as a whole number.
    block = F.floor(F.log2(F.col("_e") + 1e-3) * 64)
    counts = errors.groupBy(*keys, block.alias("_b"), "_e").agg(F.count("*").alias("_n")).checkpoint()
    blocks = counts.groupBy(*keys, "_b").agg(F.sum("_n").alias("_in"))
    order = Window.partitionBy(*keys).orderBy("_b")
    whole = Window.partitionBy(*keys)
    blocks = blocks.withColumns({"_before": F.sum("_in").over(order) - F.col("_in"), "_m": F.sum("_in").over(whole)})
    k = F.floor((F.lit(tenths) * (F.col("_m") + 1) + 9) / 10)
    wanted = blocks.withColumn("_k", k)
    target = wanted.where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_in")))
    inside = join_null_safe(counts, target, [*keys, "_b"])
    rank = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_e"))
    margins = inside.withColumn("_rank", F.col("_before") + rank).where(F.col("_rank") >= F.col("_k")).groupBy(*keys).agg(
        F.min("_e").alias("margin"))
    return join_null_safe(wanted.select(*keys).distinct(), margins, keys, "left")


def calibrated(scored: DataFrame, margins: DataFrame, keys=("terminal_id",)) -> DataFrame:
    """``scored`` with ``margin`` and the interval that it gives around ``prediction``: at least zero, and NULL where the
    key has no margin."""
    out = join_null_safe(scored.drop("margin"), margins, list(keys), "left")
    lower = F.when(F.col("margin").isNotNull(), F.greatest(F.lit(0.0), F.col("prediction") - F.col("margin")))
    return out.withColumn("lower", lower).withColumn(
        "upper", F.when(F.col("margin").isNotNull(), F.greatest("lower", F.col("prediction") + F.col("margin"))))
