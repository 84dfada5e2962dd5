"""Row order within a series: positions, chronological splits, warm-up trim and step inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")


def ordered(keys=("unit_id",), ts: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


def with_row_index(df: DataFrame, keys=("unit_id",), ts: str = "ts", name: str = "row_index") -> DataFrame:
    """0-based position of each row in its series by ``ts``."""
    return df.withColumn(name, (F.row_number().over(ordered(keys, ts)) - 1).cast("bigint"))


def check_fractions(train: float, validation: float, test: float) -> float:
    """Validate split fractions and return the second cut point (train + validation)."""
    if abs(train + validation + test - 1.0) > 1e-6:
        raise ValueError(f"split fractions must sum to 1, got {train} + {validation} + {test}")
    return round(train + validation, 12)


def temporal_split(df: DataFrame, keys=("unit_id",), ts: str = "ts", train: float = 0.7,
                   validation: float = 0.15, test: float = 0.15, warmup: int = 0) -> DataFrame:
    """Add ``row_index`` and ``split``: train if ``i < floor(train*n)``, validation if
    ``i < floor((train+validation)*n)``, else test; products in double precision. The first ``warmup`` rows of a series,
    which a later step drops, do not count and have negative indexes."""
    second = check_fractions(train, validation, test)
    n = (F.count(F.lit(1)).over(Window.partitionBy(*keys)) - warmup).cast("double")
    out = with_row_index(df, keys, ts).withColumn("row_index", F.col("row_index") - warmup).withColumn("_n", n)
    i = F.col("row_index")
    return out.withColumn("split", F.when(i < F.floor(F.col("_n") * F.lit(train)), "train")
                          .when(i < F.floor(F.col("_n") * F.lit(second)), "validation")
                          .otherwise("test")).drop("_n")


def trim_warmup(df: DataFrame, rows: int = 8, keys=("unit_id",), ts: str = "ts") -> DataFrame:
    """Drop the first ``rows`` rows of every series by position, regardless of nulls."""
    return (df.withColumn("_pos", F.row_number().over(ordered(keys, ts)))
            .where(F.col("_pos") > rows).drop("_pos"))


def frame_rows(hours: float, step_minutes: float) -> int:
    """Rows in a trailing frame of ``hours`` at a sampling step; rejects frames under one row."""
    n = int(hours * 60 / step_minutes)
    if n < 1:
        raise ValueError(f"a {hours} h window at a {step_minutes} min step holds no row")
    return n


def window_suffix(hours: float) -> str:
    """Name suffix of a window: whole hours as ``3h``, fractional windows in minutes (``90m``)."""
    return f"{int(hours)}h" if float(hours).is_integer() else f"{round(hours * 60)}m"


def sampling_step(df: DataFrame, keys=("unit_id",), ts: str = "ts", windows=(1, 3, 6),
                  tolerance_minutes: float = 1.0) -> DataFrame:
    """Per series: step in minutes between the first two readings, rows per window, and whether
    every gap matches the step within ``tolerance_minutes``."""
    w = ordered(keys, ts)
    gaps = df.select(*keys, ts).withColumns({
        "_gap": (F.unix_micros(F.col(ts).cast("timestamp"))
                 - F.unix_micros(F.lag(ts).over(w).cast("timestamp"))) / 60e6,
        "_pos": F.row_number().over(w)})
    per = gaps.groupBy(*keys).agg(
        F.max(F.when(F.col("_pos") == 2, F.col("_gap"))).alias("step_minutes"),
        F.max("_gap").alias("_max_gap"), F.min("_gap").alias("_min_gap"))
    step = F.col("step_minutes")
    out = per.select(*keys, step.alias("step_minutes"), *[
        F.floor(F.try_divide(F.lit(h * 60.0), step)).cast("int").alias(f"rows_{window_suffix(h)}")
        for h in windows],
        F.when(step.isNull(), True).otherwise(
            (F.abs(F.col("_max_gap") - step) <= tolerance_minutes)
            & (F.abs(F.col("_min_gap") - step) <= tolerance_minutes)).alias("consistent"))
    return out
