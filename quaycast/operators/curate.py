"""Curation of the raw reading feed: NaN handling, validation, latest-version-wins deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaycast.sources.tables import MEASURES, require_columns

SERIES_KEY = ["unit_id", "ts"]

#: Validation rule codes, in reporting order.
READING_RULES = ["missing_key", "arrived_before_reading", "negative_measure", "congestion_range",
                 "nan_measure"]


def nan_to_null(df: DataFrame, columns) -> DataFrame:
    """Replace NaN by NULL in ``columns`` so that every later step treats NaN as missing."""
    null = F.lit(None).cast("double")
    return df.withColumns({c: F.nanvl(F.col(c), null) for c in columns if c in df.columns})


def latest_version(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order`` (latest-wins when ordered descending).

    Exact repeats tie on every column, so whichever copy wins is the same row.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def latest_reading(df: DataFrame) -> DataFrame:
    """One row per (unit_id, ts): latest ``ingested_at``, ties to the larger ``reading_id``."""
    return latest_version(df, SERIES_KEY, [F.col("ingested_at").desc(), F.col("reading_id").desc()])


def clean_readings(readings: DataFrame) -> DataFrame:
    """The clean reading table: NaN measures as NULL, exact repeats once, latest correction per key.

    No validation is applied; see :func:`curate_readings` for the validated feed.
    """
    return latest_reading(nan_to_null(readings, MEASURES))


def reading_reasons(readings: DataFrame) -> Column:
    """Array of failing rule codes of a raw reading, in rule order (empty when it passes)."""
    def below_zero(c):
        return F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")) < 0, F.lit(False))

    congestion = F.nanvl(F.col("congestion"), F.lit(None).cast("double"))
    checks = {
        "missing_key": F.col("unit_id").isNull() | F.col("ts").isNull(),
        "arrived_before_reading": F.coalesce(F.col("ingested_at") < F.col("ts"), F.lit(False)),
        "negative_measure": below_zero("workload") | below_zero("resource_allocation")
        | below_zero("planned_schedule") | below_zero("delay_minutes"),
        "congestion_range": F.coalesce((congestion < 0) | (congestion > 1), F.lit(False)),
        "nan_measure": F.coalesce(
            F.greatest(*[F.isnan(F.col(c)) for c in MEASURES]), F.lit(False)),
    }
    return F.array_compact(F.array(*[F.when(checks[code], F.lit(code)) for code in READING_RULES]))


def _is_bad(readings: DataFrame) -> Column:
    """Rows that are removed from the curated table (NaN alone is not a defect: it reads as NULL)."""
    reasons = reading_reasons(readings)
    return F.size(F.array_except(reasons, F.array(F.lit("nan_measure")))) > 0


def curate_readings(readings: DataFrame) -> DataFrame:
    """Validated, deduplicated readings: bad rows leave *before* the latest-wins choice."""
    require_columns(readings, ["reading_id", "unit_id", "terminal_id", "ts", "ingested_at", "source",
                               *MEASURES])
    good = readings.where(~_is_bad(readings))
    return (latest_reading(nan_to_null(good, MEASURES))
            .select("unit_id", "ts", "reading_id", "terminal_id", *MEASURES, "source", "ingested_at"))


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct raw reading that fails a rule, with every failing code."""
    flagged = readings.withColumn("reasons", reading_reasons(readings)).where(F.size("reasons") > 0)
    return (flagged.select("reading_id", "unit_id", "ts", "ingested_at", "reasons")
            .dropDuplicates(["reading_id", "ingested_at"]))
