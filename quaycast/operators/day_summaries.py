"""Stored daily summaries of delays, which answer quartiles over any span of days without the readings.

A summary holds the number of delays of a terminal's day and ``POINTS`` of them, evenly spaced by rank, so each point
stands for an equal share of the day. The points of several days are merged by weight. Every day is off by half a
point's share at most, and so is any span: 0.5 in 100, and 0.01 in 100 from the aggregation itself.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaycast.operators.curate import clean_readings
from quaycast.operators.joins import join_null_safe, sized
from quaycast.sources.files import write_table

POINTS = 100
ACCURACY = 10_000
SCHEMA = "terminal_id long, day date, n_delays long, points array<double>, version long"


def summarize_days(clean: DataFrame) -> DataFrame:
    """(terminal_id, day, n_delays, points) of clean readings; a day without delays has no points."""
    shares = [(i + 0.5) / POINTS for i in range(POINTS)]
    return clean.groupBy("terminal_id", F.to_date("ts").alias("day")).agg(
        F.count("delay_minutes").alias("n_delays"), F.percentile_approx("delay_minutes", shares, ACCURACY).alias("points"))


def renew_days(readings: DataFrame, folder: str, after: datetime | None, upto: datetime) -> None:
    """Bring the summaries under ``folder`` from the readings ingested up to ``after`` (None: no summaries yet) to those
    ingested up to ``upto``. Only days of a terminal that these touch are summarized again, as a new version."""
    arrived = readings.where(F.col("ingested_at") <= F.lit(upto)).withColumn("_day", F.to_date("ts"))
    if after is None:
        days = summarize_days(clean_readings(arrived))
    else:
        new = arrived.where(F.col("ingested_at") > F.lit(after)).select("unit_id", "_day").distinct()
        # All readings of such a unit and day count, as a correction may name another terminal than before.
        touched = arrived.join(new, ["unit_id", "_day"], "left_semi").select("terminal_id", F.col("_day").alias("day")).distinct().checkpoint()
        dates = sized(touched.select(F.col("day").alias("_day")).distinct())
        days = summarize_days(clean_readings(arrived.join(dates, "_day", "left_semi")))
        days = join_null_safe(touched, days, ["terminal_id", "day"], "left").withColumn("n_delays", F.coalesce("n_delays", F.lit(0)))
    version = (upto - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    write_table(days, f"{folder}/version={version}")


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """The latest summary of every terminal and day that has delays."""
    latest = F.max_by(F.struct("n_delays", "points"), "version").alias("_latest")
    return spark.read.schema(SCHEMA).parquet(folder).groupBy("terminal_id", "day").agg(latest).select(
        "terminal_id", "day", "_latest.*").where("n_delays > 0")


def trailing_quartiles(days: DataFrame, span: int) -> DataFrame:
    """(terminal_id, day, n_delays, q25, q50, q75) over the ``span`` days up to each day between a terminal's first and
    last day with delays, if there are delays in them. A terminal has one small row a day, so its window stays small."""
    own = days.select("terminal_id", "day", F.struct("n_delays", "points").alias("_own"))
    calendar = days.groupBy("terminal_id").agg(F.min("day").alias("_first"), F.max("day").alias("_last")).select(
        "terminal_id", F.explode(F.sequence("_first", "_last")).alias("day"))
    window = Window.partitionBy("terminal_id").orderBy(F.unix_date("day")).rangeBetween(1 - span, 0)
    rows = own.unionByName(calendar, allowMissingColumns=True).withColumn("_days", F.collect_list("_own").over(window))
    rows = rows.where("_own IS NULL AND size(_days) > 0").select(
        "terminal_id", "day", F.expr("aggregate(_days, 0L, (n, d) -> n + d.n_delays)").alias("n_delays"),
        F.expr("sort_array(flatten(transform(_days, d -> transform(d.points, p -> struct(p AS delay, d.n_delays AS weight)))))").alias("_points"))
    quarters = {f"q{25 * k}": 0.25 * k for k in (1, 2, 3)}
    reached = ", ".join(f"coalesce(s.{q}, if(s.seen + p.weight >= {share} * {POINTS} * n_delays, p.delay, NULL)) AS {q}" for q, share in quarters.items())
    start = ", ".join(f"CAST(NULL AS double) AS {q}" for q in quarters)
    picked = F.expr(f"aggregate(_points, struct(0L AS seen, {start}), (s, p) -> struct(s.seen + p.weight AS seen, {reached}))")
    return rows.withColumn("_picked", picked).select("terminal_id", "day", "n_delays", *[f"_picked.{q}" for q in quarters])
