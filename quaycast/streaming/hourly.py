"""Hourly delay per terminal from the reading stream, with a one-day lateness bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaycast.streaming.sources import run_to_end, stream_table

LATENESS = "24 hours"


def hourly_delay_updates(stream: DataFrame) -> DataFrame:
    """Event-time hourly aggregates per terminal, emitted as updates.

    A reading counts when it arrived at most 24 hours after its time; exact repeats count once.
    The watermark (max event time minus 24 hours) only discards state of hours that no counting
    reading can reach any more, since the feed arrives in ``ingested_at`` order.
    """
    delay = F.nanvl(F.col("delay_minutes"), F.lit(None).cast("double"))
    counted = (stream.where(F.col("ingested_at") <= F.timestamp_add("HOUR", F.lit(24), F.col("ts")))
               .withColumn("event_time", F.col("ts").cast("timestamp"))
               .withWatermark("event_time", LATENESS)
               .dropDuplicates(["reading_id", "event_time"])
               .withColumn("_delay", delay))
    return counted.groupBy("terminal_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count("*").alias("n_readings"), F.count("_delay").alias("n_delay"),
        F.avg("_delay").alias("mean_delay"), F.max("_delay").alias("max_delay"))


def start_hourly(stream: DataFrame, sink_path: str, checkpoint: str, once: bool = True):
    """Append each micro-batch's updated hours to the result table under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("terminal_id", F.col("w.start").cast("timestamp_ntz").alias("hour_start"),
                      "n_readings", "n_delay", "mean_delay", "max_delay")
         .write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id:012d}"))

    writer = (hourly_delay_updates(stream).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly(spark: SparkSession, sink_path: str) -> DataFrame:
    """Final hourly table: per (terminal, hour) the row of the latest batch that updated it."""
    rows = spark.read.parquet(sink_path)
    w = Window.partitionBy("terminal_id", "hour_start").orderBy(F.col("batch").desc())
    return (rows.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("terminal_id", "hour_start", "n_readings", "n_delay", "mean_delay", "max_delay"))


def hourly_stream(spark: SparkSession, folder: str, sink_path: str, checkpoint: str,
                  glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_hourly(stream_table(spark, folder, "readings", glob, max_files_per_trigger),
                            sink_path, checkpoint))
    return read_hourly(spark, sink_path)
