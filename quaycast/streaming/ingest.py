"""Streaming curation of readings: a checkpointed upsert of every micro-batch into the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.operators import upsert
from quaycast.operators.curate import nan_to_null
from quaycast.sources.tables import MEASURES
from quaycast.streaming.sources import run_to_end, stream_table


def start_ingest(stream: DataFrame, table_path: str, checkpoint: str, once: bool = True):
    """Upsert every micro-batch of raw readings into the keyed latest-version table.

    Late rows are never dropped: a correction days after its reading still replaces it, because
    the table keeps the winner by ``(ingested_at, reading_id)`` whatever the arrival order.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert.merge_batch(nan_to_null(batch, MEASURES), table_path, f"{batch_id:012d}", replay=True)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                  glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the reading stream into the curated table and return the table."""
    stream = stream_table(spark, folder, "readings", glob, max_files_per_trigger)
    run_to_end(start_ingest(stream, table_path, checkpoint))
    return upsert.read_latest(spark, table_path).select(
        "unit_id", "ts", "reading_id", "delay_minutes", "ingested_at")
