"""A keyed table that keeps the latest received version of each (unit_id, ts).

Each merged batch is folded per key and written under its own name; the table is read by folding
all merged batches again. Both folds (winner by ``(ingested_at, reading_id)``, union of seen
``reading_id``s) are associative, commutative and idempotent, so the table does not depend on how
the feed was cut into batches or in which order they arrived, and re-merging a batch changes
nothing. A write costs only the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.sources.files import write_table

KEY = ["unit_id", "ts"]
KEPT = ["reading_id", "workload", "delay_minutes", "ingested_at"]


def _fold(df: DataFrame, ids: str) -> DataFrame:
    winner = F.max(F.struct("ingested_at", "reading_id", "workload", "delay_minutes"))
    return df.groupBy(*KEY).agg(winner.alias("_w"), F.array_distinct(F.flatten(F.collect_set(ids))).alias(
        "seen_ids"))


def merge_batch(batch: DataFrame, table_path: str, batch_name: str, replay: bool = False) -> None:
    """Merge one batch of readings into the table at ``table_path`` (idempotent per name).

    ``replay`` is for streaming sinks: a micro-batch replayed after a restart rewrites the folder
    of the same batch of the same query. Otherwise an existing batch folder that this process did
    not write makes the merge fail instead of replacing it."""
    staged = batch.select(*KEY, *KEPT, F.array("reading_id").alias("_ids"))
    folded = _fold(staged, "_ids").select(*KEY, "_w.*", "seen_ids")
    path = f"{table_path}/merged/batch={batch_name}"
    if replay:
        folded.write.mode("overwrite").parquet(path)
    else:
        write_table(folded, path)


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The table: per key the latest version and ``versions`` (distinct reading_ids seen)."""
    merged = spark.read.parquet(f"{table_path}/merged").drop("batch")
    folded = _fold(merged, "seen_ids")
    return folded.select(*KEY, "_w.reading_id", "_w.workload", "_w.delay_minutes", "_w.ingested_at",
                         F.size("seen_ids").cast("bigint").alias("versions"))

