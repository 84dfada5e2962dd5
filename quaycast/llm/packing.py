"""Shortest-pack-first packing of tokenized documents into sequences of fixed length.

The plan is made over the histogram of piece lengths alone, so its size depends on the sequence length
and not on the corpus; pieces find their place in it by their rank among pieces of their length.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaycast.llm.tables import save_table, table
from quaycast.llm.tokens import encoder, slices, vocabulary
from quaycast.operators.joins import sized

#: Words whose ids a worker keeps; packing needs little other memory.
CACHED_WORDS = 1_000_000
PLAN_SCHEMA = "length int, first long, last long, cut int, part int, sequence long, offset int"


def pack_histogram(counts: dict[int, int], capacity: int) -> list[tuple]:
    """Place ``counts`` pieces of each length into as few sequences of ``capacity`` as hold them all.

    Lengths go longest first, each into the sequences filled least so far. Where a piece doesn't
    fit even there, it is cut: one part fills the sequence, the other is placed later with the
    pieces of its own length. Only the last sequences can stay short.

    Returns rows (length, first, last, cut, part, sequence, offset): of the pieces of ``length``
    with rank first..last, the ``part`` ids from ``cut`` on go to sequence number ``sequence`` plus
    the distance from ``first``, at ``offset``.
    """
    total = sum(length * n for length, n in counts.items())
    packs = [(0, 0, -(-total // capacity))] if total else []  # filled so far, first sequence, how many
    # By length: runs of (original length, first rank, how many, ids cut off before).
    waiting = {length: [(length, 0, n, 0)] for length, n in counts.items() if n}
    plan = []
    for length in range(capacity, 0, -1):
        runs = waiting.pop(length, [])
        while runs:
            origin, first, n, cut = runs.pop()
            filled, sequence, m = heapq.heappop(packs)
            k, part = min(n, m), min(length, capacity - filled)
            plan.append((origin, first, first + k - 1, cut, part, sequence, filled))
            if part < length:
                waiting.setdefault(length - part, []).append((origin, first, k, cut + part))
            if n > k:
                runs.append((origin, first + k, n - k, cut))
            if m > k:
                heapq.heappush(packs, (filled, sequence + k, m - k))
            if filled + part < capacity:
                heapq.heappush(packs, (filled + part, sequence, k))
    return plan


def tokenize_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, task, rank): every document's ids with the end id,
    cut after each ``capacity`` ids; ``rank`` counts the task's earlier pieces of that length."""
    def pieces(batches):
        from pyspark import TaskContext

        words, task = encoder(vocabulary_file, keeps_spaces=False, parts=CACHED_WORDS), TaskContext.get().partitionId()
        end, seen, step = np.array([end_id], "<u4").tobytes(), [0] * (capacity + 1), 4 * capacity
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "task", "rank"]
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for begin, texts in slices(batch.column(1).to_pylist()):
                rows = []
                for doc_id, ids in zip(doc_ids[begin:], words.encode(texts)):
                    ids += end
                    for at in range(0, len(ids), step):
                        piece = ids[at:at + step]
                        length = len(piece) // 4
                        rows.append((doc_id, at // 4, length, piece, len(ids) // 4, task, seen[length]))
                        seen[length] += 1
                types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pieces, "doc_id long, start long, length int, ids binary, doc_tokens long, task int, rank long")


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack every whole text of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of the document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (in the sequence, without
    gaps). A null text is empty and gives its end id alone. Repeated rows are packed each; other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    made = save_table(tokenize_pieces(docs, vocabulary_file, capacity, end_id), "pieces")
    counts = made.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = save_table(counts.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "ranks")
    histogram = {r.length: r.n for r in base.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(pack_histogram(histogram, capacity), PLAN_SCHEMA)
    ranked = made.join(sized(base.drop("n")), ["length", "task"]).withColumn("place", F.col("rank") + F.col("base"))
    placed = ranked.join(F.broadcast(plan), "length").where("place between first and last")  # plan size depends on capacity alone
    return placed.select(
        "doc_id", (F.col("start") + F.col("cut")).alias("start"), F.col("part").cast("long").alias("length"),
        F.expr("substring(ids, 4 * cut + 1, 4 * part)").alias("ids"), "doc_tokens",
        (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), F.col("offset").cast("long").alias("offset"))


def packed_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents and list each piece's place and the checksum of its ids."""
    pieces = pack_documents(table(spark, root, "documents"), vocabulary("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
