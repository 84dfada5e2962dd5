"""Binary token-id files: concatenated ids with Elias-Fano coded document boundaries.

A file holds a run of documents in ascending doc_id order:

    magic "EFID", id width in bytes, three zero bytes
    unsigned 64-bit: order of the file, documents, documents without a doc_id (they come first),
                     ids, smallest doc_id (signed)
    boundaries: Elias-Fano sequence of the id count up to and with each document
    doc_ids: Elias-Fano sequence of doc_id minus the smallest
    ids, little-endian; padding: one line feed

An Elias-Fano sequence of n values below u takes about n * (2 + log2(u / n)) bits; sampled positions of
its upper bits give any value without reading the others.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaycast.llm.tables import new_path, table
from quaycast.llm.tokens import encoder, slices, vocabulary

MAGIC = b"EFID"
HEAD = "<4sB3xQQQQq"
HEAD_BYTES = struct.calcsize(HEAD)
#: Every so many values, the position of the value's upper bit is stored.
SELECT_STEP = 256
#: Ids in one file at most, unless a single document has more.
FILE_IDS = 4_000_000


class EliasFano:
    """A non-decreasing sequence of unsigned integers in near-minimal space."""

    HEAD = "<QBQQ"

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, select: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.select = n, low_bits, low, high, select

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        top = int(values[-1]) + 1 if n else 1
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        return (struct.pack(cls.HEAD, n, low_bits, len(low), len(high)) + low.tobytes() + high.tobytes()
                + ones[::SELECT_STEP].astype("<u8").tobytes())

    @classmethod
    def decode(cls, data: bytes, at: int) -> tuple["EliasFano", int]:
        """The sequence that starts at byte ``at`` and the position after it."""
        n, low_bits, n_low, n_high = struct.unpack_from(cls.HEAD, data, at)
        at += struct.calcsize(cls.HEAD)
        low = np.frombuffer(data, np.uint8, n_low, at)
        high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        marks = -(-n // SELECT_STEP)
        select = np.frombuffer(data, "<u8", marks, at + n_low + n_high)
        return cls(n, low_bits, low, high, select), at + n_low + n_high + 8 * marks

    def _lows(self, start: int, count: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(count, np.int64)
        first, last = start * self.low_bits, (start + count) * self.low_bits
        bits = np.unpackbits(self.low[first // 8:-(-last // 8)], bitorder="little")[first % 8:][:last - first]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """The i-th value, read from the nearest stored position on."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        mark, skip = divmod(i, SELECT_STEP)
        at, seen = int(self.select[mark]), 0
        byte = at // 8
        bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")[at % 8:]) + at
        while seen + len(bits) <= skip:
            seen += len(bits)
            byte += 64
            bits = np.flatnonzero(np.unpackbits(self.high[byte:byte + 64], bitorder="little")) + byte * 8
        return ((int(bits[skip - seen]) - i) << self.low_bits) | int(self._lows(i, 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) | self._lows(0, self.n)


def encode_file(order: int, doc_ids: list, ids: list[bytes], width: int) -> bytes:
    """One file's bytes. ``doc_ids`` ascend, nulls first; ``ids`` are little-endian 32-bit."""
    missing = sum(x is None for x in doc_ids)
    known = np.array(doc_ids[missing:], dtype=np.int64)
    least = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(x) // 4 for x in ids], dtype=np.uint64)
    body = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{width}")
    return (struct.pack(HEAD, MAGIC, width, order, len(ids), missing, len(body), least) + EliasFano.encode(ends)
            + EliasFano.encode(known.astype(np.uint64) - np.uint64(least % 2 ** 64)) + body.tobytes())


class IdFile:
    """Random access to the documents of one file."""

    def __init__(self, data: bytes):
        magic, self.width, self.order, self.n_docs, self.missing, self.n_ids, self.least = struct.unpack_from(HEAD, data)
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        self.ends, at = EliasFano.decode(data, HEAD_BYTES)
        self.known, at = EliasFano.decode(data, at)
        self.ids = np.frombuffer(data, f"<u{self.width}", self.n_ids, at)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]

    def doc_ids(self) -> list:
        return [None] * self.missing + (self.known.values() + self.least).tolist()


def write_id_files(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = 0) -> str:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id``, and write id files in
    ascending doc_id order, null doc_ids first; repeated doc_ids follow each other by text hash.

    A null text is empty and leaves the end id alone. Other columns are not read. Files are written
    by Spark's own writer, so any storage that Spark reaches will do and a repeated task leaves
    one copy. Returns ``path``.
    """
    def encode(batches):
        from pyspark import TaskContext

        words, part = encoder(vocabulary_file, keeps_spaces=True), TaskContext.get().partitionId()
        width = 2 if max(words.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        end, number, doc_ids, held, size = np.array([end_id], "<u4").tobytes(), 0, [], [], 0
        for batch in batches:
            names = batch.column(0).to_pylist()
            for start, texts in slices(batch.column(1).to_pylist()):
                for name, ids in zip(names[start:], words.encode(texts)):
                    doc_ids.append(name)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= FILE_IDS:
                        yield pa.RecordBatch.from_pydict({"file": pa.array([encode_file(part << 32 | number, doc_ids, held, width)], pa.binary())})
                        number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield pa.RecordBatch.from_pydict({"file": pa.array([encode_file(part << 32 | number, doc_ids, held, width)], pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("doc_id", "tie")
    files = rows.sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(encode, "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)
    return path


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files under ``path``: ``start`` counts the
    ids of all documents before it, ``ids`` are little-endian unsigned 32-bit."""
    def heads(batches):
        for batch in batches:
            found = [struct.unpack(HEAD, x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"path": batch.column(0), "order": [x[2] for x in found], "n": [x[5] for x in found]})

    def documents(batches):
        for batch in batches:
            for data, base in zip(batch.column(0), batch.column(1).to_pylist()):
                if data.as_buffer().size < HEAD_BYTES:  # written for a partition without documents
                    continue
                file = IdFile(data.as_buffer())
                ends, names = file.ends.values(), file.doc_ids()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                for at in range(0, file.n_docs, 5000):
                    cut = slice(at, at + 5000)
                    ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[cut], ends[cut])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[cut], pa.int64()), pa.array(starts[cut] + base), pa.array((ends - starts)[cut]),
                         pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.format("binaryFile").load(path).where("length > 1")
    sizes = files.select("path", F.substring("content", 1, HEAD_BYTES).alias("head")).mapInArrow(
        heads, "path string, order bigint, n bigint")
    before = Window.orderBy("order").rowsBetween(Window.unboundedPreceding, -1)  # one short row per file
    sizes = sizes.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).select("path", "base")
    return files.join(F.broadcast(sizes), "path").select("content", "base").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def document_id_spans(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token-id files of all documents, read them back, and list where each document lies
    and the checksum of its ids."""
    path = write_id_files(table(spark, root, "documents"), new_path(spark, "ids"),
                          vocabulary("byte_bpe_50k.json", tokenizer_dir))
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
