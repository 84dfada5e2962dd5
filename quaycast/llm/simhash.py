"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen one. By the triangle
inequality two fingerprints within r bits of each other are either on the same side of the split,
or the outer one lies within r bits of it; those are copied to the inner side as well. So each pair
within r bits shares at least one leaf, and leaves are searched apart from each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.components import connected_components
from quaycast.llm.tables import save_table, table

#: Fingerprints drawn to place the vantage points of the shared tree. Every fingerprint is indexed.
SAMPLE_FINGERPRINTS = 200_000
#: Fingerprints that a leaf of the shared tree should hold, and those that are compared directly.
SHARD_SIZE, LEAF_SIZE = 20_000, 1_000
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash over word shingles (repeats included) of a UTF-8 text with A-Z lower-cased. Fewer
    words than a shingle has make one shingle; no words, or a null text, give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    n = len(words) - k + 1
    starts, ends = starts[:n].tolist(), ends[k - 1:].tolist()
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) per row of ``docs``; fp holds the fingerprint's bits as a signed 64-bit integer."""
    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fp long")


class VantageTree:
    """Splits of a vantage-point tree; ``route`` sends fingerprints to its leaves."""

    def __init__(self, points: np.ndarray, leaf_size: float, reach: int, seed: int = 7):
        self.reach, self.nodes, self.leaves = reach, [], 0
        self._rng = np.random.default_rng(seed)
        self.root = self._build(points, leaf_size)

    def _build(self, points: np.ndarray, leaf_size: float) -> int:
        split = self._split(points) if len(points) > leaf_size else None
        if split is None:
            self.leaves += 1
            return -self.leaves
        vantage, radius, away = split
        at = len(self.nodes)
        self.nodes.append(None)
        inner = self._build(points[away <= radius + self.reach], leaf_size)
        outer = self._build(points[away > radius], leaf_size)
        self.nodes[at] = (vantage, radius, inner, outer)
        return at

    def _split(self, points: np.ndarray):
        """The vantage point and radius that leave the smallest larger side, copies included."""
        best, kept = 0.85 * len(points), None
        for vantage in self._rng.choice(points, min(8, len(points)), replace=False):
            away = np.bitwise_count(points ^ vantage)
            below = np.cumsum(np.bincount(away, minlength=65 + self.reach))
            larger = np.maximum(below[self.reach:], len(points) - below[:len(below) - self.reach])
            radius = int(larger.argmin())
            if larger[radius] < best:
                best, kept = larger[radius], (vantage, radius, away)
        return kept

    def route(self, points: np.ndarray):
        """(leaf, positions in ``points``) for every leaf that some point belongs to."""
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            at, held = stack.pop()
            if not len(held):
                continue
            if at < 0:
                yield -at - 1, held
                continue
            vantage, radius, inner, outer = self.nodes[at]
            away = np.bitwise_count(points[held] ^ vantage)
            stack += [(inner, held[away <= radius + self.reach]), (outer, held[away > radius])]


def near_links(points: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Links that connect exactly those distinct fingerprints which chains of steps of at most ``reach``
    bits connect within ``points``: for each group, from its members to one of them."""
    links = []
    tree = VantageTree(points, LEAF_SIZE, reach)
    for _, held in tree.route(points):
        rest = points[held]
        while len(rest) > 1:
            first, rest = rest[0], rest[1:]
            todo = [first]
            while todo and len(rest):
                near = np.bitwise_count(rest ^ todo.pop()) <= reach
                if near.any():
                    found = rest[near]
                    rest = rest[~near]
                    todo.extend(found)
                    links.extend((int(first), int(x)) for x in found)
    return links


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits, directly or
    through others.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, fp (signed) and
    component_id, the smallest doc_id of the group, for every row, repeated ones too. Texts without
    words, null ones too, have fingerprint 0 and are grouped by it. A null doc_id gets a group id
    only through others. Equal fingerprints are counted once, so groups of copies cost one entry.
    """
    spark = docs.sparkSession
    marked = save_table(fingerprints(docs, shingle), "fingerprints")
    distinct = save_table(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    n = distinct.count()
    sample = distinct.select("fp").sample(min(1.0, SAMPLE_FINGERPRINTS / max(n, 1)), seed=7)
    drawn = np.array([r.fp for r in sample.toLocalIterator()], np.int64).view(np.uint64)
    shard = min(SHARD_SIZE, max(LEAF_SIZE, n // 64))
    tree = VantageTree(drawn, max(32.0, shard * len(drawn) / max(n, 1)), max_bits)

    def route(batches):
        for batch in batches:
            points = np.asarray(batch.column(0)).view(np.uint64)
            for leaf, held in tree.route(points):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), leaf)), pa.array(points[held].view(np.int64))], ["leaf", "fp"])

    def search(group: pa.Table) -> pa.Table:
        points = np.unique(group.column("fp").to_numpy()).view(np.uint64)
        links = np.array(near_links(points, max_bits), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    links = distinct.select("fp").mapInArrow(route, "leaf long, fp long").groupBy("leaf").applyInArrow(search, "a long, b long")
    groups = save_table(connected_components(links), "fingerprint-groups")
    named = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(least, "component").select("fp", "component_id"), "fp")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, root, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
