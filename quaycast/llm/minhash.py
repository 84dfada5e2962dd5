"""Near-duplicate documents by the Jaccard similarity of their word shingles, searched with HyperMinHash sketches.

A sketch has a fixed number of buckets. Every shingle falls into one, and a bucket keeps the smallest hash it got,
stored as the count of its leading zeros and a few bits after them: 16 bits instead of 64. Two documents agree in a
bucket about as often as their sets overlap. Documents that agree in a whole band of buckets meet, their sketches
estimate the similarity, and what remains is confirmed on the full shingle sets.

Each band's documents are first compared with the most typical one of them. Those that this leaves apart can only be linked
with others that share one of a few shingles, so large groups of near copies are never compared pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaycast.llm.components import connected_components
from quaycast.llm.tables import save_table, table
from quaycast.operators.joins import sized

BUCKETS, BAND, MANTISSA_BITS = 64, 4, 10
#: Chance that two different minima store the same 16 bits: equal leading zeros (1/3) and equal mantissas.
COLLISION = 1 / (3 * 2 ** MANTISSA_BITS)
#: The estimate may fall short of the similarity asked for by this much; over five standard deviations at 0.85.
SLACK = 0.25
#: Members besides the hub that stand for what most of its group has in common.
TYPICAL = 4


def shingle_set(text: bytes | None, shingle: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a UTF-8 text with A-Z lower-cased. Fewer words than a
    shingle has make one shingle; no words, or a null text, give none."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in spans), np.uint64, len(words) - k + 1))


def _mixed(hashes: np.ndarray, turn: int) -> np.ndarray:
    x = hashes ^ np.uint64(0x9E3779B97F4A7C15 * (turn + 1) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Compressed registers (uint16) of a non-empty set. Buckets that a small set leaves empty are filled by dealing its
    shingles out again with new hashes, so each bucket agrees with the other set's as often as the sets overlap."""
    least, empty = np.full(BUCKETS, np.iinfo(np.uint64).max), np.ones(BUCKETS, bool)
    for turn in range(2 * BUCKETS):
        mixed = _mixed(hashes, turn)
        if turn < BUCKETS:
            bucket, value = (mixed % np.uint64(BUCKETS)).astype(np.int64), mixed // np.uint64(BUCKETS)
            open_ = empty[bucket]
            np.minimum.at(least, bucket[open_], value[open_])
            empty[bucket] = False
        elif empty[turn - BUCKETS]:
            least[turn - BUCKETS] = mixed.min()
            empty[turn - BUCKETS] = False
        if not empty.any():
            break
    mantissa, exponent = np.frexp(least.astype(np.float64))
    bits = ((2 * mantissa - 1) * 2 ** MANTISSA_BITS).astype(np.int64)
    return ((np.clip(64 - exponent, 0, 63) << MANTISSA_BITS) | bits).astype("<u2")


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches (row by row), corrected for registers that agree by chance."""
    return np.maximum(((a == b).mean(-1) - COLLISION) / (1 - COLLISION), 0)


def sketches(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, ``mark`` (hash of the text), n_shingles, ``node`` (digest of the shingle set, NULL without
    words) and ``bands``, which hold the registers of the sketch."""
    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                hashes = shingle_set(text.as_py(), shingle)
                if len(hashes):
                    rows.append((doc_id, mark, len(hashes), np.int64(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).view(np.int64)),
                                 sketch(hashes).view("<i8")))
                else:
                    rows.append((doc_id, mark, 0, None, None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "mark", "n_shingles", "node", "bands"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("binary")).alias("mark"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, mark long, n_shingles long, node long, bands array<long>")


def _full_sets(docs: DataFrame, marks: DataFrame, shingle: int) -> DataFrame:
    """(node, shingles) of the texts that ``marks`` (node, mark) names, each once."""
    def run(batches):
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    texts = docs.select(F.col("text").cast("binary").alias("text")).withColumn("mark", F.xxhash64("text"))
    return texts.join(sized(marks), "mark").dropDuplicates(["node"]).select("node", "text").mapInArrow(run, "node long, shingles array<long>")


def _likely(pairs: DataFrame, registers: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose sketches estimate a similarity of ``least`` or more."""
    def run(batches):
        for batch in batches:
            a, b = (batch.column(c).flatten().to_numpy().view("<u2").reshape(-1, BUCKETS) for c in ("ra", "rb"))
            keep = pa.array(similarity(a, b) >= least)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    sides = [registers.select(F.col("node").alias(s), F.col("bands").alias(f"r{s}")) for s in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "ra", "rb").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets have at least ``percent`` percent of their union in common."""
    sides = [sets.select(F.col("node").alias(s), F.col("shingles").alias(f"s{s}")) for s in "ab"]
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.select("a", "b").join(sides[0], "a").join(sides[1], "b").where(
        100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b")


def _hubs(members: DataFrame) -> DataFrame:
    """(band, hub): the member of each band that meets most others in all of its bands."""
    return members.groupBy("band").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _apart_from_hub(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """``compared`` (node, hub) with each node's component and whether it is ``apart`` from the hub's."""
    main = groups.select(F.col("node").alias("hub"), F.col("component").alias("main"))
    return _labelled(compared, groups).join(main, "hub", "left").withColumn("apart", F.col("component") != F.coalesce("main", "hub")).drop("main")


def _left_apart(compared: DataFrame, typical: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be linked, among the nodes ``compared`` (node, hub) with the same hub.

    Sets are put in one order per hub, shingles that its ``typical`` (hub, member) nodes lack first. Linked sets share one of
    the first shingles of both, and from the first one they share, enough of both must be left. Near copies have little in
    common besides what is typical, so few pairs pass."""
    named = _apart_from_hub(compared, groups)
    mixed = named.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("hub")
    cores = typical.join(mixed, "hub").join(sets.withColumnRenamed("node", "member"), "member").groupBy("hub").agg(
        F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("core"))  # of at most TYPICAL + 1 sets
    full = named.join(sets, "node").join(cores, "hub")
    first = f"slice(concat(array_except(shingles, core), array_intersect(shingles, core)), 1, int(size(shingles) * {100 - percent} div 100) + 1)"
    rows = save_table(full.select("node", "component", "apart", F.size("shingles").alias("size"), "hub",
                                  F.posexplode(F.expr(first)).alias("at", "shingle")), "first-shingles")
    a, b = (rows.select("hub", "shingle", "apart", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "size", "at")]) for s in "ab")
    enough = f"{100 + percent} * least(size_a - at_a, size_b - at_b) >= {percent} * (size_a + size_b)"
    pairs = a.where("apart").drop("apart").join(b.drop("apart"), ["hub", "shingle"]).where(f"component_a != component_b and {enough}")
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def near_duplicate_sets(docs: DataFrame, shingle: int = 3, percent: int = 85) -> DataFrame:
    """Group documents that share at least ``percent`` percent of their distinct word shingles, directly or through
    others.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, n_shingles and component_id, the smallest
    doc_id of the group, for every row, repeated ones too. Texts without words, null ones too, are linked with nothing.
    A null doc_id gets a group id only through others.

    Equal sets are one node. Every member of a band is compared with the band's most typical one, then what that leaves apart
    with the next typical ones and that of the rest. Pairs that are still apart are compared if their first shingles allow a link, so
    that none is lost.
    """
    marked = save_table(sketches(docs, shingle), "shingle-sketches")
    nodes = save_table(marked.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min("mark").alias("mark"), F.any_value("bands").alias("bands")), "shingle-sets")
    members = nodes.select("node", F.posexplode("bands")).select(F.xxhash64("pos", "col").alias("band"), "node")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = save_table(members.join(shared, "band"), "shingle-bands")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = members.select("band", "node").join(weights, "node")
    sets = save_table(_full_sets(docs, nodes.join(weights, "node", "left_semi").select("node", "mark"), shingle), "shingle-candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        return save_table(_confirmed(_likely(pairs, nodes, percent / 100 - SLACK), sets, percent), "shingle-links")

    compared = save_table(members.join(_hubs(members), "band").where("node != hub").select("node", "hub", "weight").distinct(), "shingle-hubs")
    ranked = compared.withColumn("rank", F.row_number().over(Window.partitionBy("hub").orderBy(F.desc("weight"), "node")))
    typical = save_table(ranked.where(F.col("rank") <= TYPICAL).select("hub", F.col("node").alias("member")).union(
        compared.select("hub", F.col("hub").alias("member")).distinct()), "typical-sets")
    compared = compared.select("node", "hub")
    links = linked(compared.toDF("a", "b"))
    groups = connected_components(links)

    others = _apart_from_hub(compared, groups).where("apart").join(typical, "hub").where("node != member and hub != member").select("node", "member")
    named = _labelled(members, groups)
    rest = named.join(named.groupBy("band").agg(F.max_by("component", F.struct("weight", "node")).alias("main")), "band").where("component != main")
    second = rest.join(_hubs(rest), "band").where("node != hub").select("node", "hub")
    links = links.union(linked(others.union(second).distinct().toDF("a", "b")))
    groups = connected_components(links)
    links = links.union(linked(_left_apart(compared, typical, groups, sets, percent)))
    groups = connected_components(links)

    named = _labelled(nodes.select("node", "least"), groups)
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = named.join(smallest, "component").select("node", "component_id")
    return marked.select("doc_id", "n_shingles", "node").join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_sets(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicate_sets(table(spark, root, "documents")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
