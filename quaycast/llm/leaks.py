"""Benchmark passages in documents, found under edits.

The CGK walk embeds a word sequence so that a small edit distance becomes a small Hamming distance: it
copies symbols, and moves on after each by a random bit that depends on the step and the symbol. Equal
samples of positions of the embedded sequences then make a window and a benchmark item candidates,
and the exact edit distance decides.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.tables import table

MIN_SIMILARITY = 0.8
#: Walks, samples per walk and positions per sample: see `recall` in the tests for what they reach.
WALKS, SAMPLES, POSITIONS = 6, 10, 3
#: Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000
_WORD = re.compile(r"\w+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def edit_distance(a: list, b: list) -> int:
    """Word edit distance, one bit operation per word of ``b`` for all of ``a``."""
    if not a:
        return len(b)
    at: dict = {}
    for i, x in enumerate(a):
        at[x] = at.get(x, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, score = full, 0, len(a)
    for y in b:
        same = at.get(y, 0)
        flat = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(flat | up) & full, up & flat
        score += bool(rise & top) - bool(fall & top)
        rise = (rise << 1 | 1) & full
        up, down = (fall << 1 & full) | ~((same | down) | rise) & full, rise & (same | down)
    return score


def allowed_edits(n: int, similarity: float = MIN_SIMILARITY) -> int:
    return int((1 - similarity) * n + 1e-9)


def walk(windows: np.ndarray, seed: int) -> np.ndarray:
    """CGK embedding of rows of word numbers, padded with -2, into rows three times as wide."""
    n, width = windows.shape
    padded = np.concatenate([windows, np.full((n, 1), -2, windows.dtype)], axis=1)
    coins = np.random.default_rng(seed).integers(0, 2 ** 63, 3 * width, np.int64).astype(np.uint64)
    at, rows, out = np.zeros(n, np.int64), np.arange(n), np.empty((n, 3 * width), np.int32)
    for step in range(3 * width):
        symbols = padded[rows, at]
        out[:, step] = symbols
        mixed = (symbols.astype(np.uint64) + coins[step]) * _MIX
        at = np.minimum(at + (mixed >> np.uint64(63)).astype(np.int64), width)
    return out


def sample_keys(windows: np.ndarray) -> np.ndarray:
    """One hash per window and sample of embedded positions."""
    keys = np.empty((len(windows), WALKS * SAMPLES), np.uint64)
    for w in range(WALKS):
        path = walk(windows, w)
        places = np.random.default_rng(1000 + w).integers(0, 2 * windows.shape[1], (SAMPLES, POSITIONS))
        for s, chosen in enumerate(places):
            key = np.full(len(windows), w * SAMPLES + s + 1, np.uint64)
            for place in chosen:
                key = (key ^ path[:, place].astype(np.uint64)) * _MIX
                key ^= key >> np.uint64(29)
            keys[:, w * SAMPLES + s] = key
    return keys


@dataclass
class Passages:
    """Benchmark items prepared for search; built once and sent to every task, bounded by BLOCK_CHARS."""

    items: list  # (item_id, text)
    numbers: dict = field(default_factory=dict)

    def __post_init__(self):
        self.words = [words_of(text) for _, text in self.items]
        for words in self.words:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers))
        self.coded = [np.array([self.numbers[w] for w in words], np.int32) for words in self.words]
        # Few edits leave some run of words whole; the shortest such run over all items is what we look for.
        runs = [-(-(len(w) - allowed_edits(len(w))) // (allowed_edits(len(w)) + 1)) for w in self.words if w]
        self.run = max(1, min([3, *runs]))
        # An edit changes at most `run` runs of an item; a match within the allowed edits keeps the others.
        self.least = np.array([max(1, len(w) - self.run + 1 - self.run * allowed_edits(len(w))) for w in self.words], np.int64)
        grams, owners, offsets = [], [], []
        for i, coded in enumerate(self.coded):
            hashes = self.grams(coded)
            grams.append(hashes)
            owners.append(np.full(len(hashes), i))
            offsets.append(np.arange(len(hashes)))
        grams = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.sorted = grams[order]
        self.owner = np.concatenate(owners)[order] if len(order) else order
        self.offset = np.concatenate(offsets)[order] if len(order) else order
        self.keys = {}
        for i, coded in enumerate(self.coded):
            if len(coded):
                self.keys[i] = sample_keys(coded[None, :])[0]

    def grams(self, coded: np.ndarray) -> np.ndarray:
        """Hash of each run of words; runs with a word that no item has never match."""
        n = len(coded) - self.run + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        out = np.zeros(n, np.uint64)
        for k in range(self.run):
            out = (out ^ coded[k:k + n].astype(np.uint64)) * _MIX
            out ^= out >> np.uint64(31)
        return out

    def search(self, text: str | None):
        """(item, first word, words, edits) for each item that the text holds: its closest window."""
        words = words_of(text)
        get = self.numbers.get
        coded = np.fromiter((get(w, -1) for w in words), np.int32, len(words))
        if len(coded) < self.run or not len(self.sorted):
            return
        known = np.flatnonzero(np.convolve(coded >= 0, np.ones(self.run, np.int64), "valid") == self.run)
        if not len(known):
            return
        hashes = self.grams(coded)[known]
        low, high = np.searchsorted(self.sorted, hashes), np.searchsorted(self.sorted, hashes, "right")
        counts = high - low
        at = np.repeat(known, counts)
        if not len(at):
            return
        slots = np.repeat(low, counts) + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        owner = self.owner[slots]
        likely = np.bincount(owner, minlength=len(self.items)) >= self.least
        for item in np.unique(owner[likely[owner]]):
            target, mine = self.coded[item], owner == item
            n, best = len(target), None
            shared = np.unique(at[mine])
            starts = np.unique(np.maximum(at[mine] - self.offset[slots[mine]], 0))
            slack = allowed_edits(n)
            around = np.searchsorted(shared, starts + n + slack) - np.searchsorted(shared, starts - slack)
            starts = starts[around >= self.least[item]]
            for chunk in range(0, len(starts), 4096):
                first = starts[chunk:chunk + 4096]
                reach = first[:, None] + np.arange(n)
                windows = np.where(reach < len(coded), coded[np.minimum(reach, len(coded) - 1)], -3)
                hits = (sample_keys(windows) == self.keys[item]).any(axis=1)
                for start in first[hits]:
                    for edits, begin, size in self._closest(coded, int(start), target):
                        if edits <= allowed_edits(max(n, size)) and (best is None or (edits, begin) < best[:2]):
                            best = (edits, begin, size)
            if best:
                yield int(item), best[1], best[2], best[0]

    def _closest(self, coded: np.ndarray, start: int, target: np.ndarray):
        """Edit distances of windows near ``start``: an item may have gained or lost words."""
        n, goal = len(target), target.tolist()
        slack = allowed_edits(n)
        exact = coded[start:start + n].tolist()
        yield edit_distance(goal, exact), start, len(exact)
        if exact != goal:
            for size in range(max(1, n - slack), n + slack + 1):
                window = coded[start:start + size].tolist()
                if len(window) == size:
                    yield edit_distance(goal, window), start, size


def _blocks(benchmark: DataFrame):
    """Items in blocks of bounded text length, streamed from the cluster one partition at a time."""
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").dropDuplicates().toLocalIterator():
        held.append((row.item_id, row.text))
        size += len(row.text)
        if size > BLOCK_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a ``benchmark`` item (item_id, text) with a word edit similarity of 0.8 or more.

    Both sides are compared as lower-case words without punctuation. ``docs`` has doc_id and text. Returns one row
    per row of ``docs`` and item found in it: doc_id, item_id, first_word, n_words, edits, similarity of the
    closest window. Null texts and items without words match nothing; other columns are ignored. A
    benchmark of any size is searched in blocks, one pass over the documents each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long, similarity double"
    names = [x.split()[0] for x in schema.split(", ")]
    found = None
    for items in _blocks(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")):
        held = docs.sparkSession.sparkContext.broadcast(Passages(items))

        def search(batches, held=held):
            passages = held.value
            for batch in batches:
                rows = [(doc_id.as_py(), passages.items[item][0], first, n, edits, 1 - edits / max(n, len(passages.words[item])))
                        for doc_id, text in zip(batch.column(0), batch.column(1))
                        for item, first, n, edits in passages.search(text.as_py())]
                if rows:
                    types = [pa.int64()] * 5 + [pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

        part = docs.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
