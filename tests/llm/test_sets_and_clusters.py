"""Near-duplicate sets, centroid clusters and dialogue repair against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from quaycast.llm.clusters import CentroidTree, cluster_vectors
from quaycast.llm.dialogue import cheapest_edits, repair_conversations
from quaycast.llm import minhash
from quaycast.llm.minhash import near_duplicate_sets, similarity, sketch


def shingles(text, k=3):
    words = (text or "").lower().split()
    return {" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))} if words else set()


def classes(texts, percent=85):
    sets, at = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            lo, hi = sorted((at[i], at[j]))
            at = [lo if x == hi else x for x in at]
    return at, [len(s) for s in sets]


def test_near_duplicate_sets_against_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  ", "one", "One", "one two", "a b c", "A b c", "a b d"]
    for size in (12, 40, 150, 600):
        base = rng.choices(vocabulary, k=size)
        for _ in range(40):  # copies with a few words changed, some just inside and some outside the limit
            words = list(base)
            for at in rng.sample(range(size), rng.randint(0, max(1, size // 30))):
                words[at] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [" ".join(rng.choices(vocabulary, k=50)) for _ in range(60)] + ["x " * 30000]
    rows = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, node string").repartition(5)
    found = {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in near_duplicate_sets(rows).collect()}
    want, sizes = classes(texts)
    assert found == {i: (want[i], sizes[i]) for i in range(len(texts))}


def test_large_groups_of_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng, compared, likely = random.Random(8), [], minhash._likely

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return likely(pairs, *rest)

    monkeypatch.setattr(minhash, "_likely", counted)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(400):  # many copies are too far from most others, though all are close to the first text
        words = list(base)
        for at in rng.sample(range(150), rng.randint(1, 9)):
            words[at] = f"new{i}x{at}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_sets(rows).collect()}
    assert found == dict(enumerate(classes(texts)[0]))
    assert sum(compared) < 20 * len(texts)


def test_near_duplicate_sets_of_odd_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_sets(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, None), (3, None)], schema)
    found = sorted(map(str, (tuple(r) for r in near_duplicate_sets(rows).collect())))
    assert found == sorted(map(str, [(7, 2, 7), (7, 2, 7), (None, 2, 7), (None, 0, None), (3, 0, 3)]))


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (5, 60, 3000):
        close = []
        for _ in range(60):
            pool = rng.integers(0, 2**63, 2 * size, dtype=np.uint64)
            a, b = np.unique(pool[:size]), np.unique(pool[size // 5:size + size // 5])
            close.append(similarity(sketch(a), sketch(b)))
        true = (size - size // 5) / (size + size // 5)
        assert abs(np.mean(close) - true) < 0.05


def test_nearest_centroids_against_all_distances():
    rng = np.random.default_rng(1)
    for k in (1, 3, 5, 40):
        centroids = rng.integers(-3, 4, (k, 4))  # few values, so that ties and equal centroids occur
        x = rng.integers(-5, 6, (2000, 4))
        away = ((x[:, None] - centroids) ** 2).sum(2)
        who, best = CentroidTree(centroids).nearest(x)
        assert (who == away.argmin(1)).all() and (best == away.min(1)).all()


def test_clusters_against_plain_rounds(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(v) for v in rng.normal(size=3).astype("f4")]) for i in range(300)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 2.0]), (904, [1.0, float("inf"), 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, x int").repartition(4)
    got = {r["vec_id"]: r for r in cluster_vectors(table, k=6, dims=3).collect()}
    x = np.floor(np.array([v for _, v in rows], np.float64) * 256).astype(int)
    start = sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:6]
    centroids = x[start]
    for turn in range(6):
        away = ((x[:, None] - centroids) ** 2).sum(2)
        who = away.argmin(1)
        if turn < 5:
            centroids = np.array([x[who == c].sum(0) // (who == c).sum() if (who == c).any() else centroids[c] for c in range(6)])
    assert set(got) == set(range(300))
    for i in range(300):
        r = got[i]
        assert (r["cluster"], r["distance"]) == (who[i], away[i].min())
        assert r["cluster_inertia"] == away.min(1)[who == who[i]].sum() and r["inertia"] == away.min(1).sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[who[i]])).encode()).hexdigest()
    assert cluster_vectors(table.where("vec_id > 899"), k=6, dims=3).count() == 0


def every_repair(turns, limit):
    """All (cost, audit) of repairs with at most ``limit`` inserts, by plain recursion."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}

    def walk(at, last, inserts):
        if at == len(turns) and last in ("", "a"):
            yield 0, ""
        steps = [(2, "I", at, role, inserts - 1) for role in "ua"] if inserts else []
        if at < len(turns):
            initial, gone, broken = turns[at]
            steps.append((3, "D", at + 1, None, inserts))
            if not gone:
                steps += [(2 + broken, "R", at + 1, role, inserts) for role in "ua"] + [(int(broken), "K", at + 1, initial, inserts)]
        for cost, letter, to, role, left in steps:
            if role is None or role in after[last]:
                for more, rest in walk(to, last if role is None else role, left):
                    yield cost + more, letter + rest

    return min(walk(0, "", limit))


def test_cheapest_edits_against_all_repairs():
    rng = random.Random(4)
    for _ in range(300):
        turns = [(rng.choice("suau "), rng.random() < 0.2, False) for _ in range(rng.randint(0, 5))]
        turns = [(i, gone, not gone and rng.random() < 0.3) for i, gone, _ in turns]
        assert cheapest_edits(turns) == every_repair(turns, 4), turns


def test_long_conversations_are_repaired_in_linear_steps():
    assert cheapest_edits([("u", False, False)] * 4001)[0] == 4002


def test_repaired_conversations(spark):
    rows = [  # made up for the test
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello"),
        (2, 1, "assistant", "Yes."), (2, 2, "assistant", "Yes."), (2, 3, "user", " "),
        (3, None, None, None), (None, 1, "user", "Hi!"), (None, 2, "assistant", "Ho!"), (4, 2, None, "No role.")]
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert [got[1][c] for c in ("gaps", "truncated", "illegal", "cost", "audit")] == [2, 1, 0, 1, "KKK"]
    assert got[1]["repaired_sha256"] == digest("system:Be kind.\nuser:Hi.\nassistant:Hello")
    assert [got[2][c] for c in ("blank", "duplicate", "illegal", "cost", "audit")] == [1, 1, 1, 8, "IKDD"]
    assert got[2]["repaired_sha256"] == digest("user:\nassistant:Yes.")
    assert tuple(got[3])[1:] == (0, 0, 0, 0, 0, 0, "", digest(""))
    assert got[None]["cost"] == 0 and got[None]["audit"] == "KK"
    assert (got[4]["cost"], got[4]["audit"]) == (3, "D")


@pytest.mark.parametrize("schema", ["conv_id long, turn long, role string, text string"])
def test_no_conversations(spark, schema):
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0
