"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import xxhash

from quaycast.llm import components, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    parent = {x: x for x in nodes}
    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in linked:
        parent[max(find(a), find(b))] = min(find(a), find(b))
    return {x: find(x) for x in nodes}


def test_components(spark):
    rng = np.random.default_rng(5)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(400, 470)]
    df = spark.createDataFrame(links + [(1, None), (None, 2)], "x long, y long")
    got = {r.node: r.component for r in components.connected_components(df).collect()}
    real = [(a, b) for a, b in links if a != b]
    assert got == groups_of({x for p in real for x in p}, real)
    assert components.connected_components(df.limit(0)).count() == 0


def test_near_links_lose_no_pair():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    close = base[:1500] ^ (np.uint64(1) << rng.integers(0, 64, 1500).astype(np.uint64))
    ball = base[0] ^ (np.uint64(1) << rng.integers(0, 64, (1200, 5)).astype(np.uint64)).sum(1).astype(np.uint64)
    points = np.unique(np.concatenate([base, close, ball]))
    near = [(int(a), int(b)) for i, a in enumerate(points) for b in points[i + 1:][np.bitwise_count(points[i + 1:] ^ a) <= 2]]
    assert groups_of(map(int, points), simhash.near_links(points, 2)) == groups_of(map(int, points), near)


def test_groups_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(50)]
    texts = [" ".join(rng.choice(words, rng.integers(0, 40))) for _ in range(60)]
    texts += [t.upper() for t in texts[:9]] + [t + " end" for t in texts[9:30]] + [None, "", " \n", "one", "x\u00a0y z"]
    rows = [(i + 10, t, "clash") for i, t in enumerate(texts)] + [(10, texts[0], "clash")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    fps = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fp % 2 ** 64 for r in got} == fps
    near = [(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in got} == groups_of(fps, near)
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
