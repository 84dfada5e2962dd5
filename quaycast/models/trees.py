"""Boosted regression trees over a bounded sample of rows: growing, flat storage and vectorized scoring.

Each model is grown by one task on its own sample, so Spark fits many models side by side; everything that
covers all rows (validation curves, spreads, scores) runs over the trees as a distributed pass.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Columns of a table of trees. Tree 0 is a single leaf holding the start value; round k adds tree k.
TREE_SCHEMA = ("model string, tree int, node int, feature int, threshold float, left int, value double, "
               "gain double, n bigint")


class Forest:
    """All trees of one model. A split sends ``x <= threshold`` to the node ``left`` and the rest to the node after it.

    Each tree's leaves are numbered from the left, as bits of a mask. A split whose condition fails rules out all
    leaves on its left; the leaf of a row is the first one that no split ruled out. Splits of all trees share few
    thresholds per feature, so a feature is first replaced by the number of thresholds below it. What all splits of a tree on one
    feature rule out is then a single lookup by that number."""

    def __init__(self, nodes: list):
        trees: dict[int, dict] = {}
        for r in nodes:
            trees.setdefault(r["tree"], {})[r["node"]] = r
        cuts: dict[int, set] = {}
        for r in nodes:
            if r["feature"] >= 0:
                cuts.setdefault(r["feature"], set()).add(np.float32(r["threshold"]))
        self.cuts = {feature: np.array(sorted(found), np.float32) for feature, found in cuts.items()}
        self.trees = [self._masks(trees[k]) for k in sorted(trees)]

    def _masks(self, tree: dict):
        """(lookups, leaf values): a lookup is (feature, word, bits of the leaves ruled out in that word per number of
        thresholds below the feature)."""
        lookups, leaves = {}, []

        def visit(node: int) -> None:
            r = tree[node]
            if r["feature"] < 0:
                leaves.append(r["value"])
                return
            first, cuts = len(leaves), self.cuts[r["feature"]]
            visit(r["left"])
            for word in range(first // 63, (len(leaves) - 1) // 63 + 1):
                bits = sum(1 << (i - 63 * word) for i in range(max(first, 63 * word), min(len(leaves), 63 * word + 63)))
                table = lookups.setdefault((r["feature"], word), np.zeros(len(cuts) + 1, np.int64))
                table[np.searchsorted(cuts, np.float32(r["threshold"])) + 1:] |= bits
            visit(r["left"] + 1)

        visit(0)
        return [(*at, table) for at, table in lookups.items()], np.array(leaves)

    def values(self, x: np.ndarray, rounds: int | None = None) -> np.ndarray:
        """Value of every tree up to ``rounds`` (row, tree) for features ``x`` (row, feature), none of them NaN."""
        trees = self.trees if rounds is None else self.trees[:rounds + 1]
        columns = np.ascontiguousarray(x.T)
        below = {feature: np.searchsorted(cuts, columns[feature]) for feature, cuts in self.cuts.items()}
        out, found = np.empty((len(x), len(trees))), np.empty(len(x), np.int64)
        for k, (lookups, leaves) in enumerate(trees):
            gone = np.zeros(((len(leaves) - 1) // 63 + 1, len(x)), np.int64)
            for feature, word, table in lookups:
                np.take(table, below[feature], out=found, mode="clip")
                gone[word] |= found
            # The number of trailing ones; a word without a free leaf passes the row on to the next.
            at = np.bitwise_count(gone[0] & ~(gone[0] + 1)).astype(np.int64)
            for word in range(1, len(gone)):
                at += np.where(at == 63 * word, np.bitwise_count(gone[word] & ~(gone[word] + 1)), 0)
            out[:, k] = leaves[at]
        return out


def _packed(slope: np.ndarray):
    """Slopes as whole numbers on top of a large unit per row, so that one exact sum holds both the number of
    rows and the total slope. Returns (packed, unit, scale)."""
    size = int(len(slope)).bit_length()
    scale = 2.0 ** max(52 - 2 * size, 8) / max(float(np.abs(slope).max()), 1e-300)
    unit = 2.0 ** (size + max(52 - 2 * size, 8) + 1)
    return np.rint(slope * scale) + unit, unit, scale


def _histogram(codes, rows, packed, size):
    return np.bincount(codes[rows].ravel(), np.repeat(packed[rows], codes.shape[1]), size)


def _best_split(hist, bins, unit, scale, least):
    """(gain, feature, bin) of the split that lowers the squared error of the slopes most."""
    total = hist.reshape(-1, bins).cumsum(1)
    n = np.rint(total / unit)
    s = (total - n * unit) / scale
    all_n, all_s = n[:, -1:], s[:, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = s ** 2 / n + (all_s - s) ** 2 / (all_n - n) - all_s ** 2 / all_n
    gain = np.where((n >= least) & (all_n - n >= least), gain, -np.inf)
    at = int(gain.argmax())
    return float(gain.flat[at]), at // bins, at % bins


def grow_tree(codes, bins, slope, rows, max_leaves, least):
    """Grow one tree leaf by leaf, best gain first. Returns its nodes as [feature, bin, left, gain, rows]."""
    packed, unit, scale = _packed(slope)

    def open_leaf(node, hist):
        gain, feature, cut = _best_split(hist, bins, unit, scale, least)
        if gain > 1e-9:
            heapq.heappush(heap, (-gain, node, feature, cut, hist))

    nodes, heap, size = [[-1, 0, 0, 0.0, rows]], [], codes.shape[1] * bins
    open_leaf(0, _histogram(codes, rows, packed, size))
    while heap and len(nodes) < 2 * max_leaves - 1:
        gain, node, feature, cut, hist = heapq.heappop(heap)
        held = nodes[node][4]
        lower = codes[held, feature] - feature * bins <= cut
        parts = [held[lower], held[~lower]]
        left = len(nodes)
        nodes[node] = [feature, cut, left, -gain, held]
        nodes += [[-1, 0, left + i, 0.0, part] for i, part in enumerate(parts)]
        if len(nodes) < 2 * max_leaves - 1:
            small = int(len(parts[1]) < len(parts[0]))
            hists = [None, None]
            hists[small] = _histogram(codes, parts[small], packed, size)
            hists[1 - small] = hist - hists[small]
            open_leaf(left, hists[0])
            open_leaf(left + 1, hists[1])
    return nodes


def boost(x: np.ndarray, y: np.ndarray, start: np.ndarray, level: float | None, params) -> dict:
    """Boosted trees for ``y`` on top of ``start``: squared loss, or pinball loss at quantile ``level``.

    Every round fits a tree to the loss's slopes at the current forecast and gives each leaf the value that
    is best for its own rows: the mean of what is left, or its ``level`` quantile. Returns the columns of
    TREE_SCHEMA but ``model``.
    """
    rng = np.random.default_rng(params.seed)
    centre = np.mean if level is None else (lambda left: np.quantile(left, level))
    probs = np.linspace(0, 1, params.max_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(c, probs, method="lower")) for c in x.T]
    bins = params.max_bins
    codes = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], 1).astype(np.int32)
    base = float(centre(y - start))
    forecast = start + base
    out = [(0, 0, -1, np.inf, 0, base, 0.0, len(y))]
    features = codes.shape[1]
    for k in range(1, params.rounds + 1):
        if (k - 1) % params.resample_every == 0:
            rows = np.flatnonzero(rng.random(len(y)) < params.row_fraction)
        used = np.sort(rng.choice(features, max(1, round(params.feature_fraction * features)), replace=False))
        left_over = y - forecast
        slope = left_over if level is None else np.where(left_over > 0, level, level - 1.0)
        nodes = grow_tree(codes[:, used] + bins * np.arange(len(used), dtype=np.int32), bins, slope, rows, params.max_leaves, params.min_rows_per_leaf)
        feature, cut, left, gain, held = zip(*[(int(used[f]) if f >= 0 else -1, *rest) for f, *rest in nodes])
        value = [0.0 if f >= 0 or not len(h) else params.learning_rate * float(centre(left_over[h]))
                 for f, h in zip(feature, held)]
        at = np.zeros(len(y), np.int64)  # rows outside the round's sample need their leaf as well
        feature_, cut_, left_ = np.array(feature), np.array(cut), np.array(left)
        while (go := feature_[at] >= 0).any():
            moving = np.flatnonzero(go)
            f = feature_[at[moving]]
            at[moving] = left_[at[moving]] + (codes[moving, f] > cut_[at[moving]])
        forecast = forecast + np.array(value)[at]
        for i, (f, c, to, g, h) in enumerate(zip(feature, cut, left, gain, held)):
            out.append((k, i, f, edges[f][c] if f >= 0 else np.inf, to, value[i], g, len(h)))
    names = ["tree", "node", "feature", "threshold", "left", "value", "gain", "n"]
    return dict(zip(names, map(list, zip(*out))))
