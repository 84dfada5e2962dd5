"""Quality ledger, line removal and benchmark search against plain computations over small rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from quaycast.llm import leaks, quality

rng = np.random.default_rng(11)
WORDS = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzéü"), rng.integers(2, 9))) for _ in range(3000)]


def prose(n):
    return " ".join(rng.choice(WORDS, n))


def test_ledger_against_plain_counts(spark):
    texts = [None, "", " \n\t", "a b", "a b c", "a b c a b c", "x x x x x x", "A\x0bb\x0cc\r\nd ## $1 <p>\n\na b\na b \na b",
             "z z é" * 30, prose(80), "\n".join(["same line here", "other"] * 30), "GO NOW!! " * 60, "\x1c \x85 a"]
    docs = spark.createDataFrame([(i, t, "clash", 5) for i, t in enumerate(texts)], "doc_id long, text string, failed string, _words int")
    for r in quality.rule_ledger(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        full = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(inside)), text
        assert bool(r.failed & 1) == (len(words) < 50) and bool(r.failed & 2) == (100 * len(inside) > 50 * len(words))


def test_ablations_count_sole_rejections(spark):
    ledger = spark.createDataFrame([(f,) for f in (0, 0, 1, 1, 3, 2, 4, 7)], "failed long")
    got = {r.rule: (r.n_failed, r.n_rejected_alone) for r in quality.ablations(ledger, 3).collect()}
    assert got == {"too_few_words": (4, 2), "repeated_words": (3, 1)}
    assert ledger.where(quality.passes(3)).count() == 3
    assert quality.ablations(ledger.limit(0), 3).count() == 2


def test_edit_distance_against_table():
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(0, 12)).tolist() for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            last, row[0] = row[0], i + 1
            for j, y in enumerate(b):
                last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
        assert leaks.edit_distance(a, b) == row[-1]


def edited(text, edits):
    words = text.split()
    for _ in range(edits):
        at, kind = rng.integers(0, len(words)), rng.integers(0, 3)
        words[at:at + 1] = [[], [words[at], "added"], ["swapped"]][kind]
    return " ".join(words)


def test_edited_passages_are_found_and_clean_texts_not(spark):
    items = [(i, prose(int(rng.integers(15, 60)))) for i in range(40)]
    docs, want = [(1000, None), (1001, ""), (1002, "word")], set()
    for i, text in items:
        share = (0, 0.05, 0.1, 0.15)[i % 4]
        docs.append((i, f"{prose(200)} {edited(text, int(share * len(text.split()))).upper()}. {prose(100)}"))
        want.add((i, i))
    docs += [(100 + i, prose(300)) for i in range(60)]
    found = leaks.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame(items + [(99, None), (98, "")], "item_id long, text string"))
    rows = found.collect()
    got = {(r.doc_id, r.item_id) for r in rows}
    assert not got - want and len(got) >= 0.95 * len(want)
    assert all((i, i) in got for i, _ in items if i % 4 == 0)
    assert all(r.similarity >= 0.8 for r in rows)


def test_no_benchmark_no_leaks(spark):
    docs, none = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert leaks.find_passages(docs, none).count() == 0


def test_many_repeated_windows(spark):
    base = prose(70).split()
    text = " ".join(base + ["apart"] + base[::-1] + base)
    seen = Counter(tuple(text.split()[i:i + 3]) for i in range(len(text.split()) - 2))
    words = text.split()
    inside = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    assert quality.rule_ledger(spark.createDataFrame([(text,)], "text string")).first().n_repeat_words == len(inside)
