"""Web archives, URL rules, id files and packing against plain computations over small rows."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quaycast.llm import id_files, packing, tokens, url_rules, warc
from quaycast.llm.tables import new_path

TEXTS = [(5, "Plain words, twice.  And a gap\n\n x"), (1, None), (2, ""), (9, "é ü ß " * 4000), (3, "a\tb \u00a0 c's I'm  "),
         (5, "Plain words, twice.  And a gap\n\n x"), (None, "no id"), (7, "x" * 5000), (8, " lead and trail \n"), (4, "\x1c odd \u0301 marks")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(a, b, "clash") for a, b in TEXTS], "doc_id long, text string, ids string").repartition(3)


def plain_ids(name, end):
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(tokens.vocabulary(name))
    return [(d, tool.encode(t or "", add_special_tokens=False).ids + [end]) for d, t in TEXTS]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_archive_round_trip(spark):
    # Made-up pages: equal payloads, a payload that holds a record boundary, nulls and a repeated row.
    big, trap = "<p>" + "x" * 200, "<pre>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "y" * 90
    pages = [(7, "http://b/", big), (3, "http://a/\r\nX: 1", big), (9, None, big), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None),
             (8, "t", trap), (8, "t", trap), (None, "n", big), (11, "ü", "é" * 60)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int").repartition(4)
    path = warc.write_captures(df, new_path(spark, "warc-test"))
    records = warc.read_records(spark, path)
    whole = warc.assemble_transactions(records).collect()
    assert len(whole) == len(pages)
    found = sorted(((r.metadata.payload.decode().count("refers-to"), r.response.payload_digest, r.response.payload_bytes, r.response.warc_type)
                    for r in whole), key=str)
    want = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        first = min((p for p, _, h in pages if (h or "") == (html or "") and p is not None), default=None)
        again = len(body) >= 100 and page_id != first
        want.append((int(again), hashlib.sha256(body).hexdigest(), len(body), "revisit" if again else "response"))
    assert found == sorted(want, key=str)
    assert all(r.request.concurrent_to == r.response.record_id for r in whole)
    assert {r.response.payload.decode() for r in whole if r.response.warc_type == "response"} == {h or "" for _, _, h in pages}


def test_empty_archive(spark):
    path = warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), new_path(spark, "warc-test"))
    assert warc.assemble_transactions(warc.read_records(spark, path)).count() == 0


def test_url_rules_against_plain_matching(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?x=/fr/", "https://example.net/de/", "http://net/", "http://x.net", "http://sub.example.com/de/a#b",
            "http://example.com/den", "http://org/fr/x", "http://a.org/fr", "http://badexample.com/de/", "http://..net//", "http://a.net:80/", "x://y://example.com/de/"]
    rules = url_rules.DEFAULT_RULES + [("example.com", "/de", "allow")]
    table = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls + urls)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, table).collect()}
    for i, url in enumerate(urls + urls):
        after = url.split("://", 1)[1] if url and "://" in url else ""
        stop = min((after.find(c) for c in "/?#" if c in after), default=len(after))
        host, path = after[:stop].lower(), after[stop:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, "allow", None))
        assert got[i] == (host, path, best[3], best[2]), url


def test_elias_fano_gives_every_value():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5], [0, 0, 0], [2 ** 40] * 3, sorted(rng.integers(0, 10 ** 6, 3000)), [0] * 700 + [10 ** 9]):
        data = b"xx" + id_files.EliasFano.encode(np.array(values, np.uint64)) + b"rest"
        coded, at = id_files.EliasFano.decode(data, 2)
        assert data[at:] == b"rest" and coded.values().tolist() == list(values)
        assert [coded[i] for i in range(len(values))] == list(values)


def test_id_files_round_trip(spark, docs, monkeypatch):
    path = id_files.write_id_files(docs, new_path(spark, "ids-test"), tokens.vocabulary("byte_bpe_50k.json"))
    rows = sorted(id_files.read_id_files(spark, path).collect(), key=lambda r: r.start)
    want = sorted(plain_ids("byte_bpe_50k.json", 0), key=lambda x: (x[0] is not None, x[0]))
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in rows] == want
    assert [r.start for r in rows] == np.cumsum([0] + [len(x) for _, x in want])[:-1].tolist()
    nothing = id_files.write_id_files(docs.limit(0), new_path(spark, "ids-test"), tokens.vocabulary("byte_bpe_50k.json"))
    assert id_files.read_id_files(spark, nothing).count() == 0


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packing_holds_every_id_once(spark, docs, capacity):
    rows = packing.pack_documents(docs, tokens.vocabulary("word_bpe_49k.json"), capacity).collect()
    texts, seen = defaultdict(list), defaultdict(list)
    for r in rows:
        texts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        seen[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    want = defaultdict(list)
    for d, ids in plain_ids("word_bpe_49k.json", 1):
        want[d] += ids
    for d, pieces in texts.items():
        assert sorted(i for _, p in pieces for i in p) == sorted(want[d])
        if d != 5:  # comes twice
            assert [i for _, p in sorted(pieces) for i in p] == want[d]
    total = 0
    for pieces in seen.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
        total += at
    assert len(seen) == -(-total // capacity)
    assert packing.pack_documents(docs.limit(0), tokens.vocabulary("word_bpe_49k.json")).count() == 0


def test_plan_covers_the_histogram():
    rng = np.random.default_rng(3)
    counts = {int(k): int(rng.integers(1, 50)) for k in rng.integers(1, 101, 60)}
    plan = packing.pack_histogram(counts, 100)
    assert sum((b - a + 1) * part for _, a, b, _, part, _, _ in plan) == sum(k * n for k, n in counts.items())
