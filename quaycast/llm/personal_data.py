"""Personal data in texts: exact patterns, and a semi-Markov conditional random field for the rest.

The field scores whole spans of up to ``MAX_WORDS`` words by what they look like and what stands before
them, and chooses boundaries and kinds of all spans of a passage together. It learns from passages of
the corpus whose patterns are known, and finds credentials also where no pattern names them.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.tables import save_table, table

#: Kinds with an exact pattern, in the order in which spans are listed, then what only the field finds.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = ("none", *PATTERN_KINDS, "secret")
#: Longest span in words, passages that the field is fitted on at most, and rounds over them.
MAX_WORDS, TRAIN_PASSAGES, ROUNDS = 4, 800, 4
WIDTH = 1 << 11

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits starts; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
# What a passage opens at: digits, at signs, names of credentials, and the second change of case in a long token.
_OPENS = re.compile(r"[0-9@]|((?i:token|secret|passw(?:or)?d|api[_-]?key))|[a-z][A-Z]+[a-z]+[A-Z]")
_SECRET = re.compile(r"(?i)(?:token|secret|password|passwd|api[_-]?key)[\"']?\s*[:=]\s*[\"']?([A-Za-z0-9_+/-]{12,})")


def luhn(digits: str) -> bool:
    total = 0
    for i, x in enumerate(reversed(digits)):
        n = int(x) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str):
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything that an exact pattern finds, by kind, then start."""
    spans = [("email", *s) for s in _emails(text)] if "@" in text else []
    if not _HINT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def passages(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words (start, end) around those that may belong to personal data: three before, one after, and two
    after the name of a credential."""
    if not _OPENS.search(text):
        return []
    out, last = [], -1
    words = [m.span() for m in _WORD.finditer(text)]
    for i, (a, b) in enumerate(words):
        found = _OPENS.search(text, a, b)
        if found:
            end = i + (3 if found[1] else 2)
            first = max(i - 3, last + 1)
            if out and first <= last + 1 and i - 3 <= last:
                out[-1] += words[last + 1:end]
            else:
                out.append(words[first:end])
            last = max(last, min(end, len(words)) - 1)
    return out


def _shape(text: str) -> str:
    return re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", text[:80])))


def span_features(text: str, words: list, i: int, j: int) -> list[int]:
    """Hashed features of the words i..j-1 as one span."""
    span = text[words[i][0]:words[j - 1][1]].strip("\"'.,;:!?()[]{}<>*#%$&|")
    digits = sum(c.isdigit() for c in span)
    letters = sum(c.isalpha() for c in span)
    mixed = len(re.findall(r"\d[A-Za-z]|[A-Za-z]\d", span))
    names = [f"n{j - i}", f"s{_shape(span)[:24]}", f"d{min(digits, 20)}", f"l{min(len(span).bit_length(), 8)}", f"x{min(mixed, 6)}",
             f"m{bool(digits)}{bool(letters)}{min(len(span) // 8, 6)}", f"@{span.count('@')}.{min(span.count('.'), 4)}", f"+{span[:1] == '+'}"]
    if 13 <= digits <= 19 and not letters:
        names.append(f"luhn{luhn(''.join(c for c in span if c in '0123456789'))}")
    before = text[words[max(i - 2, 0)][0]:words[i][0]].lower()
    names += [f"b{w}" for w in re.findall(r"[a-z_]{3,}|[=:]", before)] if i else ["start"]
    return [zlib.crc32(x.encode()) % WIDTH for x in names]


def _segments(text: str, words: list):
    return [(i, j, span_features(text, words, i, j)) for j in range(1, len(words) + 1) for i in range(max(0, j - MAX_WORDS), j)]


def _logsum(x, axis=None):
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class SpanField:
    """Weights of the field: per feature and kind, and per kind after kind."""

    def __init__(self):
        self.weights, self.follow = np.zeros((WIDTH, len(KINDS))), np.zeros((len(KINDS), len(KINDS)))

    def _score(self, i: int, j: int, features: list[int]) -> np.ndarray:
        score = self.weights[features].sum(0)
        if j - i > 1:
            score[0] = -math.inf  # words outside spans stand alone
        return score

    def learn(self, n: int, segments: list, truth: dict, rate: float) -> None:
        """One step up the likelihood of the spans ``truth``, {(i, j): kind}, over all ways to cut n words."""
        scores = {(i, j): self._score(i, j, f) for i, j, f in segments}
        ahead = np.full((n + 1, len(KINDS)), -math.inf)
        ahead[0, 0] = 0.0
        back = np.full((n + 1, len(KINDS)), -math.inf)
        back[n] = 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            for j in range(1, n + 1):
                ways = [_logsum(ahead[i][:, None] + self.follow, 0) + scores[i, j] for i in range(max(0, j - MAX_WORDS), j)]
                ahead[j] = np.logaddexp.reduce(ways)
            for i in range(n - 1, -1, -1):
                ways = [_logsum(self.follow + (scores[i, j] + back[j])[None, :], 1) for j in range(i + 1, min(n, i + MAX_WORDS) + 1)]
                back[i] = np.logaddexp.reduce(ways)
            whole = np.logaddexp.reduce(ahead[n])
            step = np.zeros_like(self.follow)
            for i, j, features in segments:
                both = np.exp(ahead[i][:, None] + self.follow + (scores[i, j] + back[j])[None, :] - whole)
                step -= both
                change = -both.sum(0)
                if (i, j) in truth:
                    change[truth[i, j]] += 1
                np.add.at(self.weights, features, rate * change)
        last = 0
        for _, kind in sorted(truth.items()):
            step[last, kind] += 1
            last = kind
        self.follow += rate * step

    def spans(self, text: str, words: list) -> list[tuple[str, int, int]]:
        """The best way to cut a passage, without what is no span."""
        best, came = [np.array([0.0] + [-math.inf] * (len(KINDS) - 1))], [None]
        features = {(i, j): f for i, j, f in _segments(text, words)}
        for j in range(1, len(words) + 1):
            top, where = np.full(len(KINDS), -math.inf), [None] * len(KINDS)
            for i in range(max(0, j - MAX_WORDS), j):
                ways = best[i][:, None] + self.follow
                score = ways.max(0) + self._score(i, j, features[i, j])
                for k in np.flatnonzero(score > top):
                    top[k], where[k] = score[k], (i, int(ways[:, k].argmax()))
            best.append(top)
            came.append(where)
        out, j, kind = [], len(words), int(best[-1].argmax())
        while j:
            i, earlier = came[j][kind]
            if kind:
                out.append((KINDS[kind], *trimmed(text, words[i][0], words[j - 1][1])))
            j, kind = i, earlier
        return out


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """A span without quotes and punctuation around it."""
    edge = "\"'.,;:!?()[]{}<>*#%$&|="
    while start < end and text[start] in edge:
        start += 1
    while start < end and text[end - 1] in edge:
        end -= 1
    return start, end


def known_spans(text: str, words: list) -> dict:
    """{(first word, last word + 1): kind} of a passage by patterns; other words are single and none."""
    spans = pattern_spans(text) + [("secret", *m.span(1)) for m in _SECRET.finditer(text)]
    truth, taken = {}, set()
    for kind, a, b in spans:
        inside = [k for k, (s, e) in enumerate(words) if s < b and e > a]
        if inside and len(inside) <= MAX_WORDS and not taken & set(inside):
            truth[inside[0], inside[-1] + 1] = KINDS.index(kind)
            taken |= set(inside)
    return truth | {(k, k + 1): 0 for k in range(len(words)) if k not in taken}


def fit_field(docs: DataFrame, limit: int = TRAIN_PASSAGES) -> SpanField:
    """Fit the field on at most ``limit`` passages of ``docs``, labelled by patterns. Every kind that the texts
    hold has its share of them, however rare it is."""
    def cut(batches):
        given = [0] * len(KINDS)
        for batch in batches:
            found = []
            for x in batch.column(0):
                text = x.as_py() or ""
                for run in passages(text):
                    if len(run) <= 40:
                        kind = max(known_spans(text[run[0][0]:run[-1][1]], [(a - run[0][0], b - run[0][0]) for a, b in run]).values())
                        if given[kind] < limit:  # more of a kind are never drawn
                            given[kind] += 1
                            found.append((kind, text[run[0][0]:run[-1][1]]))
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([t for _, t in found], pa.string())], ["kind", "text"])

    field = SpanField()
    held = save_table(docs.select(F.col("text").cast("string")).mapInArrow(cut, "kind int, text string"), "fitting-passages")
    drawn = [held.where(F.col("kind") == k).orderBy(F.xxhash64("text"), "text").limit(limit).collect() for k in range(len(KINDS))]
    share = limit // (len(KINDS) + 2)
    rows = [row for kind in drawn[1:] for row in kind[:share]]
    rows += [row for kind in [drawn[0], *(k[share:] for k in drawn[1:])] for row in kind][:limit - len(rows)]
    ready = []
    for text in sorted(r.text for r in rows):
        words = [m.span() for m in _WORD.finditer(text)]
        ready.append((len(words), _segments(text, words), known_spans(text, words)))
    order = np.random.default_rng(5)
    for turn in range(ROUNDS):
        for k in order.permutation(len(ready)):
            field.learn(*ready[k], rate=0.3 / (1 + turn))
    return field


def all_spans(text: str, field: SpanField) -> tuple[list, list]:
    """Spans by patterns, and those that the field adds: of kinds without a pattern, clear of the others."""
    base, added = pattern_spans(text), []
    for words in passages(text):
        for kind, a, b in field.spans(text, words):
            named = _SECRET.search(text, a, b)
            a, b = named.span(1) if named else (a, b)  # a name and its value may be one word
            if kind not in PATTERN_KINDS and a < b and not any(a < e and s < b for _, s, e in base):
                added.append((kind, a, b))
    return base, added


def find_personal_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Spans of personal data in every whole text of ``docs`` (doc_id, text).

    Returns doc_id, base and spans: arrays of (kind, start, end) in code points, end exclusive, found by
    patterns and by both ways. A null text is empty and has none; repeated rows are searched each; other
    columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    held = docs.sparkSession.sparkContext.broadcast(field)  # fixed size

    def search(batches):
        for batch in batches:
            found = [all_spans(x.as_py() or "", held.value) for x in batch.column(1)]
            pack = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack(a) for a, _ in found], pa.list_(span)),
                                              pa.array([pack(a + b) for a, b in found], pa.list_(span))], ["doc_id", "base", "spans"])

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"doc_id long, base {kind}, spans {kind}")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    listed = lambda c: F.expr(f"array_join(transform({c}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in PATTERN_KINDS]
    return find_personal_data(docs, fit_field(docs)).select(
        "doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
