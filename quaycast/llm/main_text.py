"""Main text of web pages by a recurrent labeller over all blocks of a page.

A page is cut into leaf blocks. Each becomes a vector of its tag path, hashed words and a few measures, and
a bidirectional LSTM labels every block as article or not with the whole page as context.
"""

from __future__ import annotations

import html as entities
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaycast.llm.tables import save_table, table

#: Elements whose content is never text for readers. Drawings (svg) are not either, but end at other elements too.
HIDDEN = "script|style|template|noscript|title|iframe|textarea|select|annotation|annotation-xml"
#: Elements that do not end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
                   "math mi mn mo ms mtext mrow msup msub msubsup mfrac msqrt mroot mover munder munderover mtable mtr mtd mspace mstyle mpadded "
                   "mphantom mfenced menclose merror mmultiscripts mprescripts maction semantics".split())
#: Elements that end a drawing whose end tag is missing.
AFTER_DRAWING = frozenset("blockquote body center dd div dl dt h1 h2 h3 h4 h5 h6 hr li menu ol p pre table ul article section main".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends, as their end tags may be left out.
IMPLIED = frozenset("p li dt dd tr td th option".split())
#: Words in tags, classes and ids that tell what a part of a page is. They label the fitting pages.
ARTICLE_NAMES = "article main post entry story content text body".split()
OTHER_NAMES = ("nav menu header footer aside sidebar banner ad ads advert promo sponsor cookie notice consent comment comments reply form "
               "newsletter subscribe share social related breadcrumb widget login search popup modal copyright").split()
#: Pages that the labeller is fitted on at most, and sizes of its parts.
TRAIN_PAGES, PATH_SIZE, WORD_SIZE, HIDDEN_SIZE = 200, 128, 16, 16
SIZE = PATH_SIZE + WORD_SIZE + 5

_PIECE = re.compile(rf"<!--.*?(?:-->|$)|<(?:{HIDDEN})(?:\s(?:[^>]*[\s\"'])?)?/>|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks_of(page: str | None) -> list[tuple[tuple, str, int]]:
    """(tag path, text, characters in links) of each leaf block with text, in page order. A path entry is a tag
    with its class, id and role words."""
    out, stack, held, linked, in_link, drawing, foreign = [], [], [], 0, 0, 0, 0

    def close():
        nonlocal linked
        text = " ".join(entities.unescape("".join(held)).split())
        if text:
            out.append((tuple(stack[-8:]), text, linked))
        held.clear()
        linked = 0

    for m in _PIECE.finditer(page or ""):
        text = m[5]
        if text is not None:
            if drawing:
                continue
            held.append(text)
            linked += len(text) if in_link else 0
            continue
        if m[3] is None:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if tag == "svg":
            if not m[4].endswith("/"):
                drawing = max(0, drawing + (-1 if ends else 1))
                foreign = foreign if drawing else 0
            continue
        if drawing:
            if tag == "foreignobject":
                foreign = max(0, foreign + (-1 if ends else 1))
            if foreign or tag not in AFTER_DRAWING:
                continue
            drawing = 0
        if tag == "head":  # its end tag may be left out, and all that it may hold is hidden by itself
            close()
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = 0 if ends else 1
            elif tag == "br":
                held.append(" ")
            continue
        close()
        in_link = 0
        if ends:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].partition(" ")[0] == tag:
                    del stack[k:]
                    break
            continue
        if stack and tag in IMPLIED and stack[-1].partition(" ")[0] == tag or stack and stack[-1].partition(" ")[0] == "p":
            stack.pop()
        if tag not in VOID and not m[4].endswith("/"):
            names = " ".join(re.findall(r"[a-z]+", " ".join("".join(x) for x in _NAMED.findall(m[4])).lower())) if m[4] else ""
            stack.append(f"{tag} {names}".strip())
    close()
    return out


_SLOTS: dict[str, int] = {}


def _slot(name: str, size: int) -> int:
    if name not in _SLOTS:
        if len(_SLOTS) > 100_000:
            _SLOTS.clear()
        _SLOTS[name] = zlib.crc32(name.encode())
    return _SLOTS[name] % size


def vectors(blocks: list) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    for i, (path, text, linked) in enumerate(blocks):
        row = out[i]
        for depth, entry in enumerate(reversed(path)):
            for name in entry.split():
                row[_slot(name, PATH_SIZE)] += 1.0 if depth < 4 else 0.5
        words = text.split()
        for word in words[::max(1, len(words) // 24)]:
            row[PATH_SIZE + _slot(word, WORD_SIZE)] += 0.1
        row[-5:] = (min(len(words), 200) ** 0.5 / 5, linked / len(text), text[-1] in ".!?…", i / len(blocks), len(words) < 4)
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output per block."""

    def __init__(self, seed: int = 3):
        rng, h = np.random.default_rng(seed), HIDDEN_SIZE
        self.fitted = False
        self.w = {f"{d}{k}": rng.normal(0, 0.15, s).astype(np.float32) for d in "fb" for k, s in (("x", (SIZE, 4 * h)), ("h", (h, 4 * h)))}
        self.w |= {d + "c": np.repeat(np.array([0, 1, 0, 0], np.float32), h) for d in "fb"}
        self.w |= {"o": rng.normal(0, 0.15, 2 * h).astype(np.float32), "oc": np.zeros(1, np.float32)}

    def _run(self, d: str, x: np.ndarray, real: np.ndarray):
        """States over time (time, page, size); steps beyond a page's end keep state zero."""
        steps, n, h = *x.shape[:2], HIDDEN_SIZE
        state, cell, trace = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), []
        inputs = x @ self.w[d + "x"] + self.w[d + "c"]
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            gates = inputs[t] + state @ self.w[d + "h"]
            i, f, o = (_sigmoid(gates[:, k * h:(k + 1) * h]) for k in range(3))
            g = np.tanh(gates[:, 3 * h:])
            before, old = cell, state
            cell = (f * before + i * g) * real[t][:, None]
            state = o * np.tanh(cell) * real[t][:, None]
            trace.append((t, i, f, o, g, before, cell, old, state))
        return trace

    def scores(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        out = np.full(x.shape[:2], self.w["oc"][0], np.float32)
        for part, d in enumerate("fb"):
            for t, *_, state in self._run(d, x, real):
                out[t] += state @ self.w["o"][part * HIDDEN_SIZE:(part + 1) * HIDDEN_SIZE]
        return out

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 8, rate: float = 0.01) -> None:
        """Gradient descent through time (Adam) on (block vectors, labels) of pages."""
        rng, h, seen = np.random.default_rng(4), HIDDEN_SIZE, 0
        self.fitted = True
        first, second = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for _ in range(rounds):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), 32):
                chosen = [pages[k] for k in order[at:at + 32]]
                x, real = padded([v for v, _ in chosen])
                wanted = padded([y[:, None] for _, y in chosen])[0][:, :, 0]
                runs = {d: self._run(d, x, real) for d in "fb"}
                out = np.full(real.shape, self.w["oc"][0], np.float32)
                for part, d in enumerate("fb"):
                    for t, *_, state in runs[d]:
                        out[t] += state @ self.w["o"][part * h:(part + 1) * h]
                wrong = (_sigmoid(out) - wanted) * real / max(real.sum(), 1)
                step = {k: np.zeros_like(v) for k, v in self.w.items()}
                step["oc"][0] = wrong.sum()
                for part, d in enumerate("fb"):
                    use = slice(part * h, (part + 1) * h)
                    d_state, d_cell = np.zeros((x.shape[1], h), np.float32), np.zeros((x.shape[1], h), np.float32)
                    for t, i, f, o, g, before, cell, old, state in reversed(runs[d]):
                        step["o"][use] += wrong[t] @ state
                        mask = real[t][:, None]
                        d_out = (d_state + wrong[t][:, None] * self.w["o"][use]) * mask
                        squashed = np.tanh(cell)
                        d_all = (d_cell + d_out * o * (1 - squashed ** 2)) * mask
                        gates = np.concatenate([d_all * g * i * (1 - i), d_all * before * f * (1 - f), d_out * squashed * o * (1 - o), d_all * i * (1 - g ** 2)], 1)
                        step[d + "x"] += x[t].T @ gates
                        step[d + "h"] += old.T @ gates
                        step[d + "c"] += gates.sum(0)
                        d_state, d_cell = gates @ self.w[d + "h"].T, d_all * f
                seen += 1
                for k, s in step.items():
                    first[k] = 0.9 * first[k] + 0.1 * s
                    second[k] = 0.99 * second[k] + 0.01 * s * s
                    self.w[k] = self.w[k] - rate * (first[k] / (1 - 0.9 ** seen)) / (np.sqrt(second[k] / (1 - 0.99 ** seen)) + 1e-6)

    def label(self, pages: list[list]) -> list[np.ndarray]:
        """True for each block of the article, for every page. Pages of similar length run together. Before
        fitting, names decide, and where they tell nothing, whether a block is long and mostly outside links."""
        if not self.fitted:
            return [np.array([plain_label(*block) for block in page], bool) for page in pages]
        out = [np.zeros(0, bool)] * len(pages)
        order, at = sorted(range(len(pages)), key=lambda k: len(pages[k])), 0
        while at < len(order):
            longest, end = max(1, len(pages[order[at]])), at + 1
            while end < len(order) and end - at < 512 and len(pages[order[end]]) <= 1.3 * longest + 4:
                end += 1
            chosen = order[at:end]
            x, real = padded([vectors(pages[k]) for k in chosen])
            scores = self.scores(x, real)
            for column, k in enumerate(chosen):
                out[k] = scores[:len(pages[k]), column] > 0
            at = end
        return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stack (time, size) arrays to (time, page, size), and 1 where a page has a block."""
    x = np.zeros((max(map(len, rows)), len(rows), rows[0].shape[1]), np.float32)
    real = np.zeros(x.shape[:2], np.float32)
    for k, row in enumerate(rows):
        x[:len(row), k], real[:len(row), k] = row, 1
    return x, real


def named_label(path: tuple) -> float | None:
    """What the names on a block's path say: the innermost telling one counts, other parts before article."""
    for entry in reversed(path):
        names = entry.split()
        if any(n in OTHER_NAMES for n in names):
            return 0.0
        if any(n in ARTICLE_NAMES and n != "body" or n == "body" and names[0] != "body" for n in names):
            return 1.0
    return None


def plain_label(path: tuple, text: str, linked: int) -> bool:
    """Whether a block is of the article, by names or else by its text alone."""
    named = named_label(path)
    return len(text.split()) >= 10 and 2 * linked < len(text) if named is None else named > 0


def other_layout(blocks: list, labels: np.ndarray, rng) -> tuple[list, np.ndarray]:
    """The same texts in another layout, so that the labeller learns more ways to build a page than its
    fitting pages show: parts get other containers, and some move behind or into the article."""
    draw = lambda names: names[rng.integers(len(names))]
    article, other = [b for b, y in zip(blocks, labels) if y], [b for b, y in zip(blocks, labels) if not y]
    shell, inner = ["html", "body", *["div wrap"] * int(rng.integers(0, 3))], [f"div {draw(ARTICLE_NAMES)}", "article", "main", f"section {draw(ARTICLE_NAMES)}"]
    home = [draw(inner)] + ([draw(inner)] if rng.random() < 0.4 else [])
    leaf = lambda b: b[0][-1] if b[0] and b[0][-1].split()[0] in ("h1", "h2", "h3", "p", "li", "blockquote", "td") else "p"
    rows = [((*shell, *home, leaf(b)), b[1], b[2], 1.0) for b in article]
    for _ in range(int(rng.integers(2, 6))):
        name = draw(OTHER_NAMES)
        box = draw([f"div {name}", f"section {name}", f"div {name} {draw(OTHER_NAMES)}", f"ul {name}"] + ([name] if name in ("nav", "header", "footer", "aside", "form") else []))
        source = article if name in ("comment", "comments", "reply", "related", "aside", "sidebar") and rng.random() < 0.7 and article else other or article
        texts = [source[rng.integers(len(source))] for _ in range(int(rng.integers(1, 5)))]
        base = (*shell, *home) if rng.random() < 0.3 else tuple(shell)
        at = draw([0, len(rows), int(rng.integers(0, len(rows) + 1))])
        rows[at:at] = [((*base, box, *(draw([("p",), ("li",), (), ("div",)]))), " ".join(t[1].split()[:int(rng.integers(1, 40))]), t[2] and len(t[1]) // 2, 0.0) for t in texts]
    return [(p[-8:], t, min(n, len(t))) for p, t, n, _ in rows], np.array([y for *_, y in rows], np.float32)


def telling_pages(pages: DataFrame, limit: int) -> list[str]:
    """Html of at most ``limit`` different pages whose names tell the article, from as many hosts as there are."""
    html = F.col("html").cast("string")
    pages = pages.select(F.coalesce(F.regexp_extract(F.col("url").cast("string"), "^[A-Za-z]+://([^/?#]+)", 1), F.lit("")).alias("host"),
                         F.xxhash64(html).alias("mark"), html.alias("html")).where("length(html) between 200 and 50000")

    def find(batches):
        turns, seen = {}, set()
        for batch in batches:
            found = []
            for host, mark, page in zip(*(c.to_pylist() for c in batch.columns)):
                # With enough pages, only hosts that have given none can still add something.
                if mark in seen or len(seen) >= limit and (host in turns or len(turns) >= limit):
                    continue
                if any(named_label(path) for path, *_ in blocks_of(page)):
                    seen.add(mark)
                    turns[host] = turns.get(host, 0) + 1
                    found.append((host, mark, turns[host]))
            hosts, marks, at = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(marks, pa.int64()), pa.array(at, pa.int64())], ["host", "mark", "turn"])

    found = save_table(pages.mapInArrow(find, "host string, mark long, turn long"), "telling-pages")
    first = found.groupBy("host").agg(F.min("mark").alias("mark")).orderBy("mark").limit(limit).collect()
    # Copies of a page may be found by several tasks; the least turn of each counts.
    more = found.groupBy("mark").agg(F.min("turn").alias("turn")).orderBy("turn", "mark").limit(2 * limit).collect()
    marks = list(dict.fromkeys(r.mark for r in [*first, *more]))[:limit]
    if not marks:
        return []
    chosen = pages.where(F.col("mark").isin(marks)).dropDuplicates(["mark"]).select("mark", "html").collect()
    return [r.html for r in sorted(chosen, key=lambda r: r.mark)]


def fit_labeller(pages: DataFrame, limit: int = TRAIN_PAGES) -> BlockLabeller:
    """Fit on at most ``limit`` pages whose tags and class names tell the article from the rest, and on the
    same pages in other layouts. Without such pages the labeller stays unfitted and goes by plain measures."""
    rng, ready = np.random.default_rng(6), []
    for page in telling_pages(pages, limit):
        blocks = blocks_of(page)
        known = [named_label(path) for path, *_ in blocks]
        labels = np.array([y or 0.0 for y in known], np.float32)
        ready.append((vectors(blocks), labels))
        for _ in range(4):
            again, y = other_layout(blocks, labels, rng)
            ready.append((vectors(again), y))
    labeller = BlockLabeller()
    if ready:
        labeller.fit(ready)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The article's blocks of every page of ``pages`` (page_id, url, html), joined by empty lines.

    Returns page_id, url and text for every row; text is empty for null, empty or textless pages. The whole
    html is read; character references are decoded and white space in a block becomes one space.
    Repeated rows are read each; other columns are ignored.
    """
    held = pages.sparkSession.sparkContext.broadcast(labeller)  # fixed size

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                cut = [blocks_of(x.as_py()) for x in part.column(2)]
                texts = ["\n\n".join(text for (_, text, _), keep in zip(blocks, kept) if keep)
                         for blocks, kept in zip(cut, held.value.label(cut))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = table(spark, root, "pages")
    return extract_main_text(pages, fit_labeller(pages)).withColumn("n_chars", F.length("text").cast("long"))
