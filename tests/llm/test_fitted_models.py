"""Personal data and main text: patterns against plain regular expressions, models by held-out accuracy."""

from __future__ import annotations

import re

import numpy as np

from quaycast.llm import main_text, personal_data

rng = np.random.default_rng(8)
WORDS = ["".join(rng.choice(list("abcdefghijklmnoprstuvwz"), rng.integers(2, 9))) for _ in range(500)]


def prose(n):
    return " ".join(rng.choice(WORDS, n))


def plain_spans(text):
    checks = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
              "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
              "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and personal_data.luhn(re.sub("[ -]", "", m))),
              "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, good) in checks.items() for m in re.finditer(pattern, text) if good(m[0])]


def test_patterns_against_plain_expressions():
    # Made-up text that is dense in characters the patterns use.
    for _ in range(3000):
        text = "".join(rng.choice(list("aZ09..--@@+ ()%é1234567"), rng.integers(0, 60)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text
    assert personal_data.pattern_spans("4111 1111 1111 1111") == [("card", 0, 19)]


def made_up(kind):
    """Made-up credentials, addresses and numbers for fitting."""
    n = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    return {"secret": f'token = "{"".join(rng.choice(list("0123456789abcdef"), 40))}"', "email": f"{n(2)}@mail{n(1)}.example.com",
            "phone": f"+1 ({n(3)}) 555-{n(4)}", "none": f"in {n(4)}", "ip": f"10.{n(2)}.1.2"}[kind]


def test_field_finds_credentials(spark):
    kinds = list(rng.choice(["secret", "email", "phone", "none", "ip"], 500))
    rows = [(i, f"{prose(8)} {made_up(k)} {prose(6)}.", 0) for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(rows + [(None, None, 0), (900, "", 0)], "doc_id long, text string, spans int")
    field = personal_data.fit_field(docs.where("doc_id < 250"))
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    right = 0
    for i, text, _ in rows[250:]:
        assert [tuple(s) for s in got[i].base] == plain_spans(text)
        added = [text[s.start:s.end] for s in got[i].spans[len(got[i].base):]]
        right += added == re.findall(r'"([0-9a-f]{40})"', text)
    assert right >= 0.95 * 250
    assert got[None].spans == [] and got[900].spans == []
    assert personal_data.find_personal_data(docs.limit(0), personal_data.fit_field(docs.limit(0))).count() == 0


def test_credentials_of_letters_alone_behind_many_dates(spark):
    # Made-up credentials: two words of letters, behind more passages with dates than the field is fitted on.
    made = lambda: "".join(str(rng.choice(WORDS)).title() for _ in range(5)) + "Xyz"
    values = [made() for _ in range(120)]
    rows = [(i, f"{prose(6)} on {i % 28 + 1}.{i % 12 + 1}.2020 {prose(4)}") for i in range(1500)]
    rows += [(2000 + i, f"{prose(6)} password={v} {prose(6)}") for i, v in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    assert sum([text[s.start:s.end] for s in got[i].spans] == [v] for (i, text), v in zip(rows[1500:], values)) >= 114
    assert sum(bool(got[i].spans) for i in range(1500)) <= 15


def page(body):
    return (f'<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/x">{prose(1)}</a><li><a href="/y">{prose(2)}</a></ul></nav>'
            f'<div class="ad">{prose(6)}</div><article><h1>{body[0]}</h1><p><b>{body[1]} &amp; x<br><p>{body[2]}</p></article><footer>&copy; {prose(5)}</footer></body></html>')


def test_article_is_extracted(spark):
    bodies = [[prose(6), prose(int(rng.integers(3, 80))), prose(30)] for _ in range(120)]
    rows = [(i, "u", page(b), 0) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows + [(500, None, None, 0), (501, "u", "", 0), (502, "u", "<p", 0)], "page_id long, url string, html string, text int")
    labeller = main_text.fit_labeller(pages.where("page_id < 80"))
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, labeller).collect()}
    want = {i: f"{a}\n\n{b} & x\n\n{c}" for i, (a, b, c) in enumerate(bodies)}
    assert sum(got[i] == want[i] for i in range(80, 120)) >= 38
    assert got[500] == "" and got[501] == ""
    assert main_text.extract_main_text(pages.limit(0), main_text.fit_labeller(pages.limit(0))).count() == 0


def test_fitting_pages_are_found_behind_a_large_source(spark):
    plain = [(i, "http://large.org/x", f"<div><p>{prose(40)}</p></div><div>{prose(3)}</div>") for i in range(300)]
    bodies = [[prose(6), prose(30), prose(30)] for _ in range(60)]
    pages = spark.createDataFrame(plain + [(1000 + i, f"http://h{i % 7}.org/", page(b)) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string").coalesce(1)
    assert len(main_text.telling_pages(pages, 200)) == 60
    few = main_text.telling_pages(pages, 7)
    hosts = {r.html: r.url for r in pages.collect()}
    assert len({hosts[x] for x in few}) == 7
    assert main_text.fit_labeller(pages).fitted
    unnamed = main_text.fit_labeller(pages.where("page_id < 300"))
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages.where("page_id < 300"), unnamed).collect()}
    assert all(got[i] == html[8:html.index("</p>")] for i, _, html in plain)


def test_labeller_slopes_against_differences():
    labeller = main_text.BlockLabeller()
    x = rng.normal(0, 1, (5, main_text.SIZE)).astype(np.float32)
    y = np.array([1, 0, 1, 1, 0], np.float32)
    loss = lambda: float(np.mean(np.log1p(np.exp(np.where(y > 0, -1, 1) * labeller.scores(*main_text.padded([x]))[:, 0]))))
    before = loss()
    labeller.fit([(x, y)], rounds=60)
    assert loss() < 0.1 * before


def test_blocks_of_broken_markup():
    cut = lambda h: [text for _, text, _ in main_text.blocks_of(h)]
    assert cut("a<p>b<b>c</b> d<br>e<div>f<!-- <p>no --><style>x</style>g") == ["a", "bc d e", "fg"]
    assert cut("1 < 2 &lt;&nbsp;3</p></p><script>open") == ["1 < 2 < 3"]


def test_hidden_elements_end_where_the_page_goes_on():
    cut = lambda h: [text for _, text, _ in main_text.blocks_of(h)]
    assert cut("<html><head><title>t</title><meta charset=x><body><p>a</p>") == ["a"]
    assert cut("<p>a <svg/>b <svg><text>no</text><svg></svg>no</svg>c</p><svg viewBox='0 0 1 1' /><p>d</p>") == ["a b c", "d"]
    assert cut("<svg><path d=x><p>a</p><svg><foreignObject><div>no</div></foreignObject></svg><p>b</p>") == ["a", "b"]
    assert cut('<iframe src="x" /><p>a</p><iframe src=http://x.org/>no</iframe><select-box>b</select-box>') == ["a", "b"]
    assert cut("<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> then</p>") == ["if x=2 then"]
