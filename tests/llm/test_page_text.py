"""Main text of pages: parsing, alignment, wrappers and whole tables."""

from __future__ import annotations

import html as entities
import re

import pytest

from searchtally.llm.dom import blocks, parse
from searchtally.llm.page_text import extract_text, main_text, outline, page_texts, tree_match
from tests.conftest import data_dir


@pytest.mark.parametrize("page, want", [
    (None, []), ("", []), ("plain &amp; simple", ["plain & simple"]),
    ("<p>a<b>b</b> c<br>d<p>e", ["ab c d", "e"]),
    ("<ul><li>1<li>2</ul><p>&nbsp;x\n y&#33;</p>", ["1", "2", "x y!"]),
    ("<table><tr><td>1<td>2<tr><td>3</table>4", ["1", "2", "3", "4"]),
    ("<p>a &lt;b&gt; < c</p><script>'</p>'</script><!-- x --><p>d", ["a <b> < c", "d"]),
    ("<nav>m</nav><header>h</header><article><header>t</header><p>a</p><aside>s</aside></article>", ["t", "a"]),
    ("<div class='top ad-box'>x</div><div id=cookie-notice>x</div><p>y</p><form>z</form><div class=comments>c</div>", ["y"]),
    ("<html><head><title>t</title><meta charset=utf-8>\n<body><article><p>a</article>", ["a"]),
    ("<head><link rel=icon><h1>a</h1>", ["a"]), ("<head><title>t</title>a<p>b", ["a", "b"]),
    ("<div class='content has-sidebar'><p>a<div class=elementor-widget>b</div></div><div class=site-footer>c</div>", ["a", "b"]),
    ("<article><p>a<section id=related-work>b</section><div class=related-posts>c</div></article>", ["a", "b"]),
    ("<form><nav>m</nav><article>a</article></form>", ["a"]), ("<div class=sidebar><main>a</main></div>", ["a"]),
    ("<article>a</article><div class=related><article>b</article></div>", ["a"]),
    ("<div class=loads>x</div><!-- open", ["x"]), ("<div>" * 5000 + "deep", ["deep"]),
])
def test_blocks(page, want):
    assert [t for _, t in blocks(parse(page))] == want


def test_tree_matching_pairs_the_most_places():
    a = outline("<div><h1>t</h1><p>x</p><h2>u</h2><p>y</p></div>")
    b = outline("<div><p>x</p><h2>v</h2></div><div class=z>q</div>")
    score, pairs = tree_match(a, b)
    assert score == 4 and [x[0] for x, _ in pairs if x[2]] in (["h2", "p"], ["p", "h2"])


def test_wrapper_of_a_host_without_landmarks(spark):
    words = "one two three four five six seven eight nine ten".split()
    page = ("<body><div class=top>Our site</div><div class=text><h1>{0}</h1><p>{0} {1} {0}</p><p>Read more here</p>"
            "<p class=end>{1} {1}</p></div><div class=bottom>All rights reserved</div></body>")
    rows = [(i, f"http://a.org/{i}", page.format(w, w[::-1] * 9)) for i, w in enumerate(words)]
    got = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, w in enumerate(words):
        assert got[i].startswith(f"{w}\n\n{w} {w[::-1] * 9} {w}") and "Our site" not in got[i] and "rights" not in got[i]


def test_form_around_pages_without_articles(spark):
    page = "<body><form><nav>Home and more</nav><div class=text><p>{0} {0}</p></div><footer>Legal</footer></form></body>"
    rows = [(i, f"http://a.org/{i}", page.format(w * 9)) for i, w in enumerate("abcdefgh")] + [(9, "http://b.org", page.format("z" * 99))]
    got = {r.page_id: r.text for r in extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: " ".join([w * 9] * 2) for i, w in enumerate("abcdefgh")} | {9: " ".join(["z" * 99] * 2)}


def test_headline_beside_long_text(spark):
    page = "<body><div class=top>Our site</div><h1>About {0}</h1><div class=text><p>{1}</p><p>{1}</p></div></body>"
    rows = [(i, f"http://a.org/{i}", page.format(w, f"{w} " * 2000)) for i, w in enumerate("abcdefgh")]
    for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
        assert r.text.startswith(f"About {'abcdefgh'[r.page_id]}\n\n") and len(r.text) > 7000


def test_all_pages(spark):
    base = data_dir("sf0.01")
    rows = page_texts(spark, base).collect()
    pages = {r.page_id: r for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*)</article>", pages[r.page_id].html, re.DOTALL)[1]
        parts = re.split("</?(?:p|h1)>", article)
        plain = [" ".join(entities.unescape(re.sub("<br>", " ", re.sub("</?b>", "", p))).split()) for p in parts]
        assert r.text == "\n\n".join(p for p in plain if p) and r.n_chars == len(r.text)


def test_odd_pages(spark):
    schema = "page_id long, url string, html string, host string, text string"
    assert extract_text(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None, None, "h", "t"), (None, "http://a.org", "<p>x</p>", None, None), (2, "http://a.org", "<p>x</p>", None, None),
            (2, "http://a.org", "<p>x</p>", None, None), (3, "a", "<p>" + "word " * 100_000, None, None),
            (4, "http://b.org", "<article><p>1</article>", None, None)]
    got = extract_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.page_id or 0, len(r.text)) for r in got) == [(0, 1), (1, 0), (2, 1), (2, 1), (3, 499_999), (4, 1)]
    assert main_text("<main>a</main>b", "nowhere") == "a"
