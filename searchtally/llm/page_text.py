"""The main text of web pages, by wrappers induced from pages of the same host.

Pages of a host share a template.  Their element trees are aligned in pairs by
simple tree matching: text that stays the same in a place is template, text
that varies is content.  The part of the tree that holds every place with
varying text is the host's content region, and every page is read there.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchtally.llm.dom import ARTICLES, MARKED, blocks, parse
from searchtally.llm.shared import cut_lineage
from searchtally.llm.url_filter import url_host_and_path
from searchtally.sources.tables import read_table

# Pairs of pages that must agree on a text before it counts as template.
TEMPLATE_PAIRS = 3
# Elements that hold others; a region is one of these.
CONTAINERS = frozenset(("", "html", "body", "div", "section", "table", "tbody", "tr", "td", "center", *ARTICLES))

# A place in a page: label, digest and length of the texts there, places below.
Outline = list


def outline(html: str | None) -> Outline:
    """The places of a page that hold text, with neighbours alike made one.

    Boilerplate is left out if the page has an article.  Otherwise its content
    may well stand in an element that is marked as such.
    """
    root, page = ["", 0, 0, []], parse(html)
    for path, text in blocks(page, kept=() if page.article else None):
        place = root
        for label in path.split(">")[1:]:
            if not place[3] or place[3][-1][0] != label:
                place[3].append([label, 0, 0, []])
            place = place[3][-1]
        place[1], place[2] = crc32(text.encode("utf-8", "surrogatepass"), place[1]), place[2] + len(text)
    return root


def tree_match(a: Outline, b: Outline) -> tuple[int, list[tuple[Outline, Outline]]]:
    """Simple tree matching: the most places of two trees that can be paired with
    equal labels, in order and below paired places; and the pairs."""
    if a[0] != b[0]:
        return 0, []
    before: list[tuple[int, tuple]] = [(0, ())] * (len(b[3]) + 1)
    for x in a[3]:
        row = [(0, ())]
        for j, y in enumerate(b[3]):
            best = max(before[j + 1], row[j], key=lambda cell: cell[0])
            if x[0] == y[0]:
                score, pairs = tree_match(x, y)
                if before[j][0] + score > best[0]:
                    best = (before[j][0] + score, (before[j][1], pairs))
            row.append(best)
        before = row
    score, chain = before[-1]
    found = [(a, b)]
    while chain:
        chain, pairs = chain
        found += pairs
    return score + 1, found


def _marked(path: str) -> list[str]:
    """The paths of the elements around a place that are marked as boilerplate."""
    labels = path.split(">")
    return [">".join(labels[:n + 1]) for n, label in enumerate(labels) if label.endswith(MARKED)]


def _votes(page: Outline, other: Outline | None) -> Iterator[tuple[str, int, int, int, int]]:
    """(path, same, different, alone, most) for the places of ``page``.

    ``alone`` is 1 if there is no ``other`` to compare with.  ``most`` is 1 for the
    page itself and for marked elements that hold most of its varying text.  A
    page alone does not show what varies, so there they must hold nearly all text.
    """
    partner = {id(x): y for x, y in tree_match(page, other)[1]} if other else {}
    todo, held = [("", page)], {"": 0}
    while todo:
        path, place = todo.pop()
        if place[2]:
            twin = partner.get(id(place))
            same = twin is not None and twin[1:3] == place[1:3]
            yield path, int(same), int(not same and other is not None), int(other is None), 0
            if not same:
                for around in ["", *_marked(path)]:
                    held[around] = held.get(around, 0) + place[2]
        todo += [(f"{path}>{below[0]}", below) for below in place[3]]
    for path, varying in held.items():
        yield path, 0, 0, 0, int(not path or varying > (0.5 if other else 0.9) * held[""])


def align_pages(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Align each page with the one before it of the same host.  Equal pages tell
    nothing apart and are passed over; a host's first page counts as varying."""
    columns = ["host", "path", "same", "different", "alone", "most"]
    host, last, sums = None, None, {}
    for batch in rows:
        for name, text in zip(batch["host"], batch["outline"]):
            if name == host and text == last:
                continue
            other = json.loads(last) if name == host else None
            for path, *votes in _votes(json.loads(text), other):
                total = sums.setdefault((name, path), [0, 0, 0, 0])
                for i, vote in enumerate(votes):
                    total[i] += vote
            host, last = name, text
        yield pd.DataFrame([(*k, *v) for k, v in sums.items()], columns=columns)
        sums = {}


def _regions(path: str, kept: Container[str]) -> list[str]:
    """The containers around a place, down to the first article; none if the place
    is in a marked element that is not among ``kept``."""
    if any(around not in kept for around in _marked(path)):
        return []
    found, at = [""], ""
    for label in path.split(">")[1:]:
        tag = label.removesuffix(MARKED).partition(".")[0]
        if tag not in CONTAINERS and not label.endswith(MARKED):
            break
        at += ">" + label
        found.append(at)
        if tag in ARTICLES:
            break
    return found


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Each host's wrapper: (host, region, template, kept).

    ``pages`` has the columns host, key (any order within a host) and html.
    ``template`` lists the paths whose text stays the same on most pages.
    ``region`` is the innermost path around all others whose text varies, however
    short it is, or null if there are none.  ``kept`` lists
    elements that are marked as boilerplate but hold most of the varying text on
    most pages.  A host with many pages is aligned in many tasks.
    """

    @F.pandas_udf("string")
    def outlines(html: pd.Series) -> pd.Series:
        return html.map(lambda h: json.dumps(outline(h), separators=(",", ":")))

    @F.pandas_udf("array<string>")
    def regions(paths: pd.Series, kept: pd.Series) -> pd.Series:
        return pd.Series([_regions(p, () if k is None else set(k)) for p, k in zip(paths, kept)], dtype=object)

    known = cut_lineage(pages.select("host", F.xxhash64("key").alias("place"), outlines("html").alias("outline")))
    aligned = (known.repartitionByRange("host", "place").sortWithinPartitions("host", "place", "outline")
               .select("host", "outline")
               .mapInPandas(align_pages, "host string, path string, same long, different long, alone long, most long"))
    votes = cut_lineage(aligned.groupBy("host", "path").agg(
        *[F.sum(c).alias(c) for c in ("same", "different", "alone", "most")]))
    hosts = votes.filter("path = ''").select("host", F.col("most").alias("pages"))
    content = (votes.filter(F.col("path").endswith(MARKED)).join(hosts, "host").filter("2 * most > pages")
               .groupBy("host").agg(F.collect_set("path").alias("kept")))
    is_template = (F.col("same") >= TEMPLATE_PAIRS) & (F.col("same") > F.col("different"))
    # A place that was never compared may vary as well.
    varies = ~is_template & ((F.col("different") > 0) | (F.col("same") == 0) & (F.col("alone") > 0))
    held = (votes.filter(varies).join(content, "host", "left").select("host", F.explode(regions("path", "kept")).alias("region"))
            .groupBy("host", "region").agg(F.count("*").alias("held")))
    whole = held.filter("region = ''").select("host", F.col("held").alias("all_held"))
    chosen = (held.join(whole, "host").filter("held = all_held")
              .groupBy("host").agg(F.max_by("region", F.struct(F.length("region"), "region")).alias("region")))
    fixed = votes.filter(is_template).groupBy("host").agg(F.collect_set("path").alias("template"))
    return hosts.select("host").join(chosen, "host", "left").join(fixed, "host", "left").join(content, "host", "left")


def _in_article(path: str) -> bool:
    return any(label.partition(".")[0] in ARTICLES for label in path.split(">"))


def main_text(html: str | None, region: str | None = None, template: list[str] | None = None,
              kept: list[str] | None = None) -> str:
    """A page's blocks in its host's content region, joined by empty lines.

    Boilerplate is left out by its marks wherever it stands, but for the paths in
    ``kept``.  Template text is
    left out too, but for an article's, which may well repeat.  A page without
    that region is read in its own articles, or else as a whole.
    """
    found = list(blocks(parse(html), kept=set(kept if kept is not None else ())))
    inside = [(p, t) for p, t in found if region is not None and (p == region or p.startswith(region + ">"))]
    chosen = inside or [(p, t) for p, t in found if _in_article(p)] or found
    return "\n\n".join(t for p, t in chosen if _in_article(p) or p not in (template if template is not None else ()))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: (page_id, url, text), text empty if there is none.

    Null html is empty; urls without a host count as one host.  Repeated rows
    are read one by one, other columns left out, and no pages give no rows.
    """
    host, _ = url_host_and_path(pages[url_col])
    named = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), pages[html_col].alias("html"),
                         host.alias("host"))
    wrappers = induce_wrappers(named.select("host", F.col("page_id").alias("key"), "html"))

    @F.pandas_udf("string")
    def read(html: pd.Series, region: pd.Series, template: pd.Series, kept: pd.Series) -> pd.Series:
        return pd.Series([main_text(*page) for page in zip(html, region, template, kept)], dtype=object)

    return named.join(wrappers, "host", "left").select(
        "page_id", "url", read("html", "region", "template", "kept").alias("text"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_text(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
