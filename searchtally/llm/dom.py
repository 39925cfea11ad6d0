"""A small, forgiving reader of HTML: the element tree and the text blocks of a page."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from html import unescape

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|title|svg)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+>", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# An open element that ends where one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
# Elements that end what ENDED_BY would otherwise reach across.
LISTS = frozenset("ul ol dl table select".split())
ARTICLES = frozenset(("article", "main"))
# Whatever else begins, text included, ends an open head.
HEAD_PARTS = frozenset("base link meta".split())

BOILERPLATE_TAGS = frozenset("nav footer aside form button select dialog menu head object".split())
BOILERPLATE_ROLES = frozenset("navigation contentinfo complementary search dialog alert alertdialog menu menubar".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr notice notices "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus replies related share sharing "
    "social newsletter subscribe popup modal overlay widget pagination".split())
# Parts that say which or where beside such a word, as in "site-footer" or "related-posts".
# With any other part, as in "has-sidebar" or "related-work", a name means something else.
PLAIN_PARTS = frozenset(
    "area articles bar block body bottom box button buttons container form global icons inner item items left links list main "
    "page post posts primary right secondary section signup site slot top unit wrap wrapper".split())
# These head a page, but inside an article they hold its title.
HEADERS = frozenset(("header", "banner", "masthead"))
HEADER_PARTS = frozenset("global main site top".split())
# Ends the label of an element that is boilerplate by its marks.
MARKED = " *"
DEEPEST = 150


def named_as(names: list[set[str]], words: frozenset[str], beside: frozenset[str]) -> bool:
    """Whether a class or id name consists of ``words``, alone or with parts from ``beside``."""
    return any(not parts.isdisjoint(words) and parts <= words | beside for parts in names)


class Node:
    """An element: its label (tag and first class), parts in order (texts and
    nodes), and whether it is boilerplate by its own marks."""

    __slots__ = ("tag", "label", "parts", "boilerplate", "article")

    def __init__(self, tag: str, marks: str, inside: Node | None):
        names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMED.finditer(marks)} if "=" in marks else {}
        first = names.get("class", "").split()
        self.tag, self.label, self.parts = tag, tag + "".join("." + c for c in first[:1]), []
        self.article = tag in ARTICLES or names.get("role") in ARTICLES or bool(inside and inside.article)
        words = [set(re.findall(r"[^\d_-]+", name)) for name in first + names.get("id", "").split()]
        self.boilerplate = tag not in ("html", "body") and bool(
            tag in BOILERPLATE_TAGS or names.get("role") in BOILERPLATE_ROLES
            or named_as(words, BOILERPLATE_WORDS, PLAIN_PARTS)
            or not self.article and (tag in HEADERS or names.get("role") in HEADERS or named_as(words, HEADERS, HEADER_PARTS))
            or marks and HIDDEN.search(marks))
        if self.boilerplate:
            self.label += MARKED


def parse(html: str | None) -> Node:
    """The tree of a page, whatever is missing or left open in it.

    Elements nested deeper than :data:`DEEPEST` are read as parts of the one
    there, so their text is kept.  If all articles stand in elements marked as
    boilerplate, such as a form around the page, those are none.  The root's
    ``article`` says whether the page has an article.
    """
    root = Node("", "", None)
    has_article, around_articles = False, []
    open_nodes, end = [root], 0
    html = html or ""

    def add_text(text: str) -> None:
        if open_nodes[-1].tag == "head" and text.strip():
            open_nodes.pop()
        open_nodes[-1].parts.append(text)

    for m in MARKUP.finditer(html):
        if m.start() > end:
            add_text(html[end:m.start()])
        end = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[depth].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        if open_nodes[-1].tag == "head" and tag not in HEAD_PARTS:
            open_nodes.pop()
        if tag not in INLINE:
            for depth in range(len(open_nodes) - 1, 0, -1):
                above = open_nodes[depth].tag
                if above == "p" or tag in ENDED_BY.get(above, ()):
                    del open_nodes[depth:]
                    if above != "td" and above != "th":
                        break
                elif above not in INLINE and (above in LISTS or tag not in ENDED_BY):
                    break
        node = Node(tag, m[4], open_nodes[-1])
        open_nodes[-1].parts.append(node)
        if node.article and not node.boilerplate and not open_nodes[-1].article:
            marked = [above for above in open_nodes if above.boilerplate]
            has_article |= not marked
            around_articles += marked
        if tag not in VOID and not m[4].endswith("/") and len(open_nodes) < DEEPEST:
            open_nodes.append(node)
    add_text(html[end:])
    if not has_article:
        for node in around_articles:
            node.boilerplate, node.label = False, node.label.removesuffix(MARKED)
    root.article = has_article or bool(around_articles)
    return root


def blocks(node: Node, path: str = "", kept: Container[str] | None = ()) -> Iterator[tuple[str, str]]:
    """(path, text) of each block under ``node`` in page order, without
    boilerplate: character references decoded, white space made single.  Marked
    elements are read if their path is in ``kept``, or all if that is None."""
    found: list[tuple[str, list[str]]] = [(path, [])]

    def walk(inside: Node, at: str) -> None:
        for part in inside.parts:
            if isinstance(part, str):
                found[-1][1].append(part)
            elif part.boilerplate and kept is not None and f"{at}>{part.label}" not in kept:
                found.append((at, []))
            elif part.tag in INLINE and not part.boilerplate:
                if part.tag == "br":
                    found[-1][1].append(" ")
                walk(part, at)
            else:
                below = f"{at}>{part.label}"
                found.append((below, []))
                walk(part, below)
                found.append((at, []))

    walk(node, path)
    for at, texts in found:
        text = " ".join(unescape("".join(texts)).split())
        if text:
            yield at, text
