"""Main text of web pages: site templates are found by counting element subtrees per host.

Every page is parsed once into blocks of text. Each block carries the hashes of the
element subtrees around it. Subtrees that recur on many pages of a host belong to
the site's template, and their blocks are left out.
"""

from __future__ import annotations

import html
import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloader.llm.storage import stored

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>)|[!?/][^>]*>)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")
#: What becomes of an element's text: kept, kept if the page has no other article, or dropped (by a name, or for good).
KEPT, SPARE, NAMED, DROPPED = range(4)

#: Elements whose content is not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "math", "title", "object"}
#: Elements that hold no part of an article.
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
#: Names in class, id or role that mark such an element, also as the end of a longer name, like main-menu.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "contentinfo", "cookie", "cookies", "consent",
    "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing",
    "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}
#: Names of what readers wrote.
COMMENT_NAMES = {"comment", "comments"}
#: Parts of a name that say nothing about what an element holds.
PLAIN_PARTS = {"area", "block", "box", "container", "content", "inner", "item", "items", "list", "section", "thread", "wrap", "wrapper"}
#: A name with one of these is about the layout: with-sidebar, no-comments.
LAYOUT_PARTS = {"with", "without", "has", "no", "hide", "show"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br",
}
#: Elements of running text. Inside an article they are never taken for a part of the template.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "blockquote", "td", "th", "tr", "tbody", "dt", "dd", "body", "html"} | INLINE
#: Elements that end when another of the listed ones begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Element:
    __slots__ = ("tag", "parent", "fate", "main", "digest", "hash")

    def __init__(self, tag: str, parent: _Element | None, fate: int, main: bool):
        self.tag, self.parent, self.fate, self.main = tag, parent, fate, main
        self.digest, self.hash = xxhash.xxh64(tag), 0


def named_aside(attributes: str) -> int:
    """What the names in a tag's attributes make of its text."""
    fate = KEPT
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = WORDS.findall(name)
            while len(parts) > 1 and parts[-1] in PLAIN_PARTS:
                parts.pop()
            if parts and LAYOUT_PARTS.isdisjoint(parts):
                fate = max(fate, DROPPED if parts[-1] in COMMENT_NAMES else NAMED if parts[-1] in ASIDE_NAMES else KEPT)
    return fate


def page_blocks(page: str) -> tuple[list[tuple[str, list[int]]], list[int]]:
    """Blocks of text with the hashes of the subtrees around each, and all different subtree hashes of the page.

    If the page marks its article (``article`` or ``main``), only blocks inside it are
    returned. An article inside an element that only its name marks as an aside counts if there is no other. White space within a block becomes one space; character references are decoded.
    """
    root = _Element("html", None, KEPT, False)
    at, blocks, words, found = root, [], [], []

    def flush() -> None:
        if words:
            text = " ".join("".join(words).split())
            if text:
                blocks.append((text, at))
            words.clear()

    def close(until: _Element) -> None:
        nonlocal at
        while at is not until:
            at.hash = at.digest.intdigest() - (1 << 63)
            found.append(at)
            at.parent.digest.update(at.hash.to_bytes(8, "little", signed=True))
            if at.tag not in INLINE:
                flush()
            at = at.parent

    def nearest(tags: set[str]) -> _Element | None:
        """The closest open element among ``tags`` that no table, list or section shields."""
        node = at
        while node.parent is not None and node.tag not in tags:
            if tags != {node.tag} and node.tag in ("table", "ul", "ol", "dl", "div", "section", "article", "main", "td", "blockquote"):
                return None
            node = node.parent
        return node if node.parent is not None else None

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            at.digest.update(text.encode("utf-8", "replace"))
            if at.fate <= SPARE:
                words.append(text)

    position = 0
    while (match := TAG.search(page, position)) is not None:
        add(page[position : match.start()])
        position = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            node = at
            while node.parent is not None and node.tag != tag:
                node = node.parent
            if node.parent is not None:
                close(node.parent)
            continue
        if tag == "br" or tag == "hr":
            words.append(" ")
        if tag in VOID:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, position)
            position = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            open_one = nearest(ENDS[tag]) if tag in ENDS else nearest({"p"})
            if open_one is not None:
                close(open_one.parent)
            flush()
        fate, article = at.fate, tag in ("article", "main")
        if tag in ASIDE or (tag == "header" and not at.main):
            fate = DROPPED
        elif fate < DROPPED and "=" in match[3] and tag not in ("body", "html", "main"):
            fate = max(fate, named_aside(match[3]))
        if article and at.fate == NAMED and fate == NAMED:
            fate = SPARE
        at = _Element(tag, at, fate, (at.main or article) and fate <= SPARE)
    add(page[position:])
    close(root)
    flush()
    for fate in (KEPT, SPARE):
        if any(node.main and node.fate == fate for _, node in blocks):
            blocks = [(text, node) for text, node in blocks if node.main and node.fate == fate]
            break
    out = []
    for text, node in blocks:
        around = []
        while node is not root:
            if not (node.main and (node.tag in PROSE or node.tag in ("article", "main"))) and node.tag not in ("body", "html"):
                around.append(node.hash)
            node = node.parent
        out.append((text, around))
    return out, list({node.hash for node in found if node.tag not in PROSE or not node.main})


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))


def main_texts(pages: DataFrame, min_pages: int = 5, min_share: float = 0.2, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    A subtree is part of the template of a host if it occurs on ``min_pages`` of its pages
    and on a share of ``min_share`` of them. Pages with the same text count as one here, so
    that copies of a page do not make its own text a template. Blocks are joined by an empty line. A null
    page gives an empty text; pages with a null or odd address share the empty host.
    """

    @F.pandas_udf("blocks array<struct<text string, subtrees array<long>>>, subtrees array<long>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        rows = [page_blocks(t) for t in texts.fillna("")]
        return pd.DataFrame({"blocks": [[{"text": t, "subtrees": s} for t, s in blocks] for blocks, _ in rows], "subtrees": [s for _, s in rows]})

    host = host_of(F.col(url_col)).alias("host")
    parsed = stored(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host, parse(F.col(html_col)).alias("page")).select("page_id", "url", "host", "page.*"), "parsed-pages")
    different = parsed.groupBy("host", F.xxhash64("blocks.text").alias("content")).agg(F.min("subtrees").alias("subtrees"))
    different = stored(different.select("host", "subtrees"), "different-pages")
    totals = different.groupBy("host").agg(F.count("*").alias("pages"))
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    # At most (subtrees of a page) / min_share subtrees of a host pass, however many pages it has.
    template = counts.join(totals, "host").where(F.col("count") >= min_share * F.col("pages"))
    template = stored(template.groupBy("host").agg(F.collect_set("subtree").alias("template")), "templates")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.arrays_overlap(b["subtrees"], F.col("template")), F.lit(False)))
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n\n")
    return parsed.join(template, "host", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
