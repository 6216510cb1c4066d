"""Main text of web pages by scoring the element tree.

Every paragraph passes points for its length and its commas to the elements
around it, fewer the further out they are.  An element's points are cut by the
share of its text that lies in links.  The best element holds the article; parts
beside it or further out that score well, and plain text between them, are kept
with it.  Menus, forms, adverts and the like are known by tag or class.  But a
tag or class says nothing about an element that the article itself lies in, such
as a form or a wrapper around the whole page.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content is no text of the page; it ends at their end tag only.
RAW = "script|style|title|textarea|noscript|template|iframe|object|svg|select"
#: Elements whose text is never part of an article.
NEVER = {"head", "button"}
#: Elements around an article: menus, headers, footers, sidebars and forms.
ASIDE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold one paragraph; its points go to the element around it.
PARAGRAPHS = {"p", "pre", "li", "dd", "dt", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption"}
#: Elements that end an open element of the same group.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
#: Words in a class, id or role that mark other things than the article.
OTHER = re.compile(
    r"(?:^|[\s_\"'=-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav|navbar|navigation|sidebar|comments?|disqus|cookies?|consent|notice|"
    r"newsletter|subscribe|popup|modal|share|sharing|social|related|breadcrumbs?|footer|header|masthead|toolbar|login|signup|widget|"
    r"pagination|complementary)(?=$|[\s_\"'-])", re.I)
#: Words for parts that can be longer than the article.
REMARKS = re.compile(r"(?:^|[\s_\"'=-])(?:comments?|disqus|cookies?|consent|notice|newsletter)(?=$|[\s_\"'-])", re.I)
#: Names that tell what an element has around or in it, not what it is.
HAS = re.compile(r"\b(?:has|with|no|without)[-_]\w+", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"\s(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|style\s*=\s*[\"'][^\"']*display\s*:\s*none)", re.I)
ATTRIBUTES = r"(?:(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^<>]*+)"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*+)({ATTRIBUTES})>|<[!?/][^<>]*+>", re.I | re.S)


class _Element:
    __slots__ = ("around", "aside", "chars", "headed", "held", "hidden", "linked", "points", "strong", "tag")

    def __init__(self, tag: str, around: _Element | None, hidden: bool, aside: bool = False, strong: bool = False):
        """``strong``: what tells an aside is a tag, or a name for parts that can be longer than the article."""
        self.tag, self.around, self.hidden, self.aside, self.strong = tag, around, hidden, aside, strong
        self.headed = False  # holds a page title or the main part
        self.chars = self.linked = 0
        self.points = self.held = 0.0

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.chars, 1))

    def outermost_aside(self) -> _Element | None:
        element, found = self, None
        while element:
            if element.aside:
                found = element
            element = element.around
        return found

    def within(self, other: _Element) -> bool:
        element = self
        while element is not None and element is not other:
            element = element.around
        return element is not None


def _unmark_wrappers(blocks: list[tuple[_Element, str, int, float]]) -> None:
    """Asides that hold the article are none.

    Weak ones are wrappers if they hold most of the page's points, strong ones
    if there is next to nothing outside all asides.  Then the same is asked of
    the asides within."""
    while True:
        asides: dict[int, tuple[_Element, float]] = {}
        free = 0.0
        for holder, text, linked, points in blocks:
            points *= 1 - linked / len(text)
            aside = holder.outermost_aside()
            if aside:
                asides[id(aside)] = aside, asides.get(id(aside), (aside, 0.0))[1] + points
            else:
                free += points
        total = free + sum(points for _, points in asides.values())
        wrappers = [e for e, points in asides.values() if points * 2 > total
                    and (not e.strong or free < 3 and free * 10 < points and (e.headed or free == 0))]
        if not wrappers:
            return
        for element in wrappers:
            element.aside = False


def _blocks(html: str) -> list[tuple[_Element, str]]:
    """The blocks of text outside asides, each with the element it lies in; all elements around them get their points."""
    root = _Element("html", None, False)
    here, links, at = root, 0, 0
    blocks: list[tuple[_Element, str, int, float]] = []
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            holder = here
            while holder.around and holder.tag in INLINE:
                holder = holder.around
            linked = min(linked, len(text))
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            blocks.append((holder, text, linked, points))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not here.hidden:
            parts.append(unescape(text))
            linked += len(text) if links else 0

    for token in TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_block()
        if tag in VOID:
            continue
        if not token[2]:
            ends = ENDED_BY.get(tag, ())
            open_one = here
            while ends and open_one.around and (open_one.tag in INLINE or open_one.tag in ends):
                if open_one.tag in ends:
                    here = open_one.around
                open_one = open_one.around
            names = HAS.sub("", " ".join(NAMES.findall(token[4]))) if token[4] else ""
            named = bool(OTHER.search(names))
            if tag == "h1" or tag in ("main", "article") and not named:
                element = here
                while element and not element.headed:
                    element.headed = True
                    element = element.around
            named = named and tag not in ("html", "body", "main", "article")
            hidden = here.hidden or tag in NEVER or named and tag in INLINE or bool(token[4] and HIDDEN.search(token[4]))
            here = _Element(tag, here, hidden, named or tag in ASIDE, tag in ASIDE or bool(REMARKS.search(names)))
            links += tag == "a"
        else:
            open_one = here
            while open_one.around and open_one.tag != tag:
                open_one = open_one.around
            if open_one.around:
                here = open_one.around
            links = max(0, links - (tag == "a"))
    add(html[at:])
    end_block()

    _unmark_wrappers(blocks)
    kept = []
    for holder, text, linked, points in blocks:
        if holder.outermost_aside():
            continue
        kept.append((holder, text))
        share = 1
        element = holder.around if holder.around and holder.tag in PARAGRAPHS else holder
        while element:
            element.points += points / share
            share += 1
            element = element.around
        element = holder
        while element:
            element.chars += len(text)
            element.linked += linked
            element.held += points * (1 - linked / len(text))
            element = element.around
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space; empty if there is none.

    Character references are decoded and white space inside a block becomes one
    space.  Tags that are never closed, or cut off, do no harm.
    """
    blocks = _blocks(html or "")
    elements: dict[int, _Element] = {}
    for holder, _ in blocks:
        element = holder
        while element and id(element) not in elements:
            elements[id(element)] = element
            element = element.around
    candidates = [e for e in elements.values() if e.tag not in PARAGRAPHS and e.tag not in INLINE]
    if not candidates:
        return ""
    best = max(candidates, key=_Element.score)
    article = best
    while article and article.tag != "article":
        article = article.around
    beside: dict[int, list[_Element]] = {}
    for element in elements.values():
        beside.setdefault(id(element.around), []).append(element)
    plain = lambda e: e.linked * 4 < e.chars
    if article:
        least = max(article.score() * 0.2, 3)
        kept = [article, *(e for e in beside[id(article.around)] if e is not article and (e.score() >= least or e.tag in PARAGRAPHS and plain(e)))]
        return " ".join(text for holder, text in blocks if any(holder.within(k) for k in kept))
    # without an article element its parts can lie apart: look beside every element around the best one
    kept, around, least = [best], set(), max(best.held * 0.2, 3)
    element = best
    while element.around:
        kept += [e for e in beside[id(element.around)] if e is not element and plain(e) and (e.held >= least or id(e) not in beside)]
        element = element.around
        around.add(id(element))
    return " ".join(text for holder, text in blocks if id(holder) in around or any(holder.within(k) for k in kept))


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page, taken from its whole html.

    Null and empty pages have an empty text.  A column that has the new name is
    replaced, all others and all rows stay.
    """
    kept = [c for c in pages.columns if c != text_column]

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return pages.select(*(F.col(f"`{c}`") for c in kept), text(F.col(f"`{html_column}`")).alias(text_column))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
