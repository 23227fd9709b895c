"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events once. They are cut into lines at block
elements: each line knows its text, the tags within it and the elements around it. Elements
that say what they are (menus, forms, adverts, comments ...) are set aside, and so are lists
that consist of links. What is left competes by its text-to-tag ratio: the ratios are
smoothed with a Gaussian along the page, so that a short paragraph between long ones counts
with them, and a threshold between the high and the low ratios picks the lines of content.

Those lines select a region, not themselves: the article that holds most of them, or without
one the smallest element around nearly all of them. Every line of the region that was not
set aside belongs to the main text, however short it is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripline.llm.common import free_name

# Elements without an end tag, and those that do not end a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text, and words in class, id or role that say the same.
ASIDE = frozenset("nav footer aside form script style noscript template head title button select textarea option "
                  "iframe object svg canvas audio video dialog menu".split())
ASIDE_WORDS = frozenset("ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc footer sidebar aside "
                        "complementary contentinfo search cookie cookies consent gdpr notice popup modal newsletter "
                        "subscribe signup login share sharing social related recommended comment comments commentlist "
                        "respond replies disqus widget masthead hidden".split())
# An element on the left ends when one of those on the right opens beside it; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
            "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SCOPES = frozenset("ul ol dl table tr div section article main aside nav header footer body blockquote".split())

SIGMA = 1.5  # lines
LINKED = 0.8  # share of linked text from which a list is a menu
REGION_SHARE = 0.9


class Element:
    """An element, with the amount of text and links inside it that are not set aside."""

    __slots__ = ("tag", "parent", "block", "aside", "whole", "in_link", "in_article", "chars", "linked", "links",
                 "kept", "content", "chosen")

    def __init__(self, tag: str, parent: Element | None, aside: bool = False, whole: bool = False):
        self.tag, self.parent, self.aside, self.whole = tag, parent, aside, whole
        self.block = parent.block if tag in INLINE else self  # innermost block element
        self.in_link = tag == "a" or parent is not None and parent.in_link
        self.in_article = parent is not None and (parent.in_article or parent.tag == "article")
        self.links = int(tag == "a")
        self.chars = self.linked = self.content = 0
        self.kept = self.chosen = False

    def is_menu(self) -> bool:
        return (self.links > 2 and self.linked > LINKED * self.chars
                and self.tag not in ("", "html", "body", "article", "main"))


class Lines(HTMLParser):
    """Streams a page into lines: (text, number of tags, innermost block element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", None)]  # in page order, so an element follows the one around it
        self.open = self.elements.copy()
        self.depth = Counter()  # open elements by tag
        self.found: list[tuple[str, int, Element]] = []
        self.pieces: list[str] = []
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def _end_line(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.found.append((text, self.tags, self.open[-1].block))
                self.tags = 0
            self.pieces = []

    def _close(self, element: Element) -> None:
        """Close an element and those within it."""
        done = None
        while done is not element:
            done = self.open.pop()
            self.depth[done.tag] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._end_line()
            self._close_implied(tag)
        self.tags += 1
        if tag in VOID:
            return
        parent, aside = self.open[-1], tag in ASIDE
        whole = tag in ("article", "main")
        if attrs:
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")).lower()
            whole = whole or "articlebody" in names
            words = not (whole or tag in ("html", "body")) and not ASIDE_WORDS.isdisjoint(re.split("[^a-z0-9]+", names))
            aside = aside or words or any(k == "hidden" for k, _ in attrs)
        element = Element(tag, parent, parent.aside or aside, whole)
        # The page's header is set aside, an article's own one holds its headline.
        if tag == "header" and not element.in_article:
            element.aside = True
        self.elements.append(element)
        self.open.append(element)
        self.depth[tag] += 1

    def _close_implied(self, tag: str) -> None:
        around = self.open[-1].block
        while around.parent and around.tag not in SCOPES:
            if around.tag == "p" or tag in ENDED_BY.get(around.tag, ()):
                return self._close(around)
            around = around.parent.block
        if tag in ENDED_BY.get(around.tag, ()):  # a table's row
            self._close(around)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        if self.depth[tag]:
            for element in reversed(self.open):
                if element.tag == tag:
                    return self._close(element)
                if element.tag in SCOPES and tag in INLINE:
                    return

    def handle_data(self, data: str) -> None:
        innermost = self.open[-1]
        if not innermost.aside:
            self.pieces.append(data)
            innermost.chars += len(data)
            if innermost.in_link:
                innermost.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in reversed(self.elements[1:]):
            around = element.parent
            around.chars += element.chars
            around.linked += element.linked
            around.links += element.links
        for element in self.elements:  # neither a list of links itself nor within one
            element.kept = not element.is_menu() and (element.parent is None or element.parent.kept)


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian mean of each line's ratio and its neighbours'; the page's ends weigh fewer lines."""
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    weights = np.exp(-reach**2 / (2 * sigma**2))
    full = np.convolve(ratios, weights)[len(reach) // 2:][:len(ratios)]
    return full / np.convolve(np.ones(len(ratios)), weights)[len(reach) // 2:][:len(ratios)]


def threshold(ratios: np.ndarray) -> float:
    """The border of two clusters on a line: halfway between their means."""
    border = ratios.mean()
    for _ in range(50):
        high = ratios >= border
        if high.all():
            break
        new = (ratios[high].mean() + ratios[~high].mean()) / 2
        if new == border:
            break
        border = new
    return border


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by single spaces; empty without any."""
    page = Lines()
    page.feed(html or "")
    page.close()

    lines = [line for line in page.found if line[2].kept]
    if not lines:
        return ""
    ratios = smoothed(np.array([len(text) / max(tags, 1) for text, tags, _ in lines]))
    content = ratios >= threshold(ratios)
    for (text, _, block), is_content in zip(lines, content.tolist()):
        block.content += len(text) * is_content
    for element in reversed(page.elements[1:]):
        element.parent.content += element.content
    articles = [e for e in page.elements if e.whole and e.kept and not e.aside and not e.in_article and e.chars]
    enough = REGION_SHARE * page.elements[0].content
    region = (max(articles, key=lambda e: (e.content, e.chars)) if articles else
              min((e for e in page.elements if e.content >= enough), key=lambda e: e.chars))
    region.chosen = True
    for element in page.elements[1:]:
        element.chosen = element.chosen or element.parent.chosen
    return " ".join(text for text, _, block in lines if block.chosen)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with their main text in a last column ``main_text``.

    A null or empty page has an empty text. Repeated rows get equal texts, an empty table
    stays empty, and every other column keeps its values; the new one is called ``main_text_``
    if there is a column of that name already.
    """
    name = free_name(pages, "main_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py()) for value in batch.column(html)]
            yield batch.append_column(name, pa.array(texts, pa.string()))

    return pages.mapInArrow(run, T.StructType([*pages.schema.fields, T.StructField(name, T.StringType())]))
