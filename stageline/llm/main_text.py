"""Extract the main text of web pages by the ratios of their tag paths.

A page is a sequence of text blocks (headings, paragraphs, list items ...).
Each block has a tag path: the elements from the root to the block.  Per path,
text length and punctuation are summed and divided by the number of blocks.
Both ratios are fused into one score, smoothed over paths that lie next to each
other in the page, and compared with the spread of all scores.  Blocks of the
chosen paths mark the elements that hold the article; what lies in these is the
main text, short headings and single lines included.

Some paths can't be content, whatever their ratios: those through elements,
roles or class names that stand for menus, footers, adverts, forms and so on,
and, in pages that mark their article, those outside of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageline.llm.rows import map_batches, packed, unpacked
from stageline.llm.words import field as column_of
from stageline.llm.words import slices

#: Elements without text for readers, or with text that is never part of an article.
UNREAD = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "audio", "video", "canvas", "datalist"}
BESIDE = {"nav", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}
#: Words of class names, ids and roles that say the same of any element; the first ones also with an ending.
BESIDE_NAME = re.compile(
    "(?:advert|breadcrumb|comment|consent|cookie|copyright|disqus|footer|login|masthead|menu|modal|navbar|navigation|newsletter"
    "|notice|pagination|popup|promo|recommend|related|respond|share|sharing|sidebar|signup|social|sponsor|subscri|toolbar|widget)[a-z]*"
    "|ads?|alert|banner|complementary|contentinfo|dialog|form|nav|pager|replies|reply|search|skip"
)
#: What marks the article itself; a header inside of it is its own.
ARTICLE_MARKS = {"article", "main"}

#: Elements within a line of text.  All others begin and end a block.
INLINE = set(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label map mark meter nobr output picture
    progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of these ends the open elements named beside it, up to the nearest list, table or section.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "td", "th"}

PUNCTUATION = re.compile(r"[.,;:!?…、。]")
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: A path is chosen if its score is at least this share of the scores' standard deviation, or the highest.
SPREAD_SHARE = 0.8


@dataclass
class Element:
    """An open element; ``path`` is a number that equal tag paths share."""

    tag: str
    number: int
    parent: Element | None
    path: int
    beside: bool
    article: Element | None


@dataclass
class Block:
    """One block of text, the element it lies in, and how much of it is links."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class Page(HTMLParser):
    """The text blocks of one page, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple, int] = {}
        self.elements = self.links = self.unread = 0
        self.open = [Element("", 0, None, 0, False, None)]
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.feed(html)
        if re.match("<[a-zA-Z/!?]", self.rawdata):  # a tag or comment that the page's end cuts off
            self.rawdata = ""
        self.close()

    def _end_block(self) -> None:
        self.current = None

    def _pop_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.unread -= element.tag in UNREAD
        del self.open[depth:]
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag == "a":
                self.links = 1
            if tag == "br":
                self.handle_data(" ")
            return
        self._end_block()
        self.links = 0
        if tag in VOID:
            return
        for depth in range(len(self.open) - 1, 0, -1):  # tags whose end may be left out
            above = self.open[depth].tag
            if above == "p" or above in ENDS.get(tag, ()):
                self._pop_to(depth)
            elif above in HOLDS or tag not in ENDS:
                break
        parent = self.open[-1]
        given = {name: value or "" for name, value in attrs}
        names = {w.lower() for key in ("class", "id", "role") if key in given for w in NAME_WORDS.findall(given[key])}
        article = parent.article
        beside = parent.beside or tag in BESIDE or "hidden" in given or bool(HIDDEN.search(given.get("style", "")))
        if tag not in ("html", "body"):  # their names describe the whole page
            beside = beside or any(map(BESIDE_NAME.fullmatch, names)) or (article is None and (tag == "header" or "header" in names))
        self.elements += 1
        path = self.paths.setdefault((parent.path, tag, " ".join(sorted(names))), len(self.paths) + 1)
        element = Element(tag, self.elements, parent, path, beside, article)
        if not beside and tag != "body" and (tag == "article" or article is None and (names | {tag}) & ARTICLE_MARKS):
            element.article = article if article and article.tag == "article" else element
        self.unread += tag in UNREAD
        self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = 0 if tag == "a" else self.links
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                return self._pop_to(depth)
        self._end_block()

    def handle_data(self, data: str) -> None:
        if self.unread or self.open[-1].beside:
            return
        if self.current is None:
            self.current = Block(self.open[-1])
            self.blocks.append(self.current)
        self.current.parts.append(data)
        self.current.linked += len(data) * self.links


def smooth(values: np.ndarray) -> np.ndarray:
    """Values of neighbouring paths weighted by a small bell curve."""
    weights = np.array([0.25, 0.5, 0.25])
    return np.convolve(values, weights, "same") if len(values) > 2 else values


def path_scores(path: np.ndarray, length: np.ndarray, marks: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """One score per path from the text length, punctuation and links of its blocks."""
    blocks = np.bincount(path)
    text, points, links = (np.bincount(path, weights) for weights in (length, marks, linked))
    fused = text / blocks * (1 + points / blocks)
    return np.sqrt(fused * smooth(fused)) * (1 - links / text)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by line ends, white space within a block as one space."""
    if not html:
        return ""
    blocks = [(b.element, " ".join("".join(b.parts).split()), b.linked) for b in Page(html).blocks]
    blocks = [b for b in blocks if b[1]]
    marked = [b for b in blocks if b[0].article]
    blocks = [b for b in marked if b[0].article.tag == "article"] or marked or blocks
    if not blocks:
        return ""
    numbers: dict[int, int] = {}
    path = np.array([numbers.setdefault(element.path, len(numbers)) for element, _, _ in blocks])
    length = np.array([len(text) for _, text, _ in blocks], float)
    marks = np.array([len(PUNCTUATION.findall(text)) for _, text, _ in blocks], float)
    linked = np.minimum([linked for _, _, linked in blocks], length)
    score = path_scores(path, length, marks, linked)
    chosen = score >= min(SPREAD_SHARE * score.std(), score.max())
    holders = set()
    for (element, _, _), number in zip(blocks, path, strict=True):
        if chosen[number]:
            holders.add((element.article or element.parent or element).number)
    kept = []
    for element, text, _ in blocks:
        above: Element | None = element
        while above is not None and above.number not in holders:
            above = above.parent
        if above is not None:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the main text of every page.

    Returns ``row`` (all columns of ``pages``) and ``main_text``, which is empty
    for a null or empty page and for one without an article.  Pages are judged
    one by one: repeated rows give equal results, an empty table gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "row.text_"):
            texts = [main_text(page) for page in column_of(batch, "row.text_").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])

    rows = packed(pages, html)
    out = map_batches(rows, run, f"row {rows.schema['row'].dataType.simpleString()}, main_text string")
    return out.select(unpacked(pages, html), F.col("main_text"))
