"""Main text of web pages from parser events and text-to-tag ratios.

The standard library's parser reads a page once and turns it into blocks of
text. Blocks inside menus, footers, adverts and the like are dropped by their
element or its class, unless a class marks an element that holds most of the
article. The others are ranked by how much text they have for each
tag; the ratios are smoothed along the page, and blocks over the threshold are
taken for content. The article elements around most of that content are kept with
all their blocks, short ones too. On a page without such elements the ratios alone tell
where the article begins and ends, but for headings and short sentences at its edges.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
    summary table tbody td tfoot th thead title tr ul""".split())
CONTAINERS = frozenset("article body div html main section table td".split())
# Elements, and words in class, id and role attributes, that mark text around the article.
FURNITURE = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object script select
    style svg template textarea title""".split())
FURNITURE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation
    newsletter notice notices notification pager pagination popup promo promotion related reply replies search share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# These stand around the article, but may also head the article itself.
HEADS = frozenset(["header"])
# Elements that are furniture unless they hold most of the article, as forms around a whole page do.
DOUBTFUL = frozenset(["form"])
ARTICLES = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SMOOTHING = 1.0

_SENTENCE = re.compile(r"[.!?\u2026\u3002][\"')\]\u00bb\u201d\u2019]*$")
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Block(NamedTuple):
    text: str
    tags: int
    containers: tuple[int, ...]  # numbers of the containers around it, outermost first
    marked: tuple[int, ...]  # numbers of the elements around it whose names speak of furniture
    heading: bool = False


class _Element(NamedTuple):
    tag: str = ""
    furniture: bool = False
    containers: tuple[int, ...] = ()
    marked: tuple[int, ...] = ()


class _Blocks(HTMLParser):
    """Collects every block outside of elements that are always page furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.articles: dict[int, str] = {}  # article and main elements by number
        self._open: list[_Element] = []
        self._text: list[str] = []
        self._tags = self._elements = 0

    def _state(self) -> _Element:
        return self._open[-1] if self._open else _Element()

    def flush(self) -> None:
        """End the current block."""
        text = " ".join("".join(self._text).split())
        state = self._state()
        if text and not state.furniture:
            heading = any(e.tag in HEADINGS for e in self._open)
            self.blocks.append(_Block(text, self._tags, state.containers, state.marked, heading))
        self._text, self._tags = [], 0

    def _is_marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether the names of an element speak of page furniture."""
        around = {e.tag for e in self._open}
        if tag in ("html", "body", "main") or (tag == "article" and "article" not in around):
            return False
        named = {key: value for key, value in attrs if value}
        if around & ARTICLES:  # ids name topics here, and words within a class say little
            names = {n for key in ("class", "role") for n in named.get(key, "").lower().split()} | {tag}
            return bool(names & FURNITURE_NAMES) or tag in DOUBTFUL
        names = {n.lower() for key in ("class", "id", "role") for n in _NAMES.findall(named.get(key, ""))} | {tag}
        return bool(names & (FURNITURE_NAMES | HEADS)) or tag in DOUBTFUL

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
        self._tags += 1
        if tag in VOID:
            self._text.append(" ")
            return
        if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and self._state().tag == tag:
            self._open.pop()  # these end where the next one begins
        _, furniture, containers, marked = self._state()
        self._elements += 1
        if tag in CONTAINERS:
            containers = (*containers, self._elements)
        if tag in ARTICLES:
            self.articles[self._elements] = tag
        if self._is_marked(tag, attrs):
            marked = (*marked, self._elements)
        self._open.append(_Element(tag, furniture or tag in FURNITURE, containers, marked))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self._tags += 1
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag == tag:
                if any(e.tag not in BLOCKS for e in self._open[i:]) and tag not in BLOCKS:
                    del self._open[i]  # misnested inline elements end alone
                else:
                    del self._open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self._state().furniture:
            self._text.append(data)


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian smoothing; weights beyond the ends are left out."""
    reach = int(np.ceil(3 * SMOOTHING))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    full = np.convolve(ratios, kernel)[reach:reach + len(ratios)]
    return full / np.convolve(np.ones(len(ratios)), kernel)[reach:reach + len(ratios)]


def _without_furniture(blocks: list[_Block], articles: dict[int, str]) -> list[_Block]:
    """Leave out marked elements, but none that holds over half of the article.

    The article is here the longest ``article`` element, else the longest
    ``main`` element, else the page.
    """
    held: dict[int, int] = defaultdict(int)
    for block in blocks:
        for c in block.containers:
            held[c] += len(block.text)
    longest = max((c for c in articles if held[c]), key=lambda c: (articles[c] == "article", held[c]), default=None)
    inside = [b for b in blocks if longest is None or longest in b.containers]
    share: dict[int, int] = defaultdict(int)
    for block in inside:
        for m in block.marked:
            share[m] += len(block.text)
    half = sum(len(b.text) for b in inside) / 2
    return [b for b in blocks if all(share[m] > half for m in b.marked)]


def _article(blocks: list[_Block], ratios: np.ndarray, articles: dict[int, str]) -> list[_Block]:
    """All blocks of the article that the text-to-tag ``ratios`` point at."""
    smooth = _smoothed(ratios)
    threshold = min(smooth.std(), smooth.max())
    content = np.where(smooth >= threshold, [len(b.text) for b in blocks], 0)
    for tag in ("article", "main"):
        inside = [any(articles.get(c) == tag for c in b.containers) for b in blocks]
        if content[inside].sum() > content.sum() / 2:
            return [b for b, within in zip(blocks, inside, strict=True) if within]

    # Smoothing lifts whatever stands next to long text, and short paragraphs stay under the
    # threshold: sentences and headings at the edges belong to the article, other short blocks do not.
    own = ratios >= threshold
    told = own | np.array([b.heading or bool(_SENTENCE.search(b.text)) for b in blocks])
    region = np.flatnonzero(content)
    first, last = int(region[0]), int(region[-1])
    while first < last and not told[first]:
        first += 1
    while last > first and not told[last]:
        last -= 1
    while told[max(first - 2, 0):first].any():  # over at most one other block
        first -= 1 if told[first - 1] else 2
    while told[last + 1:last + 3].any():
        last += 1 if told[last + 1] else 2
    return blocks[first:last + 1]


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order, joined by an empty line."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    blocks = _without_furniture(parser.blocks, parser.articles)
    if not blocks:
        return ""
    ratios = np.array([len(b.text) / max(b.tags, 1) for b in blocks])
    return "\n\n".join(b.text for b in _article(blocks, ratios, parser.articles))


def extracted_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's whole ``html``.

    Null and empty pages, and pages of furniture only, have an empty text.
    Every row gives one row, repeated ones too.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch["html"]]
            yield pa.RecordBatch.from_pydict({"page_id": batch["page_id"], "url": batch["url"],
                                              "text": pa.array(texts, pa.string())})

    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id bigint, url string, text string")
