"""The main text of web pages by tag-path ratios.

Text length and punctuation are summed for each path of tags from the root to a text.
Both ratios are smoothed along the page and multiplied; paths above a threshold hold the
content.  The article or main element that holds nearly all of it, or else the innermost
container of all of it with the heading and lead before it, gives the page's text, block
by block.  Parts that are page furniture by their tag or name are left out first, unless the
ratios say that such names stand for nearly all of the content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, a raw-text element, a declaration, or a tag; text is what lies between them.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article body div main section table tbody td tr".split())
ARTICLES = frozenset(["article", "main"])
FURNITURE = frozenset("head nav footer aside form button select dialog menu".split())
# Elements whose class, id or role may mark them as furniture.
NAMED = frozenset("center dd div dl header ol section span table tbody td tr ul".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar"
    " navigation newsletter notice popup promo promotion related reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside them in such a name; 'related-posts' is furniture, 'related-work' isn't.
NEUTRAL_NAMES = frozenset(
    "a area article articles bar block bottom box btn button buttons container content div form group header icons inner item items left link links list main"
    " media message outer page panel post posts right section site slot stories text the thread title top unit user wrap wrapper".split()
)
# An element of these tags ends an open element of the same group.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())

# Share of the content's characters from which an article or main element is the page's article.
ARTICLE_SHARE = 0.9


@dataclass
class Element:
    """An element and its place: the elements inside it have the numbers up to ``last``."""

    tag: str
    parent: int
    path: int
    block: int  # nearest element around the text that isn't inline, itself included
    container: int
    article: int
    in_article: bool
    furniture: bool
    named: bool  # lies in an element whose name marks furniture, or is one
    last: int = 0


@dataclass
class Block:
    """A run of text between block-level tags, and the element that it lies in."""

    element: int
    tag: str
    path: int
    parts: list[str] = field(default_factory=list)
    text: str = ""

    @property
    def heading(self) -> int:
        """1 to 6 for a heading, 7 for other text."""
        return int(self.tag[1]) if re.fullmatch("h[1-6]", self.tag) else 7


def names_furniture(rest: str) -> bool:
    """Whether a class, id or role among a tag's attributes is a name of page furniture."""
    for name in " ".join("".join(found) for found in _NAMES.findall(rest)).split():
        words = {w.lower() for w in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | NEUTRAL_NAMES:
            return True
    return False


class Page:
    """The elements of a page and its non-empty text blocks outside elements that are furniture by their tag.

    Open elements are kept as a stack, and for each tag the places of those that are open, so
    that pages of any depth, with or without end tags, are read in one go.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("", 0, 0, 0, 0, 0, False, False, False)]
        self.blocks: list[Block] = []
        self._stack, self._open = [0], defaultdict(list)
        self._paths: dict[tuple[int, str], int] = {}
        end = html.rfind(">") + 1
        block, at = None, 0
        for found in [*_MARKUP.finditer(html, 0, end), None]:
            text = html[at : found.start() if found else len(html)]
            here = self.elements[self._stack[-1]]
            if text and not here.furniture:
                if block is None:
                    block = Block(self._stack[-1], self.elements[here.block].tag, here.path)
                    self.blocks.append(block)
                block.parts.append(text)
            if found is None:
                break
            at, tag = found.end(), (found["tag"] or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                block = None
            if found["end"]:
                if self._open[tag]:
                    self._close(self._open[tag][-1])
            elif tag not in VOID:
                self._begin(tag, found["rest"])
        self._close(0)
        for block in self.blocks:
            block.text = " ".join(unescape("".join(block.parts)).split())
        self.blocks = [b for b in self.blocks if b.text]

    def _close(self, place: int) -> None:
        """Ends the open elements from this place of the stack on."""
        for number in self._stack[place:]:
            element = self.elements[number]
            element.last = len(self.elements) - 1
            if number:
                self._open[element.tag].pop()
        del self._stack[max(place, 1) :]

    def _begin(self, tag: str, rest: str) -> None:
        # Only inline elements may lie between the new element and the one it ends.
        ended = CLOSED_BY.get(tag, {"p"} if tag in ENDS_PARAGRAPH else set())
        outer = self.elements[self.elements[self._stack[-1]].block]
        if outer.tag in ended:
            self._close(self._open[outer.tag][-1])
        parent, number = self._stack[-1], len(self.elements)
        up = self.elements[parent]
        furniture = up.furniture or tag in FURNITURE or (tag == "header" and not up.in_article)
        path = up.path if tag in INLINE else self._paths.setdefault((up.path, tag), len(self._paths) + 1)
        self.elements.append(
            Element(
                tag, parent, path,
                block=up.block if tag in INLINE else number,
                container=number if tag in CONTAINERS else up.container,
                article=number if tag in ARTICLES else up.article,
                in_article=up.in_article or tag in ARTICLES,
                furniture=furniture,
                named=up.named or (tag in NAMED and "=" in rest and names_furniture(rest)),
            )
        )
        self._open[tag].append(len(self._stack))
        self._stack.append(number)

    def within(self, block: Block, element: int) -> bool:
        return element <= block.element <= self.elements[element].last


def content_weights(blocks: list[Block]) -> np.ndarray:
    """The fused ratio of each block's path: smoothed mean length times smoothed mean punctuation."""
    totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for block in blocks:
        totals[block.path] += (1, len(block.text), 1 + sum(block.text.count(mark) for mark in ".,;:!?"))
    ratios = np.array([totals[b.path][1:] / totals[b.path][0] for b in blocks])
    kernel = np.array([1, 2, 1])
    near = np.convolve(np.ones(len(blocks)), kernel)[1:-1]
    return np.prod([np.convolve(column, kernel)[1:-1] / near for column in ratios.T], axis=0)


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks whose paths have a high ratio."""
    weights = content_weights(blocks)
    return [b for b, w in zip(blocks, weights, strict=True) if w >= min(weights.std(), weights.max())]


def _characters(blocks: list[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def _without_named(page: Page) -> list[Block]:
    """The page's blocks outside elements with names of furniture.

    Names are only trusted as far as the ratios agree: where they would take nearly all of the
    content, and no article element is left, they are the page's layout, and all blocks stay.
    """
    left = [b for b in page.blocks if not page.elements[b.element].named]
    if len(left) == len(page.blocks) or any(page.elements[b.element].in_article for b in left):
        return left
    content = content_blocks(page.blocks)
    lost = _characters([b for b in content if page.elements[b.element].named])
    return page.blocks if lost >= ARTICLE_SHARE * _characters(content) and len(content) > 1 else left


def _article(page: Page, content: list[Block]) -> int:
    """The outermost article or main element that holds nearly all content, or 0."""
    held: dict[int, int] = defaultdict(int)
    for block in content:
        held[page.elements[block.element].article] += len(block.text)
    # Inner elements have higher numbers, so they are added to the outer ones first.
    articles = [number for number, element in enumerate(page.elements) if element.tag in ARTICLES]
    for number in reversed(articles):
        held[page.elements[page.elements[number].parent].article] += held[number]
    enough = ARTICLE_SHARE * _characters(content)
    return next((number for number in articles if held[number] >= enough), 0)


def _opening(page: Page, blocks: list[Block], root: int) -> int:
    """Where the text of container ``root`` begins: at the heading or lead that stands beside it, if it has none itself."""
    first = next(i for i, b in enumerate(blocks) if page.within(b, root))
    outer = root
    while outer:
        outer = page.elements[page.elements[outer].parent].container
        start = next(i for i, b in enumerate(blocks) if page.within(b, outer))
        if start < first:
            level = min(b.heading for b in blocks[start:first])
            if level < blocks[first].heading:
                return max(i for i in range(start, first) if blocks[i].heading == level)
            # Without a heading, the paragraphs right before the container are its lead.
            while first and blocks[first - 1].tag == "p" and page.elements[blocks[first - 1].element].container == outer:
                first -= 1
            break
    return first


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by new lines; empty if there is none."""
    page = Page(html or "")
    blocks = _without_named(page)
    if not blocks:
        return ""
    content = content_blocks(blocks)
    root = _article(page, content)
    if root:
        return "\n".join(b.text for b in blocks if page.within(b, root))
    root = page.elements[content[0].element].container
    while not page.within(content[-1], root):
        root = page.elements[page.elements[root].parent].container
    start = _opening(page, blocks, root)
    last = max(i for i, b in enumerate(blocks) if page.within(b, root))
    return "\n".join(b.text for b in blocks[start : last + 1])


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of every whole page, or replaces a column of that name.  A null page has an empty text."""

    @F.arrow_udf("string")
    def extracted(whole: pa.Array) -> pa.Array:
        return pa.array([main_text(one.as_py()) for one in whole], pa.string())

    return pages.withColumn(text, extracted(pages[html]))
