"""Main text of web pages by tag-path ratios.

Every piece of text has a path of tags from the root to it.  Article text sits
on few paths that hold much text and punctuation for each piece; menus and
teasers sit on paths that hold little.  Both ratios are added up by path,
smoothed along the page, fused into one score and held against the page's mean.
The element that holds most of what passes, with what little is around it that is not
links, is the article; what it holds is the main text, headings and short paragraphs included, but for link lists and parts
that name themselves adverts, menus, forms, notices or comments.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from grocerlens.llm.word_arrays import slices

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"  # comments
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"  # contents are not text
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"  # tags, with > in quotes
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",  # declarations, and tags that are cut off
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr", "img"}
#: An element of these ends the open one of the same kind in its list, table or section.
_KIND = {"li": "li", "dt": "dt", "dd": "dt", "tr": "tr", "td": "td", "th": "td", "option": "option"}
_LISTS = {"ul", "ol", "dl"}
_SECTIONS = {"html", "body", "main", "article", "section", "div", "center", "blockquote"}

#: Elements that never hold article text, and words by which other elements call themselves the same.
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar aside footer header masthead comment comments disqus reply replies cookie cookies consent notice "
    "notices banner alert popup modal overlay share sharing social related recommended newsletter subscribe subscription "
    "signup login search widget pagination pager".split()
)

#: Elements of which it matters whether a text lies in them.
_TOLD_APART = {"a", "article", "main", "h1"}

#: Names that begin so tell what a page has besides, not what the element is.
_BESIDES = {"with", "has", "no", "without"}
#: With one of these, a header is that of the article.
_OF_ARTICLE = {"article", "post", "entry", "content", "story", "text"}
_NOT_NAMED, _PART_NAMED, _NAMED = range(3)


class _Element:
    """An element, with what it has from those around it, so that nobody has to look all the way up."""

    __slots__ = ("tag", "path", "parent", "named", "within", "aside", "list", "open", "holds_article", "dropped", "length", "weight", "plain", "poor")

    def __init__(self, tag: str, path: int, parent: _Element | None, named: int = 0) -> None:
        self.tag, self.path, self.parent, self.named = tag, path, parent, named
        self.within: frozenset[str] = parent.within if parent else frozenset()  # which of _TOLD_APART it is or lies in
        if tag in _TOLD_APART and tag not in self.within:
            self.within |= {tag}
        self.aside = parent is not None and (parent.aside or tag in _ASIDE or (tag == "header" and parent.within.isdisjoint(("article", "main"))))
        self.list: _Element | None = self if tag in _LISTS else parent and parent.list
        self.open: dict[str, _Element] = parent.open if parent else {}  # by kind, what a new element could end
        if tag in _SECTIONS or tag in _LISTS or tag in ("table", "select"):
            self.open = {}
        elif tag in _KIND or tag == "p":
            self.open = {**{kind: e for kind, e in self.open.items() if kind != "p"}, _KIND.get(tag, tag): self}
        elif tag not in _INLINE and "p" in self.open:
            self.open = {kind: e for kind, e in self.open.items() if kind != "p"}
        self.holds_article = self.dropped = False
        self.length = self.plain = self.poor = 0
        self.weight = 0.0


@dataclass
class _Piece:
    text: str
    element: _Element
    block: int
    size: int
    score: float = 0.0

    @property
    def linked(self) -> bool:
        return "a" in self.element.within


@dataclass
class _Page:
    """The elements of a page, each after the one that it lies in, and its texts in order."""

    elements: list[_Element] = field(default_factory=lambda: [_Element("", 0, None)])
    pieces: list[_Piece] = field(default_factory=list)

    def add_up(self, measure: str) -> None:
        """Give each element what those inside it have of ``measure``, too."""
        for element in reversed(self.elements[1:]):
            setattr(element.parent, measure, getattr(element.parent, measure) + getattr(element, measure))


def _called_aside(attributes: str) -> int:
    """Whether a class, id or role is an aside's as a whole, or a part of it is (``ad-slot``); ``with-sidebar`` or ``article-header`` is none."""
    if "=" not in attributes:
        return _NOT_NAMED
    names = " ".join("".join(groups) for groups in _NAMES.findall(attributes)).lower().split()
    if not _ASIDE_NAMES.isdisjoint(names):
        return _NAMED
    for parts in (re.split("[-_]+", name) for name in names):
        asides = _ASIDE_NAMES.intersection(parts)
        if not _OF_ARTICLE.isdisjoint(parts):
            asides.discard("header")
        if asides and parts[0] not in _BESIDES:
            return _PART_NAMED
    return _NOT_NAMED


def _read(html: str) -> _Page:
    """A page without the texts in parts that are never article text."""
    page = _Page()
    at = page.elements[0]
    paths: dict[tuple[int, str], int] = {}  # a path is the one above it and a tag
    opened: Counter[str] = Counter()
    block = done = 0

    def read(until: int) -> None:
        pieces = page.pieces
        if not at.aside and (text := unescape(html[done:until])) and (text.strip() or pieces and pieces[-1].block == block):
            pieces.append(_Piece(text, at, block, len(text.strip())))

    def leave(element: _Element) -> None:
        """Close ``element`` and all that is open inside it."""
        nonlocal at
        inner: _Element | None = None
        while inner is not element:
            inner = at
            opened[inner.tag] -= 1
            at = inner.parent

    for found in _MARKUP.finditer(html):
        if found.start() > done:
            read(found.start())
        done = found.end()
        closing, tag, attributes = found[2], found[3], found[4]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            block += 1
        if closing:
            if opened[tag]:
                inner = at
                while inner.tag != tag:
                    inner = inner.parent
                leave(inner)
        elif tag not in _VOID and not attributes.endswith("/"):
            if tag not in _INLINE and "p" in at.open:
                leave(at.open["p"])
            if _KIND.get(tag) in at.open:
                leave(at.open[_KIND[tag]])
            named = _called_aside(attributes)
            if tag in ("article", "main") and named != _NAMED:
                at.holds_article = True
            path = paths.setdefault((at.path, tag), len(paths) + 1)
            at = _Element(tag, path, at, named if tag not in ("html", "body", "main", "article") else _NOT_NAMED)
            page.elements.append(at)
            opened[tag] += 1
    read(len(html))
    return page


def _drop_named_asides(page: _Page) -> None:
    """Drop parts by their names, but for those that hold the article element or, where there is none, most of the text.

    Inside an article, a part of a name isn't enough to drop most of the text either.
    """
    for piece in page.pieces:
        piece.element.length += piece.size
    page.add_up("length")
    for element in reversed(page.elements[1:]):
        element.parent.holds_article |= element.holds_article
    top = page.elements[0]
    for element in page.elements[1:]:
        certain = top.holds_article and (element.named == _NAMED or "article" not in element.within)
        goes = element.named != _NOT_NAMED and not element.holds_article and (certain or 2 * element.length <= top.length)
        element.dropped = element.parent.dropped or goes
    page.pieces = [p for p in page.pieces if not p.element.dropped]


def _score(pieces: list[_Piece]) -> None:
    """Fused ratio of each piece's path, smoothed along the page."""
    length: dict[int, int] = defaultdict(int)
    signs: dict[int, int] = defaultdict(int)
    count: dict[int, int] = defaultdict(int)
    for piece in pieces:
        path = piece.element.path
        length[path] += piece.size
        signs[path] += sum(map(piece.text.count, ".,;:!?。，、"))
        count[path] += 1
    ratios = [length[p] / count[p] * (1 + signs[p] / count[p]) for p in (piece.element.path for piece in pieces)]
    padded = [ratios[0], *ratios, ratios[-1]]
    for piece, before, own, after in zip(pieces, padded, ratios, padded[2:], strict=False):
        piece.score = (before + 2 * own + after) / 4


def main_text(html: str | None) -> str:
    """The article text of a page, blocks joined by one space; empty if there is none."""
    page = _read(html or "")
    _drop_named_asides(page)
    if not page.pieces:
        return ""
    _score(page.pieces)
    article = _article(page)
    if article is None:
        return ""
    main: _Element | None = article
    while main is not None and main.tag != "main":
        main = main.parent
    inside, beside = _inside(page, article), _inside(page, main)
    kept = [p for p in page.pieces if p.element in inside or (p.element in beside and _is_title(p.element))]
    linked: dict[_Element | None, int] = defaultdict(int)  # by list, link text less other text
    for piece in kept:
        linked[piece.element.list] += piece.size if piece.linked else -piece.size
    blocks: dict[int, list[str]] = defaultdict(list)
    for piece in kept:
        if piece.element.list is None or linked[piece.element.list] <= 0:
            blocks[piece.block].append(piece.text)
    return " ".join(" ".join("".join(texts) for texts in blocks.values()).split())


def _article(page: _Page) -> _Element | None:
    """The article or main element around the section that holds nearly everything on paths with a good score.

    Where there is none, the section itself, or one around it that adds more text than links
    and little text on poor paths: a heading, say, but not a page of teasers.
    """
    enough = sum(p.score for p in page.pieces) / len(page.pieces) / 2
    content = [p for p in page.pieces if p.score >= enough and not p.linked]
    if not content:
        return None
    for piece in content:
        piece.element.weight += len(piece.text) * piece.score
    page.add_up("weight")
    most = 0.7 * page.elements[0].weight
    # Sections with so much lie in one another: the last is the innermost.
    part = [e for e in page.elements if (e.tag in _SECTIONS or not e.tag) and e.weight >= most][-1]
    outwards = [part]
    while outwards[-1].tag not in ("article", "main"):
        if outwards[-1].parent is None:
            break
        outwards.append(outwards[-1].parent)
    else:
        return outwards[-1]
    for piece in page.pieces:
        piece.element.plain += -piece.size if piece.linked else piece.size
        piece.element.poor += piece.size * (piece.score < enough and not piece.linked)
    page.add_up("plain")
    page.add_up("poor")
    return max((e for e in outwards if 4 * (e.poor - part.poor) <= part.plain), key=lambda e: e.plain, default=part)


def _inside(page: _Page, part: _Element | None) -> set[_Element]:
    """``part`` and all elements in it."""
    found = {part}
    for element in page.elements:
        if element.parent in found and element.parent is not None:
            found.add(element)
    return found


def _is_title(element: _Element) -> bool:
    """Whether this is the page's main heading, outside any article."""
    return "h1" in element.within and "article" not in element.within


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            texts = pa.array(map(main_text, part["html"].to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page's whole ``html``.

    NULL, empty and text-free pages give an empty text; pages that are cut off
    give what is there.  Repeated rows and missing ids stay as they are; other
    columns are not read.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")
