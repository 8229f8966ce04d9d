"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and commas on to the elements
around it, the further away the fewer, and an element loses points for text
that is links. The element with most points holds the article, together with the
``article`` or ``main`` element around it, if the page has one. What stands beside it
belongs to it too if it is a text of its own: a title, a paragraph, a quotation, another
article, or a section with a title, of some length or with enough points. Scraps without a
title and lists of links go.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that are markup, controls or page furniture, with all they hold.
DROPPED = frozenset(
    "head nav footer aside form menu button select textarea datalist dialog template iframe object svg canvas audio video noscript noframes".split()
)
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title iframe noscript noframes xmp template svg".split())
#: Elements that stand in a line of text and do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math mfenced mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are text by themselves, in whatever element they stand.
TEXTS = HEADINGS | frozenset("p pre blockquote ul ol dl table figure article".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|site-?header|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\s(?:hidden(?=[\s=>/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|<[!?/a-zA-Z][^>]*\Z""",
    re.S,
)
#: A section without a title has at least this many characters or this share of the best element's score.
SECTION_CHARS, SECTION_SCORE = 80, 0.2
#: Share of a paragraph's points that reaches its parent, the parent's parent and so on.
PASSED = (1.0, 0.5, 1 / 3)


class _Element:
    __slots__ = ("tag", "parent", "dropped", "points", "chars", "linked")

    def __init__(self, tag: str, parent: _Element | None, dropped: bool):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.points = 0.0
        self.chars = self.linked = 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    def within(self, other: _Element) -> bool:
        at: _Element | None = self
        while at is not None and at is not other:
            at = at.parent
        return at is other


def _blocks(html: str) -> tuple[list[tuple[_Element, str, int]], _Element]:
    """The page's blocks of text outside furniture, in order: element, text and characters in links."""
    root = _Element("html", None, False)
    here, link = root, False
    blocks: list[tuple[_Element, str, int]] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((here, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    at = 0
    while at < len(html):
        found = TAG.search(html, at)
        until = found.start() if found else len(html)
        if until > at and not here.dropped:
            text = html[at:until]
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) * link
        if not found:
            break
        at = found.end()
        ending, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not ending:
            if tag != "svg" or not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "a":
            link = not ending
        elif tag == "br":
            parts.append(" ")
        elif tag in INLINE and (ending or tag in VOID or not _is_furniture(rest)):
            if not ending or here.tag != tag:
                continue
            close()
            here = here.parent or root
        elif tag in VOID:
            close()
        elif ending:
            up: _Element | None = here
            while up is not None and up.tag != tag:
                up = up.parent
            close()
            if up is not None and up.parent is not None:
                here, link = up.parent, False
        else:
            close()
            if here.tag == "p" or here.tag == tag and tag in ("li", "dt", "dd", "td", "th", "tr", "option"):
                here = here.parent or root
            outside = (tag == "header" or _is_header(rest)) and not _in_article(here)
            here = _Element(tag, here, here.dropped or outside or tag in DROPPED or tag not in ("body", "main", "article") and _is_furniture(rest))
            if tag == "body":
                here.dropped = False
            link = False
    close()
    return blocks, root


def _is_furniture(attributes: str) -> bool:
    if not attributes:
        return False
    return any(FURNITURE.search(x.strip("\"'")) for x in LABEL.findall(attributes)) or bool(HIDDEN.search(attributes))


def _is_header(attributes: str) -> bool:
    return any(x.strip("\"' ").lower() == "header" for x in LABEL.findall(attributes))


def _in_article(element: _Element | None) -> bool:
    while element is not None:
        if element.tag in ("article", "main"):
            return True
        element = element.parent
    return False


def _belonging(blocks: list[tuple[_Element, str, int]], best: _Element, article: _Element) -> list[str]:
    """The texts in ``article`` and those beside it or its ancestors that belong to it."""
    around: set[int] = set()
    up: _Element | None = article
    while up is not None:
        around.add(id(up))
        up = up.parent
    places: list[tuple[int, _Element]] = []
    size: Counter[int] = Counter()
    links: Counter[int] = Counter()
    titled: set[int] = set()
    for i, (element, text, linked) in enumerate(blocks):
        beside = element
        while id(beside) not in around and beside.parent is not None and id(beside.parent) not in around:
            beside = beside.parent
        place = -i - 1 if id(beside) in around else id(beside)  # loose text is judged by itself
        places.append((place, beside))
        size[place] += len(text)
        links[place] += linked
        if element.tag in HEADINGS:
            titled.add(place)
    least = SECTION_SCORE * best.score()

    def belongs(place: int, beside: _Element) -> bool:
        if 2 * links[place] >= size[place]:
            return False
        own = place < 0 or beside.tag in TEXTS or place in titled
        return own or size[place] > SECTION_CHARS or beside.score() >= least

    return [text for (element, text, _), at in zip(blocks, places, strict=True) if element.within(article) or belongs(*at)]


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, one a line. Empty if the page has none."""
    blocks, root = _blocks(html)
    elements: dict[int, _Element] = {}
    for element, text, linked in blocks:
        holder = element.parent if element.tag in ("p", "pre", "blockquote", "li", "h1", "h2", "h3", "h4", "h5", "h6") and element.parent else element
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        up: _Element | None = holder
        level = 0
        while up is not None:
            up.chars += len(text)
            up.linked += linked
            up.points += points * (PASSED[level] if level < len(PASSED) else 0.0)
            elements[id(up)] = up
            up, level = up.parent, level + 1
    if not elements:
        return ""
    best = max(elements.values(), key=_Element.score)
    article, up = best, best.parent
    while up is not None:
        if up.tag in ("article", "main"):
            article = up
        up = up.parent
    return "\n".join(_belonging(blocks, best, article))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text, n_chars) for every page; a null or empty page has an empty text of 0 characters."""

    def job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(2)]
            sizes = pa.array(list(map(len, texts)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], names=[id_col, url_col, "text", "n_chars"])

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    return pages.select(id_col, url_col, html_col).mapInArrow(job, f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string, n_chars long")
