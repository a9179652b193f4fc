"""Extract the main text of web pages by scoring DOM elements.

Each paragraph is scored by its length and comma count, and the score is propagated to its nearest
ancestors. An element's score is then discounted by its link density. The highest-scoring element is
selected, along with any siblings that appear to continue the same article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that delimit a text block. All others are treated as inline.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
# Elements with an optional end tag, mapped to the open elements that they implicitly close.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe widget""".split()
)
CONTENT_TAGS = frozenset(("article", "main"))
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())

CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6)
CONTENT_SCORE_MULTIPLIER = 2
MIN_SIBLING_SCORE_RATIO = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as has-sidebar describe the surrounding layout, not the element itself.
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|with|no)[-_]\S+")


def extract_main_text(page: Column | str) -> Column:
    """Extract the article text from an HTML column, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    Null, empty and boilerplate-only pages return an empty string. Malformed markup is parsed on a
    best-effort basis, and there is no limit on page length or nesting depth.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.fillna("").map(article_text)

    return extract(page)


def article_text(page: str) -> str:
    tree = _DomTree(page)
    # Some sites wrap the whole page in a form, so only exclude forms if other text remains.
    blocks = [block for block in tree.blocks if not block.element.in_form]
    blocks = blocks or [block for block in tree.blocks if block.element.in_content]
    if not blocks:
        return ""
    _propagate_scores(tree.elements, blocks)
    selected = _select_article_elements(tree.elements)
    for element in tree.elements:
        if element.parent in selected:
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.element in selected)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    is_content: bool = False
    in_content: bool = False
    in_furniture: bool = False
    in_form: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (
            self.points
            * (1 - self.link_density)
            * (CONTENT_SCORE_MULTIPLIER if self.is_content else 1)
        )


class _TextBlock(NamedTuple):
    element: _Element
    text: str
    link_chars: int


def _propagate_scores(elements: list[_Element], blocks: list[_TextBlock]) -> None:
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.link_chars += link_chars
        n_commas = sum(map(text.count, ",，、،"))
        points = 1 + n_commas + min(len(text) / CHARS_PER_POINT, MAX_LENGTH_POINTS)
        ancestor = element.parent if element.tag in PARAGRAPH_TAGS else element
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if ancestor is None:
                break
            ancestor.points += points * weight
            ancestor = ancestor.parent
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _select_article_elements(elements: list[_Element]) -> set[_Element]:
    best = ancestor = max(elements, key=lambda element: element.score)
    # Promote the best element to its enclosing article, or to a wrapper with no other text.
    while best.tag != "article" and (ancestor := ancestor.parent):
        if (
            ancestor.tag == "article"
            or ancestor.chars == best.chars
            and best.tag != "main"
        ):
            best = ancestor

    def continues_article(sibling: _Element) -> bool:
        if best.tag in CONTENT_TAGS:
            return (
                sibling.tag == best.tag
                and sibling.score >= MIN_SIBLING_SCORE_RATIO * best.score
            )
        if sibling.tag in PARAGRAPH_TAGS:
            return sibling.link_density < MAX_SIBLING_LINK_DENSITY
        return sibling.score >= MIN_SIBLING_SCORE_RATIO * best.score

    if not any(element.score for element in elements):
        return set()
    siblings = (element for element in elements if element.parent is best.parent)
    return {best, *filter(continues_article, siblings)}


class _DomTree:
    """A parsed page: its elements (parents before children) and non-boilerplate text blocks."""

    def __init__(self, page: str):
        self.elements = [_Element("")]
        self.blocks: list[_TextBlock] = []
        self._current = self.elements[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        for text, markup in _tokenize_html(page.removeprefix("\ufeff")):
            if text and not self._current.in_furniture:
                self._add_text(html.unescape(text))
            if markup and markup["end"]:
                self._end(markup["tag"].lower())
            elif markup and markup["tag"]:
                self._start(markup["tag"].lower(), markup["attributes"].lower())
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        if self._in_link:
            self._link_chars += len(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and attributes.endswith(('"/', "'/", " /"))
        ):
            return
        if tag == "a":
            self._in_link = "href" in attributes
        if tag in BLOCK_TAGS:
            self._end("p")
            while self._current.tag in IMPLIED_END_TAGS.get(
                tag, HEADING_TAGS if tag in PARAGRAPH_TAGS else ()
            ):
                self._end(self._current.tag)

        parent = self._current
        is_content, is_boilerplate = _classify_element(tag, attributes, parent)
        # Track an inline element only if it is boilerplate or nested in a tracked one with its tag.
        if tag in BLOCK_TAGS or is_boilerplate or self._open_tags[tag]:
            self._current = _Element(
                tag,
                parent,
                is_content,
                in_content=is_content or parent.in_content,
                in_furniture=is_boilerplate or parent.in_furniture and tag != "main",
                in_form=tag == "form" or parent.in_form,
            )
            self.elements.append(self._current)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._current.tag
            if closed_tag in BLOCK_TAGS:
                self._end_block()
                self._in_link &= closed_tag in HEADING_TAGS
            self._open_tags[closed_tag] -= 1
            self._current = self._current.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                _TextBlock(self._current, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0


def _classify_element(tag: str, attributes: str, parent: _Element) -> tuple[bool, bool]:
    """Return ``(is_content, is_boilerplate)`` for an element, based on its tag and attributes."""
    attrs = dict(_ATTRIBUTE_PATTERN.findall(attributes))
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    keywords = (
        set(re.findall("[a-z]+", _LAYOUT_CLASS_PATTERN.sub("", names)))
        if attrs
        else set()
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = (tag == "header" or "header" in keywords) and not parent.in_content
    has_boilerplate_name = tag not in ("html", "body", "main") and (
        is_page_header or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    is_content = (
        tag in CONTENT_TAGS
        or tag != "body"
        and not keywords.isdisjoint(CONTENT_KEYWORDS)
    )
    return is_content, tag in BOILERPLATE_TAGS or is_hidden or has_boilerplate_name


def _tokenize_html(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield each text run with the markup after it, skipping raw text elements such as scripts."""
    position = 0
    while markup := _MARKUP_PATTERN.search(page, position):
        tag = (markup["tag"] or "").lower()
        is_skipped = (
            tag in RAW_TEXT_TAGS and not markup["end"] and not markup[0].endswith("/>")
        )
        yield page[position : markup.start()], None if is_skipped else markup
        position = markup.end()
        if is_skipped:
            end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.end() if end_tag else len(page)
    yield page[position:], None
