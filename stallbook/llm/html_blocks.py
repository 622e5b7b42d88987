"""Parse HTML into an element tree and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: containers, prose elements, void elements (no end tag), and boilerplate
# elements that never contain article text.
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS.union(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody "
    "tfoot th thead tr ul".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "script select style svg template textarea title video".split()
)
# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright cta dialog disclaimer disqus foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice notification overlay pager pagination popup "
    "promo rail recommended related replies reply respond share sharing sidebar sidenav signup "
    "social sponsor sponsored subnav subscribe toolbar topbar trending widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Open elements that each start tag implicitly closes, innermost first, in addition to <p>.
IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """An HTML element with flags derived from its markup and totals populated during scoring."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.style_class = attributes.get("class")
        is_container = parent is None or tag in CONTAINERS
        self.container = self if is_container else parent.container
        self.block = self if is_container or tag in PROSE else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.in_link = "href" in attributes or bool(parent and parent.in_link)

        hint_words = _extract_hint_words(tag, attributes) if attributes else set()
        self.is_labelled_article = tag in ("article", "main") or bool(
            hint_words & ARTICLE_WORDS
        )
        boilerplate_hints = hint_words & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS
        if self.article:
            boilerplate_hints.discard("header")
        self.is_furniture = (
            bool(boilerplate_hints) or bool(attributes) and _is_hidden(attributes)
        )
        self.is_muted = self.block is not self and (
            self.is_furniture or parent.is_muted
        )
        self.blocks = self.chars = self.link_chars = 0
        self.points = self.headline_points = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries."""

    owner: Element
    text: str
    link_chars: int


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (parents before children) and non-empty text blocks in document order."""
    parser = _PageParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _extract_hint_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Extract classification keywords from an element's class, id and role.

    Ignores page-level classes and those like ``has-sidebar``, which describe the surrounding
    layout, and heading ids, which repeat the heading text.
    """
    if tag in ("html", "body"):
        return set()
    attribute_names = ("class",) if tag in HEADINGS else ("class", "id", "role")
    hints = " ".join(attributes.get(name) or "" for name in attribute_names)
    return {word.lower() for word in _WORD.findall(_STATE_CLASS.sub("", hints))}


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attributes.get("style") or ""))
    )


class _PageParser(HTMLParser):
    """A non-recursive tree builder that runs in linear time regardless of nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.current = Element("", {}, None)
        self.elements = [self.current]
        self.blocks: list[Block] = []
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in VOID:
            if tag in CONTAINERS or tag in PROSE:
                self.end_block()
                for tag_to_close in ("p", *IMPLIED_ENDS.get(tag, ())):
                    if self.current.block.tag == tag_to_close:
                        self._leave(self.current.block)
            self.current = Element(tag, dict(attrs), self.current)
            self.elements.append(self.current)
            self._open[tag].append(self.current)

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if element.block is element or element.block is not self.current.block:
            self.end_block()
        self._leave(element)

    def handle_data(self, data: str) -> None:
        if not self.current.is_muted:
            self._parts.append(data)
            self._after_break = self._after_break and data.isspace()
            if self.current.in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, since the standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(self.current.block, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _leave(self, element: Element) -> None:
        while self.current is not element.parent:
            self.current = self._open[self.current.tag].pop().parent
