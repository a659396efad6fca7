"""Parse a web page into leaf blocks: runs of text between block-level tags, each linked to its DOM element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Inline elements. Any other element ends the current block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)

# Elements that contain other blocks. Directly inside them, even an inline element can form a boilerplate block.
CONTAINER_TAGS = frozenset("article body div main section".split())

# Elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)

# Elements whose content is not readable page text.
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in class, id and role attributes, that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside dialog fieldset footer form header label menu nav".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
    "topbar widget".split()
)

# Tags and keywords that mark the article content.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_WORDS = frozenset("article content entry main post story".split())

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A DOM node. Its ``role`` is inferred from its own markup: ``furniture`` (boilerplate), ``article`` or empty."""

    tag: str
    parent: Element | None = None
    role: str = ""
    is_unread: bool = False
    is_link: bool = False
    # The nearest block-level ancestor, or the element itself if it is block-level.
    container: Element | None = None


@dataclass(frozen=True)
class Block:
    """A leaf block with its normalized ``text``, the number of characters inside links, and its enclosing element."""

    text: str
    link_chars: int
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's blocks and its elements, with parents before children. Malformed markup is tolerated.

    Character references are decoded, and consecutive whitespace or line breaks in a block collapse to a single space.
    """
    parser = _BlockParser()
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._current = Element("document")
        self._current.container = self._current
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self.blocks: list[Block] = []
        self.elements = [self._current]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        role = _infer_role(tag, attributes)
        is_skipped = (
            tag in SKIPPED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        is_boilerplate_block = (
            role == "furniture"
            and not self._texts
            and self._current.container.tag in CONTAINER_TAGS
        )
        is_inline = (
            tag in INLINE_TAGS or tag in SKIPPED_TAGS
        ) and not is_boilerplate_block
        if not is_inline:
            self._end_block()
            while (
                self._current.container.tag in ("p", *IMPLIED_END_TAGS.get(tag, ()))
                and not self._in_unread_inline()
            ):
                self.handle_endtag(self._current.container.tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            parent = self._current
            element = Element(
                tag,
                parent,
                role,
                parent.is_unread or bool(is_skipped),
                parent.is_link or tag == "a",
            )
            element.container = parent.container if is_inline else element
            self._current = element
            self._open_tags[tag] += 1
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if (
            not self._open_tags[tag]
            or tag in INLINE_TAGS
            and self._current.container is self._current
        ):
            return
        while True:
            closed = self._current
            if closed.container is closed:
                self._end_block()
            self._current = closed.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread and (self._texts or not data.isspace()):
            self._texts.append(data)
            self._link_chars += len(data.strip()) * self._current.is_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _in_unread_inline(self) -> bool:
        return self._current.is_unread and not self._current.container.is_unread

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(
                        text, min(self._link_chars, len(text)), self._current.container
                    )
                )
            self._texts, self._link_chars = [], 0


def _infer_role(tag: str, attributes: dict[str, str | None]) -> str:
    words = ()
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        )
        words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(attribute_text)]
    if tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(words):
        return "furniture"
    return (
        "article" if tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(words) else ""
    )
