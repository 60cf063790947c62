"""Streaming parser that converts possibly malformed HTML into text lines with tag counts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tag categories: void elements (no end tag), non-prose elements, block containers and text blocks.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINERS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
_TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre summary table th tr ul".split()
)
_LINE_BREAK_TAGS = _CONTAINERS | _TEXT_BLOCKS | {"br", "hr"}

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
_LAYOUT_FLAG = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on numeric character references with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(\d{9,})")
_FEED_CHARS = 2**20


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with its text length and whether it contains the page's main heading or main region."""

    tag: str
    names: str
    parent: Element | None
    is_marked: bool = False
    is_unseen: bool = False
    has_lead: bool = False
    chars: int = 0
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None


@dataclass(frozen=True, slots=True)
class Line:
    """Text between two block boundaries, with the tag count since the previous line and the link text length."""

    text: str
    tags: int
    link_chars: int
    block: Element


def read_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and block elements in document order, with the root first and parents before children."""
    reader = _LineReader()
    html = _LONG_REFERENCE.sub(
        lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), html
    )
    for start in range(0, len(html), _FEED_CHARS):
        reader.feed(html[start : start + _FEED_CHARS])
    reader.close()
    return reader.lines, reader.blocks


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("", "", None)
        root.block = root.container = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open = [root]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (
            tag in _LINE_BREAK_TAGS
            and self._open[-1].is_unseen == self._open[-1].block.is_unseen
        ):
            self._end_line()
            self._close_implied(tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        element = Element(
            tag,
            "",
            parent.block,
            tag in _BOILERPLATE_TAGS,
            parent.is_unseen or tag in _IGNORED_TAGS,
        )
        element.has_lead = tag in ("h1", "main")
        if attrs and tag not in ("html", "body"):
            self._read_attributes(element, dict(attrs))
        element.block = element if tag in _LINE_BREAK_TAGS else parent.block
        element.container = element if tag in _CONTAINERS else parent.container
        element.article = element if tag == "article" else parent.article
        if tag in _LINE_BREAK_TAGS:
            self.blocks.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _LINE_BREAK_TAGS and not self._open[-1].is_unseen:
            self._end_line()
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` sections as browsers do; the base class would raise."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        if re.match("<[A-Za-z/!?]", self.rawdata):
            # Discard an unterminated trailing tag or comment, which the base class would emit as text.
            self.rawdata = ""
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._pop()

    @staticmethod
    def _read_attributes(element: Element, attributes: dict[str, str | None]) -> None:
        element.names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role")))
        )
        if element.names:
            words = map(
                str.lower, _NAME_WORD.findall(_LAYOUT_FLAG.sub("", element.names))
            )
            element.is_marked |= not _BOILERPLATE_WORDS.isdisjoint(words)
            element.has_lead |= attributes.get("role") == "main"
        is_hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style") or ""
        )
        element.is_unseen |= bool(is_hidden) or (
            element.is_marked and element.tag in ("a", "ins", "span")
        )

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: any block closes a paragraph, and a list item or cell closes the previous one."""
        if tag != "br" and self._open[-1].block.tag == "p":
            self.handle_endtag("p")
        if tag in ("li", "dd", "dt", "td", "th") and self._open[-1].block.tag == tag:
            self.handle_endtag(tag)

    def _pop(self) -> Element:
        element = self._open[-1]
        if element.block is element and not element.is_unseen:
            self._end_line()
            element.parent.chars += element.chars
            element.parent.has_lead |= element.has_lead
        self._open_tags[element.tag] -= 1
        return self._open.pop()

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._open[-1].block
            self.lines.append(
                Line(text, self._tags, min(self._link_chars, len(text)), block)
            )
            block.chars += (
                0 if block.tag in HEADINGS else len(text) - self.lines[-1].link_chars
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0
