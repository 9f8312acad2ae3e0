"""Parse HTML into text blocks, each labeled with its page zone."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that delimit a text block.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table td th tr ul""".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not rendered as page text.
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related share sidebar social sponsor sponsored subscribe widget""".split()
)
# Classes such as "has-sidebar" describe the layout or the topic, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")


class Zone(IntEnum):
    """Page region inferred from markup, ordered from least to most likely to be main content."""

    HIDDEN = 0
    FURNITURE = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A block of visible text. ``layout`` is a hash of its enclosing elements and classes."""

    text: str
    zone: int
    layout: int
    link_chars: int


class _Element(NamedTuple):
    tag: str
    zone: Zone
    layout: int
    # Stack depth of the nearest block element, which may be this element.
    block_depth: int


def parse_blocks(html: str) -> list[Block]:
    """Return blocks in document order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates malformed markup like a browser."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, 0, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block().tag, ()):
                self._close_from(self._block().block_depth)
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        zone = _classify_zone(tag, attributes, parent.zone)
        if is_block:
            layout_hash = zlib.crc32(
                f"{tag}.{attributes.get('class')}".encode(), parent.layout
            )
            self._open.append(_Element(tag, zone, layout_hash, len(self._open)))
        else:
            self._open.append(_Element(tag, zone, parent.layout, parent.block_depth))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        zone = self._open[-1].zone
        if zone != Zone.HIDDEN and zone >= self._block().zone:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if _UNFINISHED_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _block(self) -> _Element:
        return self._open[self._open[-1].block_depth]

    def _close_from(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self._end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._block()
                self.blocks.append(
                    Block(text, element.zone, element.layout, self._link_chars)
                )
            self._pieces, self._link_chars = [], 0


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: Zone
) -> Zone:
    if (
        parent_zone == Zone.HIDDEN
        or tag in _HIDDEN_TAGS
        or (attributes and _is_hidden(attributes))
    ):
        return Zone.HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, Zone.MAIN)
    is_article_header = tag == "header" and parent_zone == Zone.ARTICLE
    if parent_zone == Zone.FURNITURE or is_article_header or tag in ("html", "body"):
        return parent_zone
    if tag in _BOILERPLATE_TAGS or (attributes and _is_boilerplate(attributes)):
        return Zone.FURNITURE
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return Zone.ARTICLE
    return parent_zone


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style") or "")
    )


def _is_boilerplate(attributes: dict[str, str | None]) -> bool:
    names = (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".strip().lower()
    )
    words = re.findall("[a-z0-9]+", _LAYOUT_CLASS.sub("", names)) if names else ()
    return attributes.get(
        "role"
    ) in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words)
