"""Parse HTML into a flat list of text pieces and the elements that span them.

Like a browser, the parser tolerates missing and unmatched end tags. It runs in linear time and uses no recursion, so
it can handle deeply nested and malformed pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Standard HTML tags, grouped by parsing and layout behavior.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noframes",
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

BLOCK_BREAK = None


@dataclass(eq=False)
class Element:
    """An HTML element spanning ``pieces[start:end]``.

    ``subtree`` is a hash of its tags and text, excluding attributes. ``parent`` is the nearest enclosing block element.
    """

    tag: str
    attributes: dict[str, str]
    start: int
    parent: Element | None = None
    end: int = 0
    subtree: int = 0
    content: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCK_TAGS


class Page:
    """A parsed HTML page.

    ``pieces`` holds the unescaped text, with ``BLOCK_BREAK`` between blocks. ``elements`` is in document order.
    """

    def __init__(self, html: str):
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self._open = [Element("", {}, 0)]
        self._open_blocks = [self._open[0]]
        self._open_tags: Counter[str] = Counter()
        position = 0
        while match := _TAG_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            is_end_tag, tag, raw_attrs = match.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            else:
                self._start(tag, raw_attrs)
        self._add_text(html[position:])
        while len(self._open) > 1:
            self._close_innermost()
        self._open[0].end = len(self.pieces)

    def _add_text(self, text: str) -> None:
        if text:
            self.pieces.append(unescape(text))
            self._open[-1].content.append(text.strip())

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = (
                () if tag == "br" else ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            )
            while self._open_blocks[-1].tag in tags_to_close:
                self._end(self._open_blocks[-1].tag)
            self.pieces.append(BLOCK_BREAK)
        if (
            tag in _VOID_TAGS
            or (raw_attrs in ("/", " /") or raw_attrs.endswith(('"/', " /")))
            and tag not in _BLOCK_TAGS
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        element = Element(
            tag, attributes, len(self.pieces), parent=self._open_blocks[-1]
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.pieces.append(BLOCK_BREAK)

    def _close_innermost(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.end = len(self.pieces)
        element.subtree = (
            xxh3_64_intdigest(f"<{element.tag}>{''.join(element.content)}".encode())
            >> 1
        )
        self._open[-1].content.append(f"<{element.subtree}>")
        if element.is_block:
            self._open_blocks.pop()
            self.pieces.append(BLOCK_BREAK)
        return element
