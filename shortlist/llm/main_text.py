"""Extract a page's main text by removing its site template and the boilerplate identified by its markup."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterable
from itertools import accumulate, groupby
from operator import attrgetter

from shortlist.llm.markup import BLOCK_BREAK, Element, Page

# Tags, ARIA roles and class name words that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe""".split()
)
_CLASS_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Article:
    """A page's main content (its ``<article>``, ``<main>`` or headline block), with boilerplate removed."""

    def __init__(self, html: str):
        self._page = page = Page(html)
        self._chars_before = list(
            accumulate(
                (len(piece.strip()) if piece else 0 for piece in page.pieces), initial=0
            )
        )
        articles = [
            elem
            for elem in page.elements
            if elem.tag == "article" and self._chars(elem)
        ]
        main_elements = [
            elem
            for elem in page.elements
            if "main" in (elem.tag, elem.attributes.get("role"))
        ]
        self._in_article = self._covered(articles)
        self._headlines = [
            elem.start for elem in page.elements if elem.tag in ("h1", "main")
        ]

        boilerplate_mask = self._covered(filter(self._is_furniture, page.elements))
        regions = [
            elem for elem in articles if not boilerplate_mask[elem.start]
        ] or main_elements
        self.is_marked = bool(regions)
        region_mask = self._covered(regions or self._around_headline(boilerplate_mask))
        self._shown = [
            in_region and not excluded
            for in_region, excluded in zip(region_mask, boilerplate_mask)
        ]

    def subtrees(self) -> list[int]:
        """Return the distinct subtree hashes of the block elements that still contain visible text."""
        has_text = (
            visible and bool(piece and piece.strip())
            for piece, visible in zip(self._page.pieces, self._shown)
        )
        cumsum = list(accumulate(has_text, initial=0))
        blocks = (
            elem
            for elem in self._page.elements
            if elem.is_block and cumsum[elem.end] > cumsum[elem.start]
        )
        return list({elem.subtree for elem in blocks})

    def text(self, template: Container[int] = ()) -> str:
        """Return the text outside the ``template`` subtrees, one block per line.

        Link-only blocks are also dropped if the page has no ``<article>`` or ``<main>`` content region.
        """
        elements = self._page.elements
        in_template = self._covered(
            elem for elem in elements if elem.subtree in template
        )
        links = (
            ()
            if self.is_marked
            else (
                elem for elem in elements if elem.tag == "a" and elem.parent.tag != "h1"
            )
        )
        in_link = self._covered(links)
        lines = []
        for is_break, block in groupby(
            enumerate(self._page.pieces), lambda item: item[1] is BLOCK_BREAK
        ):
            visible = (
                []
                if is_break
                else [
                    (i, piece)
                    for i, piece in block
                    if self._shown[i] and not in_template[i]
                ]
            )
            non_link_text = "".join(piece for i, piece in visible if not in_link[i])
            if non_link_text.strip() and (
                not any(in_link[i] for i, _ in visible)
                or re.search(r"\w", non_link_text)
            ):
                lines.append(" ".join("".join(piece for _, piece in visible).split()))
        return "\n".join(lines)

    def _around_headline(self, boilerplate_mask: list[bool]) -> list[Element]:
        """Return the smallest block containing both the headline and the block with the most paragraph text.

        Siblings with the same tag and attributes are included. Falls back to the whole page if it has no headline or
        no paragraphs.
        """
        visible = [
            elem
            for elem in self._page.elements
            if self._chars(elem) and not boilerplate_mask[elem.start]
        ]
        paragraph_chars = Counter()
        for paragraph in (elem for elem in visible if elem.tag == "p"):
            paragraph_chars[paragraph.parent] += self._chars(paragraph)
        block = max(paragraph_chars, key=paragraph_chars.get, default=None)
        headline = next((elem for elem in visible if elem.tag == "h1"), None)
        if not block or not headline:
            return [Element("", {}, 0, end=len(boilerplate_mask))]
        while not block.start <= headline.start < block.end:
            block = block.parent
        sibling_key = attrgetter("parent", "tag", "attributes")
        return [
            block,
            *(elem for elem in visible if sibling_key(elem) == sibling_key(block)),
        ]

    def _is_furniture(self, element: Element) -> bool:
        attributes = element.attributes
        markers = {element.tag} & _BOILERPLATE_TAGS
        if attributes:
            is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            )
            if is_hidden or attributes.get("role") in _BOILERPLATE_ROLES:
                return True
            words = _CLASS_WORD_PATTERN.findall(
                f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            markers |= _BOILERPLATE_WORDS.intersection(map(str.lower, words))
        if not markers or element.start == element.end:
            return False
        # Avoid false positives: an article's own header contains its headline, and a layout wrapper may be named after
        # an adjacent sidebar.
        is_article_header = markers == {"header"} and self._in_article[element.start]
        has_headline = bisect_left(self._headlines, element.end) > bisect_left(
            self._headlines, element.start
        )
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        return not is_article_header and not (
            may_wrap
            and has_headline
            and 2 * self._chars(element) > self._chars_before[-1]
        )

    def _chars(self, element: Element) -> int:
        return self._chars_before[element.end] - self._chars_before[element.start]

    def _covered(self, elements: Iterable[Element]) -> list[bool]:
        """Return a boolean mask of the pieces spanned by any of ``elements``."""
        depth_deltas = [0] * (len(self._page.pieces) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
