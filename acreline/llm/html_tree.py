"""Parse HTML into a tree of block elements and their text blocks, tolerating unclosed and unmatched tags."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

from acreline.llm.html_names import (
    HEADING_TAGS,
    UNNAMED,
    NameFeatures,
    ends_sentence,
    extract_name_features,
)

# Paragraph-level elements contain a single text block; container elements group other elements.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary th".split()
)
_CONTAINER_TAGS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup main
    menu nav ol section table tbody td tfoot thead tr ul""".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open block elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_CONTROLS = frozenset("button input select textarea".split())
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# References this long are not valid code points, and Python refuses to parse integers with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")


class Element:
    """A block element with its name features and a flag for whether it directly contains a form control."""

    def __init__(
        self,
        tag: str,
        parent: "Element | None",
        name_features: NameFeatures = UNNAMED,
        classes: str = "",
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.naming = name_features
        self.classes = classes
        self.has_controls = False
        self.article = self if tag == "article" else parent and parent.article


class Block(NamedTuple):
    """The text between two block boundaries, with the number of its characters that are link text."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    in_link: bool
    unseen: bool
    # Name features of the enclosing inline element whose names suggest boilerplate, if there is one.
    aside: NameFeatures | None = None


def parse_page(html: str) -> tuple[list[Element], list[Block], str]:
    """Return the elements (parents first) and non-empty text blocks, both in document order, and the title."""
    parser = _TreeBuilder()
    parser.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    # Buffered input that starts like markup is a tag or comment truncated at the end of the page, so discard it.
    if re.match("<[A-Za-z!/]", parser.rawdata):
        parser.rawdata = ""
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks, " ".join(parser.title.split())


def subtree_totals(
    elements: list[Element], amounts: Iterable[tuple[Element, int]]
) -> Counter[Element]:
    totals: Counter[Element] = Counter()
    for element, amount in amounts:
        totals[element] += amount
    for element in reversed(elements):
        if element.parent and element in totals:
            totals[element.parent] += totals[element]
    return totals


def with_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    descendants = set(roots)
    for element in elements if roots else ():
        if element.parent in descendants:
            descendants.add(element)
    return descendants


def with_ancestors(element: Element | None) -> set[Element]:
    ancestors = set()
    while element:
        ancestors.add(element)
        element = element.parent
    return ancestors


def container_of(element: Element) -> Element:
    return element.parent if element.tag in PARAGRAPH_TAGS else element


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self.title = ""
        self._stack = [_OpenElement("", self.elements[0], in_link=False, unseen=False)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _CONTROLS:
            self._stack[-1].element.has_controls = True
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "a":
            self.handle_endtag(tag)

        attributes = {name: value or "" for name, value in attrs}
        name_features = extract_name_features(tag, attributes)
        _, element, in_link, is_hidden, boilerplate_features = self._stack[-1]
        is_hidden = is_hidden or tag in _IGNORED_TAGS or _is_hidden(tag, attributes)
        if tag in _BLOCK_TAGS:
            if not is_hidden:
                self.end_block()
            element = Element(
                tag,
                element,
                boilerplate_features or name_features,
                attributes.get("class", ""),
            )
            boilerplate_features = None
            self.elements.append(element)
        elif name_features.furniture and not (
            self._open_count["pre"] or self._open_count["code"]
        ):
            boilerplate_features = name_features
        self._stack.append(
            _OpenElement(
                tag,
                element,
                in_link or (tag == "a" and "href" in attributes),
                is_hidden,
                boilerplate_features,
            )
        )
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._open_count[tag]:
            self.handle_data(" ")
        target_open_count = self._open_count[tag] - 1
        while 0 <= target_open_count < self._open_count[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].unseen:
                self.end_block()
            self._open_count[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append((data, self._stack[-1]))
        elif self._stack[-1].tag == "title":
            self.title = self.title or data

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces:
            fragments, self._pieces = _drop_inline_boilerplate(self._pieces), []
            if text := " ".join(_join_text(fragments).split()):
                link_chars = sum(
                    len(fragment.strip())
                    for fragment, open_element in fragments
                    if open_element.in_link
                )
                self.blocks.append(
                    Block(self._stack[-1].element, text, min(link_chars, len(text)))
                )

    def _end_implied(self, start_tag: str) -> None:
        while (
            current_tag := self._stack[-1].element.tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(start_tag, ()):
            if self._stack[-1].tag in _IGNORED_TAGS:
                break
            self.handle_endtag(current_tag)


def _join_text(fragments: list[tuple[str, _OpenElement]]) -> str:
    return "".join(fragment for fragment, _ in fragments)


def _drop_inline_boilerplate(
    fragments: list[tuple[str, _OpenElement]],
) -> list[tuple[str, _OpenElement]]:
    """Drop inline boilerplate, such as a "Share" label, from a block's fragments unless it is part of a sentence."""
    if not any(open_element.aside for _, open_element in fragments):
        return fragments
    runs = [
        (boilerplate_features, list(run))
        for boilerplate_features, run in groupby(
            fragments, lambda fragment: fragment[1].aside
        )
    ]
    texts = [_join_text(run).strip() for _, run in runs]
    content_fragments, in_sentence = [], False
    for (boilerplate_features, run), text, next_text in zip(
        runs, texts, [*texts[1:], ""]
    ):
        is_standalone = not in_sentence and (not next_text or next_text[0].isupper())
        if not (
            boilerplate_features
            and is_standalone
            and (boilerplate_features.is_sure or boilerplate_features.is_label(text))
        ):
            content_fragments += run
            in_sentence = not ends_sentence(text) if text else in_sentence
    return content_fragments


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if tag in ("html", "body") or not attributes:
        return False
    style = attributes.get("style", "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDING_STYLE.search(style))
    )
