"""Distinguish page boilerplate from article content that only has boilerplate-like names."""

import re
from itertools import accumulate, takewhile

from acreline.llm.html_names import (
    NON_CONTENT_WORDS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    ends_sentence,
    split_words,
)
from acreline.llm.html_tree import (
    Block,
    Element,
    container_of,
    subtree_totals,
    with_ancestors,
    with_descendants,
)

_SUSPECT_LINK_DENSITY = 0.35
# Minimum article length, excluding links and boilerplate. Shorter text is treated as a tagline or legal notice.
_ARTICLE_CHARS = 140
_THREAD_WORDS = frozenset("comment disqus replies reply".split())
_DATA_TAGS = frozenset("blockquote caption dd dt figcaption li pre td th".split())
_LANDMARKS = ("article", "h1", "main")
# These captions identify a container as boilerplate when they are its first line, even if its markup does not.
_BOILERPLATE_CAPTION = re.compile(
    r"(?i)(\d+ |reader )?(comments?|replies|responses)( \(\d+\))?|leave a (comment|reply)|advertisement|sponsored"
    r"|related (articles|posts|stories)"
)


def find_boilerplate(
    elements: list[Element], blocks: list[Block], title: str
) -> tuple[set[Element], set[Element]]:
    """Return the explicit boilerplate elements (with descendants) and the suspects whose names only suggest it.

    Both sets exclude an article's own header, sections named after their heading, and wrappers such as a form
    around the whole page. An element is a wrapper if it contains the main element or the headline's article, or
    contains most of the text while the rest of the page has no article candidate.
    """
    root = elements[0]
    first_blocks = _find_first_blocks(blocks)
    name_matches = {element for element in elements if element.naming.furniture}
    text_lengths = [
        (element, len(text) - link_chars)
        for element, text, link_chars in blocks
        if element.tag not in HEADING_TAGS
    ]
    char_counts = subtree_totals(elements, text_lengths)
    main_counts, h1_counts, landmark_counts = (
        subtree_totals(
            elements, ((element, 1) for element in elements if element.tag in tags)
        )
        for tags in (["main"], ["h1"], _LANDMARKS)
    )

    # Article candidates that compete with a wrapper: text outside minor boilerplate, and elements marked as content.
    minor_boilerplate = with_descendants(
        elements,
        {
            element
            for element in name_matches
            if 2 * char_counts[element] <= char_counts[root]
        },
    )
    content_chars = subtree_totals(
        elements, (entry for entry in text_lengths if entry[0] not in minor_boilerplate)
    )
    candidates = {node for node in char_counts if node.naming.as_content} | (
        find_headline_container(blocks, title) if title else set()
    )
    candidates = {
        element
        for element in candidates - minor_boilerplate
        if 0 < 2 * char_counts[element] <= char_counts[root]
    }
    candidate_counts = subtree_totals(
        elements, ((element, 1) for element in candidates)
    )

    def is_wrapper(element: Element) -> bool:
        features = element.naming
        if h1_counts[element] == h1_counts[root] > 0 and (
            element.tag == "article" or not features.is_sure
        ):
            return True
        if 2 * char_counts[element] <= char_counts[
            root
        ] or not features.plain.isdisjoint(("banner", "header", "masthead")):
            return False
        if h1_counts[element] or (
            landmark_counts[element] == landmark_counts[root]
            and (element.tag == "form" or features.as_content)
        ):
            return True
        is_explicit = (
            features.plain & NON_CONTENT_WORDS
            or element.tag in BOILERPLATE_TAGS - {"form"}
        )
        has_other_candidate = (
            content_chars[root] - content_chars[element] >= _ARTICLE_CHARS
            or candidate_counts[element] < candidate_counts[root]
        )
        return not is_explicit and not has_other_candidate

    boilerplate, suspects = set(), set()
    for element in elements:
        first_block, features = first_blocks.get(element), element.naming
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif main_counts[element]:
            continue
        elif (
            first_block
            and _has_boilerplate_caption(element, first_block)
            and not h1_counts[element]
        ):
            boilerplate.add(element)
        elif (
            features.furniture
            and first_block
            and not _is_part_of_article(element, first_block)
            and not is_wrapper(element)
        ):
            (boilerplate if features.is_sure else suspects).add(element)
    return boilerplate, suspects


def confirm_suspects(
    elements: list[Element],
    blocks: list[Block],
    suspects: set[Element],
    link_density: dict[Element, float],
) -> set[Element]:
    """Return the suspects that have high link density, a control, no prose or data, or a comment thread."""
    if not suspects:
        return set()
    content_blocks = (
        block
        for block in blocks
        if ends_sentence(block.text) or block.element.tag in _DATA_TAGS
    )
    content_counts = subtree_totals(
        elements, ((block.element, 1) for block in content_blocks)
    )
    control_counts = subtree_totals(
        elements, ((element, 1) for element in elements if element.has_controls)
    )
    post_counts = subtree_totals(
        elements,
        (
            (container, 1)
            for container in {container_of(block.element) for block in blocks}
        ),
    )
    return {
        element
        for element in suspects
        if link_density[element] > _SUSPECT_LINK_DENSITY
        or control_counts[element]
        or not (content_counts[element] or element.tag in HEADING_TAGS)
        or (element.naming.furniture & _THREAD_WORDS and post_counts[element] > 1)
    }


def find_headline_container(blocks: list[Block], title: str) -> set[Element]:
    """Find the container, if any, with a heading that prefixes the page title and more than a tagline after it."""
    for index, (element, text, link_chars) in enumerate(blocks):
        if (
            element.tag in HEADING_TAGS
            and not link_chars
            and (title.startswith(text) if title else element.tag == "h1")
        ):
            following_blocks = takewhile(
                lambda block: element.parent in with_ancestors(block.element),
                blocks[index + 1 :],
            )
            text_prefixes = accumulate(block.text for block in following_blocks)
            has_text = any(
                ends_sentence(prefix) or len(prefix) >= _ARTICLE_CHARS
                for prefix in text_prefixes
            )
            return (
                {element.parent}
                if has_text and element.parent.tag not in ("", "body")
                else set()
            )
    return set()


def _find_first_blocks(blocks: list[Block]) -> dict[Element, Block]:
    """Map each element that contains text to the first block in its subtree."""
    first_blocks = {}
    for block in blocks:
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _has_boilerplate_caption(element: Element, first_block: Block) -> bool:
    """Return whether a container's own first line is a boilerplate caption such as "12 comments"."""
    is_direct_container = (
        element.tag in ("div", "section")
        and container_of(first_block.element) is element
    )
    may_be_boilerplate = element.naming.furniture or not element.naming.as_content
    return bool(
        is_direct_container
        and may_be_boilerplate
        and _BOILERPLATE_CAPTION.fullmatch(first_block.text)
    )


def _is_part_of_article(element: Element, first_block: Block) -> bool:
    features = element.naming
    if features.furniture == {"header"}:
        return bool(element.article or features.as_content)
    if (
        element.tag in BOILERPLATE_TAGS
        or first_block.element.tag not in HEADING_TAGS
        or first_block.element is element
    ):
        return False
    # An id is often a slug of the heading, but a class that repeats the heading (e.g. "Newsletter") indicates a role.
    classes = element.classes.lower()
    heading = " ".join(split_words(first_block.text))
    is_slug = all(
        word in heading and word not in classes for word in features.furniture
    )
    return is_slug and (
        not features.is_sure
        or (element.tag == "section" and not features.plain & _THREAD_WORDS)
    )
