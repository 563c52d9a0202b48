"""Extract the main text of web pages by scoring the elements of each page's DOM tree."""

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from acreline.llm.corpus import sanitize_utf8
from acreline.llm.html_furniture import (
    confirm_suspects,
    find_boilerplate,
    find_headline_container,
)
from acreline.llm.html_names import NON_CONTENT_WORDS
from acreline.llm.html_tree import (
    PARAGRAPH_TAGS,
    Block,
    Element,
    container_of,
    parse_page,
    subtree_totals,
    with_ancestors,
    with_descendants,
)

# Weights for propagating a paragraph's score to its container and each successive ancestor.
_ANCESTOR_SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
# Score bonus for a container that holds the headline, or whose tag, class or id marks it as content.
_CONTENT_BONUS = 25
# Soft cap for suspected boilerplate: its score stays below this value regardless of text length.
_SUSPECT_PENALTY = 8
_SIBLING_SHARE = 0.2
_SIBLING_MIN_SCORE = 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.6


class _BestContainer(NamedTuple):
    """The container with the highest direct score in an element's subtree, and its depth below that element."""

    container: Element
    points: float
    depth: int


def main_text(html: Column) -> Column:
    """Extract a page's article as a single line of text, or an empty string if the page is null or has no article.

    Paragraphs are scored by length and comma count, and the scores propagate to their ancestors. Each container's
    score is discounted by its link density, and the best container is kept along with any siblings that continue
    the article. Ties go to the first container.

    Elements explicitly marked as a menu, header, footer, sidebar, notice, ad, form or comment are not scored unless
    they wrap the article. An ambiguous name, such as ``market-share``, lowers the score. Inside the article, such an
    element is dropped only if links, buttons or a lack of prose confirm that it is boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined by one space in document order.
    """

    @arrow_udf("string")
    def main_texts(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py()) for page in pages], pa.string()
        )

    return main_texts(sanitize_utf8(html))


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per page with its id, URL, :func:`main_text` as ``text``, and ``n_chars``, without a shuffle.

    Null and duplicate ids and URLs pass through. Other columns are dropped, and empty input yields an empty result.
    """
    extracted = pages.select(id_col, url_col, main_text(col(html_col)).alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_article_text(html: str) -> str:
    """Extract the article text of a single page, as described in :func:`main_text`."""
    elements, blocks, title = parse_page(html)
    boilerplate, suspects = find_boilerplate(elements, blocks, title)
    blocks = [block for block in blocks if block.element not in boilerplate]
    char_counts = subtree_totals(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    link_chars = subtree_totals(
        elements, ((block.element, block.link_chars) for block in blocks)
    )
    link_density = {
        element: link_chars[element] / size for element, size in char_counts.items()
    }
    block_scores = _score_blocks(elements, blocks, suspects)
    direct_scores = _propagate_scores(block_scores, _ANCESTOR_SHARES[:1])
    scores = {
        element: score * (1 - link_density[element])
        for element, score in _propagate_scores(block_scores, _ANCESTOR_SHARES).items()
    }
    if not any(scores.values()):
        return ""

    boosted = {
        element for element in scores if element.naming.as_content
    } | find_headline_container(blocks, title)
    boosted -= with_descendants(elements, suspects)
    best = max(
        scores,
        key=lambda node: scores[node]
        + (node in boosted) * _CONTENT_BONUS * (1 - link_density[node]),
    )
    content_root = best.article or best
    while (
        content_root.parent
        and char_counts[content_root.parent] == char_counts[content_root]
    ):
        content_root = content_root.parent
    siblings = _find_content_siblings(
        content_root,
        best,
        scores[best],
        elements,
        direct_scores,
        link_density,
        char_counts,
    )
    # Outside the content root, an unambiguous name or a non-content keyword is enough to exclude a suspect.
    strong_suspects = {
        node
        for node in suspects
        if node.naming.plain or node.naming.furniture & NON_CONTENT_WORDS
    }
    confirmed = confirm_suspects(
        elements, blocks, suspects.intersection(link_density), link_density
    ) - with_ancestors(best)
    content_elements = with_descendants(
        elements, {content_root, *set(siblings) - strong_suspects}
    ) - with_descendants(elements, confirmed)
    return " ".join(
        block.text
        for block in blocks
        if block.element in content_elements and not _is_menu_item(block, link_density)
    )


def _is_menu_item(block: Block, link_density: dict[Element, float]) -> bool:
    """Return whether both a block and its container are mostly link text. Table cells are exempt as data."""
    container = container_of(block.element)
    min_density = min(block.link_chars / len(block.text), link_density[container])
    return min_density > _MENU_LINK_DENSITY and container.tag not in ("td", "tr")


def _score_blocks(
    elements: list[Element], blocks: list[Block], suspects: set[Element]
) -> list[tuple[Element, float]]:
    """Return ``(element, score)`` per block, based on length and comma count and penalized inside suspects."""
    outermost_suspects: dict[Element, Element] = {}
    for element in elements if suspects else ():
        if suspect := outermost_suspects.get(
            element.parent, element if element in suspects else None
        ):
            outermost_suspects[element] = suspect
    block_scores, suspect_totals = [], Counter()
    for element, text, _ in blocks:
        comma_count = text.count(",") + text.count("，") + text.count("、")
        block_scores.append(
            (
                element,
                min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
                + comma_count
                + min(len(text) / 100, 3),
            )
        )
        if element in outermost_suspects:
            suspect_totals[outermost_suspects[element]] += block_scores[-1][1]
    return [
        (
            element,
            score
            / (1 + suspect_totals[outermost_suspects.get(element)] / _SUSPECT_PENALTY),
        )
        for element, score in block_scores
    ]


def _propagate_scores(
    block_scores: list[tuple[Element, float]], weights: Sequence[float]
) -> dict[Element, float]:
    scores: dict[Element, float] = defaultdict(float)
    for element, block_score in block_scores:
        container = container_of(element)
        for weight in weights:
            if container is None:
                break
            scores[container] += weight * block_score
            container = container.parent
    return scores


def _find_best_containers(
    elements: list[Element], direct_scores: dict[Element, float]
) -> dict[Element, _BestContainer]:
    """Map each element to the container with the highest direct score in its subtree."""
    best_containers = {
        element: _BestContainer(element, score, 0)
        for element, score in direct_scores.items()
    }
    for element in reversed(elements):
        if element.parent and (candidate := best_containers.get(element)):
            if (
                element.parent not in best_containers
                or candidate.points > best_containers[element.parent].points
            ):
                best_containers[element.parent] = candidate._replace(
                    depth=candidate.depth + 1
                )
    return best_containers


def _find_content_siblings(
    content_root: Element,
    best: Element,
    best_score: float,
    elements: list[Element],
    direct_scores: dict[Element, float],
    link_density: dict[Element, float],
    char_counts: Counter[Element],
) -> list[Element]:
    """Return the content root's siblings that score well, match its markup, or are its title or standalone prose.

    A sibling is scored by its best container, so many short comments cannot add up to a passing score. A long
    comment is excluded too: it makes up only part of the sibling and is nested deeper than the article's text.
    If the page explicitly marks its article, only another article or the title can qualify.
    """
    best_containers = _find_best_containers(elements, direct_scores)
    score_threshold = max(_SIBLING_MIN_SCORE, _SIBLING_SHARE * best_score)
    paragraph_parents = {
        element.parent for element in link_density if element.tag == "p"
    }
    root_signature = (
        (content_root.tag, content_root.classes)
        if content_root.classes or content_root.tag == "section"
        else None
    )
    h1_counts = subtree_totals(
        elements, ((element, 1) for element in link_density if element.tag == "h1")
    )

    def is_continuation(sibling: Element) -> bool:
        meets_best_score = (
            sibling in paragraph_parents and direct_scores[sibling] >= best_score
        )
        candidate = best_containers.get(sibling, _BestContainer(sibling, 0, 0))
        is_post = (
            candidate.depth > best_containers[content_root].depth
            and char_counts[candidate.container] < char_counts[sibling]
        )
        scores_well = (
            meets_best_score
            or (direct_scores.get(sibling, 0) if is_post else candidate.points)
            >= score_threshold
        )
        if h1_counts[sibling] and not h1_counts[content_root]:
            return sibling.tag == "h1" or content_root.parent.naming.as_content
        if best.article or best.tag == "main":
            return sibling.tag == "article" and scores_well
        has_same_markup = (sibling.tag, sibling.classes) == root_signature
        is_prose = sibling.tag in PARAGRAPH_TAGS or sibling.tag in (
            "blockquote",
            "dl",
            "ol",
            "ul",
        )
        within_content = (
            content_root.parent.naming.as_content or not best.naming.as_content
        )
        return scores_well or has_same_markup or (is_prose and within_content)

    siblings = (
        element
        for element in link_density
        if element.parent is content_root.parent and element is not content_root
    )
    return [
        sibling
        for sibling in siblings
        if link_density[sibling] < _PROSE_LINK_DENSITY and is_continuation(sibling)
    ]
