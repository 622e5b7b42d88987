"""Main text extraction from web pages by scoring the DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestor
containers with a decreasing weight at each level. A container's score is discounted by its link
density. The top-scoring container is kept, along with siblings that appear to continue the article.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from stallbook.llm.batches import make_arrow_udf
from stallbook.llm.columns import as_string
from stallbook.llm.html_blocks import HEADINGS, PROSE, Block, Element, parse_page

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
"""Fraction of a paragraph's score added to each ancestor container, nearest first."""
ARTICLE_BONUS = 25
"""Score bonus for a container whose tag, class, id or role marks it as an article."""
HEADLINE_BONUS = 4
"""Extra weight for paragraphs in the ``article`` element that contains the headline."""
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 8
"""A sibling container must reach both this score and ``SIBLING_SCORE_RATIO`` of the best one's."""
PROSE_LINK_DENSITY = 0.33
MENU_LINK_DENSITY = 0.8
FEWEST_POSTS, LONGEST_BYLINE = 3, 60
"""Minimum post count and maximum byline length for detecting unlabelled comment threads."""
MIN_PARAGRAPHS_IN_FORM = 2
"""A single paragraph in a form is assumed to be help text for its fields."""


def with_main_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add or replace ``output_col`` with each page's article text, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are excluded.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with line feeds. Null, empty and boilerplate-only pages produce an empty string. Pages are
    parsed in full regardless of length or depth, and ties go to the first container.
    """
    return pages.withColumn(
        output_col, make_arrow_udf(_main_texts, "string")(as_string(html_col))
    )


def extract_main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = parse_page(html)
    blocks = _drop_boilerplate_blocks(elements, blocks) or _drop_boilerplate_blocks(
        elements, blocks, True
    )
    if not blocks:
        return ""
    blocks = _drop_comment_threads(elements, blocks)
    _propagate_scores(elements, blocks)
    elements = [element for element in elements if element.chars]
    best = max((element for element in elements if element.points), key=_score)
    selected = _with_siblings(best.article or best, elements)
    for element in elements:
        if element.parent in selected and not _is_menu(element):
            selected.add(element)
    return "\n".join(block.text for block in blocks if block.owner in selected)


def _drop_boilerplate_blocks(
    elements: list[Element], blocks: list[Block], lenient: bool = False
) -> list[Block]:
    """Drop blocks inside boilerplate elements. Wrappers around the page's article are exempt.

    ``lenient`` also exempts elements labelled as both article and boilerplate, such as
    ``content-sidebar-wrap``.
    """
    wrappers = _find_page_wrapper_forms(elements, blocks)
    boilerplate = set()
    for element in reversed(elements):
        is_headline = element.tag == "h1" and element.article
        if element.tag in ("aside", "footer", "nav", "template"):
            wrappers.discard(element)
        elif element in wrappers or element.tag == "main" or is_headline:
            wrappers.add(element.parent)
    for element in elements:
        is_exempt = element in wrappers or lenient and element.is_labelled_article
        if element.parent in boilerplate or element.is_furniture and not is_exempt:
            boilerplate.add(element)
    return [block for block in blocks if block.owner not in boilerplate]


def _find_page_wrapper_forms(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Find forms containing the headline and all paragraphs, as some sites wrap pages in a form."""
    forms = {element for element in elements if element.tag == "form"}
    headline = next((block for block in blocks if block.owner.tag == "h1"), None)
    paragraphs = list(filter(_is_paragraph, blocks)) if forms and headline else []
    if len(paragraphs) < MIN_PARAGRAPHS_IN_FORM:
        return set()
    ancestors = (
        _first_block_indexes([(0, block)])
        for block in (headline, paragraphs[0], paragraphs[-1])
    )
    return forms.intersection(*ancestors)


def _drop_comment_threads(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Drop blocks that belong to comment threads.

    A thread contains only headings and posts with the same tag and class, each a byline followed
    by text. It comes after the page's first long paragraph and is outside any ``article`` element.
    """
    indexed_blocks = list(enumerate(blocks))
    first_index = _first_block_indexes(indexed_blocks)
    last_index = _first_block_indexes(reversed(indexed_blocks))
    first_paragraph_index = next(
        (i for i, block in indexed_blocks if _is_paragraph(block)), len(blocks)
    )
    children = defaultdict(list)
    for element in first_index:
        if element.parent and element.tag not in HEADINGS:
            children[element.parent].append(element)
    threads = {
        parent
        for parent, posts in children.items()
        if len(posts) >= FEWEST_POSTS
        and first_index[parent] > first_paragraph_index
        and not parent.article
        if len({(post.tag, post.style_class) for post in posts}) == 1
        and posts[0].tag != "tr"
        if all(
            first_index[post] < last_index[post]
            and _is_byline(blocks[first_index[post]])
            for post in posts
        )
    }
    for element in elements:
        if element.parent in threads:
            threads.add(element)
    return [block for block in blocks if block.owner not in threads]


def _first_block_indexes(
    indexed_blocks: Iterable[tuple[int, Block]],
) -> dict[Element, int]:
    """Map each element with text to the index of the first block it contains, in input order."""
    first_index: dict[Element, int] = {}
    for index, (element, _, _) in indexed_blocks:
        while element and element not in first_index:
            first_index[element] = index
            element = element.parent
    return first_index


def _is_paragraph(block: Block) -> bool:
    return (
        len(block.text) - block.link_chars > LONGEST_BYLINE
        and block.owner.tag not in HEADINGS
    )


def _is_byline(block: Block) -> bool:
    """Check for a short line with a linked name or a date, excluding headings and sentences."""
    if (
        len(block.text) > LONGEST_BYLINE
        or block.owner.tag in HEADINGS
        or block.text[-1] in ".!?"
    ):
        return False
    return block.link_chars > 0 or sum(map(str.isdigit, block.text)) >= 3


def _propagate_scores(elements: list[Element], blocks: list[Block]) -> None:
    headline_articles = {
        owner.article for owner, _, _ in blocks if owner.tag == "h1" and owner.article
    }
    for owner, text, link_chars in blocks:
        owner.blocks += 1
        owner.chars += len(text)
        owner.link_chars += link_chars
        comma_count = text.count(",") + text.count("，")
        block_score = min(len(text) / 25, 1) + min(len(text) / 100, 3) + comma_count
        container = owner.container
        if owner.article in headline_articles and owner.tag not in HEADINGS:
            container.headline_points += block_score
        for weight in ANCESTOR_WEIGHTS:
            container.points += block_score * weight
            if container.parent is None:
                break
            container = container.parent.container
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _score(element: Element) -> float:
    bonus = ARTICLE_BONUS if element.is_labelled_article else 0
    bonus += HEADLINE_BONUS * element.headline_points
    return (element.points + bonus) * (1 - element.link_density)


def _with_siblings(best: Element, elements: list[Element]) -> set[Element]:
    """Return ``best`` and the siblings that continue it, moving up to the parent if they all do."""
    children = defaultdict(list)
    for element in elements:
        children[element.parent].append(element)
    min_score = max(MIN_SIBLING_SCORE, SIBLING_SCORE_RATIO * best.points)
    while True:
        siblings = children[best.parent]
        selected = {
            sibling
            for sibling in siblings
            if sibling is best or _is_continuation(best, sibling, min_score)
        }
        if best.article or best.parent is None or len(selected) < len(siblings):
            return selected
        best = best.parent


def _is_continuation(best: Element, sibling: Element, min_score: float) -> bool:
    """Check whether ``sibling`` continues the content of ``best``.

    An ``article`` element is an explicit boundary, so only another labelled article continues it.
    """
    if sibling.link_density > PROSE_LINK_DENSITY:
        return False
    meets_threshold = sibling.points * (1 - sibling.link_density) >= min_score
    if best.article:
        return meets_threshold and sibling.is_labelled_article
    has_same_markup = (sibling.tag, sibling.style_class) == (best.tag, best.style_class)
    is_related_section = has_same_markup and (
        bool(best.style_class) or best.tag == "section"
    )
    return meets_threshold or is_related_section or sibling.tag in PROSE


def _is_menu(element: Element) -> bool:
    return element.blocks > 1 and element.link_density > MENU_LINK_DENSITY


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_main_text(html or "") for html in pages.to_pylist()], pa.string()
    )
