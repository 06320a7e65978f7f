"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by its link ratio. Its density sum is the total density of
its children, and is highest where many dense blocks are siblings. The container with the largest sum is main content.
The minimum density on its path to the body is the threshold that other regions must reach to be included.

Semantic markup takes precedence over density. Elements marked as boilerplate are excluded from all metrics, the
headline's container is boosted, and the search for additional regions stops at the story boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from civicspark.llm.batches import with_arrow_columns
from civicspark.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    MAX_BYLINE_CHARS,
    Element,
    parse,
)
from civicspark.llm.rows import text_or_empty

# Minimum density sum of an additional region, relative to the densest one. Filters out isolated notices and teasers.
MIN_REGION_RATIO = 0.25
# Density sum multiplier for the container holding a headline and its text, so that short stories still rank first.
HEADLINE_WEIGHT = 4
# Additional multiplier when that container is an <article> element.
ARTICLE_WEIGHT = 8
# A container with a menu is treated as a sidebar when at least this fraction of its text is link text.
SIDEBAR_LINK_RATIO = 0.2


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html`` column, and its length in code points as ``n_chars``.

    Character references are decoded, runs of ASCII whitespace are collapsed, and blocks are joined with a single space
    in document order. Null, empty or boilerplate-only HTML yields an empty string. Malformed markup is parsed on a
    best-effort basis, at any nesting depth. Rows are processed independently, so ids and duplicates have no effect
    and no shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        texts = [parse_main_text(html) for html in html_batch.to_pylist()]
        return [texts, [len(text) for text in texts]]

    return with_arrow_columns(
        pages, extract_batch, "text string, n_chars long", text_or_empty("html")
    )


def parse_main_text(html: str) -> str:
    elements = parse(html)
    body = elements[0]
    density, density_sums, densest = _compute_densities(elements)

    path = [densest[body]]
    while path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(density[element] for element in path)
    min_density_sum = MIN_REGION_RATIO * density_sums[path[0]]
    story = next((element for element in path if element.has_title), body)
    # If the densest container is inside an article, select the whole article and search for other regions from there.
    path = path[
        next(
            (index for index, element in enumerate(path) if element.tag == "article"), 0
        ) :
    ]

    regions = [path[0]]
    for current, parent in pairwise(path):
        if current.has_title:
            siblings = _find_sibling_articles(current) + (
                _find_blocks_after_lead(current)
                if _is_lead_only(story) and _is_lead_only(current)
                else []
            )
            regions += _find_sibling_sections(current) or {
                sibling for sibling in siblings if density[sibling] >= threshold
            }
            break
        for child in parent.children:
            if child is current or not child.chars or _is_sidebar(child):
                continue
            is_prose = child.tag not in CONTAINER_TAGS and not child.has_blocks
            if (
                child.has_title
                and not child.links
                or is_prose
                and parent.has_title
                and parent is not body
            ):
                regions.append(child)
            elif (
                density[child] >= threshold
                and density_sums[region := densest.get(child, child)] >= min_density_sum
            ):
                regions.append(region)
    return _join_region_text(sorted(regions, key=lambda region: region.position))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a logarithm whose argument decreases and base increases with links.

    The base is at least e, which keeps the density finite on pages without links.
    """
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    base = math.log(link_penalty + math.exp(math.e))
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * max(tags / max(links, 1), 1), base)
    )


def _compute_densities(
    elements: list[Element],
) -> tuple[dict[Element, float], dict[Element, float], dict[Element, Element]]:
    """Return each element's density, its density sum, and the container with the largest sum in its subtree, if any."""
    page_link_ratio = elements[0].link_chars / max(elements[0].chars, 1)
    density, density_sums, densest = {}, {}, {}
    stories = _find_story_elements(elements)
    for element in reversed(elements):
        density[element] = composite_density(
            element.chars,
            element.tags,
            element.link_chars,
            element.links,
            page_link_ratio,
        )
        # Treat the inline text between child blocks as one additional block.
        blocks = [
            child
            for child in element.children
            if child.tag in BLOCK_TAGS or child.has_blocks
        ]
        chars = element.chars
        tags = element.tags
        link_chars = element.link_chars
        links = element.links
        for block in blocks:
            chars = chars - block.chars
            tags = tags - block.tags - 1
            link_chars = link_chars - block.link_chars
            links = links - block.links
        density_sums[element] = sum(map(density.get, blocks)) + composite_density(
            chars, tags, link_chars, links, page_link_ratio
        )

        child_candidates = [densest[child] for child in blocks if child in densest]
        if element in stories:
            # Wrapper elements around the paragraphs must not lower a story's score.
            story_sum = max(
                density_sums[element], sum(map(density_sums.get, child_candidates))
            )
            density_sums[element] = (
                story_sum
                * HEADLINE_WEIGHT
                * (ARTICLE_WEIGHT if element.tag == "article" else 1)
            )
        if candidates := (
            [element, *child_candidates]
            if element.tag in CONTAINER_TAGS
            else child_candidates
        ):
            densest[element] = max(candidates, key=density_sums.get)
    return density, density_sums, densest


def _find_story_elements(elements: list[Element]) -> set[Element]:
    """Return the innermost elements containing both a headline and other text, excluding page layout wrappers."""
    stories, headers = set(), set()
    for element in reversed(elements):
        if not element.has_title:
            continue
        titled_children = [child for child in element.children if child.has_title]
        text_chars = element.chars - sum(
            child.chars for child in titled_children if child in headers
        )
        if not titled_children or not text_chars or element.is_header:
            headers.add(element)
        elif not headers.isdisjoint(titled_children):
            nested_chars = sum(
                child.chars
                for child in element.children
                if child.has_blocks and child not in headers
            )
            may_be_wrapper = (
                element.parent is None or element.has_frame and element.tag != "article"
            )
            if (
                not may_be_wrapper
                or 2 * (nested_chars + element.link_chars) < text_chars
            ):
                stories.add(element)
    return stories


def _find_sibling_sections(story: Element) -> list[Element]:
    """Return the sibling sections of the headline's section, if they share a dedicated container."""
    parent = story.parent
    if (
        story.tag != "section"
        or parent.parent is None
        or parent.has_frame
        and parent.tag != "main"
    ):
        return []
    return [
        child
        for child in parent.children
        if child.tag == "section" and child is not story and not _is_sidebar(child)
    ]


def _find_sibling_articles(story: Element) -> list[Element]:
    """Return the sibling articles of the headline's article, excluding teasers, which start with a link."""
    if story.tag != "article":
        return []

    def is_continuation(sibling: Element) -> bool:
        leading_path = [sibling]
        while child := next(
            (child for child in leading_path[-1].children if child.chars), None
        ):
            leading_path.append(child)
        is_article = any(
            node.tag == "article" and node.chars == sibling.chars
            for node in leading_path
        )
        is_teaser = any(
            node.tag in BLOCK_TAGS and node.link_chars == node.chars
            for node in leading_path
        )
        return is_article and not is_teaser and not _is_sidebar(sibling)

    wrapper = _find_outermost_wrapper(story)
    return [
        sibling
        for sibling in wrapper.parent.children
        if sibling is not wrapper and is_continuation(sibling)
    ]


def _find_outermost_wrapper(story: Element) -> Element:
    """Return the outermost element wrapping only this article, below the main element. Return non-articles as is."""
    wrapper = story
    while (
        story.tag == "article"
        and wrapper.parent.parent
        and not wrapper.parent.has_main
        and wrapper.parent.chars == wrapper.chars
    ):
        wrapper = wrapper.parent
    return wrapper


def _is_lead_only(story: Element) -> bool:
    """Return whether the headline's container holds at most a lead paragraph."""
    text_children = [
        child
        for child in story.children
        if child.chars > MAX_BYLINE_CHARS and not child.has_title
    ]
    return len(text_children) <= 1 and not any(
        child.has_blocks for child in text_children
    )


def _find_blocks_after_lead(story: Element) -> list[Element]:
    """Return the paragraph blocks immediately following the container of the headline and lead."""

    def is_continuation(sibling: Element) -> bool:
        first_child = next(
            (child for child in sibling.children if child.chars), sibling
        )
        return "p" in (sibling.tag, first_child.tag) and not _is_sidebar(sibling)

    next_siblings = (
        sibling
        for sibling in _find_outermost_wrapper(story).parent.children
        if sibling.position > story.position and sibling.chars
    )
    return [*takewhile(is_continuation, next_siblings)]


def _is_sidebar(element: Element) -> bool:
    return (
        element.has_frame
        and not element.has_title
        and element.link_chars >= SIDEBAR_LINK_RATIO * element.chars
    )


def _join_region_text(regions: list[Element]) -> str:
    text = " ".join("".join(_iter_text_fragments(region)) for region in regions)
    return b" ".join(text.encode().split()).decode()


def _iter_text_fragments(region: Element) -> Iterator[str]:
    stack: list[Element | str] = [region]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
        elif not node.is_menu:
            separator = " " if node.tag in BLOCK_TAGS or node.tag == "br" else ""
            stack += [separator, *reversed(node.content), separator]
        else:
            yield " "
