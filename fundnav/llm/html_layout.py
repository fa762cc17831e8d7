"""Extract features of each text block and its context for the block classifier.

This module does not classify blocks. Context comes from the DOM structure rather than adjacency alone: a block's
*branch* is its largest enclosing element that does not contain the page's title.
"""

import re
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from fundnav.llm.html_blocks import Block, Element, flatten


class BlockFeatures(NamedTuple):
    """Classifier features for one block.

    "Prose" means words outside links. Tags and class/id names count only on the path from the block to its branch root.
    """

    words: float
    link_density: float
    heading_level: float
    is_text_tag: float
    blocks_since_title: float
    link_blocks_since_title: float
    prose_since_title: float
    blocks_nearer_title: float
    share_nearer_title: float
    branch_words: float
    branch_link_density: float
    branch_block_words: float
    branch_prose_share: float
    boxes: float
    articles_entered: float
    articles_left: float
    articles_shared: float
    margin_tags: float
    class_hint: float
    id_hint: float


BLOCK_TYPE = "struct<text: string, measures: array<float>>"

_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_TEXT_TAGS = {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "li",
    "p",
    "pre",
    "td",
    "th",
    *_HEADINGS,
}
_CONTAINER_TAGS = {"article", "div", "section"}
_ARTICLE_TAGS = {"article", "main"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}

# These elements structure an article internally, so they are not treated as separating the title from the body.
_TEXT_SECTION_TAGS = {"header", "hgroup", "section"}

# A container with at most this many blocks (title, subtitle, byline) and under half of its parent's prose is treated
# as a header, so it does not separate the title from the body either.
_HEAD_BLOCKS = 3

# Tokens commonly found in the class names and ids of boilerplate elements.
_BOILERPLATE_HINT_PATTERN = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|foot(?:er)?|menu|nav(?:bar|igation)?|"
    r"newsletter|notice|promo\w*|related|repl(?:y|ies)|shar(?:e|ing)|sidebar|social|sponsor\w*|subscribe|widget"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# A title candidate is scored by the prose in the next _LEAD_BLOCKS blocks, capped at _LEAD_WORDS words.
_LEAD_BLOCKS, _LEAD_WORDS = 6, 40


class _Branch(NamedTuple):
    """An element's branch ``root`` and the features accumulated on the path from that root to the element.

    ``title_side`` is the title's container within the lowest common ancestor of the element and the title.
    """

    root: int
    title_side: int
    boxes: int = 0
    articles: int = 0
    margin_tags: int = 0
    class_hint: float = 0.0
    id_hint: float = 0.0


def _boilerplate_hint_score(names: str) -> float:
    """Return the highest fraction of boilerplate tokens in any name. The last token is most informative and counts twice."""
    token_lists = [
        [*tokens, tokens[-1]]
        for tokens in map(_NAME_TOKEN_PATTERN.findall, names.split())
        if tokens
    ]
    return max(
        (
            sum(
                bool(_BOILERPLATE_HINT_PATTERN.fullmatch(token.lower()))
                for token in tokens
            )
            / len(tokens)
            for tokens in token_lists
        ),
        default=0,
    )


def _subtree_totals(
    elements: list[Element], blocks: list[Block], values: Iterable[int]
) -> list[int]:
    """Sum the per-block values over each element's subtree."""
    totals = [0] * len(elements)
    for block, value in zip(blocks, values):
        totals[block.element] += value
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _nesting_depths(elements: list[Element], tags: set[str]) -> list[int]:
    """Count each element's ancestors, including itself, whose tag is in ``tags``."""
    depths = [0]
    for element in elements[1:]:
        depths.append(depths[element.parent] + (element.tag in tags))
    return depths


def _find_title(
    levels: list[int],
    prose_counts: list[int],
    boilerplate_depths: list[int],
    article_depths: list[int],
) -> int:
    """Return the index of the first h1/h2 with the most prose right after it, falling back to the first long block.

    Candidates are weighted up inside article elements and down inside boilerplate elements.
    """
    weights = [
        (1 + 3 * bool(article_depth)) / (1 + 9 * boilerplate_depth)
        for boilerplate_depth, article_depth in zip(boilerplate_depths, article_depths)
    ]

    def score_heading(index: int) -> float:
        word_count = 0
        for next_index in range(
            index + 1, min(index + 1 + _LEAD_BLOCKS, len(prose_counts))
        ):
            if levels[next_index] and next_index > index + 1:
                break
            word_count += prose_counts[next_index] * (
                boilerplate_depths[next_index] == boilerplate_depths[index]
            )
        return min(word_count, _LEAD_WORDS) * weights[index] / levels[index] ** 2

    weighted_counts = [
        word_count * weight for word_count, weight in zip(prose_counts, weights)
    ]
    length_threshold = max(weighted_counts) / 2
    fallback_index = next(
        index
        for index, word_count in enumerate(weighted_counts)
        if word_count >= length_threshold
    )
    heading_indices = (
        index
        for index, level in enumerate(levels)
        if level in (1, 2) and score_heading(index)
    )
    return max(heading_indices, key=score_heading, default=fallback_index)


def _find_title_containers(
    elements: list[Element],
    title_element: int,
    subtree_blocks: list[int],
    subtree_prose: list[int],
) -> dict[int, int]:
    """Map each ancestor of the title to its largest descendant that groups the title with body text."""
    containers, index = {0: 0}, title_element
    while index:
        tag = elements[index].tag
        parent = elements[index].parent
        is_header = (
            subtree_blocks[index] <= _HEAD_BLOCKS
            and 2 * subtree_prose[index] < subtree_prose[parent]
        )
        is_text_container = tag in _ARTICLE_TAGS or not (
            is_header or tag in _TEXT_SECTION_TAGS
        )
        containers[parent], index = (
            index if is_text_container else containers.get(index, index)
        ), parent
    return containers


def _find_branches(
    elements: list[Element], title_containers: dict[int, int]
) -> list[_Branch]:
    branches = []
    for index, element in enumerate(elements):
        if index in title_containers:
            branches.append(_Branch(index, title_containers[index]))
            continue
        parent_branch = branches[element.parent]
        branches.append(
            _Branch(
                index if element.parent in title_containers else parent_branch.root,
                parent_branch.title_side,
                parent_branch.boxes + (element.tag in _CONTAINER_TAGS),
                parent_branch.articles + (element.tag in _ARTICLE_TAGS),
                parent_branch.margin_tags + (element.tag in _BOILERPLATE_TAGS),
                (
                    max(
                        parent_branch.class_hint,
                        _boilerplate_hint_score(element.classes),
                    )
                    if element.classes
                    else parent_branch.class_hint
                ),
                (
                    max(parent_branch.id_hint, _boilerplate_hint_score(element.id))
                    if element.id
                    else parent_branch.id_hint
                ),
            )
        )
    return branches


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return the page's visible blocks in document order, as (text, features) tuples matching ``BLOCK_TYPE``."""
    elements, blocks = flatten(html)
    if not blocks:
        return []
    word_counts = [len(block.words) for block in blocks]
    prose_counts = [len(block.words) - block.linked_words for block in blocks]
    levels = [_HEADINGS.get(elements[block.element].tag, 0) for block in blocks]
    boilerplate_depths = _nesting_depths(elements, _BOILERPLATE_TAGS)
    article_depths = _nesting_depths(elements, _ARTICLE_TAGS)
    title_index = _find_title(
        levels,
        prose_counts,
        *(
            [depths[block.element] for block in blocks]
            for depths in (boilerplate_depths, article_depths)
        ),
    )
    title_element = blocks[title_index].element
    subtree_words, subtree_prose, subtree_blocks = (
        _subtree_totals(elements, blocks, values)
        for values in (word_counts, prose_counts, [1] * len(blocks))
    )
    branches = _find_branches(
        elements,
        _find_title_containers(elements, title_element, subtree_blocks, subtree_prose),
    )
    cumulative_prose = list(accumulate(prose_counts, initial=0))
    cumulative_link_blocks = list(accumulate(not count for count in prose_counts))

    text_blocks, branch_starts = [], {}
    for index, block in enumerate(blocks):
        branch = branches[block.element]
        shared_articles = article_depths[block.element] - branch.articles
        features = BlockFeatures(
            words=word_counts[index],
            link_density=1 - prose_counts[index] / word_counts[index],
            heading_level=levels[index],
            is_text_tag=float(elements[block.element].tag in _TEXT_TAGS),
            blocks_since_title=index - title_index,
            link_blocks_since_title=cumulative_link_blocks[index]
            - cumulative_link_blocks[title_index],
            prose_since_title=max(
                cumulative_prose[branch_starts.setdefault(branch.root, index)]
                - cumulative_prose[title_index + 1],
                0,
            ),
            blocks_nearer_title=subtree_blocks[branch.title_side]
            - subtree_blocks[title_element],
            share_nearer_title=(
                subtree_prose[branch.title_side] - subtree_prose[title_element]
            )
            / max(subtree_prose[0], 1),
            branch_words=subtree_words[branch.root],
            branch_link_density=1
            - subtree_prose[branch.root] / subtree_words[branch.root],
            branch_block_words=subtree_words[branch.root] / subtree_blocks[branch.root],
            branch_prose_share=subtree_prose[branch.root] / max(subtree_prose[0], 1),
            boxes=branch.boxes,
            articles_entered=branch.articles,
            articles_left=article_depths[elements[title_element].parent]
            - shared_articles,
            articles_shared=shared_articles,
            margin_tags=branch.margin_tags,
            class_hint=branch.class_hint,
            id_hint=branch.id_hint,
        )
        text_blocks.append((" ".join(block.words), features))
    return text_blocks
