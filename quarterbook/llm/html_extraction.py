"""Main content extraction from web pages using tag-path ratios.

An article's paragraphs share a tag path from the root and contain far more text and punctuation
than the other paths on the page (Wu et al., "Web news extraction via path ratios",
CIKM 2013). For each page:

1. Sum text length and punctuation for each path, normalize them for the number of parent elements
   they span, and fuse them into one score. Paths through boilerplate are excluded.
2. Smooth the scores over the tree, so that an article's headings, lists and short paragraphs share
   the score of adjacent long paragraphs. Within the <article> that contains the highest-scoring
   path, every container with paragraphs receives the highest score.
3. Select the blocks of all paths that meet the threshold as the main content.

Pages are processed independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from quarterbook.expressions import named
from quarterbook.llm.html_blocks import Block, Element, parse_blocks
from quarterbook.llm.kernels import make_text_udf

# Maps each element to its nearest matching ancestor (including itself), or None if there is none.
AncestorMap = dict[Element | None, Element | None]

_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؟।]")
# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer header login"
    " masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply search share sidebar social sponsor sponsored subscribe".split()
)
# Boilerplate markers that also appear on page-level wrappers, as in "content-sidebar-wrap".
_LAYOUT_MARKERS = frozenset("form menu nav sidebar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes such as "has-sidebar" describe an element's context or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ROOT_TAGS = ("html", "body")
# Headline tags in priority order: fall back to <h2> if the page has no <h1>.
_TITLE_TAGS = ("h1", "h2")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INSET_TAGS = frozenset("blockquote pre td th".split())
# Elements that structure text without separating it from the surrounding content.
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody tfoot thead tr"
    " ul".split()
)
# Score multiplier, applied once inside <article> and again directly under the headline.
_LANDMARK_WEIGHT = 4.0
# Fraction of a container's score that propagates to nested containers.
_INWARD_SHARE = 0.3


def with_main_text(
    pages: DataFrame, *, html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with each page's headline and article blocks, separated by blank lines.

    Entities are decoded and whitespace within a block is collapsed. A path is selected if its
    smoothed score is at least ``threshold`` times the page's highest score, so all ties are kept.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. Rows are processed independently, so null
    ids, duplicate rows and empty DataFrames pass through.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must be from 0 to 1, not {threshold}")
    extract_udf = make_text_udf(partial(main_text, threshold=threshold), "string")
    return pages.withColumn("text", extract_udf(named(html_col)))


def main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the article text from a single page."""
    elements, blocks = parse_blocks(html)
    boilerplate = _find_boilerplate(elements, blocks)
    link_lists = _find_link_lists(blocks)
    path_ids = _tag_paths(elements, blocks)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if not boilerplate[block.element] and _sibling_key(block) not in link_lists:
            blocks_by_path[path_ids[block.element]].append(block)
    if not blocks_by_path:
        return ""
    scores = _smoothed_scores(blocks_by_path, elements)
    min_score = threshold * max(scores.values())
    selected = {
        block
        for path, group in blocks_by_path.items()
        if scores[path] >= min_score
        for block in group
    }
    selected.update(_find_headline(blocks, selected, boilerplate))
    return "\n\n".join(block.text for block in blocks if block in selected)


def _tag_paths(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element | None, int]:
    """Map each element to an id for its tag and class path from the root, numbered in document order.

    Outside an article, containers with several blocks and no class or id are treated as layout
    columns. Only their position distinguishes them, so it is used in place of a class.
    """
    block_counts = Counter(block.element for block in blocks)
    for element in reversed(elements):
        block_counts[element.parent] += block_counts[element]
    parents_by_level = (
        {node.parent for node in elements if node.tag == level} for level in _TITLE_TAGS
    )
    title_parents = next(filter(None, parents_by_level), ())
    in_article = set()
    path_ids = {None: -1}
    ids_by_key = {}
    for position, element in enumerate(elements):
        tag, parent = element.tag, element.parent
        if (
            parent in in_article
            or tag == "article"
            or (element in title_parents and tag not in _ROOT_TAGS)
        ):
            in_article.add(element)
        is_column = (
            tag in ("article", "div", "td")
            and block_counts[element] > 1
            and parent not in in_article
        )
        path_key = (
            path_ids[parent],
            tag,
            element.kind or (position if is_column else ""),
        )
        path_ids[element] = ids_by_key.setdefault(path_key, len(ids_by_key))
    return path_ids


def _fused_score(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of a path's text ratio and punctuation ratio."""
    # An article's paragraphs share one parent, while every comment or teaser has its own.
    dispersion = math.sqrt(len({block.element.parent for block in blocks}))
    text_length = sum(len(block.text) - block.link_chars for block in blocks)
    punctuation_count = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return math.sqrt(text_length / dispersion * (1 + punctuation_count / dispersion))


def _smoothed_scores(
    blocks_by_path: dict[int, list[Block]], elements: Sequence[Element]
) -> dict[int, float]:
    """Sum path scores per container and propagate them to enclosing articles and nested containers."""
    articles: AncestorMap = {None: None}
    for element in elements:
        articles[element] = (
            element if element.tag == "article" else articles[element.parent]
        )
    containers = {
        path: _find_container(blocks, articles)
        for path, blocks in blocks_by_path.items()
    }
    leaf_tags = {path: blocks[0].element.tag for path, blocks in blocks_by_path.items()}
    title_paths = (
        path
        for level in _TITLE_TAGS
        for path in blocks_by_path
        if leaf_tags[path] == level
    )
    title_path = next(title_paths, math.inf)
    lead_path = next(
        (
            path
            for path in blocks_by_path
            if path > title_path and leaf_tags[path] == "p"
        ),
        None,
    )
    title_containers = {containers.get(title_path), containers.get(lead_path)}
    container_scores = Counter()
    for path, container in containers.items():
        num_landmarks = (articles[container] is not None) + (
            container in title_containers
        )
        score = _fused_score(blocks_by_path[path]) * _LANDMARK_WEIGHT**num_landmarks
        for target in {container, articles[container] or container}:
            container_scores[target] += score
    ancestor_scores = {None: 0.0}
    for element in elements:
        ancestor_scores[element] = container_scores.get(
            element.parent, ancestor_scores[element.parent]
        )
    scores = {
        path: max(
            container_scores[container] + _INWARD_SHARE * ancestor_scores[container],
            ancestor_scores[container] if leaf_tags[path] in _INSET_TAGS else 0,
        )
        for path, container in containers.items()
    }
    max_score = max(scores.values())
    top_articles = {
        articles[containers[path]]
        for path in blocks_by_path
        if scores[path] == max_score
    } - {None}
    paragraph_containers = {
        containers[path] for path in blocks_by_path if leaf_tags[path] == "p"
    }
    body_containers = {
        node for node in paragraph_containers if articles[node] in top_articles
    }
    return {
        path: max_score if containers[path] in body_containers else score
        for path, score in scores.items()
    }


def _find_container(blocks: Sequence[Block], articles: AncestorMap) -> Element:
    """Return the lowest common ancestor of a path's blocks that separates them from other text."""
    first = blocks[0].element
    last = blocks[-1].element
    while (
        first is not last
        or first.tag in _PROSE_TAGS
        or (first.tag == "section" and articles[first])
    ):
        first, last = first.parent, last.parent
    return first


def _sibling_key(block: Block) -> tuple[Element | None, str, str]:
    """Return the grouping key shared by blocks in the same list or sequence of paragraphs."""
    return block.element.parent, block.element.tag, block.element.kind


def _find_link_lists(blocks: Sequence[Block]) -> set[tuple]:
    """Return the :func:`_sibling_key` of each non-heading group with a link density above 50%."""
    excess_link_chars = Counter()
    for block in blocks:
        if block.element.tag not in _HEADING_TAGS:
            excess_link_chars[_sibling_key(block)] += 2 * block.link_chars - len(
                block.text
            )
    return {key for key, excess in excess_link_chars.items() if excess > 0}


def _element_name_words(element: Element) -> set[str]:
    return {
        word.lower() for word in _WORD.findall(_MODIFIER_CLASS.sub("", element.names))
    }


def _boilerplate_markers(element: Element) -> set[str]:
    """Return the tag and attribute words that mark an element as boilerplate."""
    markers = (
        {element.tag}
        if element.tag in _BOILERPLATE_TAGS or element.tag == "form"
        else set()
    )
    if element.names and element.tag not in ("body", "main"):
        markers |= _element_name_words(element) & _BOILERPLATE_WORDS
    return markers


def _find_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> AncestorMap:
    """Map each element to its nearest boilerplate ancestor, including itself.

    A form or a container with a boilerplate name is treated as a wrapper instead if it contains at
    least 25% of the page's non-link text along with an <h1> or <main>. The same applies to a
    container with only layout markers that contains an <article> and at least 90% of that text.
    """
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    landmark_ancestors = {
        element for element in elements if element.tag in ("h1", "main")
    }
    article_ancestors = {element for element in elements if element.tag == "article"}
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        for ancestors in (landmark_ancestors, article_ancestors):
            if element in ancestors:
                ancestors.add(element.parent)
    boilerplate: AncestorMap = {None: None}
    for element in elements:
        markers = _boilerplate_markers(element)
        is_wrapper = (
            element in landmark_ancestors
            and 4 * char_counts[element] >= char_counts[None]
        )
        if element in article_ancestors and markers <= _LAYOUT_MARKERS:
            is_wrapper |= 10 * char_counts[element] >= 9 * char_counts[None]
        is_boilerplate = (
            element.tag in _BOILERPLATE_TAGS
            or "header" in markers
            or (markers and not is_wrapper)
        )
        boilerplate[element] = (
            element if is_boilerplate else boilerplate[element.parent]
        )
    return boilerplate


def _find_headline(
    blocks: Sequence[Block], selected: set[Block], boilerplate: AncestorMap
) -> list[Block]:
    """Find the last <h1> before the content that is outside boilerplate or in an article header."""
    start = next(index for index, block in enumerate(blocks) if block in selected)

    def is_article_header(element: Element) -> bool:
        is_sibling = (
            element.parent is blocks[start].element.parent
            and element.parent.tag not in _ROOT_TAGS
        )
        has_content_parent = element.parent.tag in ("article", "main", "section")
        has_article_name = not _element_name_words(element).isdisjoint(_ARTICLE_WORDS)
        return _boilerplate_markers(element) == {"header"} and (
            is_sibling or has_content_parent or has_article_name
        )

    titles = (block for block in blocks[: start + 1] if block.element.tag == "h1")
    return [
        title
        for title in titles
        if not (ancestor := boilerplate[title.element]) or is_article_header(ancestor)
    ][-1:]
