"""Extract the main text of an HTML page using composite text density.

An element's density is its characters per tag, penalised by its proportion of links. The element
whose children have the highest density sum is taken as the article. The minimum density on the path
from it to the body is the threshold that additional article parts must meet (Sun, Song and Liao,
"DOM based content extraction via text density", 2011).

Density alone cannot distinguish a long notice or user comment from an article, so density sums are
weighted by markup hints. Hints never prune the selected element or its ancestors, so a class on a
wrapper or a form around the whole page cannot hide an article.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from marketspark.llm.batches import map_texts
from marketspark.llm.html_hints import (
    COMMENT_HEADING,
    BoilerplateHint,
    get_boilerplate_hint,
    is_main_content,
    is_article,
)
from marketspark.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Page,
)

# Multipliers that hints apply to the density sums of an element and its descendants.
HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1,
    BoilerplateHint.VAGUE: 0.5,
    BoilerplateHint.CLEAR: 0.05,
    BoilerplateHint.DECLARED: 0.01,
}
MAIN_PART_WEIGHT = 8

# An additional part needs this fraction of the article's weighted density sum, or matching markup.
MIN_PART_SHARE = 0.5
# A non-prose block is a link list if links make up more than this fraction of its text.
LINK_LIST_SHARE = 0.6
# Text with a clear boilerplate hint needs a heading or this many characters to be the article.
MAX_NOTICE_CHARS = 200


def extract_main_text(html: Column | str) -> Column:
    """Extract a page's article text, without menus, notices, adverts, forms, comments or markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined with single
    spaces in document order. A null page or a page with no article yields an empty string.
    Unclosed tags, misnested tags and arbitrarily deep nesting are tolerated. Ties are resolved in
    favour of the first element. Duplicate pages are not deduplicated.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page) for page in pages.to_pylist()], "string")

    return map_texts(html, extract_batch, "string")


def extract(markup: str) -> str:
    """Extract the main text of a single page. See `extract_main_text`."""
    page = Page(markup)
    stats_by_element = _compute_element_stats(page)
    article = _find_article(page, stats_by_element)
    comments = _find_comment_sections(page, article.path)
    content_elements = set()
    for element in page.elements:
        in_article = element in article.parts or element.parent in content_elements
        if (
            in_article
            and element not in comments
            and not _is_boilerplate(element, stats_by_element, article)
        ):
            content_elements.add(element)
    runs = (text if element in content_elements else " " for element, text in page.runs)
    return " ".join("".join(runs).split())


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted by the ratios of all text and tags to those of links."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    content_to_link_ratio = chars / max(link_chars, 1) * tags / max(link_tags, 1)
    return (
        chars
        / tags
        * math.log(content_to_link_ratio, math.log(max(link_penalty, 1) + math.e))
    )


@dataclass
class _ElementStats:
    """Statistics for an element and its descendants. `loose_chars` excludes nested blocks."""

    hint: BoilerplateHint = BoilerplateHint.NONE
    weight: float = 1.0
    is_link: bool = False
    is_in_main_part: bool = False
    chars: int = 0
    link_chars: int = 0
    loose_chars: int = 0
    paragraph_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def score(self) -> float:
        return (
            self.density_sum
            * self.weight
            * (MAIN_PART_WEIGHT if self.is_in_main_part else 1)
        )

    def is_link_list(self, element: Element) -> bool:
        is_container = element.block is element and element.tag not in (
            *PARAGRAPH_TAGS,
            "li",
            "td",
            "th",
        )
        return is_container and self.link_chars > LINK_LIST_SHARE * self.chars


@dataclass
class _Article:
    """The article's subtrees, the `path` from the top-scoring one to the body, and pruning criteria."""

    parts: set[Element]
    path: set[Element]
    threshold: float
    titles: set[Element]
    threads: set[Element]


_StatsByElement = dict[Element, _ElementStats]


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _compute_element_stats(page: Page) -> _StatsByElement:
    """Compute the statistics of every element, in document order."""
    stats_by_element = {page.body: _ElementStats()}
    for element in page.elements[1:]:
        parent_stats = stats_by_element[element.parent]
        hint = get_boilerplate_hint(element)
        stats_by_element[element] = _ElementStats(
            hint,
            parent_stats.weight * HINT_WEIGHTS[hint],
            parent_stats.is_link or "href" in element.attributes,
            parent_stats.is_in_main_part or is_main_content(element),
        )
    for element, text in page.runs:
        stats = stats_by_element[element]
        n_chars = len(" ".join(text.split()))
        stats.chars += n_chars
        stats.link_chars += n_chars * stats.is_link
        stats.paragraph_chars += n_chars * (
            element.block.tag in PARAGRAPH_TAGS and not stats.is_link
        )
        stats_by_element[element.block].loose_chars += n_chars * (not stats.is_link)
    for element in reversed(page.elements[1:]):
        stats = stats_by_element[element]
        parent_stats = stats_by_element[element.parent]
        parent_stats.chars += stats.chars
        parent_stats.link_chars += stats.link_chars
        parent_stats.paragraph_chars += stats.paragraph_chars
        parent_stats.tags += stats.tags + 1
        parent_stats.link_tags += stats.link_tags + stats.is_link

    link_ratio = stats_by_element[page.body].link_chars / max(
        stats_by_element[page.body].chars, 1
    )
    for element, stats in stats_by_element.items():
        counts = stats.chars, stats.link_chars, stats.tags, stats.link_tags
        stats.density = composite_density(*counts, link_ratio)
        # Text directly inside a block counts as an additional child.
        stats.density_sum += composite_density(stats.loose_chars, 0, 1, 0, link_ratio)
        # The body spans the whole page, so only its own paragraphs count towards its density sum.
        if element.tag in BLOCK_TAGS and (
            element.parent.block.parent or element.tag in PARAGRAPH_TAGS
        ):
            stats_by_element[element.parent.block].density_sum += (
                stats.density * HINT_WEIGHTS[stats.hint]
            )
    return stats_by_element


def _find_article(page: Page, stats_by_element: _StatsByElement) -> _Article:
    """Find the container with the highest weighted density sum, and the parts that continue it."""
    candidates = [
        element
        for element, stats in stats_by_element.items()
        if element.block is element
        and element.tag not in PARAGRAPH_TAGS
        and stats.chars > stats.link_chars
        and not stats.is_link_list(element)
    ]
    heading_ancestors = _with_ancestors(
        element for element in stats_by_element if element.tag in HEADING_TAGS
    )
    if not candidates:
        paragraphs = {
            e
            for e, stats in stats_by_element.items()
            if e.tag in PARAGRAPH_TAGS and stats.loose_chars
        }
        return _Article(paragraphs, set(), 0.0, set(), set())

    top_candidate = max(
        candidates, key=lambda candidate: stats_by_element[candidate].score
    )
    path = _with_ancestors([top_candidate])
    threshold = min(stats_by_element[element].density for element in path)
    article_elements = [
        element
        for element in stats_by_element
        if element in path and is_article(element)
    ]
    root = article_elements[-1] if article_elements else top_candidate
    # On a page without an article, the top candidate is just a notice or footer.
    is_notice_like = (
        top_candidate not in heading_ancestors
        and stats_by_element[top_candidate].chars < MAX_NOTICE_CHARS
    )
    hints = {stats_by_element[element].hint for element in path}
    if not article_elements and (
        BoilerplateHint.DECLARED in hints
        or BoilerplateHint.CLEAR in hints
        and is_notice_like
    ):
        return _Article(set(), path, threshold, set(), set())

    reachable = set(path)
    for element, stats in stats_by_element.items():
        if element.parent in reachable and stats.density >= threshold:
            reachable.add(element)

    def continues_article(candidate: Element) -> bool:
        has_semantic_markup = (
            candidate.tag in ("section", "article") or "class" in candidate.attributes
        )
        has_high_score = (
            stats_by_element[candidate].score
            >= MIN_PART_SHARE * stats_by_element[top_candidate].score
        )
        is_plain_text = (
            not article_elements and not stats_by_element[candidate].link_chars
        )
        return (
            has_semantic_markup
            and _sibling_signature(candidate) == _sibling_signature(root)
            or has_high_score
            and is_plain_text
        )

    parts = {
        e
        for e in candidates
        if e in reachable and e not in path and continues_article(e)
    }
    # If the h1 is outside the article root, the opening paragraphs may be too.
    titles = _with_ancestors(
        element for element in stats_by_element if element.tag == "h1"
    )
    if root not in titles:
        sibling_tags = (
            PARAGRAPH_TAGS
            if root.parent is not page.body and not article_elements
            else {"h1"}
        )
        parts |= {
            e
            for e in stats_by_element
            if e.parent is root.parent and e.tag in sibling_tags
        }
    threads = _find_comment_threads(
        stats_by_element, heading_ancestors, stats_by_element[top_candidate].density
    )
    # A header directly under the body belongs to the site rather than the article.
    titles = {
        e
        for e in heading_ancestors
        if (e in titles or e.tag == "header") and e.parent is not page.body
    }
    return _Article(parts | {root}, path, threshold, titles, threads)


def _sibling_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes.get("class")


def _find_comment_threads(
    stats_by_element: _StatsByElement,
    heading_ancestors: set[Element],
    article_density: float,
) -> set[Element]:
    """Find unmarked comments: similar low-density siblings with a paragraph and a link or date byline."""
    byline_parents = {
        e.parent
        for e, stats in stats_by_element.items()
        if stats.is_link or e.tag in ("time", "cite")
    }
    candidates = [
        element
        for element in byline_parents - heading_ancestors
        if element.tag in ("div", "li", "article")
        and stats_by_element[element].paragraph_chars
        and stats_by_element[element].density < article_density
    ]
    signature_counts = Counter(map(_sibling_signature, candidates))
    return {
        candidate
        for candidate in candidates
        if signature_counts[_sibling_signature(candidate)] > 1
    }


def _find_comment_sections(page: Page, path: set[Element]) -> set[Element]:
    """Find comment section headings and the siblings that follow them."""
    heading_texts = {}
    for element, text in page.runs:
        if element.block.tag in HEADING_TAGS and element.block.tag != "h1":
            heading_texts.setdefault(element.block, []).append(text)
    comment_elements, comment_parents = set(), set()
    for element in page.elements:
        if element in heading_texts and COMMENT_HEADING.fullmatch(
            "".join(heading_texts[element]).strip()
        ):
            comment_parents.add(element.parent)
        if element.parent in comment_parents and element not in path:
            comment_elements.add(element)
    return comment_elements


def _is_boilerplate(
    element: Element, stats_by_element: _StatsByElement, article: _Article
) -> bool:
    """Return whether an element inside the article should be pruned along with its descendants."""
    stats = stats_by_element[element]
    if element in article.path or element in article.titles:
        return False
    if (
        stats.hint is BoilerplateHint.DECLARED
        or stats.hint is BoilerplateHint.CLEAR
        and element.tag not in HEADING_TAGS
    ):
        return True
    # Trust a vague hint only if less than half of the container's text is in paragraphs.
    is_likely_boilerplate = (
        stats.hint is BoilerplateHint.VAGUE and 2 * stats.paragraph_chars < stats.chars
    )
    is_sparse_link_list = (
        stats.is_link_list(element) and stats.density <= article.threshold
    )
    return (
        is_sparse_link_list
        or element in article.threads
        or is_likely_boilerplate
        and element.tag in ("div", "ul")
    )
