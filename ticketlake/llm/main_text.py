"""Extract the main content of a web page using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (SIGIR 2011). An element's
density is its characters per tag, penalized by its proportion of link text and link tags. Content tends
to consist of dense siblings, so the element with the largest sum of child densities is selected first.
The minimum density on the path from that element to the body is the threshold for additional content.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ticketlake.llm.html_tree import INLINE_TAGS, Element, parse_html
from ticketlake.llm.runtime import with_text_results

# Elements whose content is never rendered as prose.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object option script select style svg template textarea title "
    "video".split()
)
# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Additional blocks must reach this fraction of the largest density sum, which excludes small but dense notices.
_MIN_CONTENT_RATIO = 0.3
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Text-level elements, which count as content only together with their siblings.
_TEXT_TAGS = INLINE_TAGS | frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)


@dataclass(slots=True)
class DensityStats:
    """An element's character and tag counts, composite density, child density sum and best content candidate."""

    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0
    composite: float = 0.0
    child_sum: float = 0.0
    best: Element | None = None


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add `text` (the article text) and `n_chars` (its length in code points) to each page, without a shuffle.

    Scripts, styles, forms, hidden elements and elements marked as a menu, header, footer, sidebar,
    notice, advert or comment are removed first; content is then selected from the rest by density.
    Character references are decoded, whitespace is collapsed, and blocks are joined by a single space.

    Null or empty HTML and pages without an article yield an empty string. Malformed, long and deeply
    nested pages are parsed in full. Density ties go to the first element. Rows are processed independently,
    so duplicates are preserved. Other columns pass through unless their names collide with an output column.
    """
    return with_text_results(
        pages, html_column, _extract_text_and_length, "text string, n_chars long"
    )


def extract_article_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    body = parse_html(html)
    parents: dict[Element, Element] = {}
    for element in body.walk():
        if element.tag in _NON_CONTENT_TAGS:
            element.children = []
        parents.update(dict.fromkeys(element.elements(), element))
    _remove_boilerplate(body, parents)
    return _render_text(body, _select_content(body, parents, measure(body)))


def measure(body: Element) -> dict[Element, DensityStats]:
    """Compute density statistics for every element. An element's direct text counts as one child without tags."""
    densities: dict[Element, DensityStats] = {}
    direct_chars: dict[Element, int] = {}
    for element in reversed(list(body.walk())):
        direct_chars[element] = sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        stats = densities[element] = DensityStats(characters=direct_chars[element])
        for child in element.elements():
            child_stats = densities[child]
            stats.characters += child_stats.characters
            stats.link_characters += child_stats.link_characters
            stats.tags += child_stats.tags + 1
            stats.link_tags += child_stats.link_tags + _is_link(child)
        if _is_link(element):
            stats.link_characters = stats.characters

    link_share = densities[body].link_characters / max(densities[body].characters, 1)
    for element, stats in densities.items():
        child_stats = [densities[child] for child in element.elements()]
        stats.composite = composite_density(stats, link_share)
        stats.child_sum = composite_density(
            DensityStats(direct_chars[element]), link_share
        ) + sum(s.composite for s in child_stats)
        candidates = [s.best for s in child_stats if s.best]
        if element.tag not in _TEXT_TAGS and stats.characters > stats.link_characters:
            candidates.insert(0, element)
        stats.best = max(
            candidates,
            key=lambda candidate: densities[candidate].child_sum,
            default=None,
        )
    return densities


def composite_density(stats: DensityStats, page_link_share: float) -> float:
    """Return characters per tag times the log of the inverse link ratios, using a base that grows with link text."""
    if not stats.characters:
        return 0.0
    tags = max(stats.tags, 1)
    link_tags = max(stats.link_tags, 1)
    link_chars = max(stats.link_characters, 1)
    non_link_chars = max(stats.characters - stats.link_characters, 1)
    base = math.log(
        stats.characters / non_link_chars * link_chars
        + page_link_share * stats.characters
        + math.e
    )
    return (
        stats.characters
        / tags
        * math.log(stats.characters / link_chars * tags / link_tags, base)
    )


def _extract_text_and_length(html: str) -> tuple[str, int]:
    text = extract_article_text(html)
    return text, len(text)


def _remove_boilerplate(body: Element, parents: dict[Element, Element]) -> None:
    """Clear boilerplate, except the article's ancestors, which may be forms or have classes like `has-sidebar`."""
    protected: set[Element] = set()
    if main := next(_find_all("main", body), None):
        protected.update(_path_to_root(main, parents))
    for landmark in filter(None, (main, next(_find_all("article", body), None))):
        if headline := next(_find_all("h1", landmark), None):
            protected.update(_path_to_root(headline, parents))
    if not protected and (headlines := list(_find_all("h1", body))):
        stats = measure(body)
        ancestors = (
            *_path_to_root(headlines[0], parents),
            *_path_to_root(headlines[-1], parents),
        )
        protected.update(
            element
            for element in ancestors
            if 2 * stats[element].characters > stats[body].characters
        )
    for element in body.walk():
        if element not in protected and _is_boilerplate(element):
            element.children = []


def _find_all(tag: str, root: Element) -> Iterator[Element]:
    return (element for element in root.walk() if element.tag == tag)


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or not attributes:
        return element.tag in _BOILERPLATE_TAGS
    names = _NAME_WORD.findall(
        f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    return (
        not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, names))
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "")
    )


def _select_content(
    body: Element,
    parents: dict[Element, Element],
    densities: dict[Element, DensityStats],
) -> set[Element]:
    """Select the densest block and large blocks in branches meeting the threshold, or its enclosing `article`."""
    densest = densities[body].best
    if densest is None:
        return set()
    path = _path_to_root(densest, parents)
    for element in path:
        if element.tag == "article":
            return {element}
    threshold = min(densities[element].composite for element in path)
    wrappers = set(path) - {body}

    def is_content(block: Element) -> bool:
        if block.tag in _TEXT_TAGS:
            return parents[block] in wrappers
        return (
            densities[block].child_sum
            >= _MIN_CONTENT_RATIO * densities[densest].child_sum
        )

    dense_blocks, stack = set(), [body]
    while stack:
        element = stack.pop()
        if densities[element].composite >= threshold:
            dense_blocks.add(densities[element].best or element)
            stack.extend(element.elements())
    # Add headlines separately because they are too short to meet the density threshold.
    headlines = (
        child for element in path for child in element.elements() if child.tag == "h1"
    )
    return {
        *filter(is_content, dense_blocks),
        *(h1 for h1 in headlines if not densities[h1].link_characters),
    }


def _render_text(body: Element, content: set[Element]) -> str:
    fragments = []
    stack: list[tuple[Element | str, bool]] = [(body, False)]
    while stack:
        node, selected = stack.pop()
        if isinstance(node, str):
            fragments.append(node if selected else " ")
        else:
            padding = [] if node.tag in INLINE_TAGS else [" "]
            stack.extend(
                (child, selected or node in content)
                for child in reversed(padding + node.children + padding)
            )
    return " ".join("".join(fragments).split())


def _path_to_root(element: Element, parents: dict[Element, Element]) -> list[Element]:
    path = [element]
    while path[-1] in parents:
        path.append(parents[path[-1]])
    return path


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes
