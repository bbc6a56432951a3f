"""Lenient parsing of possibly malformed HTML into a tree of elements and text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# Matches a comment, declaration or tag. As in a browser, unterminated markup extends to the end of the page.
# This avoids rescanning, whereas the standard library's parser takes minutes on some malformed pages.
_MARKUP = re.compile(
    r"(?s)<!(?=--).*?(?:-->|\Z)|<(?:[!?]|/(?![A-Za-z]))[^>]*>?"
    r"""|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*("[^"]*"?|'[^']*'?|\S*))?""")
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])/\Z""")
# Raw text elements, whose content is not markup and is skipped.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?i)</{tag}\b|\Z")
    for tag in ("script", "style", "textarea", "title")
}
# Eight digits already exceed the Unicode range, and thousands would make the int conversion fail.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that only format text. Their tags are omitted from the tree.
_FORMATTING_TAGS = frozenset(
    "abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby s samp small strike "
    "strong sub sup time tt u var wbr".split()
)
# Elements that can appear inside a text block without ending it.
INLINE_TAGS = frozenset(
    "a audio button canvas embed iframe img input label math noscript object picture script select source span "
    "style svg template textarea video".split()
)
# Document-level elements, all represented by the root.
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "option": {"option"},
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element whose children are elements and decoded text, in document order."""

    tag: str
    attributes: dict[str, str]
    children: list[Element | str] = field(default_factory=list)

    def elements(self) -> list[Element]:
        """Return the child elements, excluding text nodes."""
        return [child for child in self.children if not isinstance(child, str)]

    def walk(self) -> Iterator[Element]:
        """Yield this element and its descendants in document order, skipping children removed during traversal."""
        stack = [self]
        while stack:
            element = stack.pop()
            yield element
            stack.extend(reversed(element.elements()))


def parse_html(page: str) -> Element:
    """Parse a page into a tree rooted at `body`. Missing end tags are inferred and unmatched ones ignored."""
    builder = _TreeBuilder()
    pos = int(page.startswith("\ufeff"))
    while markup := _MARKUP.search(page, pos):
        builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup["attributes"])
            if _SELF_CLOSING.search(markup["attributes"][-2:]):
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
    builder.add_text(page[pos:])
    return builder.root


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body", {})
        self._open = [self.root]
        self._open_tags: Counter[str] = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _FORMATTING_TAGS or tag in _DOCUMENT_TAGS:
            return
        if tag == "a":
            self._end(tag)
        elif tag not in INLINE_TAGS and tag != "br":
            self._end_implied(_IMPLIED_END_TAGS.get(tag, set()))
        element = Element(
            tag,
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            },
        )
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "p" and not self._open_tags[tag]:
            self._open[-1].children.append(Element("br", {}))
        self._end(tag)

    def add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            )

    def _end_implied(self, tags_to_close: set[str]) -> None:
        while (
            (tag := self._open[-1].tag) == "p"
            or tag in _HEADING_TAGS
            or tag in tags_to_close
        ):
            self._end(tag)

    def _end(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
