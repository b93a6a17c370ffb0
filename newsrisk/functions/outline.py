"""Site-independent features of a page's HTML elements, used to learn selector rules."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from newsrisk.functions.markup import Page
from newsrisk.functions.selectors import SelectorProfile, SelectorRule, make_rule
from newsrisk.schemas import BOOLEAN, INT, LONG, STRINGS, build_schema

# Inline (non-block) HTML elements.
_INLINE_TAGS = frozenset(
    "a abbr b bdi cite code em font i mark q s small span strong sub sup time u".split()
)
# Attributes that identify an element's role in the layout, in addition to class and data-* attributes.
_SELECTOR_ATTRIBUTES = frozenset({"id", "itemprop", "role"})

# Headline signals, weakest first: the element is the first short text on a page with no ``title`` element, is the
# ``title`` element itself, or matches a substantial part of the ``title`` text.
NO_HEADLINE, SHORT_TEXT, PAGE_TITLE, IN_PAGE_TITLE = range(4)
MAX_HEADLINE_CHARS = 300

ELEMENT_SCHEMA = build_schema(
    selectors=STRINGS,
    leading=STRINGS,
    digest=LONG,
    own_chars=INT,
    nested_chars=INT,
    is_read=BOOLEAN,
    headline=INT,
)


class Element(NamedTuple):
    """A row of ``ELEMENT_SCHEMA``.

    ``selectors`` all match the element, and ``leading`` lists those for which it is the first match. ``own_chars``
    excludes links and nested blocks. ``is_read`` is true if the known rules extract the element as part of the body.
    """

    selectors: list[str]
    leading: list[str]
    digest: int
    own_chars: int
    nested_chars: int
    is_read: bool
    headline: int


def selector_to_rule(selector: str) -> SelectorRule:
    """Parse a space-separated selector of the form ``tag`` or ``tag attribute operator value`` into a rule."""
    tag, *condition = selector.split(" ", 3)
    return make_rule(tag, condition) if condition else make_rule(tag)


@dataclass
class _ElementSpan:
    start: int
    end: int
    tag: str
    attributes: str
    nested_chars: int = 0
    link_chars: int = 0


class PageOutline(Page):
    """A page that computes element features from prefix sums, so nesting adds no extra cost."""

    def elements(self, known_profile: SelectorProfile) -> Iterator[Element]:
        """Yield the elements that contain text, in document order."""
        texts = [piece.strip() for piece in self._pieces]
        char_offsets, checksum_sums = (
            [0, *accumulate(map(metric, texts))] for metric in (len, _checksum)
        )
        body_starts = set(self._winner(known_profile.body)[1])
        seen = set()
        body_end = 0
        title = next(map(self._text, self.select(make_rule("title"))), None)
        for span in self._spans(char_offsets):
            selectors = list(
                _candidate_selectors(span.tag, self._parsed(span.attributes))
            )
            leading = [selector for selector in selectors if selector not in seen]
            seen.update(selectors)
            body_end = max(body_end, span.end if span.start in body_starts else 0)
            if selectors and (
                size := char_offsets[span.end] - char_offsets[span.start]
            ):
                is_short_line = not span.nested_chars and size <= MAX_HEADLINE_CHARS
                headline = (
                    _classify_headline(span.tag, self._text(span.start), title)
                    if is_short_line
                    else NO_HEADLINE
                )
                char_counts = (
                    size - span.nested_chars - span.link_chars,
                    span.nested_chars,
                )
                digest = checksum_sums[span.end] - checksum_sums[span.start]
                yield Element(
                    selectors,
                    leading,
                    digest,
                    *char_counts,
                    span.start < body_end,
                    headline,
                )

    def _spans(self, char_offsets: list[int]) -> list[_ElementSpan]:
        starts = sorted(
            (start, tag, attrs)
            for tag, entries in self._starts.items()
            for start, attrs in entries
        )
        spans = [
            _ElementSpan(start, self._ends.get(start, len(self._pieces)), tag, attrs)
            for start, tag, attrs in starts
        ]
        stack: list[_ElementSpan] = []
        for span in reversed(spans):
            while stack and stack[-1].start < span.end:
                child = stack.pop()
                size = char_offsets[child.end] - char_offsets[child.start]
                span.nested_chars += (
                    child.nested_chars if child.tag in _INLINE_TAGS else size
                )
                if child.tag in _INLINE_TAGS:
                    span.link_chars += (
                        size - child.nested_chars
                        if child.tag == "a"
                        else child.link_chars
                    )
            stack.append(span)
        return spans


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def _candidate_selectors(tag: str, attributes: dict[str, str]) -> Iterator[str]:
    if tag not in _INLINE_TAGS:
        yield tag
    yield from (
        f"{tag} class class {css_class}"
        for css_class in dict.fromkeys(attributes.get("class", "").split())
    )
    for name, value in attributes.items():
        if name in _SELECTOR_ATTRIBUTES or name.startswith("data-"):
            # Trailing digits are an element index or article ID rather than part of the layout.
            prefix = value.rstrip("0123456789")
            yield f"{tag} {name} {'equals' if prefix == value else 'prefix'} {prefix}"


def _classify_headline(tag: str, text: str, page_title: str | None) -> int:
    if page_title is None:
        return SHORT_TEXT
    if tag == "title":
        return PAGE_TITLE
    return (
        IN_PAGE_TITLE
        if text in page_title and 4 * len(text) >= len(page_title)
        else NO_HEADLINE
    )
