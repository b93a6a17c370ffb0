"""Apply selector rules to a page of possibly malformed HTML.

Matching end tags to start tags requires a stack, which SQL expressions lack, so this step runs in Python on Arrow
batches. No DOM tree is built: the page is split at its tags, and each element is a range of the resulting text segments.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from html import unescape
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from newsrisk.functions.batches import parse_text_column
from newsrisk.functions.selectors import SelectorProfile, SelectorRule

BLOCK_CHARS = 4096

# HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Unterminated markup opens no element and is treated as text to the end of the page, so input is scanned at most twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (/)?((script|style)(?![^\s/>])|[a-z][^\s/>]*+)          # end-tag slash, tag name, name if it holds code
        ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])))*+)>    # attributes
        (?(1)|(?(3)(?:(?<=/>)|.*?(?=</\3[\s/>]|\Z))))           # the code inside a script or style
      | !--.*?-->                                               # comment
      | (?:!(?!--)|\?|/(?![a-z]))[^>]*+>                        # declaration
      | ([a-z!?/].*+)                                           # markup that the page ends in
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)


class Article(NamedTuple):
    """A page's title and body, and the 1-based rank of the rule that matched each. None where no rule matches."""

    raw_title: str | None
    raw_body: str | None
    title_rank: int | None
    body_rank: int | None

    def is_complete(self) -> bool:
        """Return whether both title and body are present and non-empty."""
        return bool(self.raw_title and self.raw_body)


class Field(NamedTuple):
    """The elements that make up a page's title or body, and the 1-based rank of the matching rule, if any.

    Unclosed elements include the text of all later ones, so body size can be quadratic in page length.
    Only ``text`` materializes the full string. The other methods process one element's text at a time.
    """

    page: "Page"
    rank: int | None
    elements: list[int]

    def text(self) -> str | None:
        """Return the elements' texts joined by spaces, or None if no rule matches."""
        return " ".join(self._texts()) if self.elements else None

    def has_text(self) -> bool:
        """Return whether the text is present and non-empty. Multiple elements always produce a separator space."""
        return len(self.elements) > 1 or any(self._texts())

    def differs_from(self, other: "Field") -> bool:
        """Return whether the two texts differ. A missing text equals only another missing text."""
        if self.page is other.page and self.elements == other.elements:
            return False
        return any(
            left != right
            for left, right in zip_longest(
                _blocks(self._texts()), _blocks(other._texts())
            )
        )

    def _texts(self) -> Iterator[str]:
        return map(self.page._text, self.elements)


def _blocks(texts: Iterable[str]) -> Iterator[str]:
    """Yield the space-joined texts in blocks of ``BLOCK_CHARS``, then a shorter final block. Empty input yields nothing."""
    remainder = None
    for text in texts:
        joined = text if remainder is None else f"{remainder} {text}"
        *full_blocks, remainder = (
            joined[start : start + BLOCK_CHARS]
            for start in range(0, len(joined) + 1, BLOCK_CHARS)
        )
        yield from full_blocks
    if remainder is not None:
        yield remainder


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # Raised for a numeric character reference with thousands of digits.
        return text


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return _ATTRIBUTE_PATTERN.sub("_", attributes).endswith("/")


class Page:
    """A parsed HTML page with its elements indexed by tag.

    An end tag closes the most recent open element with that name and everything nested in it. Unmatched end tags are
    ignored, and elements that are still open are closed at the end of the page.
    """

    def __init__(self, html: str | None, close_paragraphs: bool = False):
        parts = _MARKUP_PATTERN.split(html or "")
        if len(parts) > 1 and parts[-2]:
            parts[-1] = f"<{parts[-2]}"
        self._pieces = [
            _decode_entities(segment) if "&" in segment else segment
            for segment in parts[0::6]
        ]
        self._starts: dict[str, list[tuple[int, str]]] = defaultdict(list)
        self._ends: dict[int, int] = {}
        self._attributes: dict[str, dict[str, str]] = {}
        stack: list[tuple[str, int]] = []
        open_count: dict[str, int] = defaultdict(int)
        for index, (is_end_tag, name, attributes) in enumerate(
            zip(parts[1::6], parts[2::6], parts[4::6]), start=1
        ):
            if name is None:
                continue
            tag = name.lower()
            if open_count[tag] and (is_end_tag or (close_paragraphs and tag == "p")):
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, start = stack.pop()
                    open_count[closed_tag] -= 1
                    self._ends[start] = index
            if is_end_tag:
                continue
            self._starts[tag].append((index, attributes))
            if tag in _VOID_TAGS or (
                attributes.endswith("/") and _is_self_closing(attributes)
            ):
                self._ends[index] = index
            else:
                stack.append((tag, index))
                open_count[tag] += 1

    def select(self, rule: SelectorRule) -> list[int]:
        """Return the elements that match the rule, in document order."""
        matches = self._starts.get(rule.tag, [])
        for condition in rule.conditions:
            matches = [
                (start, raw_attrs)
                for start, raw_attrs in matches
                if condition.holds(self._parsed(raw_attrs))
            ]
        return [start for start, _ in matches]

    def fields(self, profile: SelectorProfile) -> tuple[Field, Field]:
        """Locate the title and body elements used by ``article`` without materializing their text."""
        title_rank, titles = self._winner(profile.title)
        return Field(self, title_rank, titles[:1]), Field(
            self, *self._winner(profile.body)
        )

    def article(self, profile: SelectorProfile) -> Article:
        """Extract the title (first match) and body (all matches, space-joined) using the first matching rule for each."""
        title, body = self.fields(profile)
        return Article(title.text(), body.text(), title.rank, body.rank)

    def _winner(self, rules: Sequence[SelectorRule]) -> tuple[int | None, list[int]]:
        for rank, rule in enumerate(rules, start=1):
            if matches := self.select(rule):
                return rank, matches
        return None, []

    def _text(self, start: int) -> str:
        return "".join(self._pieces[start : self._ends.get(start)]).strip()

    def _parsed(self, raw_attrs: str) -> dict[str, str]:
        if raw_attrs not in self._attributes:
            self._attributes[raw_attrs] = {
                name.lower(): _decode_entities(
                    double_quoted or single_quoted or unquoted
                )
                for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
                    raw_attrs
                )
            }
        return self._attributes[raw_attrs]


def per_page(
    pages: DataFrame, parse: Callable[..., tuple], schema: StructType, *extra_cols: str
) -> DataFrame:
    """Replace the ``html`` column with the fields returned by ``parse(html, *extra_cols)`` for each row."""
    return parse_text_column(pages, "html", parse, schema, *extra_cols)
