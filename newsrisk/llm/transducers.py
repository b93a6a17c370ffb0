"""Normalise obfuscated addresses and numbers while tracking each character's offset in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

# Cyrillic and Greek letters, dashes and dots, followed by their ASCII lookalikes in the same order.
HOMOGLYPHS = (
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ‐‑‒–—−。·•",
    "ABESIJKMHOPCTYXaesijopcyxdhqwABEZHIKMNOPTYXaikvopu------...",
)

_ASCII_FORMS = dict(zip(*HOMOGLYPHS, strict=True))
_DIGITS = {word: str(digit) for digit, word in enumerate(DIGIT_WORDS)} | {"oh": "0"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_NUMBER_SYMBOLS = {"plus": "+", "dash": "-", "hyphen": "-", "dot": ".", "point": "."}

# ASCII and accented Latin letters are left unchanged.
_UNUSUAL_CHAR = re.compile(r"[^\x00-\x7f\xc0-ı]")
_SPELLED_DIGIT = rf"(?:(?:double|triple) )?(?:{'|'.join(_DIGITS)})"
_NUMBER_PART = re.compile(
    rf"{_SPELLED_DIGIT}|[0-9]+|{'|'.join(_NUMBER_SYMBOLS)}", re.ASCII | re.IGNORECASE
)
_NUMBER = re.compile(
    rf"\b(?:{_NUMBER_PART.pattern})(?:[ ,.()-]{{0,3}}(?:{_NUMBER_PART.pattern})(?![a-z]))++",
    re.ASCII | re.IGNORECASE,
)
_LETTER_DIGITS = {"O": "0", "o": "0", "I": "1", "l": "1"}
_DIGITS_AND_HOMOGLYPHS = re.compile(r"\b[OoIl]*+[0-9][0-9OoIl]*+\b")
_DIGIT_BESIDE_HOMOGLYPH = re.compile(r"[0-9](?:[OoIl]|(?<=[OoIl].))")
# Match only from the start of a run of spaces, to avoid rescanning a long run from every position.
_EMAIL_SEPARATOR = re.compile(
    r"(?<! )(?: *+[\[({<] *+(at|dot|[@.]) *+[\])}>] *+| ++(at|dot|[@.]) ++|_(at|dot)_)",
    re.ASCII | re.IGNORECASE,
)
# Exclude ordinary phrases such as "a dot com" and "the dot", which are not domains.
_OBFUSCATED_DOMAIN = re.compile(
    r"(?!(?:an?|the|this|that|some|any|every|another) )"
    r"[a-z0-9.-]++(?: *+[\[({<] *+(?:dot|\.)|_dot_| ++(?:dot|\.) )",
    re.ASCII | re.IGNORECASE,
)
_PLAIN_DOMAIN = re.compile(r"[A-Za-z0-9-]++\.[A-Za-z0-9]")
_MAILBOX_CUE = re.compile(
    r"(?:[a-z][._]?[0-9]+|[a-z0-9][._][a-z0-9]+|mail\W{1,3}\w+)\Z",
    re.ASCII | re.IGNORECASE,
)
_MAX_MAILBOX_CHARS = 64


class Edit(NamedTuple):
    """A replacement of the characters in ``[start, end)`` with ``text``."""

    start: int
    end: int
    text: str


# A transducer scans a text and yields non-overlapping edits in left-to-right order.
Transducer = Callable[[str], Iterable[Edit]]


def fold_homoglyphs(text: str) -> Iterator[Edit]:
    """Convert homoglyphs, full-width and styled characters and Unicode digits to ASCII; remove invisible characters."""
    for match in _UNUSUAL_CHAR.finditer(text):
        char = match[0]
        if unicodedata.category(char) == "Cf":
            yield Edit(*match.span(), "")
        elif (digit := unicodedata.digit(char, None)) is not None:
            yield Edit(*match.span(), str(digit))
        elif (
            replacement := _ASCII_FORMS.get(char) or unicodedata.normalize("NFKC", char)
        ).isascii():
            yield Edit(*match.span(), replacement)


def read_letters_as_digits(text: str) -> Iterator[Edit]:
    """Replace O and o with 0, and I and l with 1, in words that are otherwise numeric."""
    for match in (
        _DIGITS_AND_HOMOGLYPHS.finditer(text)
        if _DIGIT_BESIDE_HOMOGLYPH.search(text)
        else ()
    ):
        yield from (
            Edit(i, i + 1, _LETTER_DIGITS[text[i]])
            for i in range(*match.span())
            if text[i].isalpha()
        )


def read_spelled_numbers(text: str) -> Iterator[Edit]:
    """Convert sequences like "plus one double five 0 dash nine" to digits and symbols, removing gaps around words."""
    for number in _NUMBER.finditer(text):
        previous = None
        for part in _NUMBER_PART.finditer(text, *number.span()):
            if previous and not (previous[0].isdigit() and part[0].isdigit()):
                gap = text[previous.end() : part.start()]
                if gap and not gap.strip(" ,"):
                    yield Edit(previous.end(), part.start(), "")
            if not part[0].isdigit():
                repeat, _, word = part[0].lower().rpartition(" ")
                yield Edit(
                    *part.span(),
                    (_DIGITS | _NUMBER_SYMBOLS)[word] * _REPEAT_COUNTS.get(repeat, 1),
                )
            previous = part


def read_at_and_dot(text: str) -> Iterator[Edit]:
    """Replace forms such as "[at]", "(dot)" and " DOT " with "@" or ".", removing the surrounding spaces.

    A bare "at" is also an ordinary word. It is replaced only before an obfuscated domain, or before a plain domain when
    it is uppercase or follows something that looks like a mailbox name.
    """
    for match in _EMAIL_SEPARATOR.finditer(text):
        word = match[match.lastindex].lower()
        if match[0].strip().lower() != "at" or _is_email_separator(text, match):
            yield Edit(*match.span(), "@" if word in ("at", "@") else ".")


def _is_email_separator(text: str, at_match: re.Match) -> bool:
    if _OBFUSCATED_DOMAIN.match(text, at_match.end()):
        return True
    if not _PLAIN_DOMAIN.match(text, at_match.end()):
        return False
    return "AT" in at_match[0] or bool(
        _MAILBOX_CUE.search(
            text, max(0, at_match.start() - _MAX_MAILBOX_CHARS), at_match.start()
        )
    )


TRANSDUCERS = (
    fold_homoglyphs,
    read_letters_as_digits,
    read_spelled_numbers,
    read_at_and_dot,
)


class NormalisedText:
    """Text normalised by a sequence of transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Iterable[Transducer] = TRANSDUCERS):
        self.text = source
        self._passes: list[tuple[list[int], list[Edit]]] = []
        for transducer in transducers:
            if edits := list(transducer(self.text)):
                self._apply(edits)

    def is_changed(self) -> bool:
        """Return whether any transducer made an edit."""
        return bool(self._passes)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the shortest source span that produced the normalised characters in ``[start, end)``."""
        for output_offsets, edits in reversed(self._passes):
            start = _get_source_span(start, output_offsets, edits)[0]
            end = _get_source_span(end - 1, output_offsets, edits)[1]
        return start, end

    def _apply(self, edits: list[Edit]) -> None:
        parts = []
        output_offsets = []
        read_pos = 0
        write_pos = 0
        for edit in edits:
            parts += [self.text[read_pos : edit.start], edit.text]
            output_offsets.append(write_pos + edit.start - read_pos)
            read_pos = edit.end
            write_pos = output_offsets[-1] + len(edit.text)
        self.text = "".join([*parts, self.text[read_pos:]])
        self._passes.append((output_offsets, edits))


def _get_source_span(
    position: int, output_offsets: list[int], edits: list[Edit]
) -> tuple[int, int]:
    """Map a position in a pass's output to its input span. ``output_offsets`` holds each edit's start in the output."""
    edit_index = bisect_right(output_offsets, position) - 1
    if edit_index >= 0:
        offset_after_edit = (
            position - output_offsets[edit_index] - len(edits[edit_index].text)
        )
        if offset_after_edit < 0:
            return edits[edit_index].start, edits[edit_index].end
        position = edits[edit_index].end + offset_after_edit
    return position, position + 1
