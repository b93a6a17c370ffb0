"""Detect and redact PII, plain or obfuscated: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after the transducers have normalized away any obfuscation. Matches from
the second pass are mapped back to character offsets in the source text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.corpus import map_texts
from newsrisk.llm.transducers import NormalisedText

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, disguised boolean>>"
)

_LOCAL_PART_CHAR_CLASS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = re.compile(
    rf"{_LOCAL_PART_CHAR_CLASS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
# Anchoring to the start of a run finds the same matches without rescanning a long run from every character.
_NEXT_EMAIL_PATTERN = re.compile(
    rf"(?<!{_LOCAL_PART_CHAR_CLASS}){_EMAIL_PATTERN.pattern}"
)
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every valid IP, card or phone match lies within one of these runs.
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9+][ ().0-9+-]{6,}")
# Spelled-out phone numbers often omit the leading plus sign.
_NATIONAL_PHONE_PATTERN = re.compile(r"(?<![0-9+])[0-9](?:[ ().-]{0,2}[0-9])*+")
# Avoids false positives on a list of numbers that happens to be adjacent to a single number word.
_MIN_OBFUSCATED_DIGITS = 2
_YEAR_RANGE_PATTERN = re.compile(r"\b(?:19|20)[0-9]{2}\W{1,3}(?:19|20)[0-9]{2}\b")
# Prose containing the words "at" and "dot" can look like an email address. To tell them apart, require a common
# top-level domain, or any two letters that are not an English word.
_TLD_PATTERN = re.compile(
    "com|org|net|edu|gov|mil|int|info|biz|app|dev|xyz|online|example|test"
    "|(?!a[mnst]|b[ey]|do|go|he|i[fs]|my|o[fnr]|so|to|up|we)[a-z]{2}",
    re.IGNORECASE,
)
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")


class PiiSpan(NamedTuple):
    """A PII match over code points [``start``, ``end``); ``disguised`` if it was only detected after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each input row, sorted in ``PII_KINDS`` order and then by start.

    Spans of different kinds may overlap. Null or empty text has no spans, and long text is scanned in full, in linear
    time. Duplicate rows get the same spans, ids may be null, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    return map_texts(docs, lambda text: (find_spans(text),), _SPANS_SCHEMA)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Like ``find_personal_data``, but also return ``text`` with each span replaced by a tag such as ``<EMAIL>``.

    Overlapping spans share the first span's tag, null text becomes empty, and ``spans`` refers to the original text.
    """

    def redact(text: str) -> tuple[str, list[PiiSpan]]:
        spans = find_spans(text)
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]), spans

    return map_texts(docs, redact, f"text string, {_SPANS_SCHEMA}")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def find_spans(text: str) -> list[PiiSpan]:
    """Return all plain PII spans, plus obfuscated spans not fully covered by plain spans of the same kind."""
    spans = list(find_plain_spans(text))
    normalized = NormalisedText(text)
    if normalized.is_changed():
        coverage_masks = {kind: bytearray(len(text)) for kind in PII_KINDS}
        for span in spans:
            coverage_masks[span.kind][span.start : span.end] = b"\1" * (
                span.end - span.start
            )
        for span in _find_normalized_spans(normalized, text):
            if not all(coverage_masks[span.kind][span.start : span.end]):
                spans.append(span)
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _find_normalized_spans(
    normalized: NormalisedText, source: str
) -> Iterator[PiiSpan]:
    """Yield the PII spans found in the normalized text, with offsets mapped back to the source text."""
    text = normalized.text
    matched_mask = bytearray(len(normalized.text))
    for kind, *bounds, _ in find_plain_spans(text):
        matched_mask[slice(*bounds)] = b"\1" * (bounds[1] - bounds[0])
        start, end = normalized.source_span(*bounds)
        may_be_prose = kind == "email" and (
            " at " in source[start:end].lower() or " @ " in source[start:end]
        )
        if not may_be_prose or _TLD_PATTERN.fullmatch(
            text[slice(*bounds)].rpartition(".")[2]
        ):
            yield PiiSpan(kind, start, end, disguised=True)
    for match in _NATIONAL_PHONE_PATTERN.finditer(text):
        if 10 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15 and not any(
            matched_mask[match.start() : match.end()]
        ):
            start, end = normalized.source_span(*match.span())
            source_chars = (
                source[normalized.source_span(i, i + 1)[0]]
                for i in range(*match.span())
            )
            if sum(
                map(str.isalpha, source_chars)
            ) >= _MIN_OBFUSCATED_DIGITS and not _YEAR_RANGE_PATTERN.search(
                source, start, end
            ):
                yield PiiSpan("phone", start, end, disguised=True)


def find_plain_spans(text: str) -> Iterator[PiiSpan]:
    """Yield the leftmost non-overlapping matches of each PII kind, skipping those that fail validation."""
    position, last_at_sign = 0, text.rfind("@")
    while position < last_at_sign and (
        match := _EMAIL_PATTERN.match(text, position)
        or _NEXT_EMAIL_PATTERN.search(text, position)
    ):
        yield PiiSpan("email", *match.span())
        position = match.end()
    for numeric_run in _NUMERIC_RUN_PATTERN.finditer(text):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_valid_ip),
            ("card", _CARD_PATTERN, _is_valid_card),
            ("phone", _PHONE_PATTERN, _is_valid_phone),
        ):
            matches = pattern.finditer(text, *numeric_run.span())
            yield from (
                PiiSpan(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_valid_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    """Check for 13 to 19 digits with a valid Luhn checksum."""
    digits = _NON_DIGIT_PATTERN.sub("", match)
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0
    )


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15
