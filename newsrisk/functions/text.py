"""Cleaning, tokens, sentences and lead summaries, all as JVM expressions."""

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Page furniture that news sites mix into article text, in the order in which it is deleted.
BOILERPLATE_PHRASES = (
    "Copy link Copied Copy link Copied to gift this article to anyone you choose each month when you subscribe.",
    "The designations employed and the presentation of material on the map",
    "While we try everything to ensure accuracy",
    "more taiwan news  2024 all rights reserved",
    "Subscribe for all of The Times",
    "Click here to view the list",
    "The graph shows the current",
    "This article is more than",
    "Fetching latest articles",
    "Already a subscriber?",
    "Follow the topics",
    "Gift 5 articles",
    "Our Standards:",
    "View more news",
    "opens new tab",
    "View Report",
    "Disclaimer",
    "(Reuters)",
    "Subscribe",
    "Login",
)

# Java's \w and \s know only ASCII, so the Unicode classes are spelled out.
WORD_CHAR_CLASS = r"\p{L}\p{N}_"
SPACE_CHAR_CLASS = r"\p{Z}\t-\r\x1c-\x1f\x85"
ALLOWED_PUNCTUATION = ",.!?'\""
# The members of SPACE, the last of which is the ideographic space U+3000.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

SUMMARY_MIN_WORDS = 100
SUMMARY_MAX_WORDS = 150


def strip(text: Column | str) -> Column:
    """Trim Unicode white space at both ends."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def has_text(text: Column | str) -> Column:
    """True if the text is neither null nor empty; never null."""
    return F.coalesce(F.octet_length(text), F.lit(0)) > 0


def fill_template(template: str, **values: Column) -> Column:
    """Put columns into the ``{name}`` slots of a template, whole and unchanged. Null counts as empty."""
    pieces = []
    for wording, slot, _, _ in Formatter().parse(template):
        pieces.append(F.lit(wording))
        if slot:
            pieces.append(values[slot])
    return F.concat_ws("", *pieces)


def remove_phrases(
    text: Column | str, phrases: Iterable[str] = BOILERPLATE_PHRASES
) -> Column:
    """Delete each literal phrase in one case-sensitive pass.

    Longer phrases go first, so that a short one cannot break up a longer one that contains it.
    """
    in_order = F.lit(sorted(phrases, key=lambda phrase: (-len(phrase), phrase))).cast(
        "array<string>"
    )

    def delete(rest: Column, phrase: Column) -> Column:
        # Most phrases are absent, which contains finds out several times faster than replace.
        return F.when(rest.contains(phrase), F.replace(rest, phrase)).otherwise(rest)

    return F.aggregate(in_order, text, delete)


def remove_symbols(text: Column | str) -> Column:
    """Keep only letters, numbers, underscores, white space and plain punctuation."""
    return F.regexp_replace(
        text, f"[^{WORD_CHAR_CLASS}{SPACE_CHAR_CLASS}{ALLOWED_PUNCTUATION}]+", ""
    )


def clean(text: Column | str, phrases: Iterable[str] = BOILERPLATE_PHRASES) -> Column:
    """Delete boilerplate, then symbols, then trim.

    Clean a text only once: deleting symbols can form a new phrase ("Log-in" becomes "Login").
    """
    return strip(remove_symbols(remove_phrases(text, phrases)))


def normalize_whitespace(text: Column | str) -> Column:
    """The text's words joined by single spaces."""
    return F.trim(F.regexp_replace(text, f"[{SPACE_CHAR_CLASS}]+", " "))


def token_text(text: Column | str) -> Column:
    """The text's tokens, which are lower-cased runs of word characters, joined by single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, f"[^{WORD_CHAR_CLASS}]+", " ")))


def tokenize(text: Column | str) -> Column:
    """The text's tokens as an array."""
    return F.array_remove(F.split(token_text(text), " "), "")


def normalize_term(term: Column | str) -> Column:
    """A dictionary term as it appears among the tokens of cleaned text: "Two-tier wage" gives "twotier wage"."""
    return token_text(remove_symbols(term))


def sentences(spaced: Column | str) -> Column:
    """Split single-spaced text after every word that ends in a full stop, exclamation mark or question mark."""
    return F.array_remove(F.split(spaced, " (?<=[.!?] )"), "")


def word_count(spaced: Column | str) -> Column:
    """The number of words in single-spaced text; 0 for null."""
    return F.when(has_text(spaced), F.size(F.split(spaced, " "))).otherwise(0)


def split_into_chunks(spaced: Column | str, max_words: int) -> Column:
    """Cut single-spaced text into chunks, each with as many whole sentences as fit in ``max_words``.

    A longer sentence is cut after every ``max_words``, and what is left of it starts the next chunk.
    """

    def add_sentence(so_far: Column, end: Column) -> Column:
        starts = so_far["starts"]
        fits = end - F.try_element_at(starts, F.lit(-1)) <= max_words
        more = F.concat(starts, F.sequence(so_far["end"], end - 1, F.lit(max_words)))
        return F.struct(
            F.when(fits, starts).otherwise(more).alias("starts"), end.alias("end")
        )

    def of_words(words: Column) -> Column:
        def chunk(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(words, start + 1, F.coalesce(end, F.size(words)) - start), " "
            )

        def cut(placed: Column) -> Column:
            return F.zip_with(
                placed["starts"], F.array_remove(placed["starts"], 0), chunk
            )

        ends = F.transform(
            words,
            lambda word, at: F.when(
                word.rlike(r"[.!?]\z") | (at == F.size(words) - 1), at + 1
            ),
        )
        nothing = F.struct(
            F.array().cast("array<int>").alias("starts"), F.lit(0).alias("end")
        )
        return F.aggregate(F.array_compact(ends), nothing, add_sentence, cut)

    # Passed through an array, the text is split once instead of once per word.
    return F.transform(F.array(F.array_remove(F.split(spaced, " "), "")), of_words)[0]


def lead_summary(
    text: Column | str,
    min_words: int = SUMMARY_MIN_WORDS,
    max_words: int = SUMMARY_MAX_WORDS,
) -> Column:
    """The leading sentences that first exceed ``min_words``, cut at ``max_words`` and single-spaced."""
    word = f"[^{SPACE_CHAR_CLASS}]++"
    gap = f"[{SPACE_CHAR_CLASS}]*+"
    opening = f"(?:{word}{gap}){{0,{min_words}}}+"
    rest_of_sentence = (
        f"(?:{word}(?<![.!?]){gap}){{0,{max_words - min_words - 1}}}+(?:{word})?"
    )
    return normalize_whitespace(
        F.regexp_extract(text, gap + opening + rest_of_sentence, 0)
    )
