"""Detect licence notices by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a legal term are normalised and mapped to the IDs of known
licence sentences, and the ID sequence is then matched against an ordered list of rules. Every step is a row-level
Spark expression, so the scan needs no shuffle.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.corpus import bind_once, nested_literal, sanitize_text
from newsrisk.llm.license_rules import (
    AMBIGUOUS_NAME_PATTERN,
    CONJUNCTION_PATTERN,
    FALLBACK_RULES,
    LICENSE_FIELD_PATTERN,
    GRANT_PATTERN,
    LEGAL_STEMS,
    LICENSE_NAME_PATTERNS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    VERSION_PATTERN,
    LicenseRule,
)

UNKNOWN_SENTENCE = "unknown"

_LEGAL_TERM_PATTERN = f"(?i){'|'.join(LEGAL_STEMS)}"
# Split on terminal punctuation followed by whitespace (except after common abbreviations) and on lines with no letters
# or digits. Notices are often wrapped, so a line break alone is not a boundary, but "License:" starts a new sentence.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?i:v|inc|ltd|co)\.)[\"')]?\s|\n[^\p{L}\p{N}\n]*+\n|:[ \r]*+\n|\n(?=[\W&&[^\n]]*+(?i:licen[sc]e:))"


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Return ``doc_id``, ``sentence_ids``, ``licenses`` and ``license`` (the first match) for each row of ``docs``.

    ``licenses`` is in rule order and uses SPDX names when the notice specifies a version. An unrecognised legal
    sentence gets the ID ``unknown`` and breaks any rule match spanning it, so a licence with an added clause isn't
    mistaken for the original. Sentences without a legal term are ignored.

    Texts without a notice, including null and empty ones, get empty arrays and a null ``license``. Long texts are not
    truncated. Duplicate rows get the same result, null IDs are allowed, other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    text = F.col("text")
    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_LEGAL_TERM_PATTERN),
    )
    extracted_ids = F.flatten(
        F.transform(
            legal_sentences,
            lambda sentence: bind_once(
                normalize_sentence(sentence), _extract_sentence_ids
            ),
        )
    )
    # Most texts contain no legal terms, so check the whole text first to avoid splitting them.
    sentence_ids = F.when(text.rlike(_LEGAL_TERM_PATTERN), extracted_ids).otherwise(
        F.array()
    )
    rule_matches = _match_license_rules(F.col("sentence_ids"), rules)
    fallback_matches = _match_license_rules(F.col("sentence_ids"), FALLBACK_RULES)
    licenses = bind_once(
        rule_matches,
        lambda matches: F.when(F.size(matches) > 0, matches).otherwise(
            fallback_matches
        ),
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn(
            "licenses",
            F.when(F.size("sentence_ids") > 0, licenses).otherwise(F.array()),
        )
        .withColumn("license", F.get("licenses", 0))
    )


def normalize_sentence(sentence: Column) -> Column:
    """Lowercase a sentence, strip punctuation, comment markers and line breaks, and respell "licence" as "license"."""
    expanded = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later ")
    words = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}©]+", " "))
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _extract_sentence_ids(sentence: Column) -> Column:
    """Return the IDs for a normalised sentence. There may be several, since unpunctuated notices run together."""

    def locate_match(pattern: str, ids: Column) -> Column:
        """Pair ``ids`` with a sort key, ``place``, that orders patterns by the end of their first match."""
        remainder = F.get(F.split(sentence, pattern, 2), 1)
        return F.struct((-F.length(remainder)).alias("place"), ids.alias("ids"))

    known_matches = (
        locate_match(rf"(?<![^ ])(?:{pattern})(?![^ ])", F.lit([name]))
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    candidates = F.array(
        *known_matches,
        locate_match(
            f"{LICENSE_FIELD_PATTERN}|{GRANT_PATTERN}",
            _extract_named_licenses(sentence),
        ),
    )
    ids = F.flatten(
        F.sort_array(F.filter(candidates, lambda match: match["place"].isNotNull()))[
            "ids"
        ]
    )
    return bind_once(
        ids,
        lambda matched_ids: F.when(F.size(matched_ids) > 0, matched_ids).otherwise(
            F.lit([UNKNOWN_SENTENCE])
        ),
    )


def _extract_named_licenses(sentence: Column) -> Column:
    """Return the IDs for each licence named after a licence field or grant, including names joined by "and" or "or"."""

    def extract_choices(prefix_pattern: str) -> Column:
        clauses = F.filter(
            F.split(sentence, prefix_pattern), lambda _, index: index > 0
        )
        parts = F.flatten(
            F.transform(clauses, lambda clause: F.split(clause, CONJUNCTION_PATTERN))
        )
        return F.transform(
            parts, lambda part: F.regexp_replace(part, "^(?:the|an?) ", "")
        )

    def is_unambiguous(choice: Column) -> Column:
        return ~choice.rlike(f"^{AMBIGUOUS_NAME_PATTERN}") | (
            ~choice.contains(" ") & sentence.contains("licens")
        )

    return F.flatten(
        F.transform(
            F.concat(
                extract_choices(LICENSE_FIELD_PATTERN),
                F.filter(extract_choices(GRANT_PATTERN), is_unambiguous),
            ),
            _parse_name_and_version,
        )
    )


def _parse_name_and_version(choice: Column) -> Column:
    """Parse the licence name at the start of ``choice``, plus any version and "or later" suffix, into sentence IDs."""

    def match_name(name: str) -> Column:
        remainder = F.get(
            F.split(choice, rf"^(?:{LICENSE_NAME_PATTERNS[name]})(?= |v?\d|$)", 2), 1
        )
        return F.struct(F.lit(f"names-{name}").alias("id"), remainder.alias("rest"))

    def build_ids(match: Column) -> Column:
        major, minor, or_later = (
            F.regexp_extract(match["rest"], f"^{VERSION_PATTERN}", group)
            for group in (1, 2, 3)
        )
        version = F.when(
            major != "", F.format_string("v%s.%s", major, F.lpad(minor, 1, "0"))
        )
        return F.array_compact(
            F.array(match["id"], version, F.when(or_later != "", "or-later"))
        )

    return bind_once(
        F.get(
            F.filter(
                F.array(*map(match_name, LICENSE_NAME_PATTERNS)),
                lambda match: match["rest"].isNotNull(),
            ),
            0,
        ),
        build_ids,
    )


def _match_license_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the IDs, serialised as ``<a><b>``. Each match consumes the IDs it covers."""

    def build_pattern(rule: LicenseRule) -> str:
        tokens = rule.sentences.split()
        return "".join(
            f"(?:<{re.escape(token.removesuffix('?'))}>){'?' * token.endswith('?')}"
            for token in tokens
        )

    def apply_rule(state: Column, rule: Column) -> Column:
        remainder = F.regexp_replace(state["rest"], rule["pattern"], F.lit("|"))
        next_state = F.struct(
            remainder.alias("rest"),
            F.array_append(state["found"], rule["license"]).alias("found"),
        )
        return F.when(
            F.regexp_like(state["rest"], rule["pattern"]), next_state
        ).otherwise(state)

    rule_patterns = [
        {"license": rule.license, "pattern": build_pattern(rule)} for rule in rules
    ]
    serialized_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    initial_state = F.struct(
        serialized_ids.alias("rest"), F.array().cast("array<string>").alias("found")
    )
    final_state = F.aggregate(
        nested_literal(rule_patterns, "array<struct<license string, pattern string>>"),
        initial_state,
        apply_rule,
    )
    return F.array_distinct(final_state["found"])
