"""Tests for quality filtering. Low-quality examples are synthesized from normal text."""

import math
import re

import pytest
from pyspark.sql import functions as F

from newsrisk.llm.quality import (
    BASE_COUNT_COLUMNS,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)
from newsrisk.llm.queries import quality_verdicts
from tests.helpers import collect_dicts, table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import LANGUAGES, EDGE_CASE_ROWS, create_documents_df, prose

EDGE_CASE_TEXTS = [
    "a a a",
    "a a a a",
    "a b c x a b c",
    "ab c d a bc d",
    "x\n\n \n \nx\r\nx\n#*$%&|<>!",
    "a\u00a0b\u2028c",
]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_low_quality_text_gets_expected_reject_reason(spark):
    rows = [
        (None, prose(seed, 200, lang), lang) for lang in LANGUAGES for seed in range(30)
    ]
    text = prose(99, 600)
    keywords = " ".join(word for word in text.split() if len(word) > 4)
    cases = [
        (text, "north", None),
        (text, "south", None),
        (text, None, None),
        (keywords, "a tag of its own", "odd_words"),
        (" ".join(keywords.split()[:60]), "north", None),
        (keywords, "north", "odd_words"),
        (text.upper(), "north", "odd_characters"),
        (text.replace(" ", "### "), "north", "odd_characters"),
        (prose(99, 49), "north", "too_short"),
        (f"{text} {text}", "north", "repetitive"),
    ]
    rows += [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    rows += [(None, text.upper(), "north")] * 100
    results = collect_tuples(
        evaluate_quality(create_documents_df(spark, rows)).dropna(subset="doc_id"),
        "doc_id",
        "reject_reason",
        "kept",
    )
    assert results == [
        (doc_id, reason, reason is None) for doc_id, (_, _, reason) in enumerate(cases)
    ]


def test_foreign_quotation_does_not_change_detected_language_of_long_text(spark):
    rows = [
        (None, prose(seed, 200, lang), lang) for lang in LANGUAGES for seed in range(30)
    ]
    for doc_id, (lang, quoted_lang) in enumerate(
        [("north", "south"), ("south", "north")]
    ):
        # The synthetic quotation has every common word of its language in capitalized, plain and punctuated form.
        quotation = " ".join(
            f"{word.capitalize()} {word} {word}." for word in LANGUAGES[quoted_lang][0]
        )
        rows.append((doc_id, f"{prose(99, 3_000, lang)} {quotation}", lang))
    results = evaluate_quality(create_documents_df(spark, rows)).dropna(subset="doc_id")
    assert collect_tuples(results, "doc_id", "reference_lang", "kept") == [
        (0, "north", True),
        (1, "south", True),
    ]


def test_reject_reason_is_independent_of_language_tag(spark):
    keywords = " ".join(word for word in prose(99, 600).split() if len(word) > 4)
    cyrillic = prose(98, 200).translate(
        {ord("a") + n: ord("\N{CYRILLIC SMALL LETTER A}") + n for n in range(26)}
    )
    rows = [(None, prose(seed, 200), "north") for seed in range(30)]
    results = []
    for lang in ("north", "north-west", None):
        tagged_rows = [
            (doc_id, text, lang)
            for doc_id, text in enumerate([keywords, cyrillic, prose(97, 200)])
        ]
        evaluated = evaluate_quality(
            create_documents_df(spark, rows + tagged_rows)
        ).dropna(subset="doc_id")
        results.append(collect_tuples(evaluated, "doc_id", "reject_reason"))
    assert results == [[(0, "odd_words"), (1, None), (2, None)]] * 3


def test_handles_long_stopwords_high_cardinality_tags_and_language_ties(spark):
    def generate_long_stopword_text(seed: int) -> str:
        return re.sub(
            r"\b(the|of|and|to|in|is)\b", r"\1notwithstanding", prose(seed, 200)
        )

    rows = [
        (None, generate_long_stopword_text(seed), lang)
        for lang in ("b", "a")
        for seed in range(30)
    ]
    rows += [(None, "Short.", f"tag {n}") for n in range(10_001)]
    rows += [
        (0, generate_long_stopword_text(99), "b"),
        (
            1,
            re.sub(
                r"\w+notwithstanding",
                "",
                generate_long_stopword_text(98) + generate_long_stopword_text(97),
            ),
            "b",
        ),
    ]
    results = evaluate_quality(create_documents_df(spark, rows)).dropna(subset="doc_id")
    assert collect_tuples(results, "doc_id", "reference_lang", "reject_reason") == [
        (0, "a", None),
        (1, "a", "odd_words"),
    ]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(
        create_documents_df(spark, [(0, text) for text in EDGE_CASE_TEXTS]),
        allowMissingColumns=True,
    )
    expected_counts = [
        brute_force.base_counts(text)
        for text in (*EDGE_CASE_TEXTS, *(row[1] for row in EDGE_CASE_ROWS))
    ]
    assert collect_tuples(
        evaluate_quality(docs), *BASE_COUNT_COLUMNS, "base_failed", "kept"
    ) == sorted((*counts, not counts[-1]) for counts in expected_counts)
    assert collect_tuples(drop_low_quality(odd_docs)) == collect_tuples(
        odd_docs.filter(F.length("text") > 100)
    )
    assert evaluate_quality(no_docs).count() == 0


def test_quality_results_match_reference_and_labels_on_sample_data(spark, data_dir):
    results = {
        row["doc_id"]: row for row in collect_dicts(quality_verdicts(spark, data_dir))
    }
    for row in table(data_dir, "documents"):
        actual = results[row["doc_id"]]
        assert tuple(
            actual[name] for name in (*BASE_COUNT_COLUMNS, "base_failed")
        ) == brute_force.base_counts(row["text"])
    texts = [(row["text"], row["lang"]) for row in table(data_dir, "documents")]
    for row, expected in zip(
        table(data_dir, "documents"), brute_force.quality_verdicts(texts)
    ):
        actual = map(
            results[row["doc_id"]].get,
            ("kept", "reference_lang", "class_distance", "word_distance"),
        )
        assert list(actual) == pytest.approx(expected, abs=1e-5)
    labelled_results = [
        (row["quality"], results[row["doc_id"]]) for row in table(data_dir, "labels")
    ]
    high_quality_kept = [
        result["kept"]
        for quality, result in labelled_results
        if quality == 1 and not result["base_failed"]
    ]
    low_quality_kept = [
        result["kept"] for quality, result in labelled_results if quality == 0
    ]
    assert sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)
