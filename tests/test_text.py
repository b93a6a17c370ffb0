"""Tests for text cleaning, summaries, labels, dates, URLs and reply parsing."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsrisk.functions import text
from newsrisk.functions.dates import utc_day, utc_week_start
from newsrisk.functions.labels import (
    IMPACT_AREAS,
    CATEGORIES,
    CATEGORY_ALIASES,
    category_score,
    percent,
    normalize_category,
)
from newsrisk.functions.prompts import TEMPLATES
from newsrisk.functions.replies import parse_impact_fields
from newsrisk.functions.urls import url_host, url_validation_error
from tests.brute_force import text as plain
from tests.brute_force.text import NO_AREA, NO_REASON
from tests.helpers import time_at, evaluate_expression, make_df, collect_tuples

few_examples = settings(max_examples=8, deadline=None, database=None)


def text_lists_strategy(*fragments: str):
    """Return a Hypothesis strategy for lists of strings built by concatenating the given fragments."""
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=12).map("".join),
        min_size=30,
        max_size=60,
    )


def assert_evaluates_to(spark, expression, cases: dict) -> None:
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_clean_removes_boilerplate_and_symbols(spark):
    cases = {
        "OSLO (Reuters) - Ports shut.": "OSLO   Ports shut.",
        "Up 3-5% to $4.2bn": "Up 35 to 4.2bn",
        "Subscribers subscribe": "rs subscribe",
        "Subscribe for all of The Times": "",
        "LogLoginin": "Login",
        "Log-in": "Login",
        "café_東京 m²": "café_東京 m²",
        "cafe\u0301": "cafe",
        "it’s it's": "its it's",
        "\n\tx\xa0\x1c": "x",
        None: None,
    }
    assert_evaluates_to(spark, text.clean("text"), cases)


def test_custom_phrases_are_removed_longest_first(spark):
    assert evaluate_expression(
        spark, text.remove_phrases("text", ["Ad", "Ad: buy"]), ["Ad: buy now"]
    ) == [" now"]
    assert evaluate_expression(spark, text.remove_phrases("text", []), ["Login"]) == [
        "Login"
    ]


def test_unicode_character_classes_match_python(spark):
    # These blocks are the same in every Unicode version that Java and Python ship with.
    code_points = [
        *range(0x530),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3097),
        0x1F642,
        0x20000,
    ]
    characters = list(map(chr, code_points))
    assert evaluate_expression(spark, text.remove_symbols("text"), characters) == [
        plain.strip_symbols(c) for c in characters
    ]
    assert evaluate_expression(spark, text.strip("text"), characters) == [
        c.strip() for c in characters
    ]


@few_examples
@given(
    text_lists_strategy(
        "Log",
        "in",
        "Subscribe",
        "(Reuters)",
        "-",
        " ",
        " ",
        "\n",
        ".",
        "?",
        "É",
        "Σ",
        "İ",
        "2",
        "🙂",
        "_",
    )
)
def test_expressions_match_python_reference(spark, texts):
    columns = [
        text.clean("text"),
        text.tokenize("text"),
        text.sentences(text.normalize_whitespace("text")),
    ]
    actual = [
        list(row.values())
        for row in evaluate_expression(spark, F.struct(*columns), texts)
    ]
    assert actual == [
        [plain.clean_text(t), list(plain.tokens(t)), plain.sentences(t)] for t in texts
    ]


def test_lead_summary_at_length_boundaries(spark):
    leads = [
        " w\n" * words_before + "end. "
        for words_before in (0, 98, 99, 100, 148, 149, 150)
    ]
    texts = [lead + "x " * words_after for lead in leads for words_after in (0, 1, 60)]
    texts += ["", "  ", "a. " * 200, "long" * 50_000, "w " * 100_000]
    assert evaluate_expression(spark, text.lead_summary("text"), texts) == [
        plain.lead_summary(t) for t in texts
    ]


def test_parses_impact_replies(spark):
    cases = {
        "supply_chain_impact: Logistics, reason_for_impact: Late, again.": [
            "Logistics",
            "Late, again.",
        ],
        "supply_chain_impact: Production": ["Production", NO_REASON],
        "supply_chain_impact: Logistics\nreason_for_impact: Late.": [NO_AREA, "Late."],
        "supply_chain_impact:\nLogistics, reason_for_impact: One.\nTwo.": [
            "Logistics",
            "One.",
        ],
        "supply_chain_impact: A\nsupply_chain_impact: B\rC": ["B\rC", NO_REASON],
        "supply_chain_impact: , reason_for_impact:": ["", ""],
        "Supply_Chain_Impact: Logistics": [NO_AREA, NO_REASON],
    }
    assert_evaluates_to(spark, F.array(*parse_impact_fields("text").values()), cases)


@few_examples
@given(
    text_lists_strategy(
        "supply_chain_impact:",
        "reason_for_impact:",
        ",",
        "\n",
        "\r",
        " ",
        "\x85",
        "a",
        "B",
    )
)
def test_impact_parsing_matches_python_reference(spark, texts):
    fields = F.array(*parse_impact_fields(text.strip("text")).values())
    assert evaluate_expression(spark, fields, texts) == [
        list(plain.parse_impact(t.strip())) for t in texts
    ]


def test_normalizes_categories(spark):
    assert_evaluates_to(
        spark,
        normalize_category("text"),
        {"\xa0TRADE ": "Trade", "labor": "Labour", "Trade.": None, None: None},
    )


def test_scores_are_strict_unless_aliases_are_given(spark):
    pairs = [
        ("Trade", "TRADE"),
        ("Labour", "Labor"),
        ("Trade ", "Trade"),
        (None, "Trade"),
    ]
    pairs += [("Trade", ""), ("Trade", None)]
    df = make_df(
        spark,
        "n int, category string, truth string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    scores = F.array(
        category_score("category", "truth"),
        category_score("category", "truth", CATEGORY_ALIASES),
    )
    actual = [score_pair for _, score_pair in collect_tuples(df, "n", scores)]
    assert actual == [[100, 100], [0, 100], [0, 0], [0, 0], [None, None], [None, None]]


def test_percent_rounds_half_up(spark):
    df = make_df(
        spark,
        "part long, whole long",
        [(0, 0), (1, 32), (2, 3), (201, 20_000), (10**12, 3 * 10**12)],
    )
    assert collect_tuples(df, percent(F.col("part"), F.col("whole"))) == [
        (0.0,),
        (1.01,),
        (3.13,),
        (33.33,),
        (66.67,),
    ]


def test_days_and_weeks_are_in_utc(spark):
    df = make_df(spark, "at timestamp", [(time_at(microseconds=-1),), (time_at(),)])
    assert collect_tuples(df, utc_day("at"), utc_week_start("at")) == [
        (date(2024, 9, 22), date(2024, 9, 16)),
        (date(2024, 9, 23), date(2024, 9, 23)),
    ]


def test_url_host_extraction_and_validation(spark):
    cases = {
        "HTTPS://News.Example:80/a?b": ["news.example", None],
        "http://x#y": ["x", None],
        "https:///path": [None, "malformed"],
        "https://x/\n": [None, "malformed"],
        "www.example.com": [None, "malformed"],
        "\u3000": [None, "missing"],
        None: [None, "missing"],
    }
    assert_evaluates_to(
        spark, F.array(url_host("text"), url_validation_error("text")), cases
    )


def test_fill_template_inserts_input_literally(spark):
    assert_evaluates_to(
        spark,
        text.fill_template("<{input}>", input=F.col("text")),
        {"%s {input} \\1": "<%s {input} \\1>", None: "<>"},
    )


@pytest.mark.parametrize(
    ("task", "labels"), [("category", CATEGORIES), ("impact", IMPACT_AREAS)]
)
def test_prompt_templates_include_all_labels(task, labels):
    assert all(label in TEMPLATES[task] for label in labels)
