"""Tests for context-triggered piecewise hashing."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsrisk.llm.neighbours import with_next_text
from newsrisk.llm.piecewise_hash import (
    compare_texts,
    edit_distance,
    compute_fingerprint,
    fingerprint_documents,
    likeness,
)
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, prose


def fingerprint_similarity(left: str, right: str) -> float:
    return likeness(compute_fingerprint(left), compute_fingerprint(right))


@settings(database=None)
@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_edit_distance_matches_reference(left, right):
    assert edit_distance(left, right) == brute_force.edit_distance(left, right)


@settings(database=None)
@given(st.text(max_size=300), st.text(max_size=300))
def test_similarity_is_symmetric_and_one_for_identical_texts(left, right):
    assert (
        0
        <= fingerprint_similarity(left, left + right)
        == fingerprint_similarity(left + right, left)
        <= fingerprint_similarity(left, left)
        == 1
    )


@pytest.mark.parametrize("words", [100, 1_000, 20_000])
def test_similarity_decreases_with_edit_size(words):
    text, other = prose(1, words), prose(2, words)
    half = len(text) // 2
    assert (
        fingerprint_similarity(text, f"New start. {text[:half]} inserted {text[half:]}")
        > 0.85
    )
    assert 0.3 < fingerprint_similarity(text, text[:half] + other[:half]) < 0.8
    assert 0.4 < fingerprint_similarity(text, text + other[:half]) < 0.95
    assert fingerprint_similarity(text, prose(2, words, "south")) == 0


def test_fingerprint_of_long_or_repetitive_text_is_compact_and_depends_on_suffix():
    for text in (LONG_TEXT, "spam " * 100_000):
        assert (
            len({compute_fingerprint(f"{text} {suffix}") for suffix in range(12)}) == 12
        )
        assert len(compute_fingerprint(text)) < 250


def test_fingerprint_depends_on_repetition_count():
    text = prose(1, 400)
    assert len({compute_fingerprint(text * copies) for copies in range(1, 9)}) == 8
    assert (
        fingerprint_similarity(text, text * 8)
        < fingerprint_similarity(text, text * 2)
        < fingerprint_similarity(text * 2, text * 3)
        < 0.9
    )


@settings(database=None, deadline=None)
@given(st.text(max_size=200), st.sampled_from([1, 2, 40]))
def test_fingerprint_matches_reference(text, copies):
    assert compute_fingerprint(text * copies) == brute_force.piecewise_fingerprint(
        text * copies
    )


def test_with_next_text_pairs_consecutive_documents(odd_docs, no_docs):
    sorted_rows = sorted(
        (doc_id is not None, doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    expected = [
        (*row, next_row[-1])
        for row, next_row in zip(sorted_rows, [*sorted_rows[1:], sorted_rows[0]])
    ]
    assert collect_tuples(with_next_text(odd_docs)) == [
        row[1:] for row in sorted(expected)
    ]
    assert with_next_text(no_docs).count() == 0


def test_handles_edge_case_rows(odd_docs, no_docs):
    expected = sorted(
        (brute_force.piecewise_fingerprint(row[1] or ""),) for row in EDGE_CASE_ROWS
    )
    assert collect_tuples(fingerprint_documents(odd_docs), "fingerprint") == expected
    compared = compare_texts(odd_docs.withColumn("copy", F.col("text")), ["copy"])
    assert collect_tuples(compared, "fingerprint", "near_copy") == [
        (*value, 1.0) for value in expected
    ]
    assert (
        fingerprint_documents(no_docs).count()
        == compare_texts(no_docs, ["lang"]).count()
        == 0
    )
