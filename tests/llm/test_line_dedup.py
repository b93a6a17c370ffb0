"""Test deduplication of line blocks across documents."""

import random
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsrisk.llm.line_dedup import (
    MIN_BLOCK_CHARS,
    LineIndex,
    find_shared_block_lines,
    dedup_lines,
    patience_diff,
)
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import COLUMNS, EDGE_CASE_ROWS, create_documents_df, prose

A, B, C, D, E = (prose(seed, 12) for seed in range(5))


def run_line_dedup(spark, texts: list[list[str]], **options) -> list[list[str]]:
    docs_df = create_documents_df(spark, enumerate(map("\n".join, texts)))
    return [
        text.split("\n")
        for _, text in collect_tuples(dedup_lines(docs_df, **options), "doc_id", "text")
    ]


@settings(database=None)
@given(
    st.lists(st.integers(0, 6), max_size=20), st.lists(st.integers(0, 6), max_size=20)
)
def test_patience_diff_matches_equal_items_in_order(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in pairwise(matches)
    )


@settings(database=None)
@given(*[st.lists(st.sampled_from("abcdefghij"), unique=True)] * 2)
def test_patience_diff_finds_longest_common_subsequence_of_unique_items(left, right):
    assert len(left) + len(right) - 2 * len(
        patience_diff(left, right)
    ) == brute_force.edit_distance(left, right)


def test_patience_diff_aligns_repeated_items_between_anchors():
    assert patience_diff("p}a}}b}q", "r}a}}b}s") == [(n, n) for n in range(1, 7)]


def test_removes_only_lines_aligned_by_patience_diff(monkeypatch):
    def build_line_index(*lines: str) -> LineIndex:
        return LineIndex(0, 0, list(map(hash, lines)), list(map(len, lines)))

    def find_deleted_lines(*alignable_lines: str) -> list[int]:
        def filtered_diff(left: list, right: list) -> list:
            return [
                (i, j)
                for i, j in patience_diff(left, right)
                if left[i] in map(hash, alignable_lines)
            ]

        monkeypatch.setattr("newsrisk.llm.line_dedup.patience_diff", filtered_diff)
        return find_shared_block_lines(
            build_line_index(A, "one", B, "two", C),
            build_line_index(C, "own", A, "more", B),
            MIN_BLOCK_CHARS,
        )

    assert find_deleted_lines(A, B, C) == [0, 2, 4]
    assert find_deleted_lines(A, B) == [2, 4]
    assert find_deleted_lines() == []


def test_removes_duplicate_blocks_from_later_document_only(spark):
    texts = [
        [A, "Yes.", B, "", C],
        [D, f"  {A}\r", "", "Yes.", B, "own line", C],
        ["Yes.", E],
        [E, "between", D, A],
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        [D, "own line"],
        texts[2],
        ["between"],
    ]


def test_removes_short_lines_only_when_block_meets_min_length(spark):
    verse = [f"line {n} of verse" for n in range(4)]
    texts = [[A, *verse], [*verse[:2], B], [C, *verse[1:], D]]
    assert run_line_dedup(spark, texts) == [texts[0], texts[1], [C, D]]


def test_removes_reordered_and_repeated_blocks(spark):
    long_doc = [prose(seed, 12) for seed in range(10, 20_010)]
    texts = [
        [A, "Yes.", B, C],
        [C, "own", A, "Yes.", "more", B, A, "end"],
        long_doc,
        ["reversed", *reversed(long_doc)],
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        ["own", "more", "end"],
        long_doc,
        ["reversed"],
    ]


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    menu = ["Home and garden", "About the shop", "Contact the team"]
    texts = [*([line] for line in menu), [A, *menu], [*menu, B]]
    assert run_line_dedup(spark, texts) == [*texts[:-1], [B]]


def test_removes_block_whose_lines_first_appear_separately_in_original_document(spark):
    menu = ["Home and garden", "About the shop", "Contact the team"]
    first_doc = [menu[0], "one", menu[1], "two", menu[2], "three", *menu, "four"]
    assert run_line_dedup(spark, [first_doc, [A, *menu, B], [C, *menu, D]]) == [
        first_doc,
        [A, B],
        [C, D],
    ]


def test_matches_brute_force_on_overlapping_blocks_of_repeated_lines(spark):
    rng = random.Random(0)
    short_lines = [str(n).ljust(rng.randint(5, 25), "x") for n in range(8)]
    texts = [rng.choices(short_lines, k=rng.randint(1, 30)) for _ in range(150)]
    actual = [list(filter(None, text)) for text in run_line_dedup(spark, texts)]
    assert actual == brute_force.deduplicate_lines(texts, MIN_BLOCK_CHARS)


@pytest.mark.parametrize("max_rare_holders", [2, 100])
def test_matches_brute_force_on_random_documents(spark, max_rare_holders):
    rng = random.Random(max_rare_holders)
    short_lines = [str(n).ljust(rng.randint(2, 39), "x") for n in range(25)]
    long_lines = [prose(n, 12) for n in range(200)]
    texts = [
        [*rng.sample(short_lines, rng.randint(0, 8)), *rng.sample(long_lines, 2), ""]
        for _ in range(400)
    ]
    texts = [rng.sample(text, len(text)) for text in texts]
    actual = [
        list(filter(None, text))
        for text in run_line_dedup(spark, texts, max_rare_holders=max_rare_holders)
    ]
    assert actual == brute_force.deduplicate_lines(texts, MIN_BLOCK_CHARS)


def test_removes_passage_with_high_document_frequency(spark, no_broadcast):
    passage = [f"Part {n} of a notice." for n in range(12)]
    texts = [["Menu", f"own {n}", *passage] for n in range(300)]
    assert run_line_dedup(spark, texts, max_rare_holders=5) == [
        texts[0],
        *(text[:2] for text in texts[1:]),
    ]


def test_long_documents_sharing_lines_with_many_earlier_or_later_documents(spark):
    lines = [prose(seed, 12) for seed in range(3_000)]
    texts = [
        lines[:2_000],
        *([line] for line in lines[1_000:]),
        ["own", *reversed(lines[2_000:])],
    ]
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *[[""]] * 1_000,
        *texts[1_001:-1],
        ["own"],
    ]


def test_handles_edge_case_rows(spark, odd_docs, no_docs):
    result_df = dedup_lines(odd_docs)
    expected_rows = [*EDGE_CASE_ROWS[:-1], (2**63 - 1, "", None, "b")]
    assert collect_tuples(result_df, *COLUMNS) == collect_tuples(
        create_documents_df(spark, expected_rows)
    )
    assert sorted(result_df.columns) == sorted(odd_docs.columns)
    assert set(
        collect_tuples(
            result_df.selectExpr("digest", "_identity", "size(deleted_lines)")
        )
    ) == {("extra", "extra", n_deleted) for n_deleted in (0, 1500)}
    assert dedup_lines(no_docs).count() == 0


def test_keeps_first_occurrences_and_removes_duplicate_passages_on_sample_data(
    sample_docs,
):
    before, after = (
        [
            (doc_id, line)
            for doc_id, text in collect_tuples(df, "doc_id", "text")
            for line in text.split("\n")
            if line
        ]
        for df in (sample_docs, dedup_lines(sample_docs))
    )
    assert {line: doc_id for doc_id, line in reversed(after)} == {
        line: doc_id for doc_id, line in reversed(before)
    }
    passages = {
        (doc_id, line) for doc_id, line in after if len(line.strip()) >= MIN_BLOCK_CHARS
    }
    assert len(passages) == len({line for _, line in passages})
