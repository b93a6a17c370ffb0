"""Tests for realigning ground-truth sheets, using synthetic sheets and row shifts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsrisk.functions.alignment import EncodedLabels, find_alignment_gaps
from newsrisk.functions.labels import CATEGORIES
from newsrisk.operators.truth_alignment import TruthAlignment
from newsrisk.schemas import CATEGORY_ROWS_SCHEMA
from tests.brute_force.alignment import full_alignment
from tests.helpers import make_df, collect_tuples

SHEET_STRATEGY = st.lists(st.sampled_from([None, 1, 2, 3]), max_size=30)


def labels(sheet: list, start: int = 0) -> EncodedLabels:
    labeled_rows = [
        (start + position, code) for position, code in enumerate(sheet) if code
    ]
    return EncodedLabels(*np.array(labeled_rows, np.int64).reshape(-1, 2).T)


def inject_row_shifts(
    rng: random.Random, sheet: list, num_edits: int, max_length: int
) -> list:
    sheet = list(sheet)
    for _ in range(num_edits):
        start = rng.randrange(len(sheet) + 1)
        length = rng.randint(1, max_length)
        sheet[start : start + rng.choice([0, length])] = rng.choices(
            [None, 1, 2], k=rng.choice([0, length])
        )
    return sheet


def build_alignment(
    spark, links: dict[int, dict], truth: dict[int, dict]
) -> TruthAlignment:
    def create_labels_df(batches: dict[int, dict]):
        return make_df(
            spark,
            CATEGORY_ROWS_SCHEMA,
            [
                (batch_id, *row)
                for batch_id, rows in batches.items()
                for row in rows.items()
            ],
        )

    return TruthAlignment(
        create_labels_df(links).withColumnRenamed("true_category", "category"),
        create_labels_df(truth),
    )


@settings(database=None, deadline=None, max_examples=300)
@given(SHEET_STRATEGY, SHEET_STRATEGY, st.integers(1, 3))
def test_tie_breaking_matches_full_alignment(links, truth, cost):
    assert (
        find_alignment_gaps(labels(links), labels(truth), cost)
        == full_alignment(links, truth, cost)[1:]
    )


@pytest.mark.parametrize(
    ("max_cells", "first_width", "cost"),
    [(1, 64, 3), (2**24, 64, 3), (99, 1, 3), (999, 1, 1)],
)
def test_noisy_sheets_with_gaps_match_full_alignment(
    monkeypatch, max_cells, first_width, cost
):
    monkeypatch.setattr("newsrisk.functions.alignment._FIRST_WIDTH", first_width)
    monkeypatch.setattr("newsrisk.functions.alignment._GROWTH", 2)
    rng, cases_with_gaps = random.Random(max_cells), 0
    for _ in range(150):
        base_labels = rng.choices(range(1, rng.randint(3, 7)), k=rng.randint(1, 90))
        links = inject_row_shifts(
            rng,
            [rng.choice([code] * 8 + [None, None, 1]) for code in base_labels],
            1,
            8,
        )
        truth = inject_row_shifts(rng, base_labels, 3, 4)
        _, gaps, gain = full_alignment(links, truth, cost)
        assert find_alignment_gaps(labels(links), labels(truth), cost, max_cells) == (
            gaps,
            gain,
        )
        cases_with_gaps += bool(gaps)
    assert cases_with_gaps > 50


@pytest.mark.parametrize("shift", [-100, 100])
def test_detects_shift_beyond_initial_band(shift):
    base_labels = random.Random(0).choices(range(1, 7), k=700)
    links = base_labels[max(shift, 0) :]
    truth = base_labels[max(-shift, 0) :]
    gaps, gain = find_alignment_gaps(labels(links), labels(truth), 3)
    assert (gaps, gain) == full_alignment(links, truth)[1:]
    assert len(gaps) == abs(shift)


def test_supports_positions_up_to_int64_max():
    base_labels, start = [1, 2, 3] * 10, 2**63 - 31
    assert find_alignment_gaps(
        labels(base_labels, start), labels(base_labels, start + 1), 3
    ) == ([(start, start, False)], 27)


def test_inserted_and_deleted_rows_are_located(spark, no_broadcast):
    base_labels = [CATEGORIES[n * n % 11 % 5] for n in range(3_000)]
    truth = [
        *base_labels[:400],
        "Others",
        " others",
        *base_labels[400:2_000],
        *base_labels[2_001:],
    ]
    events = {n: label for n, label in enumerate(base_labels) if n % 7 != 3}
    alignment = build_alignment(
        spark,
        {1: events, 2: events},
        {1: dict(enumerate(truth)), 2: dict(enumerate(base_labels))},
    )

    gaps = collect_tuples(
        alignment.skips(), "batch_id", "row_idx", "truth_idx", "skipped"
    )
    assert gaps == [
        (1, 400, 400, "truth"),
        (1, 400, 401, "truth"),
        (1, 2_000, 2_002, "link"),
    ]
    aligned_labels = dict(
        collect_tuples(
            alignment.labels().filter("batch_id = 1"), "row_idx", "true_category"
        )
    )
    assert aligned_labels == events | {2_000: None}
    shifted_metrics, unshifted_metrics = collect_tuples(alignment.accuracy())
    assert shifted_metrics[3] < 40 and shifted_metrics[4] == 100
    assert unshifted_metrics == (2, len(events), 0, 100, 100)


def test_handles_sparse_and_unmatched_batches(spark):
    links = {1: {0: "Trade"}, 2: {-1: "Trade", 0: None, 1: "Trade", 2: "?", 5: "Trade"}}
    alignment = build_alignment(
        spark, links, {2: {-1: "Trade", 0: " labor", 3: None}, 3: {0: "Trade"}}
    )
    unmatched_rows = [(1, 0, None, None, 0), (2, -1, None, None, 0)]
    matched_rows = [(2, 0, 0, " labor", 0), (2, 1, 1, None, 0), (2, 2, 2, None, 0)]
    assert collect_tuples(alignment.labels()) == [
        *unmatched_rows,
        *matched_rows,
        (2, 5, None, None, 0),
    ]
    assert alignment.skips().isEmpty()
