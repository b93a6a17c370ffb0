"""Tests for conformal prediction sets, using randomly generated category scores and labels."""

from fractions import Fraction

import numpy as np
import pytest

from newsrisk.functions.labels import CATEGORIES
from newsrisk.operators.conformal import calibrate, predict_sets, compute_set_coverage
from tests.helpers import collect_dicts, make_df, collect_tuples

SCORES_SCHEMA = "label string, shares array<double>"


def generate_scored_rows(spark, seed: int, rows_per_category: int):
    """Sample labelled Dirichlet scores. Later categories are more separable; the first has no signal."""
    rng = np.random.default_rng(seed)
    alphas = 1 + np.diag(range(len(CATEGORIES)))
    scores_by_label = {
        label: rng.dirichlet(alpha, rows_per_category).tolist()
        for label, alpha in zip(CATEGORIES, alphas)
    }
    return make_df(
        spark,
        SCORES_SCHEMA,
        [(label, row) for label, rows in scores_by_label.items() for row in rows],
    )


@pytest.mark.parametrize("level", [Fraction(9, 10), 0.7])
def test_held_out_coverage_matches_target_level_per_category(spark, level):
    predictions_df = predict_sets(
        generate_scored_rows(spark, 1, 4_000),
        calibrate(generate_scored_rows(spark, 2, 4_000), level),
    )
    report = {
        row["category"]: row
        for row in collect_dicts(compute_set_coverage(predictions_df))
    }
    assert [report[category]["coverage"] for category in CATEGORIES] == [
        pytest.approx(float(level), abs=0.03)
    ] * 6
    assert all(1 < row["mean_set_size"] < 4 for row in report.values())


def test_threshold_is_exact_order_statistic(spark, no_broadcast):
    scores_by_label = {
        "Transport": [0.5] * 8,
        "Trade": [0.3] + [0.5] * 8,
        "Labour": [0.1, 0.2, 0.2] + [0.9] * 35,
        None: [0.1],
    }
    scores_by_label["off the list"] = [0.1] * 20
    scores_df = make_df(
        spark,
        SCORES_SCHEMA,
        [
            (label, [score] * 6)
            for label, scores in scores_by_label.items()
            for score in scores
        ],
    )
    actual = {
        category: rest for category, *rest in collect_tuples(calibrate(scores_df))
    }
    assert actual == dict.fromkeys(CATEGORIES, [0, 0]) | {
        "Transport": [8, 0],
        "Trade": [9, 0.3],
        "Labour": [38, 0.2],
    }
    assert collect_tuples(calibrate(scores_df, 1).select("threshold").distinct()) == [
        (0,)
    ]
    with pytest.raises(ValueError, match="level"):
        calibrate(scores_df, 90)


def test_prediction_set_can_be_empty_and_threshold_is_inclusive(spark):
    thresholds_df = make_df(
        spark,
        "category string, threshold double",
        [(category, 2 / 6) for category in CATEGORIES],
    )
    predictions_df = predict_sets(
        make_df(
            spark, SCORES_SCHEMA, [("Trade", [1 / 6] * 6), ("Labour", [7 / 21] * 6)]
        ),
        thresholds_df,
    )
    report_df = compute_set_coverage(predictions_df).filter("articles > 0")
    assert collect_tuples(report_df, "category", "coverage", "mean_set_size") == [
        ("Labour", 1, 6),
        ("Trade", 0, 0),
    ]
