"""Evaluate predicted categories against ground truth labels and validate the ground truth."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.functions.dates import utc_week_start, explode_week_and_overall
from newsrisk.functions.labels import (
    CATEGORIES,
    CATEGORY_ALIASES,
    category_score,
    label_array,
    label_rank,
    percent,
    normalize_area,
    normalize_category,
)
from newsrisk.operators.groups import majority_vote
from newsrisk.schemas import DOUBLE, ROW_KEY

INVALID_LABEL = "Invalid"


def with_standard_labels(events: DataFrame) -> DataFrame:
    """Add normalized ``category_label`` and ``area_label`` (null if unrecognized) and a ``valid`` flag."""
    labels = {
        "category_label": normalize_category("category"),
        "area_label": normalize_area("supply_chain_impact"),
    }
    is_valid = F.col("category_label").isNotNull() & F.col("area_label").isNotNull()
    return events.withColumns(labels).withColumn("valid", is_valid)


def fill_missing_categories(counts: DataFrame) -> DataFrame:
    """Return counts per ``category`` for exactly the six known categories, filling missing ones with zeros."""
    categories = counts.sparkSession.tvf.explode(label_array(CATEGORIES)).toDF(
        "category"
    )
    return categories.join(counts, "category", "left").fillna(0)


def join_ground_truth(df: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add ``true_category`` by joining on the original row position, so failed links cannot misalign labels."""
    return df.join(ground_truth.select(*ROW_KEY, "true_category"), ROW_KEY, "left")


def get_true_labels(ground_truth: DataFrame) -> DataFrame:
    """Return the row key and normalized ``true_label`` of each ground truth row with a recognized category."""
    return ground_truth.select(
        *ROW_KEY, normalize_category("true_category").alias("true_label")
    ).dropna(subset="true_label")


def score_events(events: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add ``true_category``, the strict ``score`` and an ``alias_score`` that also accepts category aliases."""
    return join_ground_truth(events, ground_truth).withColumns(
        {
            "score": category_score("category", "true_category"),
            "alias_score": category_score(
                "category", "true_category", CATEGORY_ALIASES
            ),
        }
    )


def score_count_aggs() -> list[Column]:
    """Return the ``scored`` and ``correct`` count aggregates for the ``score`` column."""
    return [
        F.count("score").alias("scored"),
        F.count_if(F.col("score") > 0).alias("correct"),
    ]


def _mean_score(score_col: str) -> Column:
    return percent(F.count_if(F.col(score_col) > 0), F.count(score_col))


def compute_overall_accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with counts and strict and alias accuracy. Accuracy excludes events without ground truth."""
    return scored.agg(
        F.count("*").alias("events"),
        *score_count_aggs(),
        _mean_score("score").alias("accuracy_pct"),
        _mean_score("alias_score").alias("alias_accuracy_pct"),
    )


def batch_accuracy(scored: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return link counts, event counts and accuracy per batch, including batches whose links were all rejected."""
    links = scored.select("batch_id", "score").unionByName(
        rejects.select("batch_id", "reject_reason"), allowMissingColumns=True
    )
    return links.groupBy("batch_id").agg(
        F.count("*").alias("links"),
        F.count_if(F.col("reject_reason").isNull()).alias("events"),
        *score_count_aggs(),
        _mean_score("score").alias("accuracy_pct"),
    )


def resampled_correct(scored: int, correct: int, quantile: float) -> int:
    """Return a quantile of the number of correct rows when ``scored`` rows are resampled with replacement.

    Scores are binary, so the count is binomial and the bootstrap is computed exactly, without random sampling.
    """
    if correct in (0, scored):
        return correct
    half_width = 10 + int(10 * math.sqrt(correct * (1 - correct / scored)))
    counts = np.arange(
        max(0, correct - half_width), min(scored, correct + half_width) + 1
    )
    pmf_ratios = (scored - counts[:-1]) / counts[1:] * (correct / (scored - correct))
    log_mass = np.concatenate([[0.0], np.cumsum(np.log(pmf_ratios))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return int(counts[np.searchsorted(cumulative, quantile * cumulative[-1])])


@F.pandas_udf(DOUBLE)
def _bootstrap_percent(
    scored: pd.Series, correct: pd.Series, quantile: pd.Series
) -> pd.Series:
    return (
        100
        * pd.Series(map(resampled_correct, scored, correct, quantile), dtype=float)
        / scored
    )


def compute_accuracy_interval(
    scored: DataFrame, confidence_level: float = 0.95
) -> DataFrame:
    """Compute accuracy per week of ``written_at`` and overall, with a bootstrap confidence interval."""
    periods = scored.where(F.col("score").isNotNull()).withColumn(
        "period", explode_week_and_overall(utc_week_start("written_at"))
    )
    counts = periods.groupBy("period").agg(*score_count_aggs())
    return counts.select(
        "period",
        "scored",
        (100 * F.col("correct") / F.col("scored")).alias("accuracy_pct"),
        _bootstrap_percent(
            "scored", "correct", F.lit((1 - confidence_level) / 2)
        ).alias("low_pct"),
        _bootstrap_percent(
            "scored", "correct", F.lit((1 + confidence_level) / 2)
        ).alias("high_pct"),
    )


def _count_label_pairs(events: DataFrame, ground_truth: DataFrame) -> DataFrame:
    predicted = F.coalesce(normalize_category("category"), F.lit(INVALID_LABEL))
    pairs = events.join(get_true_labels(ground_truth), ROW_KEY).groupBy(
        "true_label", predicted.alias("predicted_label")
    )
    return pairs.agg(F.count("*").alias("events"))


def compute_confusion_matrix(events: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count events per true and predicted label, with each pair's ``share`` of the true label's total."""
    share = F.col("events") / F.sum("events").over(Window.partitionBy("true_label"))
    return _count_label_pairs(events, ground_truth).withColumn("share", share)


def compute_precision_recall(events: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per category. A metric is null if its denominator is 0."""
    pair_category = F.explode(
        F.array_distinct(F.array("true_label", "predicted_label"))
    )
    is_true, is_predicted = (
        F.col(name) == F.col("category") for name in ("true_label", "predicted_label")
    )
    conditions = {
        "support": is_true,
        "predicted": is_predicted,
        "correct": is_true & is_predicted,
    }
    counts = (
        _count_label_pairs(events, ground_truth)
        .withColumn("category", pair_category)
        .groupBy("category")
        .agg(
            *(
                F.sum(F.when(condition, F.col("events"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    return fill_missing_categories(counts).withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "support"),
            "f1": F.try_divide(
                2 * F.col("correct"), F.col("support") + F.col("predicted")
            ),
        }
    )


def compare_backends(events: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count, per true label, how often the model's ``category`` and ``offline_category`` are correct and agree."""
    model_label = normalize_category("category")
    offline_label = normalize_category("offline_category")
    true_label = F.col("true_label")
    return (
        events.join(get_true_labels(ground_truth), ROW_KEY)
        .groupBy("true_label")
        .agg(
            F.count("*").alias("events"),
            F.count_if(model_label == true_label).alias("model_correct"),
            F.count_if(offline_label == true_label).alias("offline_correct"),
            F.count_if(
                (model_label == true_label) & (offline_label == true_label)
            ).alias("both_correct"),
            F.count_if(model_label == offline_label).alias("agree"),
        )
    )


def find_truth_conflicts(links: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return the URLs with conflicting ground truth labels, along with the majority label of each."""
    labelled = links.where(F.col("url") != "").join(
        get_true_labels(ground_truth), ROW_KEY
    )
    vote_counts = majority_vote(
        labelled,
        ["url"],
        "true_label",
        tie_break=label_rank(F.col("true_label"), CATEGORIES),
    )
    return vote_counts.where("choices > 1").select(
        "url",
        F.col("votes").alias("labelled"),
        F.col("choices").cast("int").alias("labels"),
        F.col("winner").alias("majority_label"),
        F.col("winner_votes").alias("majority_count"),
    )


def detect_truth_offsets(
    events: DataFrame, ground_truth: DataFrame, max_shift: int = 2
) -> DataFrame:
    """Find the row shift per batch that best aligns the ground truth with the predictions.

    A nonzero shift suggests a misaligned ground truth sheet. Ties go to the shift closest to 0, then the negative one.
    """
    shifts = sorted(range(-max_shift, max_shift + 1), key=abs)
    predicted = events.select(*ROW_KEY, normalize_category("category").alias("label"))
    candidates = predicted.withColumn("shift", F.explode(F.lit(shifts)))
    joined = candidates.withColumn("row_idx", F.try_add("row_idx", "shift")).join(
        get_true_labels(ground_truth), ROW_KEY, "left"
    )
    is_match = F.col("label") == F.col("true_label")
    counts = joined.groupBy("batch_id").agg(
        F.count_if(F.col("shift") == 0).alias("events"),
        F.array(
            *(F.count_if(is_match & (F.col("shift") == shift)) for shift in shifts)
        ).alias("by_shift"),
    )
    best_position = F.array_position("by_shift", F.array_max("by_shift")).cast("int")
    return counts.select(
        "batch_id",
        "events",
        F.col("by_shift")[0].alias("matches"),
        F.element_at(F.lit(shifts), best_position).alias("best_shift"),
        F.array_max("by_shift").alias("best_matches"),
    )
