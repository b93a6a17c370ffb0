"""Segment articles that report several kinds of event, using lexical cohesion.

Every sentence is scored for each category. The optimal segmentation maximizes the sum of each segment's best category
score, minus a penalty per split. Assigning one category per segment makes this a shortest-path problem over six states,
solved exactly by one fold over the sentences (the Viterbi algorithm). The fold skips sentences with no matching term.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.functions.labels import IMPACT_AREAS, CATEGORIES, OTHERS_CATEGORY
from newsrisk.functions.text import sentences, normalize_whitespace
from newsrisk.operators.classify import (
    AREA_KIND,
    CATEGORY_KIND,
    build_term_dictionary,
    winner,
    with_impact_area,
)

# A segment is split off only if its own category outscores its neighbour's category by more than this.
SPLIT_PENALTY = 4

_LABELS = {CATEGORY_KIND: CATEGORIES, AREA_KIND: IMPACT_AREAS}


def split_events(
    articles: DataFrame,
    keys: list[str],
    lexicon: DataFrame,
    priors: DataFrame,
    cut_cost: int = SPLIT_PENALTY,
) -> DataFrame:
    """Return one row per segment of each ``body``, with its ``first_sentence``, number of ``sentences`` and labels.

    ``impact_score`` is the score of the segment's supply-chain area, including the prior from ``priors``.
    ``is_primary`` flags each article's first segment with the highest score. Ties between segmentations are broken by
    fewest splits, then earliest split. A null or empty body has no segments. ``keys`` must uniquely identify the rows.
    """
    starts = F.array_prepend(_find_best_splits(F.col("scored"), cut_cost), 0)

    def build_segment(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.col("length"))
        segment_scores = F.filter(
            "scored",
            lambda sentence: (sentence["idx"] >= start) & (sentence["idx"] < end),
        )
        totals = (
            _elementwise_sum(segment_scores[kind], labels).alias(f"{kind}_totals")
            for kind, labels in _LABELS.items()
        )
        return F.struct(
            start.alias("first_sentence"), (end - start).alias("sentences"), *totals
        )

    segments = (
        _score_sentences(articles, keys, lexicon)
        .withColumn("starts", starts)
        .select(*keys, F.inline(F.transform("starts", build_segment)))
        .withColumn("category", winner("category_totals", CATEGORIES, OTHERS_CATEGORY))
    )
    impact_window = Window.partitionBy(*keys).orderBy(
        F.desc("impact_score"), "first_sentence"
    )
    return (
        with_impact_area(segments, "area_totals", priors)
        .withColumn("impact_score", F.greatest(F.array_max("area_totals"), F.lit(0)))
        .select(
            *keys,
            "first_sentence",
            "sentences",
            "category",
            "supply_chain_impact",
            "impact_score",
        )
        .withColumn("is_primary", F.row_number().over(impact_window) == 1)
    )


def main_events(
    articles: DataFrame,
    keys: list[str],
    lexicon: DataFrame,
    priors: DataFrame,
    cut_cost: int = SPLIT_PENALTY,
) -> DataFrame:
    """Return ``articles`` with each ``body`` trimmed to its primary segment. Unsplit bodies are left unchanged."""
    primary = split_events(articles, keys, lexicon, priors, cut_cost).filter(
        "is_primary"
    )
    spans = primary.select(
        *keys, F.struct("first_sentence", "sentences").alias("_span")
    )
    all_sentences = sentences(normalize_whitespace("body"))
    span_length = F.col("_span.sentences")
    segment = F.array_join(
        F.slice(all_sentences, F.col("_span.first_sentence") + 1, span_length), " "
    )
    body = F.when(span_length < F.size(all_sentences), segment).otherwise(F.col("body"))
    return (
        articles.join(spans, keys, "left")
        .withColumn("body", body)
        .select(*articles.columns)
    )


def _score_sentences(
    articles: DataFrame, keys: list[str], lexicon: DataFrame
) -> DataFrame:
    """Return each article's sentence count (``length``) and label totals for its first and matching sentences (``scored``)."""

    def sum_label_weights(kind: str) -> Column:
        weight = F.when(F.col("entry.kind") == kind, F.col("entry.weight"))
        sums = (
            F.sum(F.when(F.col("entry.label") == label, weight))
            for label in _LABELS[kind]
        )
        return F.array(*(F.coalesce(total, F.lit(0)) for total in sums)).alias(kind)

    sentence_arrays = articles.select(
        *keys, sentences(normalize_whitespace("body")).alias("every")
    )
    sentence_rows = sentence_arrays.select(
        *keys,
        F.size("every").alias("length"),
        F.posexplode_outer("every").alias("idx", "sentence"),
    )
    return (
        build_term_dictionary(lexicon, *_LABELS)
        .hits(sentence_rows, [*keys, "length", "idx"], "sentence")
        .filter(F.col("entry").isNotNull() | (F.col("idx") == 0))
        .repartition(*keys)
        .groupBy(*keys, "length", "idx")
        .agg(*map(sum_label_weights, _LABELS))
        .groupBy(*keys, "length")
        .agg(F.sort_array(F.collect_list(F.struct("idx", *_LABELS))).alias("scored"))
    )


def _find_best_splits(scored: Column, cut_cost: int) -> Column:
    """Find the optimal split points in a backward pass, keeping the best path for each category of the current segment."""

    def build_path(loss: Column, splits: Column) -> Column:
        """Build a path struct whose field order defines the ranking: loss, number of splits, split positions."""
        return F.struct(
            loss.alias("loss"), F.size(splits).alias("count"), splits.alias("cuts")
        )

    def viterbi_step(paths: Column, sentence: Column) -> Column:
        best = F.array_min(paths)
        split_path = build_path(
            best["loss"] + cut_cost, F.array_prepend(best["cuts"], sentence["idx"] + 1)
        )
        best_paths = F.zip_with(
            paths,
            F.array_repeat(split_path, len(CATEGORIES)),
            lambda unsplit, split: F.least(unsplit, split),
        )
        return F.zip_with(
            best_paths,
            sentence[CATEGORY_KIND],
            lambda path, score: build_path(path["loss"] - score, path["cuts"]),
        )

    initial_paths = F.array_repeat(
        build_path(F.lit(0).cast("long"), F.array().cast("array<int>")), len(CATEGORIES)
    )
    return F.aggregate(
        F.reverse(scored),
        initial_paths,
        viterbi_step,
        lambda paths: F.array_min(paths)["cuts"],
    )


def _elementwise_sum(vectors: Column, labels: Sequence[str]) -> Column:
    zeros = F.array_repeat(F.lit(0).cast("long"), len(labels))
    return F.aggregate(
        vectors, zeros, lambda acc, vector: F.zip_with(acc, vector, lambda x, y: x + y)
    )
