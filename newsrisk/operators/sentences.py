"""Sentence-level operators for cleaned articles: centrality ranking and boilerplate detection."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsrisk.functions.text import (
    SUMMARY_MIN_WORDS,
    clean,
    sentences,
    normalize_whitespace,
    token_text,
    word_count,
)
from newsrisk.operators.groups import PRECEDING_ROWS, skew_safe_join
from newsrisk.schemas import DOUBLE

DAMPING = 0.85
ITERATIONS = 20

# Edge weights are computed in blocks of BLOCK_CELLS sentence pairs. The first HELD_BLOCKS blocks are cached in memory
# between iterations, and only the rest are recomputed.
BLOCK_CELLS, HELD_BLOCKS = 2**18, 160


def _build_similarity_operator(
    token_sets: list[frozenset[str]],
    sentence_counts: np.ndarray,
    block_cells: int,
    max_cached_blocks: int,
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums, for each token set, the values of all other sentences weighted by Jaccard similarity."""
    vocabulary: dict[str, int] = {}
    token_ids = np.array(
        [
            vocabulary.setdefault(token, len(vocabulary))
            for token_set in token_sets
            for token in token_set
        ],
        int,
    )
    sizes = np.array([len(token_set) for token_set in token_sets])
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    num_sets = len(sizes)
    postings = set_ids[np.argsort(token_ids)]
    posting_counts = np.bincount(token_ids)
    posting_ends = np.cumsum(posting_counts)

    def compute_weights(rows: np.ndarray) -> np.ndarray:
        token_slice = slice(*np.searchsorted(set_ids, [rows[0], rows[-1] + 1]))
        match_counts = posting_counts[token_ids[token_slice]]
        posting_indices = np.repeat(
            posting_ends[token_ids[token_slice]] - np.cumsum(match_counts), match_counts
        ) + np.arange(match_counts.sum())
        cell_indices = (
            np.repeat(set_ids[token_slice] - rows[0], match_counts) * num_sets
            + postings[posting_indices]
        )
        intersection_sizes = np.bincount(
            cell_indices, minlength=len(rows) * num_sets
        ).reshape(-1, num_sets)
        block = (
            sentence_counts
            * intersection_sizes
            / np.maximum(sizes + sizes[rows, None] - intersection_sizes, 1)
        )
        block[rows - rows[0], rows] -= sizes[rows] > 0
        return block

    rows_per_block = max(1, block_cells // num_sets)
    row_blocks = [
        np.arange(start, min(start + rows_per_block, num_sets))
        for start in range(0, num_sets, rows_per_block)
    ]
    cached_blocks = [compute_weights(rows) for rows in row_blocks[:max_cached_blocks]]
    return lambda values: np.concatenate(
        [
            block @ values
            for block in chain(
                cached_blocks, map(compute_weights, row_blocks[max_cached_blocks:])
            )
        ]
    )


def compute_textrank(
    token_texts: Sequence[str],
    block_cells: int = BLOCK_CELLS,
    max_cached_blocks: int = HELD_BLOCKS,
) -> np.ndarray:
    """Compute TextRank scores (Mihalcea and Tarau, 2004) for one article's sentences, with Jaccard edge weights.

    Sentences with the same token set always get the same score, so each distinct set is computed once.
    """
    if not len(token_texts):
        return np.zeros(0)
    groups: dict[frozenset[str], int] = {}
    group_ids = [
        groups.setdefault(frozenset(text.split()), len(groups)) for text in token_texts
    ]
    apply_similarity = _build_similarity_operator(
        list(groups), np.bincount(group_ids), block_cells, max_cached_blocks
    )
    scores = np.ones(len(groups))
    degrees = apply_similarity(scores)
    scale = np.divide(DAMPING, degrees, out=np.zeros_like(degrees), where=degrees > 0)
    for _ in range(ITERATIONS):
        scores = (1 - DAMPING) + apply_similarity(scores * scale)
    return scores[group_ids]


@F.pandas_udf(ArrayType(DOUBLE))
def _textrank_udf(articles: pd.Series) -> pd.Series:
    return pd.Series(
        [compute_textrank(token_texts) for token_texts in articles], dtype=object
    )


def rank_sentences(
    articles: DataFrame, keys: list[str], min_words: int = SUMMARY_MIN_WORDS
) -> DataFrame:
    """Return one row per sentence of each ``body``, with its centrality ``score``.

    ``selected`` flags the top sentences until their total first exceeds ``min_words``, giving an extractive summary that
    doesn't assume the main point comes first. The similarity graph is local to a task and is never shuffled.
    """
    sentence_arrays = articles.select(
        *keys,
        F.coalesce(sentences(normalize_whitespace("body")), F.array()).alias("sentence")
    )
    scored = sentence_arrays.withColumn(
        "score", _textrank_udf(F.transform("sentence", token_text))
    )
    sentence_rows = scored.select(
        *keys,
        F.posexplode(F.arrays_zip("sentence", "score")).alias("sentence_idx", "ranked")
    )
    higher_ranked_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("score"), "sentence_idx")
        .rowsBetween(*PRECEDING_ROWS)
    )
    words_before = F.coalesce(
        F.sum(word_count("sentence")).over(higher_ranked_window), F.lit(0)
    )
    return sentence_rows.select(*keys, "sentence_idx", "ranked.*").withColumn(
        "selected", words_before <= min_words
    )


def suggest_boilerplate(
    raw_articles: DataFrame, min_urls: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Return candidates for removal: sentences that remain after cleaning and recur across many of a site's URLs."""
    bodies = raw_articles.where(F.col("raw_body").isNotNull())
    site_sizes = bodies.groupBy("host").agg(F.count_distinct("url").alias("site_urls"))
    sentence = F.explode(
        F.array_distinct(sentences(normalize_whitespace(clean("raw_body"))))
    )
    repeated = (
        bodies.select("host", "url", sentence.alias("sentence"))
        .groupBy("host", "sentence")
        .agg(F.count_distinct("url").alias("urls"))
        .where(F.col("urls") >= min_urls)
    )
    return (
        skew_safe_join(repeated, site_sizes, ["host"], spread_by=["sentence"])
        .select(
            "host",
            "sentence",
            "urls",
            (F.col("urls") / F.col("site_urls")).alias("share"),
        )
        .where(F.col("share") >= min_share)
    )
