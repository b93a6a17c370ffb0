"""Mine collocations: phrases whose parts occur together far more often than apart.

Counts come from ``phrase_counts``. Every subphrase of a frequent phrase is also frequent, so scoring and ranking
need only self-joins on that table and never rescan the documents.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.phrase_counts import SHARD_BYTES, count_phrases
from newsrisk.operators.groups import top_n_per_key, skew_safe_join
from newsrisk.sources.folders import materialize

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate phrase thresholds, the subsumption threshold and the per-language result limit."""

    max_words: int = 4
    min_count: int = 30
    subsuming_percent: int = 80
    per_language: int = 2_000


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the top-scoring multi-word phrases for each ``lang`` in ``docs``, with a 1-based ``rank``.

    ``a`` is the count of the ``phrase``, and ``n`` is the language's total word count. ``score`` is the minimum Dice
    coefficient over all two-way splits, in integer millionths; ``l`` and ``r`` are the counts of that split's left and
    right parts. A phrase is dropped if a longer one accounts for at least ``subsuming_percent`` of its occurrences.

    Tied splits resolve to the first, and tied scores rank by descending ``a``, then by phrase in byte order. Null,
    empty and long texts, null languages, duplicate rows and extra columns are handled as in ``count_phrases``.
    Languages with no frequent phrases produce no rows, and empty input produces empty output.
    """
    counts = materialize(
        count_phrases(docs, config.max_words, config.min_count, shard_bytes),
        "phrase-counts",
    )
    candidates = counts.filter(F.col("length") >= 2).withColumnRenamed("count", "a")
    scored = _with_weakest_split(_drop_subsumed_phrases(candidates, config), counts)

    # Use a salted top-N in two similarly sized stages, so the largest language is not sorted in a single task.
    num_buckets = math.isqrt(counts.count() // config.per_language) + 1
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    salted = scored.withColumn(
        "group", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
    )
    top_per_bucket = top_n_per_key(
        salted, ["lang", "group"], order_by, config.per_language, "rank"
    )
    top_phrases = top_n_per_key(
        top_per_bucket, ["lang"], order_by, config.per_language, "rank"
    )

    totals = counts.filter(F.col("length") == 0).select(
        "lang", F.col("count").alias("n")
    )
    return top_phrases.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _part(start: Column | int, length: Column | int) -> Column:
    """Return the subphrase of ``length`` words at the 1-based position ``start``."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _to_decimal(count: str) -> Column:
    """Cast a count column to decimal to avoid 64-bit overflow in multiplication."""
    return F.col(count).cast("decimal(20,0)")


def _drop_subsumed_phrases(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    length = F.col("length")
    subphrases = (
        candidates.filter(length > 2)
        .withColumn("words", F.explode(F.sequence(F.lit(2), length - 1)))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), length - F.col("words") + 1))
        )
        .groupBy("lang", _part(F.col("start"), F.col("words")).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    not_subsumed = F.col("longer").isNull() | (
        100 * _to_decimal("longer") < config.subsuming_percent * _to_decimal("a")
    )
    return (
        candidates.join(subphrases, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _with_weakest_split(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    parts = F.posexplode(
        F.array(_part(1, split_pos), _part(split_pos + 1, F.col("length") - split_pos))
    ).alias("side", "part")
    part_counts = counts.select("lang", F.col("phrase").alias("part"), "count")
    left_count, right_count = (
        F.max(F.when(F.col("side") == side, F.col("count"))) for side in (0, 1)
    )
    score = F.call_function(
        "div", 2 * MAX_SCORE * _to_decimal("a"), _to_decimal("l") + _to_decimal("r")
    )
    return (
        skew_safe_join(
            splits.select("lang", "phrase", "a", "cut", parts),
            part_counts,
            ["lang", "part"],
            ["phrase"],
            "inner",
        )
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(left_count.alias("l"), right_count.alias("r"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
