"""Mix sources to target weights with exact word budgets.

Each document gets a pseudo-random sampling key from a hash. A source's documents are sorted by key, and words are
sampled in that order until the source's budget is reached, starting another epoch if the source is exhausted. The key
space is split into ranges that are sorted in separate tasks, each offset by the total of the preceding ranges, so
a large source is distributed as evenly as its keys. The implementation uses only native Spark expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.llm.corpus import (
    WORD_PATTERN,
    null_safe_join_key,
    unused_column_prefix,
    sanitize_text,
    split_words,
)
from newsrisk.operators.groups import (
    PRECEDING_ROWS,
    with_running_aggregates,
    get_shuffle_partitions,
)
from newsrisk.sources.folders import materialize

MAX_EPOCHS = 3
PLAN_COLUMNS = ("size", "source_size", "target", "taken")

_RANGES_PER_TASK = 8


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken``.

    The mix contains ``share`` of all words, allocated by ``weights`` (``source``, ``weight``). Each source is capped at
    ``max_epochs`` times its size, and any shortfall is reallocated to the others by weight. The words sampled from a
    source, including repeats, sum to its rounded target. The plan is deterministic for the same rows and ``seed``,
    regardless of partitioning. If ``keep_text`` is false, the text column is dropped and is read only once.

    Null or empty text has size 0, and long text is counted in full. A null source is treated as a regular source, and
    sources without a positive weight contribute nothing. Duplicate rows count as separate documents, any of which may
    be the truncated one; the same applies to rows with a null id. Other columns pass through, unless their names
    collide with the four added columns. Empty input returns an empty DataFrame.
    """
    prefix = unused_column_prefix(docs)
    keyed_df = _with_sampling_keys(docs, seed, prefix)
    keyed_df = (
        keyed_df if keep_text else materialize(keyed_df.drop("text"), "document-sizes")
    )
    plan_df = _with_plan_columns(keyed_df, weights, share, max_epochs, prefix)
    return plan_df.drop(*PLAN_COLUMNS).withColumnsRenamed(
        {prefix + name: name for name in PLAN_COLUMNS}
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix planned by ``plan_mix``: one row per document and zero-based ``epoch`` that samples from it.

    For each source, the copy that exhausts the budget is truncated after the last sampled word. Documents without
    words are dropped. Other columns pass through, except that an existing ``epoch`` is overwritten.
    """
    prefix = unused_column_prefix(docs)
    size = F.col(f"{prefix}size")
    sampled_words = F.col(f"{prefix}taken")
    epochs = F.when(
        sampled_words > 0,
        F.sequence(F.lit(0), (F.ceil(sampled_words / size) - 1).cast("int")),
    )
    remaining_words = sampled_words - F.col("epoch") * size
    return (
        _with_plan_columns(
            _with_sampling_keys(docs, seed, prefix), weights, share, max_epochs, prefix
        )
        .withColumn("epoch", F.explode(epochs))
        .withColumn(
            "text",
            F.when(
                remaining_words < size,
                _truncate_words(sanitize_text(), remaining_words),
            ).otherwise(F.col("text")),
        )
        .drop(*(prefix + name for name in PLAN_COLUMNS))
    )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted in code point order with nulls last."""
    sources_df = docs.select("source").distinct()
    indexed_df = _with_prefix_sums(
        sources_df, [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weight = F.get(F.lit(list(cycle)), (F.col("place") % len(cycle)).cast("int"))
    return indexed_df.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (``source``, ``source_size``) using non-iterative water-filling.

    Sources saturate in order of their cap per unit of weight. Assuming that all sources before a given one are
    saturated yields a candidate number of words per unit of weight for the rest; the largest candidate is the solution.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    positive_weights_df = (
        weights.filter(weight > 0)
        .groupBy(F.col("source").alias("weighted"))
        .agg(F.max(weight).alias("weight"))
    )
    sources_df = sizes.join(
        positive_weights_df, F.col("source").eqNullSafe(F.col("weighted")), "left"
    ).drop("weighted")
    cumulative_df = _with_prefix_sums(
        sources_df,
        [F.try_divide(cap, weight).asc_nulls_last(), "source"],
        full_words=cap,
        full_weight=weight,
    )
    total_words, total_weight = cumulative_df.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    candidate_rate = F.try_divide(
        share * (total_words or 0) - F.col("full_words"),
        F.lit(total_weight) - F.col("full_weight"),
    )
    words_per_weight = (
        cumulative_df.filter(weight.isNotNull()).agg(F.max(candidate_rate)).first()[0]
        or 0.0
    )
    target = F.least(
        cap.cast("double"), words_per_weight * F.coalesce(weight, F.lit(0))
    )
    return cumulative_df.select("source", "source_size", target.alias("target"))


def _with_sampling_keys(docs: DataFrame, seed: int, prefix: str) -> DataFrame:
    """Add the text-derived columns that planning needs, named with ``prefix``: sampling key, key range and size."""
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    range_bits = (_RANGES_PER_TASK * get_shuffle_partitions(docs)).bit_length()
    return docs.withColumns(
        {
            f"{prefix}key": key,
            f"{prefix}range": null_safe_join_key(
                docs, "source", F.shiftright(key, 64 - range_bits).alias("number")
            ),
            f"{prefix}size": F.size(split_words(sanitize_text())).cast("long"),
        }
    )


def _with_plan_columns(
    keyed_df: DataFrame, weights: DataFrame, share: float, max_epochs: int, prefix: str
) -> DataFrame:
    """Add the ``PLAN_COLUMNS``, named with ``prefix``, to the output of ``_with_sampling_keys``."""
    key, key_range, size, range_offset, source_size, target = (
        F.col(prefix + name)
        for name in ("key", "range", "size", "start", "source_size", "target")
    )
    range_sizes_df = materialize(
        keyed_df.groupBy(key_range.alias("range")).agg(F.sum(size).alias("size")),
        "range-sizes",
    )
    offsets_df = _compute_range_offsets(range_sizes_df, weights, share, max_epochs)

    preceding_docs_window = (
        Window.partitionBy(key_range)
        .orderBy(key, "doc_id")
        .rowsBetween(*PRECEDING_ROWS)
    )
    word_offset = range_offset + F.coalesce(
        F.sum(size).over(preceding_docs_window), F.lit(0)
    )
    budget = F.round(target).cast("long")
    partial_epoch_words = F.coalesce(F.try_mod(budget, source_size), F.lit(0))
    full_epochs = F.coalesce(
        F.round(F.try_divide(budget - partial_epoch_words, source_size)).cast("long"),
        F.lit(0),
    )
    sampled_words = full_epochs * size + F.least(
        size, F.greatest(partial_epoch_words - word_offset, F.lit(0))
    )
    return (
        keyed_df.join(
            offsets_df.toDF(*(prefix + name for name in offsets_df.columns)),
            f"{prefix}range",
        )
        .withColumn(f"{prefix}taken", sampled_words)
        .drop(key, key_range, range_offset)
    )


def _compute_range_offsets(
    range_sizes_df: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each key range's word offset within its source, along with the source's size and target."""
    source_sizes_df = range_sizes_df.groupBy("range.source").agg(
        F.sum("size").alias("source_size")
    )
    preceding_ranges_window = (
        Window.partitionBy("range.source")
        .orderBy("range.number")
        .rowsBetween(*PRECEDING_ROWS)
    )
    return (
        range_sizes_df.withColumn(
            "start", F.coalesce(F.sum("size").over(preceding_ranges_window), F.lit(0))
        )
        .join(
            compute_source_targets(source_sizes_df, weights, share, max_epochs),
            F.col("range.source").eqNullSafe(F.col("source")),
        )
        .select("range", "start", "source_size", "target")
    )


def _with_prefix_sums(
    df: DataFrame, order: list[Column | str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each value. The range partitions are materialized to be stable across retries."""
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()),
        "source-ranges",
    )
    aggregates = {name: (F.sum, value) for name, value in values.items()}
    return (
        with_running_aggregates(partitioned_df, [], F.col("part"), order, **aggregates)
        .fillna(0, list(values))
        .drop("part")
    )


def _truncate_words(text: Column, num_words: Column) -> Column:
    remainder = F.element_at(
        F.split(text, F.lit(WORD_PATTERN), (num_words + 1).cast("int")), -1
    )
    return F.left(text, F.length(text) - F.length(remainder))
