"""Skew-resistant joins, per-key row selection and window operations.

Hot keys are common in news data: a live page is listed and fetched all day, a paywall notice is the body of many
articles, and a single location gets most of the reports.
"""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.functions.dates import to_micros, time_bucket
from newsrisk.sources.folders import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Use several salts per task so that a hot key is distributed evenly across tasks.
_SALTS_PER_TASK = 4

# Time-ordered scans are split into blocks of this duration.
TIME_BLOCK = timedelta(minutes=10)

# Window frame bounds for ``rowsBetween``.
PRECEDING_ROWS = (Window.unboundedPreceding, -1)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)

Columns = Sequence[Column | str]
Aggregate = Callable[[Column | str], Column]


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def fits_in_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a reference table is safe to broadcast, measuring its size if Spark's estimate is too large."""
    if is_broadcastable(table):
        return True
    return (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``keys`` with a semi join if ``keys`` is broadcastable and ``rows`` is not.

    This avoids shuffling an entire log for a small run. It is only an optimization: otherwise all rows are returned.
    """
    if is_broadcastable(keys) and not is_broadcastable(rows):
        return rows.join(keys, keys.columns, "left_semi")
    return rows


def skew_safe_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: list[str],
    spread_by: Columns,
    how: str = "left",
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup_table`` with one or a few rows per key.

    Spark broadcasts the lookup table if it is within the broadcast threshold. Otherwise ``rows`` is salted with a
    hash of ``spread_by``, and each lookup row is replicated only for the salts that occur with its key: once for a
    rare key, and at most once per salt for a hot key.
    """
    columns = [
        *rows.columns,
        *(name for name in lookup_table.columns if name not in on),
    ]
    if is_broadcastable(lookup_table):
        return rows.join(lookup_table, on, how).select(*columns)
    salted = rows.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(*spread_by),
            F.lit(_SALTS_PER_TASK * get_shuffle_partitions(rows)),
        ),
    )
    replicated = salted.select(*on, "_salt").distinct().join(lookup_table, on)
    return salted.join(replicated, [*on, "_salt"], how).select(*columns)


def join_reference_table(
    rows: DataFrame, table: DataFrame, on: list[str], spread_by: Columns
) -> DataFrame:
    """Left join a reference table, broadcasting it if it fits to avoid a shuffle, or else using ``skew_safe_join``."""
    return (
        rows.join(F.broadcast(table), on, "left")
        if fits_in_broadcast(table)
        else skew_safe_join(rows, table, on, spread_by)
    )


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: list[str],
    order: Columns,
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in rows.columns if name not in keys))
    selected = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_row")
    )
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def latest(rows: DataFrame, keys: list[str], order: Columns) -> DataFrame:
    """Return the last row per key by ``order``. With partial aggregation, each task shuffles one row per key."""
    return _select_row_per_key(F.max_by, rows, keys, order)


def first_row_per_key(rows: DataFrame, keys: list[str], order: Columns) -> DataFrame:
    """Return the first row per key by ``order``. With partial aggregation, each task shuffles one row per key."""
    return _select_row_per_key(F.min_by, rows, keys, order)


def top_n_per_key(
    rows: DataFrame, keys: list[str], order: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the rank limit within each task before the shuffle, so a hot key is never shuffled in full.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def majority_vote(
    rows: DataFrame, keys: list[str], value_col: str, tie_break: Column
) -> DataFrame:
    """Return the most frequent ``value_col`` per key as ``winner``, with its count as ``winner_votes``.

    ``votes`` counts the key's rows and ``choices`` its distinct values. Ties go to the lowest ``tie_break``.
    """
    vote_counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("_votes"))
    return vote_counts.groupBy(*keys).agg(
        F.sum("_votes").alias("votes"),
        F.count("*").alias("choices"),
        F.min_by(value_col, F.struct(-F.col("_votes"), tie_break)).alias("winner"),
        F.max("_votes").alias("winner_votes"),
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: list[str],
    block: Column,
    order: Columns,
    **agg_specs: tuple[Aggregate, Column],
) -> DataFrame:
    """Add, for each ``name=(aggregate, value)``, the aggregate over the key's preceding rows (null for the first).

    For ``F.sum``, ``F.min`` and ``F.max`` this is equivalent to a window over the whole key. To avoid skew, each block
    of a key is sorted in a separate task and seeded with one extra row that aggregates the preceding blocks.
    ``block`` must be non-decreasing along ``order``. ``rows`` is read twice.
    """
    with_values = rows.withColumns(
        {"_block": block, **{name: value for name, (_, value) in agg_specs.items()}}
    )
    aggregates = {name: aggregate(name) for name, (aggregate, _) in agg_specs.items()}

    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*PRECEDING_ROWS)
    )
    seed_rows = (
        with_values.groupBy(*keys, "_block")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                name: aggregate.over(preceding_blocks)
                for name, aggregate in aggregates.items()
            }
        )
    )
    preceding_in_block = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(*PRECEDING_ROWS)
    )
    return (
        with_values.withColumn("_is_row", F.lit(True))
        .unionByName(
            seed_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: aggregate.over(preceding_in_block)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_positions(rows: DataFrame, keys: list[str], order: Columns) -> DataFrame:
    """Add each row's zero-based ``position`` within its key by ``order``, and the key's row count as ``size``.

    Rows are range partitioned, so a hot key spans several partitions, each offset by the sizes of those before it.
    The sorted rows are materialized so that a retried task sees the same partitions. ``rows`` is read twice.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        rows.orderBy(*keys, *order).withColumns(id_columns), "ordered"
    )
    key_range = F.struct(*keys, "_range")
    range_window = Window.partitionBy(F.lit(0), *keys).orderBy("_range")
    range_stats = ordered.groupBy(*keys, "_range").agg(
        F.max("_number").alias("_last"), F.count("*").alias("_rows")
    )
    offsets = range_stats.select(
        key_range.alias("_key_range"),
        (F.sum("_rows").over(range_window) - 1 - F.col("_last")).alias("_shift"),
        F.sum("_rows").over(range_window.rowsBetween(*ALL_ROWS)).alias("size"),
    )
    position = (F.col("_number") + F.col("_shift")).alias("position")
    return ordered.join(offsets, key_range == F.col("_key_range")).select(
        *rows.columns, position, "size"
    )


def with_session_start(
    rows: DataFrame,
    keys: list[str],
    time_col: str,
    session_gap: timedelta,
    spread_by: Columns,
) -> DataFrame:
    """Sessionize rows per key and add the session's ``started_at``. A gap of ``session_gap`` or more ends a session.

    A session boundary cannot fall between rows in the same time bucket of length ``session_gap``, so only each
    bucket's first and last timestamps are sorted, never the rows themselves.
    """
    bucketed = rows.withColumn("_slot", time_bucket(time_col, session_gap))
    bucket_bounds = bucketed.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_slot")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(bucket_window))
    session_starts = bucket_bounds.withColumn(
        "_start",
        F.when(gap.isNull() | (gap >= to_micros(session_gap)), F.col("_first")),
    ).select(*keys, "_slot", F.max("_start").over(bucket_window).alias("started_at"))
    return skew_safe_join(bucketed, session_starts, [*keys, "_slot"], spread_by).drop(
        "_slot"
    )


def flag_top_fraction(
    rows: DataFrame, order: Columns, fraction: Fraction, flag_col: str
) -> DataFrame:
    """Flag exactly the first ``ceil(fraction * count)`` rows by ``order``, which must have no ties.

    Rows are sorted across many partitions, and the cutoff is computed from the partition sizes alone.
    """
    id_columns = {
        "_partition": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    ordered = materialize(rows.orderBy(*order).withColumns(id_columns), "ordered")
    partition_stats = sorted(
        ordered.groupBy("_partition").agg(F.min("_number"), F.count("*")).collect()
    )
    remaining = math.ceil(fraction * sum(size for _, _, size in partition_stats))
    cutoff = 0
    for _, first_id, size in partition_stats:
        if remaining > 0:
            cutoff = first_id + min(remaining, size)
        remaining -= size
    return ordered.withColumn(flag_col, F.col("_number") < cutoff).drop(*id_columns)
