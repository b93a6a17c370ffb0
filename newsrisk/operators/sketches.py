"""Approximate log statistics, computed with sketches whose size is bounded regardless of data volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.dates import utc_week_start, explode_week_and_overall
from newsrisk.operators.extract import is_http_ok

QUANTILES = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
# 2**14 registers give a standard error of 0.8% using at most 16 KB.
HLL_LOG_REGISTERS = 14
# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 256


def compute_latency_quantiles(
    fetch_log: DataFrame, model_calls: DataFrame
) -> DataFrame:
    """Compute median and tail ``elapsed_s`` per host (stage "fetch") and per task (stage "model"), including failures."""

    def select_timings(
        log: DataFrame, stage: str, id_col: str, name_col: str
    ) -> DataFrame:
        deduplicated = (
            log.filter(F.col("elapsed_s").isNotNull())
            .select(id_col, name_col, "elapsed_s")
            .distinct()
        )
        return deduplicated.select(
            F.lit(stage).alias("stage"), F.col(name_col).alias("name"), "elapsed_s"
        )

    quantiles = F.percentile_approx(
        "elapsed_s", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        select_timings(fetch_log, "fetch", "fetch_id", "host")
        .union(select_timings(model_calls, "model", "call_id", "task"))
        .groupBy("stage", "name")
        .agg(
            F.count("*").alias("timed"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def build_weekly_url_sketches(fetch_log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of successfully fetched URLs per host and week. Duplicate rows have no effect."""
    by_host_week = fetch_log.filter(is_http_ok()).groupBy(
        "host", utc_week_start("fetched_at").alias("week")
    )
    return by_host_week.agg(
        F.hll_sketch_agg(F.xxhash64("url"), HLL_LOG_REGISTERS).alias("sketch")
    )


def merge_url_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches for the same host and week, such as those built from different parts of a log."""
    return sketches.groupBy("host", "week").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_urls(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs per host, weekly and overall, using only the weekly sketches."""
    by_host_period = sketches.withColumn(
        "period", explode_week_and_overall(F.col("week"))
    ).groupBy("host", "period")
    return by_host_period.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("urls")
    )


def find_frequent_inputs(
    calls: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every input with at least ``min_share`` of all calls, and none with less than ``min_share - tolerance``.

    A frequent-items sketch of size ``m`` has an error of at most 3.5 / m of all calls, here half the tolerance.
    """
    top_k = math.ceil(1 / (min_share - tolerance))
    sketch_size = F.lit(max(math.ceil(2 * 3.5 / tolerance), top_k))
    partial_sketches = calls.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("input_sha256"), sketch_size
        ).alias("sketch"),
        F.count("*").alias("calls"),
    )
    # Group by a constant so that an empty log yields no rows; combining zero sketches would raise an error.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("calls").alias("total_calls"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    estimates = merged.select(
        F.inline(top_items).alias("input_sha256", "calls"), "total_calls"
    )
    return estimates.filter(
        F.col("calls") >= (min_share - tolerance / 2) * F.col("total_calls")
    )
