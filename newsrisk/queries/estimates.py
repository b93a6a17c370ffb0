"""Approximate log statistics for sizing timeouts, crawls and budgets."""

from pyspark.sql import DataFrame, SparkSession

from newsrisk.operators import sketches
from newsrisk.sources.folders import new_scratch_path
from newsrisk.sources.tables import VersionedTable, read_table, read_tables


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per site and per model task."""
    return sketches.compute_latency_quantiles(
        *read_tables(spark, data_dir, "fetch_log", "model_calls")
    )


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Upsert weekly URL sketches and use them to estimate each site's weekly and overall distinct URL counts."""
    output_dir = output_path or new_scratch_path(spark, "distinct-urls")
    sketch_table = VersionedTable(
        spark, f"{output_dir}/sketches", sketches.merge_url_sketches
    )
    sketch_table.upsert(
        sketches.build_weekly_url_sketches(read_table(spark, data_dir, "fetch_log"))
    )
    return sketches.estimate_distinct_urls(sketch_table.read())


def approx_frequent_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently repeated model inputs, such as paywall notices."""
    return sketches.find_frequent_inputs(read_table(spark, data_dir, "model_calls"))
