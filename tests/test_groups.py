"""Skew-safe operators match their plain Spark equivalents and spread a hot key across partitions."""

import random
import time
from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from newsrisk.operators import groups
from newsrisk.operators.classify import classify
from newsrisk.operators.crawl_reports import resolve_redirects
from newsrisk.operators.terms import TermDictionary
from newsrisk.schemas import FETCH_LOG_SCHEMA, LEXICON_SCHEMA
from newsrisk.sources.folders import materialize
from tests.helpers import time_at, make_df, get_physical_plan, settings, collect_tuples
from tests.made_up import response


@pytest.fixture
def skewed(spark):
    """3,000 rows, half of them with key 0 and some with a null key."""
    return spark.range(3_000).withColumn(
        "key", F.expr("CASE WHEN id < 1500 THEN 0 WHEN id < 2990 THEN id DIV 3 END")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(800).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    expected_df = skewed.join(lookup_df, "key", how).select("id", "key", "value")
    assert collect_tuples(
        groups.skew_safe_join(skewed, lookup_df, ["key"], ["id"], how)
    ) == collect_tuples(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, no_broadcast):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = groups.skew_safe_join(
            skewed, spark.range(10).toDF("key"), ["key"], ["id"]
        )
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 3_000 / 6


def test_prefilter_applies_only_to_few_keys_and_many_rows(spark):
    df = materialize(spark.range(100_000), "rows")
    keys_df = spark.range(3)
    assert groups.prefilter_by_keys(df, keys_df).count() == 100_000
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert groups.prefilter_by_keys(df, keys_df).count() == 3
        assert groups.prefilter_by_keys(df, spark.range(50_000)).count() == 100_000


def test_top_n_per_key_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(groups.top_n_per_key(skewed, ["key"], ["id"], 3, "rank"))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_running_aggregates_match_window_aggregates(skewed):
    value = F.when(F.col("id") % 7 > 4, F.hash("id").cast("long"))
    aggregates = {
        "total": (F.sum, value),
        "least": (F.min, value),
        "most": (F.max, value),
    }
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            name: agg_func(value).over(preceding_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    actual_df = groups.with_running_aggregates(
        skewed, ["key"], F.floor(F.col("id") / 4), ["id"], **aggregates
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


def test_new_session_starts_exactly_at_gap_threshold(spark):
    minutes = sorted(random.Random(1).choices(range(0, 3_000, 10), k=120))
    session_starts = minutes[:1]
    for prev_minute, minute in zip(minutes, minutes[1:]):
        session_starts.append(
            minute if minute - prev_minute >= 60 else session_starts[-1]
        )
    df = make_df(
        spark,
        "key int, time timestamp",
        [(1, time_at(minutes=minute)) for minute in minutes],
    )
    sessions_df = groups.with_session_start(
        df, ["key"], "time", timedelta(hours=1), ["time"]
    )
    assert collect_tuples(sessions_df, "time", "started_at") == [
        (time_at(minutes=m), time_at(minutes=s))
        for m, s in zip(minutes, session_starts)
    ]


@pytest.mark.parametrize(
    ("share", "count"), [("0", 0), ("1/7", 429), ("3/4", 2_250), ("1", 3_000)]
)
def test_top_fraction_is_exact_across_partitions(spark, skewed, share, count):
    order_by = [F.desc("key"), "id"]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        flagged_df = groups.flag_top_fraction(
            skewed, order_by, Fraction(share), "first"
        )
    assert collect_tuples(flagged_df.filter("first"), "id") == collect_tuples(
        skewed.orderBy(*order_by).limit(count), "id"
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_dictionary_finds_overlapping_hits_with_and_without_broadcast(
    spark, no_broadcast, max_broadcast_bytes
):
    dictionary = TermDictionary(
        make_df(spark, "term string", [("A a",), ("a",), ("a",), ("b-c d",), ("?",)]),
        max_broadcast_bytes,
    )
    texts_df = make_df(
        spark, "id int, text string", [(1, "a. A, a"), (2, "x bc d bc"), (3, None)]
    )
    hits_df = dictionary.hits(texts_df, ["id"], "text")
    assert ("BroadcastHashJoin" in get_physical_plan(hits_df)) == bool(
        max_broadcast_bytes
    )
    assert collect_tuples(hits_df, "id", "position", "entry.term") == [
        *[(1, 0, "a"), (1, 0, "a a"), (1, 1, "a"), (1, 1, "a a"), (1, 2, "a")],
        *[(2, 0, None), (2, 1, "bc d"), (3, None, None)],
    ]


def test_classifies_large_text_with_many_hits_in_linear_time(spark):
    texts_df = spark.range(1).withColumn(
        "summary", F.repeat(F.lit("port "), F.col("id").cast("int") + 400_000)
    )
    start_time = time.perf_counter()
    classified_df = classify(
        texts_df,
        ["id"],
        make_df(spark, LEXICON_SCHEMA, [("port", "category", "Transport", 1)]),
    )
    assert collect_tuples(classified_df, F.length("summary"), "score") == [
        (2_000_000, 400_000)
    ]
    assert time.perf_counter() - start_time < 60


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_positions_matches_window_functions(spark, skewed, no_broadcast, keys):
    ordered_window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    expected_columns = {
        "position": F.row_number().over(ordered_window) - 1,
        "size": F.count("*").over(Window.partitionBy(*keys)),
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_tuples(
            groups.with_positions(skewed, keys, [F.desc("id")])
        ) == collect_tuples(skewed.withColumns(expected_columns))


def test_resolves_long_redirect_chains_and_detects_loops(spark):
    redirects = {f"chain{n}": f"chain{n + 1}" for n in range(40)} | {
        f"ring{n}": f"ring{(n + 1) % 5}" for n in range(5)
    }
    redirects |= {"self": "self", "into-ring": "ring0"}
    fetch_log = [
        response(n, url, 301, redirect_to=target)
        for n, (url, target) in enumerate(redirects.items())
    ]
    resolved_df = resolve_redirects(
        make_df(spark, FETCH_LOG_SCHEMA, [*fetch_log, response(100, "chain40", 404)])
    )
    expected_chain_rows = [
        (f"chain{n}", "resolved", "chain40", 40 - n, 404) for n in range(40)
    ]
    assert collect_tuples(resolved_df) == sorted(
        expected_chain_rows
        + [(url, "loop", None, None, None) for url in redirects if "chain" not in url]
    )
