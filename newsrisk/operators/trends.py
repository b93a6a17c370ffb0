"""Aggregations of disruption events by location and time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.functions.dates import add_duration, time_bucket, utc_day, utc_week_start
from newsrisk.functions.labels import (
    IMPACT_AREAS,
    OTHERS_CATEGORY,
    argmax_label,
    normalize_area,
    normalize_category,
)
from newsrisk.operators.groups import (
    TIME_BLOCK,
    top_n_per_key,
    skew_safe_join,
    with_running_aggregates,
    with_session_start,
)
from newsrisk.operators.places import normalize_locations
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import materialize


def standardize_events(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve ``country`` and ``place`` and normalize ``category`` and ``area`` for the reports in this module.

    Each column is null if the model output could not be resolved.
    """
    return normalize_locations(events, gazetteer).select(
        *ROW_KEY,
        "written_at",
        "url",
        "country",
        "place",
        normalize_category("category").alias("category"),
        normalize_area("supply_chain_impact").alias("area"),
    )


def _filter_disruptions(standardized: DataFrame) -> DataFrame:
    return standardized.filter(
        F.col("country").isNotNull() & (F.col("category") != OTHERS_CATEGORY)
    )


def rollup(standardized: DataFrame) -> DataFrame:
    """Count events and distinct URLs by country, category and area (``level`` 3), with subtotals down to level 0."""
    dimensions = ["country", "category", "area"]
    level = len(dimensions) - F.bit_count(F.grouping_id())
    return (
        standardized.fillna("Unknown", dimensions)
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            F.count("*").alias("events"),
            F.count_distinct("url").alias("urls"),
        )
        .fillna("All", dimensions)
        .select("level", *dimensions, "events", "urls")
    )


def get_top_locations(standardized: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` places by distinct URL count for each week and category."""
    weekly_counts = (
        _filter_disruptions(standardized)
        .groupBy(utc_week_start("written_at").alias("week"), "category", "place")
        .agg(F.count_distinct("url").alias("urls"))
    )
    ranked = top_n_per_key(
        weekly_counts,
        ["week", "category"],
        [F.desc("urls"), "place"],
        top_n,
        "place_rank",
    )
    return ranked.select("week", "category", "place_rank", "place", "urls")


def detect_spikes(
    standardized: DataFrame, days: int = 7, factor: int = 3, min_urls: int = 3
) -> DataFrame:
    """Count distinct URLs per country, category and day, and flag spikes.

    A ``spike`` has at least ``min_urls`` URLs and exceeds ``factor`` times the mean of the preceding ``days`` days.
    """
    daily = (
        _filter_disruptions(standardized)
        .groupBy("country", "category", utc_day("written_at").alias("day"))
        .agg(F.count_distinct("url").alias("urls"))
    )
    lookback_window = (
        Window.partitionBy("country", "category")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-days, -1)
    )
    urls = F.col("urls")
    prior_urls = F.coalesce(F.sum("urls").over(lookback_window), F.lit(0))
    return daily.withColumns(
        {
            "baseline": prior_urls / days,
            "spike": (urls >= min_urls) & (urls * days > prior_urls * factor),
        }
    )


def group_into_episodes(
    standardized: DataFrame, max_gap: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Sessionize reports by place and category, starting a new episode after any gap longer than ``max_gap``."""
    keys = ["place", "category"]
    reports = materialize(_filter_disruptions(standardized).drop("country"), "reports")
    episodes = (
        with_session_start(
            reports,
            keys,
            "written_at",
            max_gap + timedelta(microseconds=1),
            spread_by=ROW_KEY,
        )
        .groupBy(*keys, "started_at")
        .agg(
            F.max("written_at").alias("ended_at"),
            F.count("*").alias("events"),
            F.count_distinct("url").alias("urls"),
            F.array(
                *(F.count_if(F.col("area") == area) for area in IMPACT_AREAS)
            ).alias("by_area"),
        )
    )
    main_area = F.when(
        F.array_max("by_area") > 0, argmax_label("by_area", IMPACT_AREAS)
    )
    return episodes.withColumn("main_area", main_area).drop("by_area")


def knock_on_events(
    standardized: DataFrame,
    causes: tuple[str, ...] = ("Natural Disaster", "Labour"),
    effect: str = "Transport",
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """For each event in a ``causes`` category, count later ``effect`` events at the same place within ``horizon``.

    A self-join would be quadratic for places with many events. Instead, a running count is computed per place in
    reverse time order: ``followers`` is the number of effects after the event minus the number after its horizon.
    """
    is_cause = F.col("category").isin(*causes)
    is_effect = F.col("category") == effect
    candidates = standardized.filter(
        F.col("place").isNotNull() & (is_cause | is_effect)
    )
    reports = materialize(
        candidates.select(*ROW_KEY, "place", "category", "written_at"), "reports"
    )

    counts = reports.groupBy("place", "written_at").agg(
        F.count_if(is_effect).alias("effects"), F.bool_or(is_cause).alias("has_cause")
    )
    is_horizon_end = F.col("is_end")
    timeline = counts.withColumn(
        "is_end", F.explode(F.array_distinct(F.array(F.lit(False), "has_cause")))
    ).withColumns(
        {
            "at": F.when(is_horizon_end, add_duration("written_at", horizon)).otherwise(
                F.col("written_at")
            ),
            "effects": F.when(is_horizon_end, 0).otherwise(F.col("effects")),
        }
    )
    running_totals = with_running_aggregates(
        timeline,
        ["place"],
        -time_bucket("at", TIME_BLOCK),
        # The horizon end is inclusive, so end markers sort before effects with the same timestamp.
        [F.desc("at"), F.desc("is_end")],
        effects_after=(F.sum, F.col("effects")),
        next_effect_at=(F.min, F.when(F.col("effects") > 0, F.col("at"))),
    )
    effects_after = F.coalesce("effects_after", F.lit(0))
    effects_in_horizon = F.sum(
        F.when(is_horizon_end, -effects_after).otherwise(effects_after)
    )
    follow_on_counts = (
        running_totals.filter("has_cause")
        .groupBy("place", "written_at")
        .agg(
            effects_in_horizon.alias("followers"),
            F.min("next_effect_at").alias("next_at"),
        )
    )
    first_follower_at = F.when(F.col("followers") > 0, F.col("next_at"))
    return skew_safe_join(
        reports.filter(is_cause), follow_on_counts, ["place", "written_at"], ROW_KEY
    ).select(
        *ROW_KEY,
        "place",
        "category",
        "followers",
        first_follower_at.alias("first_follower_at"),
    )
