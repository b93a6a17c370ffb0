"""Streaming jobs that monitor the crawler's fetch delays and host outages.

Spark's keyed state would shuffle all rows for a hot URL or host to a single task. To avoid that skew, these jobs
store their history in a narrow table and read only the day partitions that each micro-batch can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrisk.functions.dates import add_duration, to_micros, time_bucket, utc_day
from newsrisk.operators.crawl_reports import (
    MIN_OUTAGE_FAILURES,
    OUTAGE_GAP,
    sessionize_failures,
    is_failure,
)
from newsrisk.operators.extract import is_http_ok
from newsrisk.operators.groups import (
    PRECEDING_ROWS,
    TIME_BLOCK,
    first_row_per_key,
    skew_safe_join,
    with_running_aggregates,
)
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import VersionedTable
from newsrisk.streaming.history import DailyHistory, collect_distinct_days
from newsrisk.streaming.runner import AVAILABLE_NOW, Trigger, start

FETCH_DEADLINE = timedelta(hours=1)

_TIMELINE_SCHEMA = "url string, at long, batch_id long, row_idx long, fetch_id long"
_FAILURES_SCHEMA = "host string, url string, fetched_at timestamp, fetch_id long"
_FAILURE_SESSIONS_SCHEMA = (
    "host string, started_at timestamp, ended_at timestamp, failures long, urls long"
)


def _explode_days(
    start_time: Column | str, end_time: Column | str, padding: timedelta = timedelta()
) -> Column:
    """Generate one row per UTC ``day`` from ``start_time - padding`` to ``end_time + padding``, inclusive."""
    return F.explode(
        F.sequence(
            utc_day(add_duration(start_time, -padding)),
            utc_day(add_duration(end_time, padding)),
        )
    ).alias("day")


def _time_bucket(width: timedelta) -> Column:
    return time_bucket(F.timestamp_micros("at"), width)


def _filter_nearby_history(
    batch_df: DataFrame, history: DailyHistory, tolerance: timedelta
) -> DataFrame:
    """Return a superset of the history rows within ``tolerance`` of a micro-batch row with the same URL."""
    event_time = F.timestamp_micros("at")
    days = collect_distinct_days(
        batch_df.select(_explode_days(event_time, event_time, tolerance))
    )
    previous_key, current_key, next_key = (
        F.xxhash64("url", _time_bucket(tolerance) + offset) for offset in (-1, 0, 1)
    )
    affected_keys = batch_df.select(
        F.explode(F.array(previous_key, current_key, next_key)).alias("slot")
    ).distinct()
    keyed_history = history.read(days).withColumn("slot", current_key)
    return skew_safe_join(
        keyed_history, affected_keys, ["slot"], [*ROW_KEY, "fetch_id"], how="inner"
    ).drop("slot")


def _compute_fetch_delays(timeline: DataFrame, deadline: timedelta) -> DataFrame:
    """Match each listing to the next response for its URL (a forward as-of join).

    A running aggregate in reverse time order avoids generating every listing-response pair.
    """
    url_timestamps = timeline.groupBy("url", "at").agg(
        F.min("fetch_id").alias("fetch_id")
    )
    response = F.when(F.col("fetch_id").isNotNull(), F.struct("at", "fetch_id"))
    with_later_response = with_running_aggregates(
        url_timestamps,
        ["url"],
        -_time_bucket(TIME_BLOCK),
        [F.desc("at")],
        later=(F.min, response),
    )
    next_responses = with_later_response.select(
        "url", "at", F.coalesce(response, "later").alias("answer")
    )
    delay_micros = F.col("answer.at") - F.col("at")
    is_on_time = F.coalesce(delay_micros <= to_micros(deadline), F.lit(False))
    return skew_safe_join(
        timeline.filter(F.col("fetch_id").isNull()),
        next_responses,
        ["url", "at"],
        ROW_KEY,
    ).select(
        *ROW_KEY,
        F.when(is_on_time, F.col("answer.fetch_id")).alias("fetch_id"),
        F.when(is_on_time, delay_micros / 1e6).alias("delay_s"),
        (~is_on_time).alias("overdue"),
    )


def delay_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the output table of ``start_fetch_delays``.

    Each link has its matched ``fetch_id`` and ``delay_s``, or is marked ``overdue`` if it has no match yet.
    """
    best_match_first = ["overdue", "delay_s", "fetch_id"]
    return VersionedTable(
        spark,
        f"{output_path}/delays",
        lambda df: first_row_per_key(df, ROW_KEY, best_match_first),
    )


def start_fetch_delays(
    links: DataFrame,
    responses: DataFrame,
    output_path: str,
    deadline: timedelta = FETCH_DEADLINE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Find each link's first HTTP 200 response within ``deadline`` of its listing. Late data can only improve a match."""
    spark = links.sparkSession
    history = DailyHistory(spark, f"{output_path}/history", _TIMELINE_SCHEMA)
    table = delay_table(spark, output_path)
    listings = links.select("url", F.unix_micros("listed_at").alias("at"), *ROW_KEY)
    ok_responses = responses.filter(is_http_ok()).select(
        "url", F.unix_micros("fetched_at").alias("at"), "fetch_id"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_events = materialize(batch_df.distinct(), "delivery")
        history.add(new_events.withColumn("day", utc_day(F.timestamp_micros("at"))))
        nearby_events = materialize(
            _filter_nearby_history(new_events, history, deadline), "nearby"
        )
        table.upsert(_compute_fetch_delays(nearby_events, deadline))

    return start(
        listings.unionByName(ok_responses, allowMissingColumns=True),
        process_batch,
        output_path,
        trigger,
    )


def _failure_session_history(spark: SparkSession, output_path: str) -> DailyHistory:
    """Return the history of failure sessions found by each micro-batch, stored in every day partition they span."""
    return DailyHistory(spark, f"{output_path}/spells", _FAILURE_SESSIONS_SCHEMA)


def read_outages(
    spark: SparkSession, output_path: str, min_failures: int = MIN_OUTAGE_FAILURES
) -> DataFrame:
    """Return the failure sessions from ``start_host_outages`` with at least ``min_failures`` failures.

    Sessions only grow, so a session contained in another is a superseded version and is dropped.
    """
    sessions = (
        _failure_session_history(spark, output_path)
        .read()
        .drop("day")
        .filter(F.col("failures") >= min_failures)
        .distinct()
    )
    host_window = Window.partitionBy("host").orderBy(
        "started_at", F.desc("ended_at"), F.desc("failures")
    )
    is_superseded = F.max("ended_at").over(
        host_window.rowsBetween(*PRECEDING_ROWS)
    ) >= F.col("ended_at")
    return (
        sessions.withColumn("covered", is_superseded)
        .filter("covered IS NOT TRUE")
        .drop("covered")
    )


def _find_affected_days(
    new_failures: DataFrame, session_history: DailyHistory, session_gap: timedelta
) -> DataFrame:
    """Return each host's days within ``session_gap`` of a new failure, plus all days of sessions overlapping them."""
    nearby_days = new_failures.select(
        "host", _explode_days("fetched_at", "fetched_at", session_gap)
    ).distinct()
    overlapping_sessions = session_history.read(
        collect_distinct_days(nearby_days)
    ).join(nearby_days, ["host", "day"], "left_semi")
    return nearby_days.union(
        overlapping_sessions.select("host", _explode_days("started_at", "ended_at"))
    ).distinct()


def start_host_outages(
    responses: DataFrame,
    output_path: str,
    session_gap: timedelta = OUTAGE_GAP,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Sessionize failures per host. Short sessions are stored too, since late data may extend or merge them."""
    spark = responses.sparkSession
    history = DailyHistory(spark, f"{output_path}/history", _FAILURES_SCHEMA)
    session_history = _failure_session_history(spark, output_path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_failures = materialize(batch_df, "delivery")
        history.add(new_failures.withColumn("day", utc_day("fetched_at")))
        affected_days = materialize(
            _find_affected_days(new_failures, session_history, session_gap),
            "affected-days",
        )
        failures = skew_safe_join(
            history.read(collect_distinct_days(affected_days)),
            affected_days,
            ["host", "day"],
            ["fetch_id"],
            how="inner",
        )
        session_history.add(
            sessionize_failures(failures.distinct(), session_gap).select(
                "*", _explode_days("started_at", "ended_at")
            )
        )

    failed_responses = responses.filter(is_failure()).select(
        "host", "url", "fetched_at", "fetch_id"
    )
    return start(failed_responses, process_batch, output_path, trigger)
