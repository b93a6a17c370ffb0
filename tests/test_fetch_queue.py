"""Tests for the persistent URL fetch queue, using simulated sites, outages and time."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from newsrisk.operators.fetch import RecordedCrawl, compute_link_outcomes
from newsrisk.operators.host_turns import LiveResponses, RecordedResponses, RetryPolicy
from newsrisk.plans.fetch_queue import NEW_ENTRIES_SCHEMA, FetchQueue
from newsrisk.queries.crawl_sql import SCHEDULE_HOST_RETRIES
from newsrisk.schemas import LINKS_SCHEMA
from newsrisk.sources.tables import read_table
from tests.helpers import assert_same_rows, time_at, make_df, run_sql, collect_tuples
from tests.made_up import page, response
from tests.odd_tables import write_tables
from tests.stand_ins import FakeSites

COLUMNS = ["host", "url", "attempt", "due_at", "tried_at", "fetch_id", "status"]
NO_DELAY_POLICY = RetryPolicy(pause=timedelta(0))


@pytest.fixture
def outage(tmp_path) -> str:
    """Write a fetch log with hourly responses for seven URLs on a host that is down for the first five hours."""
    hour_url_pairs = [(hour, n) for hour in range(12) for n in range(7)]
    log_rows = [
        response(60 * hour + n, f"u{n}", 503 if hour < 5 else 200)
        for hour, n in hour_url_pairs
    ]
    return write_tables(
        tmp_path,
        {
            "fetch_log": [
                *log_rows,
                *log_rows[:9],
                response(999, "u0", 403, host="b.example"),
            ]
        },
    )


def create_populated_queue(
    spark, data_dir: str, queue_path
) -> tuple[FetchQueue, RecordedResponses]:
    log_df = read_table(spark, data_dir, "fetch_log")
    queue = FetchQueue(spark, str(queue_path))
    queue.add(log_df.withColumnRenamed("fetched_at", "due_at"))
    return queue, RecordedResponses(log_df)


def test_host_backoff_avoids_exhausting_retries_during_outage(spark, outage, tmp_path):
    def drain_queue(queue_name: str, policy: RetryPolicy) -> tuple[int, list]:
        queue, source = create_populated_queue(spark, outage, tmp_path / queue_name)
        failure_count = (
            queue.work_off(source, policy)
            .filter("failed AND host = 'a.example'")
            .count()
        )
        assert queue.waiting().isEmpty()
        return failure_count, collect_tuples(
            queue.given_up.read(), "host", "attempts", "status"
        )

    assert drain_queue("paused", RetryPolicy()) == (3, [("b.example", 3, 403)])
    assert drain_queue("eager", NO_DELAY_POLICY) == (
        21,
        [*[("a.example", 3, 503)] * 7, ("b.example", 3, 403)],
    )


def test_small_batch_size_and_look_ahead_produce_same_attempts(spark, outage, tmp_path):
    queue, source = create_populated_queue(spark, outage, tmp_path / "queue")
    attempts_df = queue.work_off(
        RecordedResponses(source.log, look_ahead=2, urls_per_turn=4)
    )
    assert_same_rows(
        attempts_df.select(*COLUMNS), run_sql(SCHEDULE_HOST_RETRIES, outage)
    )
    assert len(queue.tries.versions.current()) == 3


@pytest.mark.parametrize("unwritten", ["queue", "hosts", "given_up"])
def test_resumes_after_interrupted_commit(
    spark, outage, tmp_path, monkeypatch, unwritten
):
    def interrupt(*_):
        raise KeyboardInterrupt

    queue, source = create_populated_queue(spark, outage, tmp_path / "queue")
    monkeypatch.setattr(getattr(queue, unwritten).versions, "add", interrupt)
    with pytest.raises(KeyboardInterrupt):
        queue.work_off(source, until=time_at(hours=3))
    assert queue.tries.read().count() == 3

    resumed_queue, source = create_populated_queue(spark, outage, tmp_path / "queue")
    assert_same_rows(
        resumed_queue.work_off(source).select(*COLUMNS),
        run_sql(SCHEDULE_HOST_RETRIES, outage),
    )


def test_live_runs_fetch_only_due_urls_and_produce_replayable_log(
    spark, notes, tmp_path
):
    def run_at(hours: int, scripted_response: tuple | None) -> int:
        sites = FakeSites(
            notes,
            {
                "a": [scripted_response],
                "b": [scripted_response],
                "c": [(200, page("C", "text"))],
            },
        )
        source = LiveResponses(
            sites, clock=partial(float, time_at(hours=hours).timestamp())
        )
        queue.work_off(source, RetryPolicy(failures_to_pause=1))
        return len(notes.of("get"))

    queue = FetchQueue(spark, str(tmp_path / "queue"))
    queue.add(
        make_df(
            spark,
            NEW_ENTRIES_SCHEMA,
            [
                ("x", "a", time_at()),
                ("x", "b", time_at()),
                ("y", "c", time_at()),
                (None, "d", time_at()),
            ],
        )
    )
    assert run_at(0, None) == run_at(5, None) == 2
    assert collect_tuples(queue.hosts.read(), "host", "paused_until") == [
        ("x", time_at(hours=6)),
        ("y", None),
    ]
    assert run_at(7, (200, page("Back", "text"))) == 4

    links_df = make_df(
        spark, LINKS_SCHEMA, [(1, n, url) for n, url in enumerate("abc")]
    )
    outcomes_df = compute_link_outcomes(links_df, RecordedCrawl(queue.fetch_log()))
    assert collect_tuples(outcomes_df, "url", "attempts", "reject_reason") == [
        ("a", 2, None),
        ("b", 1, None),
        ("c", 1, None),
    ]


def test_url_missing_from_log_is_dead_lettered(spark, outage, tmp_path):
    queue, source = create_populated_queue(spark, outage, tmp_path / "queue")
    queue.work_off(RecordedResponses(source.log.filter(F.col("host") == "a.example")))
    assert collect_tuples(queue.given_up.read(), "host", "status", "error") == [
        ("b.example", None, "not recorded")
    ]
