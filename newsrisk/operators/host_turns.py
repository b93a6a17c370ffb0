"""Fetch each host's due URLs in order, with delayed retries and a per-host circuit breaker.

A host's circuit breaker state depends on all its earlier attempts, so those run sequentially. Hosts are independent
and run in parallel. A turn is one pass over a bounded part of a host's queue. Within tasks, times are in microseconds.
"""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from heapq import heappop, heappush
from itertools import batched, chain, groupby
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from newsrisk.functions.dates import to_micros
from newsrisk.operators import outside
from newsrisk.operators.crawl_reports import (
    BLOCKING_STATUSES,
    MIN_OUTAGE_FAILURES,
    OUTAGE_GAP,
    SERVER_ERROR,
)
from newsrisk.operators.groups import (
    top_n_per_key,
    skew_safe_join,
    get_shuffle_partitions,
)
from newsrisk.operators.live_crawl import try_fetch
from newsrisk.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from newsrisk.sources.clients import HttpTransport, Transport

ENTRY_KEY = ["host", "url"]

# One row per attempt. The last five columns hold the state of the URL and its host after the attempt.
ATTEMPTS_SCHEMA = build_schema(
    host=STRING,
    url=STRING,
    attempt=INT,
    due_at=TIMESTAMP,
    tried_at=TIMESTAMP,
    fetch_id=LONG,
    status=INT,
    error=STRING,
    elapsed_s=DOUBLE,
    html=STRING,
    failed=BOOLEAN,
    next_due_at=TIMESTAMP,
    host_tries=LONG,
    failures=INT,
    paused_until=TIMESTAMP,
)

_ATTEMPTS_PER_BATCH = 1_000


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for failed URLs and circuit breaker settings for pausing a host after consecutive failures."""

    max_tries: int = outside.MAX_ATTEMPTS
    retry_after: timedelta = timedelta(hours=1)
    failures_to_pause: int = MIN_OUTAGE_FAILURES
    pause: timedelta = OUTAGE_GAP


class FetchResult(NamedTuple):
    """The timestamp and response of a single fetch attempt."""

    tried_at: int
    fetch_id: int
    status: int | None
    error: str | None = None
    elapsed_s: float | None = None
    html: str | None = None


# Takes a URL, its earliest allowed attempt time and its ``prepared`` value. Returning None ends the host's turn.
Responder = Callable[[str, int, object], FetchResult | None]


class ResponseSource(Protocol):
    """Provides fetch responses. Each task runs ``threads`` hosts concurrently, each with up to ``urls_per_turn`` URLs."""

    threads: int
    urls_per_turn: int

    def prepare(self, entries: DataFrame) -> DataFrame:
        """Add the ``prepared`` column. No entry is attempted before its ``not_before`` time."""

    def open(self) -> Responder:
        """Return a responder. Called once per task."""


@dataclass(frozen=True)
class RecordedResponses:
    """Replays a fetch log without waiting. An attempt gets the URL's first response from that time on, or else its last.

    Only the next ``look_ahead`` responses of a URL are loaded per turn, however often it was fetched. An attempt that
    needs a later response ends the turn and is deferred to the next one.
    """

    log: DataFrame
    look_ahead: int = 256
    urls_per_turn: int = 100_000
    threads: int = 1

    def __post_init__(self) -> None:
        if self.look_ahead < 2:
            raise ValueError(
                "It takes two responses to tell the last one from those before it."
            )

    def prepare(self, entries: DataFrame) -> DataFrame:
        """See ``ResponseSource.prepare``."""
        fields = [
            F.unix_micros("fetched_at").alias("at"),
            "fetch_id",
            "status",
            "error",
            "elapsed_s",
        ]
        responses = self.log.select(
            *ENTRY_KEY, F.struct(*fields).alias("response")
        ).distinct()
        candidates = skew_safe_join(
            responses,
            entries.select(*ENTRY_KEY, "not_before"),
            ENTRY_KEY,
            ["response.fetch_id"],
            "inner",
        )
        upcoming = F.when(
            F.col("response.at") >= F.unix_micros("not_before"), F.col("response")
        )
        ranked = top_n_per_key(
            candidates,
            ENTRY_KEY,
            [upcoming.asc_nulls_last(), F.desc("response")],
            self.look_ahead,
            "rank",
        )
        grouped = ranked.where(upcoming.isNotNull() | (F.col("rank") == 1)).groupBy(
            *ENTRY_KEY
        )
        return entries.join(
            grouped.agg(F.sort_array(F.collect_list("response")).alias("prepared")),
            ENTRY_KEY,
            "left",
        )

    def open(self) -> Responder:
        """See ``ResponseSource.open``."""
        return self._respond

    def __getstate__(self) -> dict:
        """Exclude the log DataFrame from pickling; tasks only need the prepared responses."""
        return vars(self) | {"log": None}

    def _respond(
        self, url: str, tried_at: int, responses: list[dict] | None
    ) -> FetchResult | None:
        if not responses:
            return FetchResult(
                tried_at, outside.generate_log_ids(1)[0], None, "not recorded"
            )
        next_response = next(
            (response for response in responses if response["at"] >= tried_at), None
        )
        if next_response is None and len(responses) == self.look_ahead:
            return None
        return FetchResult(*(next_response or responses[-1]).values())._replace(
            tried_at=tried_at
        )


@dataclass(frozen=True)
class LiveResponses:
    """Sends the requests that are due according to ``clock``. The rest stay queued for a later run."""

    open_transport: Callable[[], Transport] = HttpTransport
    clock: Callable[[], float] = time.time
    urls_per_turn: int = 200
    threads: int = 16

    def prepare(self, entries: DataFrame) -> DataFrame:
        """See ``ResponseSource.prepare``."""
        return entries.withColumn("prepared", F.lit(True))

    def open(self) -> Responder:
        """See ``ResponseSource.open``."""
        transport = self.open_transport()

        def respond(url: str, not_before: int, _: object) -> FetchResult | None:
            if (now := round(self.clock() * 1e6)) < not_before:
                return None
            response, error = try_fetch(transport, url)
            return FetchResult(
                now,
                outside.generate_log_ids(1)[0],
                response.status,
                error,
                self.clock() - now / 1e6,
                response.html,
            )

        return respond


class _QueueEntry(NamedTuple):
    """A queued URL that sorts in attempt order. ``is_sentinel`` marks the first entry beyond the current turn."""

    due_at: int
    url: str
    attempts: int
    is_sentinel: bool
    prepared: object


class _HostState(NamedTuple):
    host: str
    host_tries: int
    failures: int
    paused_until: int | None


def get_due_entries(
    pending: DataFrame, host_states: DataFrame, limit: int
) -> DataFrame:
    """Return each host's next ``limit`` entries and a sentinel, with host state. Long queues are never shuffled in full."""
    next_entries = top_n_per_key(
        pending, ["host"], ["due_at", "url"], limit + 1, "rank"
    )
    with_state = next_entries.join(host_states, "host", "left").fillna(
        0, ["host_tries", "failures"]
    )
    scheduling_cols = {
        "is_sentinel": F.col("rank") > limit,
        "not_before": F.greatest("due_at", "paused_until"),
    }
    return with_state.withColumns(scheduling_cols).drop("rank")


def run_host_turns(
    entries: DataFrame,
    source: ResponseSource,
    policy: RetryPolicy,
    until: datetime | None,
) -> DataFrame:
    """Run one turn per host over ``get_due_entries`` output and return ``ATTEMPTS_SCHEMA`` rows up to ``until``.

    Retries that become due within a turn run as part of it, so the attempts do not depend on turn boundaries.
    """
    until_micros = until and round(until.timestamp() * 1e6)
    row_type = to_arrow_type(ATTEMPTS_SCHEMA)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        respond = source.open()

        def run_turn(turn: tuple[_HostState, list[_QueueEntry]]) -> list[tuple]:
            return list(_run_host_turn(*turn, respond, policy, until_micros))

        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rows_by_host = groupby(
            rows, lambda row: _HostState(*row[: len(_HostState._fields)])
        )
        turns = (
            (state, [_QueueEntry(*row[len(state) :]) for row in host_rows])
            for state, host_rows in rows_by_host
        )
        attempts = chain.from_iterable(
            outside.handle_in_lanes(enumerate(turns), run_turn, source.threads)
        )
        for chunk in batched(attempts, _ATTEMPTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    prepared = source.prepare(entries).withColumns(
        {name: F.unix_micros(name) for name in ("due_at", "paused_until")}
    )
    partitioned = prepared.select(
        *_HostState._fields, *_QueueEntry._fields
    ).repartition(get_shuffle_partitions(entries), "host")
    return partitioned.sortWithinPartitions("host", "due_at", "url").mapInArrow(
        process_partition, ATTEMPTS_SCHEMA
    )


def _run_host_turn(
    state: _HostState,
    queue: list[_QueueEntry],
    respond: Responder,
    policy: RetryPolicy,
    until_micros: int | None,
) -> Iterator:
    """Yield the attempts of one host's turn. The sorted ``queue`` is already a heap, and retries are pushed onto it."""
    host, host_attempts, failures, paused_until = state
    while queue and not (entry := heappop(queue)).is_sentinel:
        not_before = (
            entry.due_at if paused_until is None else max(entry.due_at, paused_until)
        )
        is_within_cutoff = until_micros is None or not_before <= until_micros
        if not (
            result := is_within_cutoff
            and respond(entry.url, not_before, entry.prepared)
        ):
            return
        failed = (
            result.status is None
            or result.status in BLOCKING_STATUSES
            or result.status >= SERVER_ERROR
        )
        attempt, next_due_at = entry.attempts + 1, None
        host_attempts = host_attempts + 1
        failures = failures + 1 if failed else 0
        if failed and failures >= policy.failures_to_pause:
            paused_until = result.tried_at + to_micros(policy.pause)
        if failed and attempt < policy.max_tries:
            next_due_at = result.tried_at + to_micros(policy.retry_after)
            heappush(queue, entry._replace(due_at=next_due_at, attempts=attempt))
        yield host, entry.url, attempt, entry.due_at, *result, failed, next_due_at, host_attempts, failures, paused_until
