"""Shared utilities for the two stages that call external services: websites and the model."""

import math
import random
import secrets
import threading
import time
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from itertools import batched, chain
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsrisk.sources.folders import Folder, new_scratch_path
from newsrisk.sources.tables import VersionedTable, keep_all

MAX_ATTEMPTS = 3
RETRY_DELAY_RANGE_S = (1.0, 3.0)
# Roughly this many calls are repeated when a task fails.
REQUESTS_PER_TASK = 25_000

# Tasks emit responses in small batches, since a page may be far larger than its URL.
_RESPONSES_PER_BATCH = 256

Handler = Callable[[tuple], list[tuple]]
Step = Callable[[DataFrame], DataFrame]


class LaneConfig(NamedTuple):
    """Requests with equal values in ``columns`` form a lane and run sequentially, up to about ``limit`` per slice."""

    columns: list[str]
    limit: int


def random_pause() -> None:
    """Back off after an exception, with jitter so that tasks don't all retry at the same time."""
    time.sleep(random.uniform(*RETRY_DELAY_RANGE_S))


def no_delay() -> None:
    """Retry immediately, for sources that need no backoff."""


def generate_log_ids(count: int) -> range:
    """Return consecutive log ids for one request's attempts, from a random start so that tasks need no coordination."""
    first_id = secrets.randbelow(2**63 - count)
    return range(first_id, first_id + count)


def replace_surrogates(text: str | None) -> str | None:
    """Replace lone surrogates, which can occur in a truncated response and would fail the whole task."""
    return None if text is None else text.encode(errors="replace").decode()


class RateLimiter:
    """Context manager that admits a task's threads one at a time, at least ``interval_s`` apart."""

    def __init__(self, interval_s: float):
        self._interval_s = interval_s
        self._lock = threading.Lock()
        self._free_at = 0.0

    def __enter__(self) -> None:
        self._lock.acquire()
        if (wait_s := self._free_at - time.monotonic()) > 0:
            time.sleep(wait_s)

    def __exit__(self, *_: object) -> None:
        self._free_at = time.monotonic() + self._interval_s
        self._lock.release()


def handle_in_lanes(
    requests: Iterable[tuple[Hashable, tuple]], handler: Handler, num_threads: int
) -> Iterator[list[tuple]]:
    """Process ``(lane, request)`` pairs on a thread pool, with at most one request in flight per lane.

    Pending requests wait in their lane's queue without occupying a thread, so a busy lane doesn't block the others.
    """
    queues: dict[Hashable, deque[tuple]] = {}
    in_flight: dict[Future, Hashable] = {}
    with ThreadPoolExecutor(num_threads) as pool:

        def drain_to(max_in_flight: int) -> Iterator[list[tuple]]:
            while len(in_flight) > max_in_flight:
                for future in wait(in_flight, return_when=FIRST_COMPLETED).done:
                    lane = in_flight.pop(future)
                    if queues[lane]:
                        in_flight[pool.submit(handler, queues[lane].popleft())] = lane
                    else:
                        del queues[lane]
                    yield future.result()

        for lane, request in requests:
            if lane in queues:
                queues[lane].append(request)
            else:
                queues[lane], in_flight[pool.submit(handler, request)] = deque(), lane
                yield from drain_to(num_threads - 1)
        yield from drain_to(0)


def handle_rows(
    requests: DataFrame,
    open_handler: Callable[[], Handler],
    schema: StructType,
    num_threads: int,
    lanes: LaneConfig | None = None,
) -> DataFrame:
    """Apply a handler to each row and return its log rows. Each task opens one handler, shared by its threads."""
    get_lane = (
        itemgetter(*map(requests.columns.index, lanes.columns)) if lanes else None
    )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        handler = open_handler()
        rows = chain.from_iterable(
            batch.itertuples(index=False, name=None) for batch in batches
        )
        keyed_rows = (
            ((get_lane(row), row) for row in rows) if get_lane else enumerate(rows)
        )
        results = (
            handle_in_lanes(keyed_rows, handler, num_threads)
            if num_threads > 1
            else map(handler, rows)
        )
        for log_rows in batched(chain.from_iterable(results), _RESPONSES_PER_BATCH):
            yield pd.DataFrame(log_rows, columns=schema.names)

    return requests.mapInPandas(process_partition, schema)


def _iter_request_slices(
    requests: DataFrame,
    keys: list[str],
    slice_size: int,
    lanes: LaneConfig | None,
    prepare: Step,
) -> Iterator[DataFrame]:
    """Hash-partition requests into slices of about ``slice_size`` rows. Oversized lanes overflow into extra slices."""
    lane_cols, limit = lanes or LaneConfig([], slice_size)
    lane_sizes = requests.groupBy(*lane_cols).agg(F.count("*").alias("length"))
    total, max_lane_size = lane_sizes.agg(F.sum("length"), F.max("length")).first()
    min_slices = math.ceil((total or 0) / slice_size)
    num_slices = max(min_slices, math.ceil((max_lane_size or 0) / limit))
    requests = prepare(requests)
    if num_slices <= 1:
        yield requests
        return
    columns = requests.columns
    num_buckets = F.lit(min_slices)
    if num_slices > min_slices:
        # Safe to broadcast: fewer than slice_size / limit lanes can be this large, however many requests there are.
        requests = requests.join(
            F.broadcast(lane_sizes.where(F.col("length") > min_slices * limit)),
            lane_cols,
            "left",
        )
        num_buckets = F.greatest(num_buckets, F.ceil(F.col("length") / limit))
    sliced = requests.select(
        *columns, F.pmod(F.xxhash64(F.lit("slice"), *keys), num_buckets).alias("slice")
    )
    spark = requests.sparkSession
    path = new_scratch_path(requests.sparkSession, "requests")
    sliced.write.partitionBy("slice").parquet(path, compression="zstd")
    staged = spark.read.schema(sliced.schema).parquet(path)
    yield from (
        staged.where(F.col("slice") == slice_id).drop("slice")
        for slice_id in range(num_slices)
    )


def call_with_journal(
    requests: DataFrame,
    keys: list[str],
    call: Step,
    slice_size: int,
    journal_path: str | None,
    log_path: str | None = None,
    lanes: LaneConfig | None = None,
    prepare: Step = keep_all,
) -> DataFrame:
    """Eagerly run ``call`` on the requests, write its log rows to the table at ``journal_path`` and return that table.

    With lazy evaluation, every action would repeat calls that cost money or add load on a site, and that may return
    different results. Rows are committed slice by slice, and requests whose ``keys`` are already in the journal are
    skipped, so a long-running stage loses at most one slice when interrupted. Each row, whose first column is its id,
    is also appended exactly once to the persistent log at ``log_path``.

    ``prepare`` adds the columns that ``call`` needs and must preserve the key and lane columns. It is applied before
    slicing, so any table it joins is read once rather than once per slice.
    """
    spark = requests.sparkSession
    journal = VersionedTable(
        spark, journal_path or new_scratch_path(spark, "journal"), keep_all
    )
    if journal.exists():
        requests = requests.join(journal.read(), keys, "left_anti")
        if log_path:
            _sync_log_from_journal(journal.read(), log_path)
    for slice_df in _iter_request_slices(requests, keys, slice_size, lanes, prepare):
        new_rows = journal.upsert(call(slice_df))
        if log_path:
            new_rows.write.mode("append").parquet(log_path)
    return journal.read()


def _sync_log_from_journal(journal_df: DataFrame, log_path: str) -> None:
    """Backfill rows missing from the log because a run stopped between a slice's journal write and its log write."""
    spark = journal_df.sparkSession
    Folder(spark, log_path).create()
    log_df = spark.read.schema(journal_df.schema).parquet(log_path)
    journal_df.join(log_df, journal_df.columns[0], "left_anti").write.mode(
        "append"
    ).parquet(log_path)
