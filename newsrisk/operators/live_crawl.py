"""Fetch pages from live sites."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsrisk.functions.markup import Page
from newsrisk.functions.selectors import SelectorProfile
from newsrisk.functions.text import strip
from newsrisk.functions.urls import url_host
from newsrisk.operators import outside
from newsrisk.operators.extract import (
    HTTP_OK,
    RULE_COLUMNS,
    PageReader,
    build_site_profile,
    with_site_rules,
)
from newsrisk.operators.fetch import (
    validate_responses,
    get_final_articles,
    get_final_pages,
)
from newsrisk.operators.outside import MAX_ATTEMPTS, Handler, LaneConfig, RateLimiter
from newsrisk.schemas import FETCH_LOG_SCHEMA, INT
from newsrisk.sources.clients import HttpTransport, Response, Transport

_ATTEMPTS_SCHEMA = StructType([*FETCH_LOG_SCHEMA, StructField("attempt", INT)])


def try_fetch(transport: Transport, url: str) -> tuple[Response, str | None]:
    """Return ``(response, None)``, or an empty response and the error message, so that a bad URL can't fail the job."""
    try:
        response = transport(url)
        return response._replace(html=outside.replace_surrogates(response.html)), None
    except Exception as exc:
        return Response(None, None), outside.replace_surrogates(
            f"{type(exc).__name__}: {exc}"
        )


def _is_final_response(response: Response, profile: SelectorProfile | None) -> bool:
    if response.status != HTTP_OK or profile is None:
        return response.status == HTTP_OK
    return Page(response.html, profile.close_paragraphs).article(profile).is_complete()


@dataclass(frozen=True)
class LiveCrawl:
    """A ``Crawl`` that makes real requests, through a transport that each task opens once.

    A host's URLs are hashed into ``lanes_per_host`` lanes, each with one request in flight at a time. This spreads
    a large site over several tasks while capping its concurrent requests regardless of cluster size. Each slice
    limits a lane to one thread's share of ``urls_per_task``, so a large site neither blocks the others nor increases
    the work repeated after a task failure.
    """

    open_transport: Callable[[], Transport] = HttpTransport
    lanes_per_host: int = 8
    lane_interval_s: float = 0.0
    tasks: int | None = None
    threads_per_task: int = 16
    urls_per_task: int = outside.REQUESTS_PER_TASK
    pause: Callable[[], None] = outside.random_pause
    log_path: str | None = None

    def pages(self, urls: DataFrame) -> DataFrame:
        """See ``Crawl.pages``. Requests run eagerly and are appended to the fetch log at ``log_path``, if set."""
        return get_final_pages(self._tries(urls, None, None))

    def articles(
        self, urls: DataFrame, reader: PageReader, journal_path: str | None = None
    ) -> DataFrame:
        """See ``Crawl.articles``. Requests are made and logged as in ``pages``."""
        return get_final_articles(
            validate_responses(self._tries(urls, reader, journal_path), reader)
        )

    def _tries(
        self, urls: DataFrame, reader: PageReader | None, journal_path: str | None
    ) -> DataFrame:
        num_tasks = self.tasks or urls.sparkSession.sparkContext.defaultParallelism
        host = F.coalesce(url_host(strip("url")), F.lit(""))
        url_hash = F.xxhash64("url")
        # A URL without a host never reaches a site, so it is exempt from the per-host lane limit.
        lane = F.when(host == "", url_hash).otherwise(
            F.pmod(url_hash, F.lit(self.lanes_per_host))
        )
        requests = urls.select("url", host.alias("host"), lane.alias("lane"))
        lanes = LaneConfig(
            ["host", "lane"], math.ceil(self.urls_per_task / self.threads_per_task)
        )
        open_handler = partial(self._open_handler, reader and reader.profile)

        def fetch_slice(slice_df: DataFrame) -> DataFrame:
            # Interleave hosts so that a long lane starts immediately, however many short lanes there are.
            shuffled = slice_df.repartition(
                num_tasks, *lanes.columns
            ).sortWithinPartitions(F.hash("url"))
            return outside.handle_rows(
                shuffled, open_handler, _ATTEMPTS_SCHEMA, self.threads_per_task, lanes
            )

        slice_size = num_tasks * self.urls_per_task
        prepare = partial(self._handler_rows, reader=reader)
        return outside.call_with_journal(
            requests,
            ["url"],
            fetch_slice,
            slice_size,
            journal_path,
            self.log_path,
            lanes,
            prepare,
        )

    def _handler_rows(
        self, requests: DataFrame, reader: PageReader | None
    ) -> DataFrame:
        """Return the handler's input rows: each request's URL, host and lane, plus any site rules."""
        if reader and reader.site_rules is not None:
            return with_site_rules(requests, reader.site_rules, ["url"]).select(
                *requests.columns, *RULE_COLUMNS
            )
        return requests

    def _open_handler(self, profile: SelectorProfile | None) -> Handler:
        transport = self.open_transport()
        rate_limiters: dict[tuple[str, int], RateLimiter] = {}

        def fetch_with_retries(request: tuple) -> list[tuple]:
            url, host, lane, *site_rules = request
            site_profile = profile and build_site_profile(profile, *site_rules)
            rate_limiter = rate_limiters.setdefault(
                (host, lane), RateLimiter(self.lane_interval_s)
            )
            attempts = []
            for attempt, fetch_id in enumerate(
                outside.generate_log_ids(MAX_ATTEMPTS), start=1
            ):
                with rate_limiter:
                    fetched_at, started = datetime.now(UTC), time.perf_counter()
                    response, error = try_fetch(transport, url)
                    elapsed_s = time.perf_counter() - started
                status, html, redirect_to = response
                attempts.append(
                    (
                        fetch_id,
                        url,
                        host,
                        fetched_at,
                        status,
                        error,
                        elapsed_s,
                        redirect_to,
                        html,
                        attempt,
                    )
                )
                if _is_final_response(response, site_profile):
                    break
                if error and attempt < MAX_ATTEMPTS:
                    self.pause()
            return attempts

        return fetch_with_retries
