"""Fetch the page for each link, with at most three attempts.

Each distinct URL is fetched and parsed once, and the result is joined back to all links with that URL.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.functions.text import has_text
from newsrisk.operators.extract import PageReader, is_http_ok
from newsrisk.operators.groups import (
    ALL_ROWS,
    top_n_per_key,
    is_broadcastable,
    skew_safe_join,
    prefilter_by_keys,
)
from newsrisk.operators.outside import MAX_ATTEMPTS
from newsrisk.operators.redirects import (
    resolve_redirected_attempts,
    find_reachable_urls,
    with_responses,
)
from newsrisk.schemas import ROW_KEY, RESPONSE_ORDER
from newsrisk.sources.folders import materialize

# Reject reasons for links that produce no event, in the order they are checked.
FETCH_ERROR = "fetch_error"
BAD_STATUS = "bad_status"
NO_TITLE = "no_title"
NO_BODY = "no_body"
PAGE_FAILURES = (FETCH_ERROR, BAD_STATUS, NO_TITLE, NO_BODY)
MODEL_ERROR = "model_error"

_PAGE_COLUMNS = [
    "url",
    "attempts",
    "waits",
    "fetch_id",
    "status",
    "error",
    "html",
    "elapsed_s",
]
_ARTICLE_COLUMNS = [
    "url",
    "attempts",
    "fetch_id",
    "elapsed_s",
    "reject_reason",
    "raw_title",
    "raw_body",
]


class Crawl(Protocol):
    """A source of HTTP responses. Both methods take distinct ``urls`` and return one row per attempted URL."""

    def pages(self, urls: DataFrame) -> DataFrame:
        """Retry each URL until it returns status 200, following redirects; see ``get_final_pages``."""

    def articles(
        self, urls: DataFrame, reader: PageReader, journal_dir: str | None = None
    ) -> DataFrame:
        """Retry each URL until it returns a complete article, following redirects; see ``get_final_articles``.

        Sources whose requests have a cost persist the responses in ``journal_dir`` and never repeat a request
        recorded there.
        """


@dataclass(frozen=True)
class RecordedCrawl:
    """Replays a fetch log. A URL's attempts are its earliest responses, after the ``skip`` consumed by earlier runs.

    Attempts are derived from a single ranking of the responses, without the HTML that makes up most of the log. Only
    redirects and their targets are traversed, and the final response of each attempt is joined once.
    """

    log: DataFrame
    skip: int = 0

    def pages(self, urls: DataFrame) -> DataFrame:
        """See ``Crawl.pages``. Only the final response for each URL is joined to its HTML."""
        final_attempts = _get_final_attempt(
            self.tries(urls), is_http_ok(), F.col("failed")
        )
        final_fetch_ids = final_attempts.select("fetch_id").distinct()
        contents = self.log.select("fetch_id", "error", "html").join(
            final_fetch_ids, "fetch_id", "left_semi"
        )
        return skew_safe_join(
            final_attempts, contents.dropDuplicates(["fetch_id"]), ["fetch_id"], ["url"]
        ).select(*_PAGE_COLUMNS)

    def articles(
        self, urls: DataFrame, reader: PageReader, journal_dir: str | None = None
    ) -> DataFrame:
        """See ``Crawl.articles``. Pages are parsed in the scan stage, using the rules of the host that served them."""
        attempts = self.tries(urls).drop("status")
        validated = validate_responses(
            prefilter_by_keys(self.log, attempts.select("fetch_id")), reader
        )
        results = validated.select(
            "fetch_id", "reject_reason", "raw_title", "raw_body"
        ).dropDuplicates(["fetch_id"])
        reason = F.when(F.col("failed"), FETCH_ERROR).otherwise(F.col("reject_reason"))
        return get_final_articles(
            skew_safe_join(
                attempts, results, ["fetch_id"], ["url"], "inner"
            ).withColumn("reject_reason", reason)
        )

    def tries(self, urls: DataFrame) -> DataFrame:
        """Return each replayable ``attempt`` for ``urls`` with its final response, duration and ``failed`` flag."""
        reachable_urls = self._sized(find_reachable_urls(self.log, urls), "urls")
        recorded = materialize(
            with_responses(
                reachable_urls, self._numbered(reachable_urls.select("url"))
            ),
            "responses",
        )
        requested_responses = recorded.filter("requested").select(
            "url", F.inline("responses")
        )
        direct_responses = requested_responses.filter(
            (F.col("attempt") > 0) & F.col("target").isNull()
        ).drop("target")
        attempts = direct_responses.withColumn("failed", F.col("status").isNull())
        redirecting_urls = recorded.filter(F.col("requested") & F.col("moves")).select(
            "url"
        )
        if not redirecting_urls.isEmpty():
            redirected = resolve_redirected_attempts(recorded).join(
                redirecting_urls, "url", "left_semi"
            )
            # After an earlier run, a URL's remaining attempts are limited to the number of its own responses.
            redirected = redirected.filter("starts_anew") if self.skip else redirected
            attempts = attempts.unionByName(redirected.drop("starts_anew"))
        return self._sized(attempts, "tries")

    def _sized(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` if the log is large. With its size known, a small run ranks and parses only what it needs."""
        return df if is_broadcastable(self.log) else materialize(df, label)

    def _numbered(self, urls: DataFrame) -> DataFrame:
        """Rank the earliest responses of at least these URLs. Those used by earlier runs get an ``attempt`` below 1."""
        responses = prefilter_by_keys(self.log, urls).select(
            "url", *RESPONSE_ORDER, "status", "redirect_to", "elapsed_s"
        )
        ranked = top_n_per_key(
            responses.distinct(),
            ["url"],
            RESPONSE_ORDER,
            self.skip + MAX_ATTEMPTS,
            "attempt",
        )
        return ranked.withColumn("attempt", F.col("attempt") - self.skip)


def get_distinct_urls(links: DataFrame) -> DataFrame:
    """Return the distinct non-null URLs to fetch for ``links``."""
    return links.select("url").filter(F.col("url").isNotNull()).distinct()


def validate_responses(responses: DataFrame, reader: PageReader) -> DataFrame:
    """Replace ``html`` with the raw title and body and a ``reject_reason``, which is null for a complete article."""
    reason = (
        F.when(F.col("status").isNull(), FETCH_ERROR)
        .when(~is_http_ok(), BAD_STATUS)
        .when(~has_text("raw_title"), NO_TITLE)
        .when(~has_text("raw_body"), NO_BODY)
    )
    return reader.read(responses).withColumn("reject_reason", reason)


def get_final_pages(attempts: DataFrame) -> DataFrame:
    """Return each URL's final response by ``attempt``, with its total ``attempts``, ``waits`` and ``elapsed_s``."""
    return _get_final_attempt(attempts, is_http_ok(), F.col("status").isNull()).select(
        *_PAGE_COLUMNS
    )


def get_final_articles(attempts: DataFrame) -> DataFrame:
    """Return each URL's raw text or last ``reject_reason`` from ``validate_responses`` rows numbered by ``attempt``."""
    return _get_final_attempt(
        attempts, F.col("reject_reason").isNull(), F.lit(False)
    ).select(*_ARTICLE_COLUMNS)


def _get_final_attempt(
    attempts: DataFrame, is_success: Column, is_exception: Column
) -> DataFrame:
    """Return each URL's first successful attempt, or its last if none succeeded, with running totals up to it."""
    attempt = F.col("attempt")
    running_window = Window.partitionBy("url").orderBy(attempt)
    full_window = running_window.rowsBetween(*ALL_ROWS)
    totals = {
        "attempts": F.coalesce(
            F.min(F.when(is_success, attempt)).over(full_window),
            F.max(attempt).over(full_window),
        ),
        "waits": F.count_if(is_exception & (attempt < MAX_ATTEMPTS))
        .over(running_window)
        .cast("int"),
        "elapsed_s": F.coalesce(F.sum("elapsed_s").over(running_window), F.lit(0.0)),
    }
    return attempts.withColumns(totals).filter(attempt == F.col("attempts"))


def fetch_pages(links: DataFrame, crawl: Crawl) -> DataFrame:
    """Add each link's final response, its number of ``attempts``, the ``waits`` between them and ``elapsed_s``."""
    pages = crawl.pages(get_distinct_urls(links))
    return skew_safe_join(links, pages, ["url"], ROW_KEY).fillna(
        0, ["attempts", "waits", "elapsed_s"]
    )


def join_outcomes_to_links(links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each link to the outcome of its URL. A URL that was never attempted counts as a fetch error."""
    never_attempted = F.col("attempts").isNull()
    return (
        skew_safe_join(links, outcomes, ["url"], ROW_KEY)
        .withColumn(
            "reject_reason",
            F.when(never_attempted, FETCH_ERROR).otherwise(F.col("reject_reason")),
        )
        .fillna(0, ["attempts", "elapsed_s"])
    )


def compute_link_outcomes(
    links: DataFrame, crawl: Crawl, reader: PageReader = PageReader()
) -> DataFrame:
    """Add each link's ``attempts``, last ``fetch_id``, ``elapsed_s`` and ``reject_reason`` (null if it is kept)."""
    return join_outcomes_to_links(
        links,
        crawl.articles(get_distinct_urls(links), reader).drop("raw_title", "raw_body"),
    )


def run_metrics(outcomes: DataFrame) -> DataFrame:
    """Aggregate link count, batch share, attempts and timings per batch and outcome ("kept" or a reject reason)."""
    totals = outcomes.groupBy(
        "batch_id", F.coalesce("reject_reason", F.lit("kept")).alias("outcome")
    ).agg(
        F.count("*").alias("links"),
        F.sum("attempts").alias("attempts"),
        F.sum("elapsed_s").alias("total_s"),
        F.avg("elapsed_s").alias("mean_s"),
        F.max("elapsed_s").alias("max_s"),
    )
    share = F.col("links") / F.sum("links").over(Window.partitionBy("batch_id"))
    return totals.select(
        "batch_id",
        "outcome",
        "links",
        share.alias("share"),
        "attempts",
        "total_s",
        "mean_s",
        "max_s",
    )


def get_pending_links(links: DataFrame, events: DataFrame) -> DataFrame:
    """Return the listed URLs that have no event yet, with their listing counts and first listing."""
    listing_stats = (
        links.filter(F.col("url") != "")
        .groupBy("url")
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("batch_id").alias("batches"),
            F.min(F.struct("listed_at", *ROW_KEY)).alias("first"),
        )
    )
    first_listing_cols = (
        F.col("first")[name].alias(f"first_{name}") for name in ("listed_at", *ROW_KEY)
    )
    pending = listing_stats.join(events.select("url").distinct(), "url", "left_anti")
    return pending.select("url", "listings", "batches", *first_listing_cols)
