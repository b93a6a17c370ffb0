"""Queries for links, fetch attempts and crawl state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.operators import crawl_reports, fetch
from newsrisk.operators.host_turns import RecordedResponses, RetryPolicy
from newsrisk.plans.fetch_queue import FetchQueue
from newsrisk.plans.publish import write_with_quarantine
from newsrisk.plans.stores import PageStore, split_into_incremental_loads
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import materialize, new_scratch_path
from newsrisk.sources.tables import read_table, read_tables


def _load_links_and_crawl(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, fetch.Crawl]:
    links = read_table(spark, data_dir, "link_rows").select(*ROW_KEY, "url")
    return links, fetch.RecordedCrawl(read_table(spark, data_dir, "fetch_log"))


def pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed URLs that have no archived event, as input for an incremental run."""
    return fetch.get_pending_links(
        *read_tables(spark, data_dir, "link_rows", "past_events")
    )


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's final response after redirects and up to three attempts.

    Includes the attempt count, wait count and elapsed seconds.
    """
    return fetch.fetch_pages(*_load_links_and_crawl(spark, data_dir))


def schedule_host_retries(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Simulate fetch attempts for the logged URLs using a queue with delayed retries and a per-host circuit breaker."""
    fetch_log = read_table(spark, data_dir, "fetch_log")
    queue = FetchQueue(spark, output_path or new_scratch_path(spark, "fetch-queue"))
    queue.add(fetch_log.select("host", "url", F.col("fetched_at").alias("due_at")))
    attempts = queue.work_off(RecordedResponses(fetch_log), policy)
    return attempts.select(
        "host", "url", "attempt", "due_at", "tried_at", "fetch_id", "status"
    )


def link_outcomes(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the links that have a complete article and quarantine the rest with a rejection reason."""
    output_dir = output_path or new_scratch_path(spark, "link-outcomes")
    outcomes = materialize(
        fetch.compute_link_outcomes(*_load_links_and_crawl(spark, data_dir)).drop(
            "elapsed_s"
        ),
        "outcomes",
    )
    return write_with_quarantine(
        outcomes, "reject_reason", f"{output_dir}/kept", f"{output_dir}/rejected"
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accepted and rejected link counts and elapsed time, including retries, for each batch."""
    return fetch.run_metrics(
        fetch.compute_link_outcomes(*_load_links_and_crawl(spark, data_dir))
    )


def _populate_page_store(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> PageStore:
    store = PageStore(spark, output_path or new_scratch_path(spark, "page-store"))
    for load in split_into_incremental_loads(
        read_table(spark, data_dir, "fetch_log"), "fetch_id"
    ):
        store.add(load)
    store.compact()
    return store


def merge_page_store(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Incrementally merge the fetch log into a page store with one row per URL."""
    return _populate_page_store(spark, data_dir, output_path).read()


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each link's latest successful fetch in the page store (null if missing), without making requests."""
    links = read_table(spark, data_dir, "link_rows")
    pages = fetch.fetch_pages(links, _populate_page_store(spark, data_dir).crawl())
    return pages.select(*ROW_KEY, "url", "fetch_id", "html")


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final URL, or flag it as a loop."""
    return crawl_reports.resolve_redirects(read_table(spark, data_dir, "fetch_log"))


def follow_moved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redirected links with their final URL and whether it serves a complete article."""
    return crawl_reports.resolve_redirected_links(
        *read_tables(spark, data_dir, "link_rows", "fetch_log")
    )


def host_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetch failures by type and URLs recovered by retries for each host."""
    return crawl_reports.compute_host_health(read_table(spark, data_dir, "fetch_log"))


def changed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refetched pages that need re-enrichment because their article text changed."""
    return crawl_reports.detect_article_changes(
        read_table(spark, data_dir, "fetch_log")
    )
