"""Reports on host health, article changes, redirects and outages, derived from the fetch log."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from newsrisk.functions.dates import time_bucket
from newsrisk.functions.selectors import EXTENDED_PROFILE, SelectorProfile
from newsrisk.operators.extract import (
    FIELDS,
    PageReader,
    clean_articles,
    extract_complete_articles,
    is_http_ok,
)
from newsrisk.operators.fetch import RecordedCrawl, compute_link_outcomes
from newsrisk.operators.groups import (
    TIME_BLOCK,
    top_n_per_key,
    latest,
    skew_safe_join,
    with_running_aggregates,
    with_session_start,
)
from newsrisk.operators.outside import MAX_ATTEMPTS
from newsrisk.operators.redirects import redirect_target
from newsrisk.schemas import ROW_KEY, RESPONSE_ORDER
from newsrisk.sources.folders import materialize

BLOCKING_STATUSES = (403, 429)
SERVER_ERROR = 500

OUTAGE_GAP = timedelta(hours=6)
MIN_OUTAGE_FAILURES = 3


def compute_host_health(fetch_log: DataFrame) -> DataFrame:
    """Compute per-host response statistics and counts of URLs fetched first time, on retry, or not in three tries."""
    responses = fetch_log.select(
        "host", "url", *RESPONSE_ORDER, "status", "elapsed_s"
    ).distinct()
    response_stats = responses.groupBy("host").agg(
        F.count("*").alias("responses"),
        F.count_if(is_http_ok()).alias("ok"),
        F.count_if(F.col("status").isNull()).alias("exceptions"),
        F.count_if(~is_http_ok()).alias("other_status"),
        F.avg("elapsed_s").alias("mean_s"),
    )
    url_stats = (
        top_n_per_key(
            responses, ["host", "url"], RESPONSE_ORDER, MAX_ATTEMPTS, "attempt"
        )
        .groupBy("host", "url")
        .agg(F.min(F.when(is_http_ok(), F.col("attempt"))).alias("needed"))
        .groupBy("host")
        .agg(
            F.count("*").alias("urls"),
            F.count_if(F.col("needed") == 1).alias("first_try"),
            F.count_if(F.col("needed") > 1).alias("rescued"),
            F.count_if(F.col("needed").isNull()).alias("lost"),
        )
    )
    return response_stats.join(url_stats, "host")


def detect_article_changes(
    fetch_log: DataFrame, profile: SelectorProfile = EXTENDED_PROFILE
) -> DataFrame:
    """Return the responses whose cleaned title or body differs from the URL's previous complete article.

    Intervening failures and markup-only changes are ignored. Versions are compared by SHA-256 to avoid shuffling the
    text.
    """
    articles = clean_articles(extract_complete_articles(fetch_log, profile))
    digests = articles.select(
        "url",
        *RESPONSE_ORDER,
        *(F.unhex(F.sha2(name, 256)).alias(name) for name in FIELDS),
    )
    versions = with_running_aggregates(
        materialize(digests.distinct(), "article-versions"),
        ["url"],
        time_bucket("fetched_at", TIME_BLOCK),
        RESPONSE_ORDER,
        previous=(F.max, F.struct(*RESPONSE_ORDER, *FIELDS)),
    )
    return versions.select(
        "fetch_id",
        "url",
        "fetched_at",
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        *(
            (F.col(name) != F.col("previous")[name]).alias(f"{name}_changed")
            for name in FIELDS
        ),
    ).filter("title_changed OR body_changed")


def _checkpoint_chains(chains: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the redirect chains and return them with a flag for whether another iteration could resolve more."""
    observation = Observation()
    observed = chains.observe(
        observation, F.count("*").alias("chains"), F.count("outcome").alias("ended")
    )
    materialized = materialize(observed, "chains")
    return materialized, 0 < observation.get["ended"] < observation.get["chains"]


def resolve_redirects(fetch_log: DataFrame) -> DataFrame:
    """Return the final URL, hop count and final status for each URL whose latest response is a redirect.

    ``outcome`` is "resolved", "unfetched" if the last URL was never fetched, or "loop". Uses pointer jumping: each
    iteration extends an unfinished chain by the chain it points to, so ``n`` hops need about log2(n) iterations.
    Terminating chains have contiguous lengths, so once an iteration finishes none, all remaining chains are loops.
    """
    responses = latest(
        fetch_log.select("url", *RESPONSE_ORDER, "status", "redirect_to"),
        ["url"],
        RESPONSE_ORDER,
    )
    current = materialize(
        responses.select("url", "status", redirect_target().alias("target")),
        "current-responses",
    )

    first_hops = current.filter(F.col("target").isNotNull()).select(
        "url", "target", F.lit(1).cast("long").alias("hops")
    )
    targets = current.select(
        F.col("url").alias("target"),
        F.col("target").isNull().alias("is_end"),
        F.col("status").alias("final_status"),
    )
    outcome = F.when(F.col("is_end").isNull(), "unfetched").when(
        F.col("is_end"), "resolved"
    )
    joined = skew_safe_join(first_hops, targets, ["target"], spread_by=["url"])
    chains, should_continue = _checkpoint_chains(
        joined.select("url", "target", "hops", outcome.alias("outcome"), "final_status")
    )

    is_finished = F.col("outcome").isNotNull()
    finished_chains: list[DataFrame] = []
    while should_continue:
        all_chains = reduce(DataFrame.union, finished_chains, chains)
        successors = all_chains.select(
            F.col("url").alias("target"), F.struct("*").alias("next")
        )
        finished_chains.append(chains.filter(is_finished))
        hops = (F.col("hops") + F.col("next.hops")).alias("hops")
        extended = skew_safe_join(
            chains.filter(~is_finished), successors, ["target"], spread_by=["url"]
        )
        chains, should_continue = _checkpoint_chains(
            extended.select(
                "url", "next.target", hops, "next.outcome", "next.final_status"
            )
        )

    return reduce(DataFrame.union, finished_chains, chains).select(
        "url",
        F.coalesce("outcome", F.lit("loop")).alias("outcome"),
        F.when(is_finished, F.col("target")).alias("final_url"),
        F.when(is_finished, F.col("hops")).cast("int").alias("hops"),
        F.when(is_finished, F.col("final_status")).alias("final_status"),
    )


def resolve_redirected_links(
    links: DataFrame, fetch_log: DataFrame, profile: SelectorProfile = EXTENDED_PROFILE
) -> DataFrame:
    """Return each redirected link's ``final_url`` and the ``reject_reason`` that URL would get if listed directly."""
    redirects = resolve_redirects(fetch_log).select("url", "final_url", "hops")
    redirected_links = skew_safe_join(
        links.select(*ROW_KEY, "url"), redirects, ["url"], ROW_KEY, how="inner"
    )
    targets = redirected_links.select(
        *ROW_KEY,
        F.col("url").alias("listed_url"),
        F.col("final_url").alias("url"),
        "hops",
    )
    return compute_link_outcomes(
        materialize(targets, "moved-links"),
        RecordedCrawl(fetch_log),
        PageReader(profile),
    ).select(
        *ROW_KEY,
        F.col("listed_url").alias("url"),
        F.col("url").alias("final_url"),
        "hops",
        "reject_reason",
    )


def is_failure() -> Column:
    """Return true if the request got no response, was blocked (403 or 429) or hit a server error."""
    status = F.col("status")
    return status.isNull() | status.isin(*BLOCKING_STATUSES) | (status >= SERVER_ERROR)


def sessionize_failures(failures: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Group each host's distinct failed responses into sessions separated by at least ``gap``."""
    return (
        with_session_start(
            failures, ["host"], "fetched_at", gap, spread_by=["fetch_id"]
        )
        .groupBy("host", "started_at")
        .agg(
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("url").alias("urls"),
        )
    )
