"""Resolve recorded redirect chains for each attempt of a replayed crawl.

Most chains stay on one site, so redirects are partitioned by site and processed in blocks of bounded size. A task
collapses the chains contained in a block in linear time. Only chains that leave their block need further passes, which
use pointer doubling.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsrisk.functions.batches import to_record_batches, iter_rows
from newsrisk.functions.urls import url_host
from newsrisk.operators.groups import skew_safe_join
from newsrisk.operators.outside import MAX_ATTEMPTS
from newsrisk.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema
from newsrisk.sources.folders import materialize

REDIRECT_STATUSES = (301, 302, 303, 307, 308)
# A site with more URLs than this is split into several blocks. Each URL uses about 1 KB while its block is processed.
SITE_BLOCK_URLS = 50_000

_HOP_SCHEMA = build_schema(
    fetch_id=LONG, status=INT, moved=BOOLEAN, elapsed_s=DOUBLE, new=BOOLEAN
)
_CHAIN_SCHEMA = build_schema(
    url=STRING,
    attempt=INT,
    start=_HOP_SCHEMA,
    path=ArrayType(_HOP_SCHEMA),
    target=STRING,
)


class _Step(NamedTuple):
    """Consecutive responses collapsed into the last one, with their total time and whether any is ``new``.

    ``moved`` is true if the last response is a redirect.
    """

    fetch_id: int
    status: int | None
    moved: bool
    elapsed_s: float
    new: bool

    def then(self, other: "_Step | None") -> "_Step":
        return (
            other._replace(
                elapsed_s=self.elapsed_s + other.elapsed_s, new=self.new or other.new
            )
            if other
            else self
        )


def redirect_target() -> Column:
    """Return the URL that a response redirects to, or null if it is not a redirect."""
    return F.when(F.col("status").isin(*REDIRECT_STATUSES), F.col("redirect_to"))


def find_reachable_urls(fetch_log: DataFrame, urls: DataFrame) -> DataFrame:
    """Return all URLs that fetching ``urls`` could reach, flagged as ``requested`` and/or ``targeted`` by redirects."""
    redirects = fetch_log.filter(
        F.col("status").isin(*REDIRECT_STATUSES) & F.col("redirect_to").isNotNull()
    )
    all_urls = urls.select("url", F.lit(True).alias("own")).union(
        redirects.select("redirect_to", F.lit(False))
    )
    return all_urls.groupBy("url").agg(
        F.max("own").alias("requested"), F.max(~all_urls.own).alias("targeted")
    )


def with_responses(reachable_urls: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each URL's few ``responses``, sorted by ``attempt``, to the output of ``find_reachable_urls``.

    ``moves`` is true if any of them is a redirect.
    """
    response = F.struct(
        "attempt", "fetch_id", "status", "elapsed_s", redirect_target().alias("target")
    )
    sorted_responses = F.sort_array(
        F.collect_list(F.when(F.isnotnull("attempt"), response))
    )
    by_url = reachable_urls.join(responses, "url", "left").groupBy(
        *reachable_urls.columns
    )
    return by_url.agg(
        sorted_responses.alias("responses"),
        (F.count(redirect_target()) > 0).alias("moves"),
    )


def resolve_redirected_attempts(url_responses: DataFrame) -> DataFrame:
    """Resolve the attempts that start with a redirect, given the output of ``with_responses``.

    In attempt n, each URL in the chain returns its nth response, or its last if it has fewer. The attempt is included
    only if at least one of those responses is new rather than reused. Each row has the final response's ``fetch_id``
    and ``status`` and the total elapsed time. An attempt ``failed`` if it ended without a status, or at a redirect to a
    URL that has no response or was already visited. ``starts_anew`` is true if its first response is new.
    """
    by_url = url_responses.filter(F.col("moves") | F.col("targeted")).select(
        "url", "responses"
    )
    site = F.coalesce(F.substring_index(url_host("url"), ".", -2), F.lit(""))
    by_site = (
        by_url.withColumn("site", site)
        .hint("rebalance", "site")
        .sortWithinPartitions("site", "url")
    )
    chains = _resolve_chains(by_site.mapInArrow(_build_chains_by_block, _CHAIN_SCHEMA))
    last_hop = F.element_at("path", -1)
    return chains.filter(
        F.col("start.moved") & F.array_contains("path.new", True)
    ).select(
        "url",
        "attempt",
        last_hop["fetch_id"].alias("fetch_id"),
        last_hop["status"].alias("status"),
        F.aggregate("path.elapsed_s", F.lit(0.0), lambda acc, x: acc + x).alias(
            "elapsed_s"
        ),
        (last_hop["status"].isNull() | last_hop["moved"]).alias("failed"),
        F.col("start.new").alias("starts_anew"),
    )


def _build_chains_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build chains from batches sorted by ``site``, buffering each batch's last site as it may continue in the next."""
    buffered = []
    for batch in filter(len, batches):
        sites = batch.column("site")
        rows = batch.select(["url", "responses"])
        last_site_offset = sites.index(sites[-1]).as_py()
        if last_site_offset or sum(map(len, buffered)) >= SITE_BLOCK_URLS:
            yield from _build_local_chains([*buffered, rows.slice(0, last_site_offset)])
            buffered = []
        buffered.append(rows.slice(last_site_offset))
    yield from _build_local_chains(buffered)


def _build_local_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a chain per URL and attempt: resolved if the batches contain all of it, otherwise only its first hop."""
    block = list(batches)
    for attempt in range(1, MAX_ATTEMPTS + 1):
        yield from to_record_batches(
            _build_chains_for_attempt(iter_rows(block), attempt), _CHAIN_SCHEMA
        )


def _build_chains_for_attempt(rows: Iterator[tuple], attempt: int) -> Iterator[tuple]:
    """Yield the chains for one attempt, keeping only each URL's response for that attempt as a Python object."""
    steps, targets = {}, {}
    for url, responses in rows:
        steps[url] = None
        if eligible := [
            response.values()
            for response in responses
            if response["attempt"] <= attempt
        ]:
            attempt_num, fetch_id, status, elapsed_s, targets[url] = eligible[-1]
            steps[url] = _Step(
                fetch_id,
                status,
                targets[url] is not None,
                elapsed_s or 0.0,
                attempt_num == attempt,
            )
    chains = _whole_chains(steps, targets)
    for url, target in targets.items():
        yield url, attempt, steps[url], [chains.get(url, steps[url])], (
            None if url in chains else target
        )


def _whole_chains(
    steps: dict[str, _Step | None], targets: dict[str, str | None]
) -> dict[str | None, _Step | None]:
    """Collapse each chain that terminates or cycles within ``steps`` into a single step, keyed by its starting URL."""
    chains = dict.fromkeys([None, *(steps.keys() - targets.keys())])
    unvisited = set(targets)
    for url in targets:
        path = []
        while url in unvisited:
            unvisited.remove(url)
            path.append(url)
            url = targets[url]
        if url in path:
            path, cycle = path[: path.index(url)], path[path.index(url) :]
            cycle_total = reduce(_Step.then, map(steps.get, cycle))
            for predecessor, node in zip([cycle[-1], *cycle], cycle):
                chains[node] = steps[predecessor]._replace(
                    elapsed_s=cycle_total.elapsed_s, new=cycle_total.new
                )
        for node in reversed(path) if url in chains else ():
            chains[node] = steps[node].then(chains[targets[node]])
    return chains


def _resolve_chains(chains: DataFrame) -> DataFrame:
    """Resolve chains by pointer doubling: each pass appends the ``target``'s path, so n hops need log2(n) passes."""
    is_unresolved = F.col("target").isNotNull()
    resolved = []
    while True:
        observation = Observation()
        chains = materialize(
            chains.observe(observation, F.count("target").alias("open")), "walks"
        )
        all_chains = reduce(DataFrame.union, resolved, chains)
        if not observation.get["open"]:
            return all_chains
        resolved.append(chains.filter(~is_unresolved))
        successors = all_chains.drop("start").toDF(
            "target", "attempt", "more", "next_target"
        )
        extended_path = F.concat("path", F.coalesce("more", F.array()))
        path = F.array_distinct(extended_path)
        # A repeated response indicates a redirect loop, so the chain ends before the repeat.
        target = F.when(F.size(path) == F.size(extended_path), F.col("next_target"))
        chains = skew_safe_join(
            chains.filter(is_unresolved), successors, ["target", "attempt"], ["url"]
        ).select("url", "attempt", "start", path.alias("path"), target.alias("target"))
