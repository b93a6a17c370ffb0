"""The main job, which transforms a table of links into an events table and a rejects table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.selectors import EXTENDED_PROFILE, SelectorProfile
from newsrisk.functions.text import BOILERPLATE_PHRASES
from newsrisk.operators.extract import PageReader, clean_articles
from newsrisk.operators.fetch import (
    PAGE_FAILURES,
    Crawl,
    join_outcomes_to_links,
    get_distinct_urls,
)
from newsrisk.plans.enrichers import Enricher
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import (
    LINKS_SCHEMA,
    OUTCOMES_SCHEMA,
    ROW_KEY,
    RESULT_COLUMNS,
    require_schema,
)
from newsrisk.sources.tables import VersionedTable

_FETCH_METRIC_COLUMNS = ["attempts", "elapsed_s"]


def select_events(outcomes: DataFrame) -> DataFrame:
    """Return the successfully processed links as rows of the events table."""
    return outcomes.filter(F.col("reject_reason").isNull()).select(
        *ROW_KEY, *RESULT_COLUMNS, *_FETCH_METRIC_COLUMNS
    )


def select_rejects(outcomes: DataFrame) -> DataFrame:
    """Return the rejected links as rows of the rejects table."""
    rejected = outcomes.filter(F.col("reject_reason").isNotNull())
    return rejected.select(
        *ROW_KEY, "url", "reject_reason", *_FETCH_METRIC_COLUMNS, "fetch_id"
    )


class RunOutput:
    """A run's output folder. Its ``links`` table contains each link exactly once, as an event or a reject.

    The table is partitioned into ``part=events`` and ``part=rejects``. Both are written together and committed
    atomically, so an interruption never leaves a partial write or mixes events and rejects from different runs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        partition = F.when(F.col("reject_reason").isNull(), "events").otherwise(
            "rejects"
        )
        self.links = VersionedTable(
            spark,
            f"{path}/links",
            lambda df: df.dropDuplicates(ROW_KEY),
            OUTCOMES_SCHEMA,
            partition,
        )

    def events(self) -> DataFrame:
        """Return the current snapshot of the events table."""
        return select_events(self.links.read())

    def rejects(self) -> DataFrame:
        """Return the current snapshot of the rejects table."""
        return select_rejects(self.links.read())

    def replace(self, outcomes: DataFrame) -> DataFrame:
        """Overwrite the table with ``outcomes`` and return them as read back from storage."""
        return self.links.replace(outcomes.select(*OUTCOMES_SCHEMA.names))

    def add(self, outcomes: DataFrame) -> DataFrame:
        """Idempotently upsert the outcomes of additional links and return them as read back from storage."""
        return self.links.upsert(outcomes.select(*OUTCOMES_SCHEMA.names))

    def table(self, name: str) -> VersionedTable:
        """Return the named table in the output folder, such as a report."""
        return VersionedTable(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class LinkJob:
    """Configurable job that fetches, parses, cleans and enriches linked pages."""

    crawl: Crawl
    enricher: Enricher
    profile: SelectorProfile = EXTENDED_PROFILE
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    site_rules: DataFrame | None = None

    def pages(self, links: DataFrame, work: WorkFolder) -> DataFrame:
        """Return one row per attempted URL, with its cleaned ``title`` and ``body`` or its ``reject_reason``."""

        def fetch_and_clean() -> DataFrame:
            reader = PageReader(self.profile, self.site_rules)
            articles = self.crawl.articles(
                get_distinct_urls(links), reader, work.journal("fetch")
            )
            return clean_articles(articles, self.boilerplate)

        return work.keep("pages", fetch_and_clean)

    def outcomes(self, links: DataFrame, work: WorkFolder | None = None) -> DataFrame:
        """Return one row per link, with its event columns or its ``reject_reason``.

        Each distinct URL is processed once, and only complete pages are passed to the enricher.
        """
        validated_links = require_schema(links, LINKS_SCHEMA, "links")
        work = work or WorkFolder(links.sparkSession)
        links = (
            work.keep("links", lambda: validated_links)
            if work.is_resumable
            else validated_links
        )
        return join_outcomes_to_links(links, self.url_outcomes(links, work))

    def url_outcomes(self, links: DataFrame, work: WorkFolder) -> DataFrame:
        """Return one outcome per attempted URL. ``fetch_s`` is the part of ``elapsed_s`` spent fetching the page."""
        pages = self.pages(links, work).withColumn("fetch_s", F.col("elapsed_s"))
        is_valid = F.col("reject_reason").isNull()
        enriched = work.keep(
            "enriched", lambda: self.enricher.enrich(pages.filter(is_valid), work)
        )
        failed = pages.filter(~is_valid).drop("title", "body")
        return enriched.unionByName(failed, allowMissingColumns=True)

    def run(
        self, links: DataFrame, output_path: str, work: WorkFolder | None = None
    ) -> RunOutput:
        """Process ``links`` and overwrite the events and rejects tables at ``output_path``."""
        work = work or WorkFolder(links.sparkSession)
        output = RunOutput(links.sparkSession, output_path)
        outcomes = self.outcomes(links, work)
        work.once("output", lambda: output.replace(outcomes))
        return output

    def retry_rejects(
        self,
        output: RunOutput,
        work: WorkFolder | None = None,
        reasons: Sequence[str] = PAGE_FAILURES,
    ) -> DataFrame:
        """Retry the links in ``output`` that were rejected for ``reasons``, moving recovered ones to the events table.

        Returns the new outcomes, with the previous reject reason as ``first_reason``. Links with no new attempt keep
        that reason. The returned attempts and durations cover only this retry; the stored tables are cumulative.
        """
        work = (work or WorkFolder(output.spark)).part("retry")
        rejects = work.keep("earlier-rejects", output.rejects)
        previous = rejects.select(
            *ROW_KEY,
            F.struct("reject_reason", "fetch_id", *_FETCH_METRIC_COLUMNS).alias(
                "earlier"
            ),
        )
        retryable = rejects.filter(F.col("reject_reason").isin(*reasons))
        outcomes = work.keep(
            "outcomes", lambda: self.outcomes(retryable, work).join(previous, ROW_KEY)
        )

        # Avoid double-counting metrics when a log replay ends at the same response as the previous run.
        is_new = ~F.col("fetch_id").eqNullSafe(F.col("earlier.fetch_id"))
        totals = {
            name: F.col("earlier")[name] + F.when(is_new, F.col(name)).otherwise(0)
            for name in _FETCH_METRIC_COLUMNS
        }
        retried = outcomes.filter("attempts > 0").withColumns(totals)
        unchanged = output.links.read().join(retried, ROW_KEY, "left_anti")
        work.once(
            "output",
            lambda: output.replace(
                unchanged.unionByName(retried.select(*unchanged.columns))
            ),
        )

        first_reason = F.col("earlier.reject_reason")
        reason = F.when(F.col("attempts") == 0, first_reason).otherwise(
            F.col("reject_reason")
        )
        return outcomes.withColumns(
            {"first_reason": first_reason, "reject_reason": reason}
        ).drop("earlier")
