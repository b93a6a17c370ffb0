"""Persistent tables upserted by successive loads and runs. Loads are idempotent and order-independent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.text import has_text
from newsrisk.functions.urls import url_host
from newsrisk.operators.extract import HTTP_OK, is_http_ok
from newsrisk.operators.fetch import Crawl, RecordedCrawl
from newsrisk.schemas import EVENT_FIELDS, ROW_KEY
from newsrisk.sources.tables import VersionedTable, run_writes_concurrently


def split_into_incremental_loads(
    log_df: DataFrame, sequence_col: str, num_loads: int = 3
) -> list[DataFrame]:
    """Split a log into up to ``num_loads`` consecutive ranges of ``sequence_col`` for incremental loading."""
    min_seq, max_seq = log_df.agg(F.min(sequence_col), F.max(sequence_col)).first()
    if min_seq is None:
        return [log_df]
    bounds = [
        min_seq + (max_seq - min_seq + 1) * index // num_loads
        for index in range(num_loads + 1)
    ]
    return [
        log_df.filter(F.col(sequence_col).between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
        if start < end
    ]


class PageStore:
    """A persisted crawl with one row per URL, holding its latest response and latest non-empty page.

    Merging counts would double count redelivered responses, so a second, narrow table tracks the distinct fetch IDs
    instead.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.pages = VersionedTable(spark, f"{path}/pages", self._merge_pages)
        self.responses = VersionedTable(
            spark, f"{path}/responses", lambda df: df.distinct()
        )

    def add(self, fetch_log: DataFrame) -> None:
        """Upsert fetch log rows into the store. A failed fetch never overwrites a stored page."""
        page = F.when(
            is_http_ok() & has_text("html"), F.struct("fetched_at", "fetch_id", "html")
        )
        response = F.struct("fetched_at", "fetch_id", "status")
        run_writes_concurrently(
            self.spark,
            lambda: self.pages.upsert(
                fetch_log.select("url", response.alias("last"), page.alias("page"))
            ),
            lambda: self.responses.upsert(fetch_log.select("url", "fetch_id")),
        )

    def compact(self) -> None:
        """Compact the pending loads in both tables. Recommended after a backfill."""
        run_writes_concurrently(self.spark, self.pages.compact, self.responses.compact)

    def read(self) -> DataFrame:
        """Return each URL's fetch count, latest fetch time and status, and stored page with its fetch ID."""
        fetch_counts = (
            self.responses.read().groupBy("url").agg(F.count("*").alias("fetches"))
        )
        return (
            self.pages.read()
            .join(fetch_counts, "url")
            .select(
                "url",
                "fetches",
                F.col("last.fetched_at").alias("last_fetched_at"),
                F.col("last.status").alias("last_status"),
                F.col("page.fetch_id").alias("page_fetch_id"),
                "page.html",
            )
        )

    def crawl(self) -> Crawl:
        """Return a crawl that replays the stored pages, e.g. to apply new rules without refetching."""
        pages = (
            self.pages.read().filter(F.col("page").isNotNull()).select("url", "page.*")
        )
        response_cols = {
            "host": url_host("url"),
            "status": F.lit(HTTP_OK),
            "elapsed_s": F.lit(0.0),
        }
        null_cols = dict.fromkeys(["error", "redirect_to"], F.lit(None).cast("string"))
        return RecordedCrawl(pages.withColumns(response_cols | null_cols))

    @staticmethod
    def _merge_pages(df: DataFrame) -> DataFrame:
        return df.groupBy("url").agg(
            F.max("last").alias("last"), F.max("page").alias("page")
        )


class EventStore:
    """Stores the latest event per URL across all runs. An event is retained if its link fails in a later run."""

    _NEWEST = ("updated_at", "run", *ROW_KEY)

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self._merge)

    def add(self, events: DataFrame, time_col: str, run: int) -> None:
        """Upsert the events from ``run``, keeping the latest by ``time_col``, then run number, then row position."""
        run_cols = (F.lit(run).alias(name) for name in ("run", "first_run"))
        self.table.upsert(
            events.select(
                "url",
                *ROW_KEY,
                F.col(time_col).alias("updated_at"),
                *EVENT_FIELDS,
                *run_cols,
            )
        )

    def read(self, run: int) -> DataFrame:
        """Return one row per URL with the ``action`` applied by ``run``: inserted, updated or kept."""
        action = (
            F.when(F.col("first_run") == run, "inserted")
            .when(F.col("run") == run, "updated")
            .otherwise("kept")
        )
        return self.table.read().select(
            "url", *ROW_KEY, "updated_at", *EVENT_FIELDS, action.alias("action")
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_event = F.max(F.struct(*self._NEWEST, *EVENT_FIELDS)).alias("newest")
        merged = df.groupBy("url").agg(
            latest_event, F.min("first_run").alias("first_run")
        )
        return merged.select("url", "newest.*", "first_run")
