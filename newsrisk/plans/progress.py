"""Progress tracking persisted to storage, so any process can monitor a running job without a server."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newsrisk.functions.labels import percent
from newsrisk.operators.evaluate import score_count_aggs, score_events
from newsrisk.operators.fetch import join_outcomes_to_links, get_distinct_urls
from newsrisk.operators.groups import with_positions
from newsrisk.plans.link_run import LinkJob, RunOutput
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import CATEGORY_ROWS_SCHEMA, LINKS_SCHEMA, ROW_KEY, require_schema
from newsrisk.sources.tables import VersionedTable

_log = logging.getLogger(__name__)


class RunProgress:
    """The ``progress`` table in an output folder, with one row of cumulative totals per completed slice.

    ``attempts`` and ``total_s`` are the page fetch attempts and fetch time in seconds; ``model_s`` is the model time.
    """

    def __init__(self, output: RunOutput):
        self.table = VersionedTable(
            output.spark,
            f"{output.path}/progress",
            lambda df: df.dropDuplicates(["slice_no"]),
        )

    def record(
        self,
        slice_no: int,
        outcomes: DataFrame,
        truth: DataFrame | None,
        links_total: int | None,
    ) -> None:
        """Add a slice of ``LinkJob.outcomes`` to the previous slice's cumulative totals. Slice 1 overwrites the table.

        Only this slice's links are read, and recording a slice again does not double count it.
        """
        totals = _aggregate_totals(outcomes, truth)
        if slice_no > 1 and self.table.exists():
            previous_totals = (
                self.table.read()
                .filter(F.col("slice_no") == slice_no - 1)
                .select(*totals.columns)
            )
            totals = totals.union(previous_totals).agg(
                *(F.sum(name).alias(name) for name in totals.columns)
            )
        progress_df = totals.select(
            F.lit(slice_no).alias("slice_no"),
            "links_done",
            F.lit(links_total).cast("long").alias("links_total"),
            *totals.columns[1:],
            percent(F.col("correct"), F.col("scored")).alias("accuracy_pct"),
            F.current_timestamp().alias("finished_at"),
        )
        stored = (
            self.table.upsert(progress_df)
            if slice_no > 1
            else self.table.replace(progress_df)
        )
        if _log.isEnabledFor(logging.INFO):
            _log.info(_format_progress(stored.first()))

    def describe(self) -> str:
        """Return a human-readable summary of the latest progress row."""
        return _format_progress(self.table.read().orderBy(F.desc("slice_no")).first())


def run_in_slices(
    job: LinkJob,
    links: DataFrame,
    output_path: str,
    num_slices: int,
    truth: DataFrame | None = None,
    work: WorkFolder | None = None,
) -> RunOutput:
    """Process links like ``LinkJob.run``, but in consecutive slices whose sizes differ by at most one.

    As each slice completes, its events and rejects are written, followed by its ``RunProgress`` row. The first slice
    overwrites any existing output. A URL is fetched and enriched only in the first slice that contains it. Restarting
    with the same work folder resumes from the first incomplete slice.
    """
    if num_slices < 1:
        raise ValueError("A run needs at least one slice.")
    validated = require_schema(links, LINKS_SCHEMA, "links")
    truth = (
        None if truth is None else require_schema(truth, CATEGORY_ROWS_SCHEMA, "truth")
    )
    output = RunOutput(links.sparkSession, output_path)
    work = work or WorkFolder(links.sparkSession)
    numbered = work.keep(
        "numbered-links", lambda: with_positions(validated, [], ROW_KEY)
    )
    links_total = numbered.count()
    progress = RunProgress(output)
    bounds = [
        -(-slice_no * links_total // num_slices) for slice_no in range(num_slices + 1)
    ]
    url_outcomes = []

    def commit_slice(
        slice_no: int, outcomes: DataFrame, write: Callable[[DataFrame], object]
    ) -> None:
        write(outcomes)
        progress.record(slice_no, outcomes, truth, links_total)

    for slice_no in range(1, num_slices + 1):
        slice_links = numbered.filter(
            F.col("position").between(bounds[slice_no - 1], bounds[slice_no] - 1)
        ).select(*LINKS_SCHEMA.names)
        urls = get_distinct_urls(slice_links)
        slice_work = work.part(f"slice-{slice_no}-of-{num_slices}")
        if url_outcomes:
            urls = urls.join(reduce(DataFrame.union, url_outcomes), "url", "left_anti")
        url_outcomes.append(job.url_outcomes(urls, slice_work))
        outcomes = join_outcomes_to_links(
            slice_links, reduce(DataFrame.union, url_outcomes)
        )
        slice_work.once(
            "output",
            partial(
                commit_slice,
                slice_no,
                outcomes,
                output.add if slice_no > 1 else output.replace,
            ),
        )
    return output


def _aggregate_totals(outcomes: DataFrame, truth: DataFrame | None) -> DataFrame:
    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    is_event = F.col("reject_reason").isNull()
    scored = (
        outcomes.withColumn("score", F.lit(None).cast("int"))
        if truth is None
        else score_events(outcomes, truth)
    )
    return scored.withColumn("score", F.when(is_event, F.col("score"))).agg(
        F.count("*").alias("links_done"),
        F.count_if(is_event).alias("events"),
        F.count_if(~is_event).alias("rejected"),
        sum_or_zero("attempts").alias("attempts"),
        sum_or_zero("fetch_s").alias("total_s"),
        sum_or_zero(F.col("elapsed_s") - F.col("fetch_s")).alias("model_s"),
        *score_count_aggs(),
    )


def _format_progress(row: Row) -> str:
    done = (
        row.links_done
        if row.links_total is None
        else f"{row.links_done} of {row.links_total}"
    )
    return (
        f"slice {row.slice_no}: {done} links done, {row.events} events, {row.rejected} rejected, "
        f"{row.total_s + row.model_s:.0f} s of requests, accuracy {row.accuracy_pct:.2f}% of {row.scored} scored"
    )
