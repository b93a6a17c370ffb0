"""Streaming jobs that ingest workbooks, links and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsrisk.functions.selectors import EXTENDED_PROFILE, SelectorProfile
from newsrisk.operators.extract import clean_articles, extract_complete_articles
from newsrisk.operators.groups import latest
from newsrisk.plans.link_run import LinkJob, RunOutput
from newsrisk.plans.progress import RunProgress
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import RESPONSE_ORDER
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import VersionedTable, run_writes_concurrently
from newsrisk.sources.workbooks import (
    SHEET_KEY,
    UPLOAD_ORDER,
    read_sheets,
    filter_unusable_files,
    read_upload_stream,
)
from newsrisk.streaming.runner import AVAILABLE_NOW, Trigger, start


def sheet_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the output table of ``start_workbook_inbox``: the ``read_sheets`` rows of each batch's latest uploads."""

    def keep_latest_uploads(df: DataFrame) -> DataFrame:
        latest_uploads = latest(
            df.select(*SHEET_KEY, *UPLOAD_ORDER), SHEET_KEY, UPLOAD_ORDER
        )
        return df.join(
            latest_uploads, latest_uploads.columns, "left_semi"
        ).dropDuplicates([*SHEET_KEY, "row_idx"])

    return VersionedTable(spark, f"{output_path}/sheets", keep_latest_uploads)


def quarantine_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the table of files rejected by ``start_workbook_inbox``."""
    return VersionedTable(
        spark, f"{output_path}/quarantine", lambda files: files.distinct()
    )


def start_workbook_inbox(
    spark: SparkSession,
    inbox_path: str,
    output_path: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest workbooks from the ``links`` and ``truth`` folders under ``inbox_path``.

    A newer upload replaces all rows of its batch and kind, even if it is shorter or unusable; a late-arriving older
    upload replaces nothing. Spark's file source tracks files by name, so each upload needs a unique file name.
    """
    table = sheet_table(spark, output_path)
    quarantine = quarantine_table(spark, output_path)

    def process_batch(uploads: DataFrame, _: int) -> None:
        sheets = materialize(read_sheets(uploads), "sheets")
        run_writes_concurrently(
            spark,
            lambda: table.upsert(sheets),
            lambda: quarantine.upsert(filter_unusable_files(sheets)),
        )

    return start(
        read_upload_stream(spark, inbox_path), process_batch, output_path, trigger
    )


def start_link_stream(
    links: DataFrame, job: LinkJob, output_path: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Run ``job`` on each micro-batch of links and add the results to the ``RunOutput`` tables at ``output_path``.

    Each micro-batch has its own work folder, so a replay skips completed fetches and model requests. Each also
    records a ``RunProgress`` row, where a link that reappears in a later micro-batch is counted again.
    """
    spark = links.sparkSession
    output = RunOutput(spark, output_path)

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        work_folder = WorkFolder(spark, f"{output_path}/work/{micro_batch_id}")
        outcomes = job.outcomes(batch_df, work_folder)
        work_folder.once("output", lambda: output.add(outcomes))
        work_folder.once(
            "progress",
            lambda: RunProgress(output).record(
                micro_batch_id + 1, outcomes, truth=None, links_total=None
            ),
        )

    return start(links, process_batch, output_path, trigger)


def article_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the output table of ``start_article_stream``: the latest complete, cleaned article per URL."""
    return VersionedTable(
        spark,
        f"{output_path}/articles",
        lambda articles: latest(articles, ["url"], RESPONSE_ORDER),
    )


def start_article_stream(
    responses: DataFrame,
    output_path: str,
    profile: SelectorProfile = EXTENDED_PROFILE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Extract and clean articles from fetched pages. A late or failed response never overwrites a newer article."""
    table = article_table(responses.sparkSession, output_path)
    pages = responses.select("url", "fetch_id", "fetched_at", "status", "html")

    def process_batch(articles: DataFrame, _: int) -> None:
        # Deduplicate first to avoid cleaning every version of a frequently fetched page.
        table.upsert(clean_articles(latest(articles, ["url"], RESPONSE_ORDER)))

    return start(
        extract_complete_articles(pages, profile).drop("status"),
        process_batch,
        output_path,
        trigger,
    )
