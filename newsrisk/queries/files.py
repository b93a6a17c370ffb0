"""Queries for workbook ingestion, workbook export and publishing events partitioned by day."""

import sys
from contextlib import suppress
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.dates import utc_day
from newsrisk.operators.evaluate import with_standard_labels
from newsrisk.plans.publish import PublishedEvents
from newsrisk.schemas import ROW_KEY, RESULT_COLUMNS
from newsrisk.sources import workbooks
from newsrisk.sources.folders import materialize, new_scratch_path
from newsrisk.sources.result_workbooks import (
    build_numbered_targets,
    publish_workbooks,
    read_export,
    read_published,
    write_workbooks,
)
from newsrisk.sources.tables import VersionedTable, read_table
from newsrisk.sources.workbook_source import scan_sheets

# Republished workbooks only include events written at or after this cutoff.
RECENT_FROM = datetime(2024, 7, 29, tzinfo=UTC)


def _load_uploaded_sheets(spark: SparkSession, data_dir: str, inbox: str) -> DataFrame:
    workbooks.unpack_uploads(read_table(spark, data_dir, "workbook_files"), inbox)
    return scan_sheets(spark, inbox)


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Unpack the uploaded workbooks and read the latest for each batch, preserving sheet row positions."""
    output_dir = output_path or new_scratch_path(spark, "workbook-scan")
    sheets = VersionedTable(spark, f"{output_dir}/sheets").replace(
        _load_uploaded_sheets(spark, data_dir, f"{output_dir}/inbox")
    )
    VersionedTable(spark, f"{output_dir}/quarantine").replace(
        workbooks.filter_unusable_files(sheets)
    )
    return workbooks.filter_data_rows(sheets)


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's row count and status: read, superseded, corrupt or missing its header."""
    sheets = _load_uploaded_sheets(spark, data_dir, new_scratch_path(spark, "inbox"))
    return workbooks.get_file_states(sheets).drop("file_name")


def validate_workbook_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run which batches have readable link and ground-truth workbooks with aligned rows."""
    return workbooks.validate_batches(
        workbooks.read_sheets(read_table(spark, data_dir, "workbook_files"))
    )


def write_result_workbooks(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export the archive as one workbook per batch and read back the exported rows."""
    output_dir = output_path or new_scratch_path(spark, "result-workbooks")
    events = read_table(spark, data_dir, "past_events")
    write_workbooks(events, build_numbered_targets(events), output_dir)
    return read_export(spark, output_dir)


def republish_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    since: datetime = RECENT_FROM,
) -> DataFrame:
    """Publish the archive, then republish its recent valid events with a forced failure followed by a rerun.

    Returns the rows visible to readers after each republish attempt.
    """
    output_dir = output_path or new_scratch_path(spark, "published-workbooks")
    events = read_table(spark, data_dir, "past_events")
    recent_events = with_standard_labels(events).filter(
        F.col("valid") & (F.col("written_at") >= since)
    )

    def read_snapshot(stage: str) -> DataFrame:
        return read_published(spark, output_dir).select(
            F.lit(stage).alias("stage"), "*"
        )

    publish_workbooks(events, output_dir)
    # min_rows can never be met, so this export writes all its workbooks and then fails at commit time.
    with suppress(PySparkException, Py4JJavaError):
        publish_workbooks(recent_events, output_dir, min_rows=sys.maxsize)
    after_failure = materialize(read_snapshot("after_failure"), "published-rows")
    publish_workbooks(recent_events, output_dir)
    return after_failure.union(read_snapshot("after_rerun"))


def publish_event_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish the archive by day, republish the latest partition as the daily refresh does, and return the table."""
    events = read_table(spark, data_dir, "past_events")
    day = utc_day("written_at")
    event_table = PublishedEvents(
        spark, output_path or new_scratch_path(spark, "published")
    )
    event_table.publish(events)
    event_table.publish(events.filter(day == events.agg(F.max(day)).scalar()))
    return event_table.events().select(*ROW_KEY, "day", "written_at", *RESULT_COLUMNS)
