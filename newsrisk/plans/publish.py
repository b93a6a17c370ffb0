"""Validated loads that write valid rows to a table and quarantine the rest, so no rows are dropped."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsrisk.functions.dates import utc_day
from newsrisk.functions.urls import url_host, url_validation_error
from newsrisk.schemas import PAST_EVENTS_SCHEMA, RESULT_COLUMNS, STRING, require_schema
from newsrisk.sources.folders import Folder
from newsrisk.sources.link_files import read_link_files
from newsrisk.sources.tables import (
    LOAD,
    VersionedTable,
    VersionStore,
    read_folders,
    run_writes_concurrently,
)

_VALIDATED_SCHEMA = StructType(
    [*PAST_EVENTS_SCHEMA, StructField("null_column", STRING)]
)


def write_with_quarantine(
    df: DataFrame, error_col: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write rows with a null ``error_col`` to the table, quarantine the rest, and read back the union of both."""
    spark = df.sparkSession
    is_valid = F.col(error_col).isNull()
    valid, quarantined = run_writes_concurrently(
        spark,
        lambda: VersionedTable(spark, table_path).replace(df.filter(is_valid)),
        lambda: VersionedTable(spark, quarantine_path).replace(df.filter(~is_valid)),
    )
    return valid.union(quarantined)


def ingest_link_files(
    spark: SparkSession, source_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load CSV link lists, add a ``host`` column, and quarantine invalid links with the reason in ``problem``."""
    links = read_link_files(spark, source_path).withColumns(
        {"host": url_host("url"), "problem": url_validation_error("url")}
    )
    return write_with_quarantine(links, "problem", table_path, quarantine_path)


class PublishedEvents:
    """Events partitioned by the UTC day of ``written_at``, so each day can be reprocessed independently.

    Each publish is a single write to a new version, with ``part=events`` and ``part=quarantine`` subpartitions under
    each day. A day is read from the latest committed version that contains it, so an interrupted write leaves both
    subpartitions of every day unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def publish(self, events: DataFrame) -> None:
        """Overwrite the day partitions present in ``events``.

        Rows with a null result column are quarantined and tagged with the name of the first such column.
        """
        first_null_col = F.coalesce(
            *(F.when(F.col(name).isNull(), name) for name in RESULT_COLUMNS)
        )
        subpartition = F.when(first_null_col.isNull(), "events").otherwise("quarantine")
        validated = require_schema(events, PAST_EVENTS_SCHEMA, "events").withColumns(
            {
                "null_column": first_null_col,
                "day": utc_day("written_at"),
                "part": subpartition,
            }
        )
        # Rebalance so a low-volume day gets a single file while a high-volume day is still split across tasks.
        self.versions.add(
            LOAD,
            validated.hint("rebalance", "day").write.partitionBy("day", "part").parquet,
        )

    def day_folders(self, days: Iterable[date] | None = None) -> list[str]:
        """Return the latest partition path for each published day, optionally restricted to ``days``."""
        entries = (
            (name, path)
            for path in self.versions.required()
            for name in Folder(self.spark, path).names()
        )
        latest_paths = {
            name: f"{path}/{name}" for name, path in entries if name.startswith("day=")
        }
        requested = (
            latest_paths.keys() if days is None else {f"day={day}" for day in days}
        )
        return [latest_paths[name] for name in sorted(latest_paths.keys() & requested)]

    def events(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the valid rows with their ``day``. Passing ``days`` prunes all other partitions."""
        return (
            self._read(days).filter(F.col("null_column").isNull()).drop("null_column")
        )

    def quarantine(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return the quarantined rows, with ``null_column`` naming the first null result column."""
        return self._read(days).filter(F.col("null_column").isNotNull())

    def _read(self, days: Iterable[date] | None) -> DataFrame:
        return read_folders(
            self.spark, self.day_folders(days), _VALIDATED_SCHEMA
        ).withColumn("day", utc_day("written_at"))
