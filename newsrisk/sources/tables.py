"""Input table readers, and versioned output tables that support overwrites and upserts with concurrent readers."""

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsrisk.schemas import TABLE_SCHEMAS, require_schema
from newsrisk.sources.folders import Folder

MergeFn = Callable[[DataFrame], DataFrame]

FULL, LOAD = "full", "load"
MIN_LOADS_TO_COMPACT, MAX_PENDING_LOADS = 8, 200

_VERSION_NAME_PATTERN = re.compile(rf"(\d{{8}})-(?:{FULL}|{LOAD})")
_SUCCESS_MARKER = "_SUCCESS"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder and validate it against the expected schema."""
    return require_schema(spark.read.parquet(path), schema, path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several of the standard tables."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_folders(
    spark: SparkSession, paths: list[str], schema: StructType | None = None
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``, without inferring partition columns."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("recursiveFileLookup", True).parquet(*paths)


def run_writes_concurrently(
    spark: SparkSession, *write_fns: Callable[[], object]
) -> list:
    """Run independent writes concurrently and return their results. A single write often underutilizes the cluster."""
    # The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [pool.submit(inherit_job_group(write_fn)) for write_fn in write_fns]
    return [future.result() for future in futures]


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


class VersionStore:
    """Immutable versions stored as numbered subfolders. A version is visible only once it has a success marker.

    Readers therefore still see the previous data after a partial write, and files are never deleted while being
    read. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)

    def add(self, kind: str, write_fn: Callable[[str], None]) -> str:
        """Write the next version with ``write_fn`` and commit it as a snapshot (FULL) or an incremental load (LOAD)."""
        version_numbers = [
            int(_VERSION_NAME_PATTERN.fullmatch(name)[1]) for name in self._names()
        ]
        name = f"{max(version_numbers, default=0) + 1:08d}-{kind}"
        write_fn(f"{self.path}/{name}")
        self._folder.touch(f"{name}/{_SUCCESS_MARKER}")
        return f"{self.path}/{name}"

    def current(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the committed loads after it, oldest first."""
        paths = []
        for name in reversed(self._names()):
            if self._folder.has(f"{name}/{_SUCCESS_MARKER}"):
                paths.append(f"{self.path}/{name}")
                if name.endswith(FULL):
                    break
        return paths[::-1]

    def required(self) -> list[str]:
        """Like ``current``, but raise ``FileNotFoundError`` if no version has been committed."""
        if paths := self.current():
            return paths
        raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current ones, which a retention policy may remove."""
        current_paths = self.current()
        all_paths = (f"{self.path}/{name}" for name in self._names())
        return [path for path in all_paths if current_paths and path < current_paths[0]]

    def size_of(self, path: str) -> int:
        """Return the size of a version in bytes."""
        return self._folder.size_of(path.removeprefix(f"{self.path}/"))

    def _names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]


class VersionedTable:
    """A table backed by a ``VersionStore``, where each version is a plain Parquet folder committed atomically.

    ``merge_fn`` enables upserts through merge-on-read. It reduces any mix of old and new rows to those to retain, and
    must be insensitive to order and duplicates. An upsert writes only its own rows and ``read`` merges pending loads,
    so upserts are idempotent and their cost scales with the load rather than the table. ``part`` is the partition
    expression. It requires a ``schema``, because an empty partitioned version has no data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: MergeFn | None = None,
        schema: StructType | None = None,
        part: Column | None = None,
    ):
        self.spark = spark
        self.versions = VersionStore(spark, path)
        self._merge = merge_fn
        self._schema = schema
        self._part = part

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions.current())

    def read(self) -> DataFrame:
        """Read the table's current rows. Later writes don't affect the result."""
        paths = self.versions.required()
        rows = read_folders(self.spark, paths, self._schema)
        return rows if len(paths) == 1 else self._merged(rows)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``rows``, and return them as read back from storage."""
        return self._write(FULL, rows)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` into the table, and return only this load as read back from storage."""
        load_df = self._write(LOAD, self._merged(rows))
        if self._is_worth_compacting():
            self.compact()
        return load_df

    def compact(self) -> None:
        """Compact pending loads into a single snapshot, so that reads no longer need a merge."""
        if len(self.versions.current()) > 1:
            self._write(FULL, self.read())

    def _is_worth_compacting(self) -> bool:
        """Return whether to compact. Waiting until the loads reach the base version's size bounds write amplification."""
        base_path, *load_paths = self.versions.current()
        if not MIN_LOADS_TO_COMPACT <= len(load_paths) < MAX_PENDING_LOADS:
            return len(load_paths) >= MAX_PENDING_LOADS
        return sum(map(self.versions.size_of, load_paths)) >= self.versions.size_of(
            base_path
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        if self._merge is None:
            raise ValueError(
                f"{self.versions.path} must be opened with its merge rule to hold several loads."
            )
        return self._merge(rows)

    def _write(self, kind: str, rows: DataFrame) -> DataFrame:
        writer = (
            rows.write
            if self._part is None
            else rows.withColumn("part", self._part).write.partitionBy("part")
        )
        path = self.versions.add(kind, writer.parquet)
        self._schema = rows.schema
        return read_folders(self.spark, [path], self._schema)
