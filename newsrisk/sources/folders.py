"""Directory and file utilities for the cluster's shared filesystem."""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A directory accessed with the same Hadoop configuration as the session's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path without percent-encoding, as Spark expects."""
        return self._files.makeQualified(self._path).toString()

    def names(self, relative_path: str = ".") -> list[str]:
        """Return the sorted entry names in this directory or a subdirectory, or an empty list if it doesn't exist."""
        entries = (
            self._files.listStatus(self._make_path(self._path, relative_path))
            if self.has(relative_path)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, relative_path: str) -> bool:
        """Return whether the relative path exists."""
        return self._files.exists(self._make_path(self._path, relative_path))

    def size_of(self, relative_path: str) -> int:
        """Return the total size in bytes of the file or directory tree at the relative path."""
        return self._files.getContentSummary(
            self._make_path(self._path, relative_path)
        ).getLength()

    def create(self, relative_path: str = ".") -> None:
        """Create this directory or the given subdirectory if it doesn't exist."""
        self._files.mkdirs(self._make_path(self._path, relative_path))

    def touch(self, relative_path: str) -> None:
        """Create an empty marker file at the relative path if it doesn't exist."""
        self._files.createNewFile(self._make_path(self._path, relative_path))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subdirectory, yield its name, and delete it on exit."""
        staging_name = f".staging-{uuid.uuid4().hex}"
        self.create(staging_name)
        try:
            yield staging_name
        finally:
            self._files.delete(self._make_path(self._path, staging_name), True)


def resolve_arrow_path(folder_uri: str, path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. ``path`` may be relative to a ``Folder.uri()``, absolute, or have a scheme."""
    if re.match(r"\w+:/", path):
        resolved_uri = urlsplit(quote(path, safe=":/@"))
    else:
        base_uri = urlsplit(folder_uri)
        resolved_uri = base_uri._replace(
            path=posixpath.normpath(posixpath.join(base_uri.path, quote(path)))
        )
    return FileSystem.from_uri(
        resolved_uri._replace(
            scheme=_ARROW_SCHEMES.get(resolved_uri.scheme, resolved_uri.scheme)
        ).geturl()
    )


@contextmanager
def new_file(folder_uri: str, path: str) -> Iterator[BinaryIO]:
    """Open ``path`` for writing from a Python task, resolving relative paths against a ``Folder.uri()``.

    Data is written to a temporary file and renamed on success, so readers and task retries never see a partial file.
    """
    fs, target_path = resolve_arrow_path(folder_uri, path)
    fs.create_dir(posixpath.dirname(target_path))
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.unfinished"
    with fs.open_output_stream(temp_path) as stream:
        yield stream
    fs.move(temp_path, target_path)


def read_file_bytes(folder_uri: str, path: str) -> bytes | None:
    """Read a file's bytes from a Python task, or return None if it is unreadable. Paths resolve as in ``new_file``."""
    try:
        fs, source_path = resolve_arrow_path(folder_uri, path)
        with fs.open_input_file(source_path) as stream:
            return stream.read()
    except (OSError, ValueError):
        return None


def register_data_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source with the session if needed, and return its format name."""
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(source.name())
    ):
        spark.dataSource.register(source)
    # Spark looks the name up in the calling thread's active session, and a new thread has none.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    return source.name()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory set in ``spark.checkpoint.dir``.

    The directory is optional only in local mode, since a cluster's executors cannot access the driver's temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newsrisk-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/newsrisk-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed once and survives executor loss."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
