"""A Spark data source that writes a set of workbooks and commits it atomically.

Each export is written to a new subfolder of its destination, and readers use the latest committed one.
Tasks write the workbooks and their part of the ``manifest`` under deterministic names, so task retries are
idempotent. The commit writes a single marker file, regardless of the number of workbooks.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsrisk.functions.batches import iter_rows
from newsrisk.schemas import LONG, STRING, build_schema
from newsrisk.sources import xlsx
from newsrisk.sources.folders import Folder, resolve_arrow_path, new_file

# A sheet is keyed by ``batch_id`` and its starting offset, ``first``. Its rows must be contiguous and sorted, header
# first. Only the header row carries the file's relative ``path`` and ``xml_bytes``, an upper bound on the XML size.
SHEET_COLUMNS = ["batch_id", "first", "path", "xml_bytes", "xml"]
MANIFEST_SCHEMA = build_schema(batch_id=LONG, first=LONG, path=STRING, rows=LONG)

_EXPORT_NAME_PATTERN = re.compile(r"export-(\d{8})-[0-9a-f]{8}")
_SUCCESS_MARKER = "_SUCCESS"


def list_committed_exports(spark: SparkSession, destination: str) -> Iterator[str]:
    """List the folders of committed exports, newest first. The first is published and the rest are superseded."""
    folder = Folder(spark, destination)
    export_names = filter(_EXPORT_NAME_PATTERN.fullmatch, reversed(folder.names()))
    return (
        f"{folder.absolute()}/{name}"
        for name in export_names
        if folder.has(f"{name}/{_SUCCESS_MARKER}")
    )


class WorkbookSink(DataSource):
    """Writes rows with ``SHEET_COLUMNS`` to a ``Folder.uri()``. Only the "overwrite" save mode is supported.

    An export with fewer data rows than the ``minRows`` option fails instead of being published.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook_set"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if schema.names != SHEET_COLUMNS or not overwrite:
            raise ValueError(
                f"A set of workbooks is saved in the mode overwrite, from the columns {SHEET_COLUMNS}."
            )
        return _ExportWriter(self.options["path"], int(self.options.get("minRows", 0)))


@dataclass
class _ExportCommitMessage(WriterCommitMessage):
    rows: int


class _ExportWriter(DataSourceArrowWriter):
    def __init__(self, destination: str, min_rows: int):
        filesystem, root = resolve_arrow_path(destination, ".")
        names = (
            entry.base_name
            for entry in filesystem.get_file_info(
                FileSelector(root, allow_not_found=True)
            )
        )
        last_export_number = max(
            (
                int(match[1])
                for match in map(_EXPORT_NAME_PATTERN.fullmatch, names)
                if match
            ),
            default=0,
        )
        # The random suffix stops a failed export's straggler tasks from writing into the next, which may reuse its number.
        self._folder = f"{destination.rstrip('/')}/export-{last_export_number + 1:08d}-{uuid.uuid4().hex[:8]}"
        self._min_rows = min_rows

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        manifest_entries = list(self._write_sheets(iter_rows(batches)))
        with new_file(
            self._folder, f"manifest/part-{TaskContext.get().partitionId():05d}.parquet"
        ) as stream:
            pq.write_table(
                pa.Table.from_pylist(
                    manifest_entries, to_arrow_schema(MANIFEST_SCHEMA)
                ),
                stream,
            )
        return _ExportCommitMessage(sum(entry["rows"] for entry in manifest_entries))

    def commit(self, messages: list[_ExportCommitMessage]) -> None:
        if (total_rows := sum(message.rows for message in messages)) < self._min_rows:
            raise ValueError(
                f"The export has {total_rows} rows, but needs {self._min_rows} to be published."
            )
        with new_file(self._folder, _SUCCESS_MARKER) as marker:
            marker.write(f"{total_rows} rows\n".encode())

    def abort(self, messages: list[_ExportCommitMessage | None]) -> None:
        """Delete this export's folder unless it was committed. If the cleanup fails, the folder just stays uncommitted."""
        filesystem, export_path = resolve_arrow_path(self._folder, ".")
        if (
            filesystem.get_file_info(f"{export_path}/{_SUCCESS_MARKER}").type
            == FileType.NotFound
        ):
            with suppress(OSError):
                filesystem.delete_dir(export_path)

    def _write_sheets(self, rows: Iterable[tuple]) -> Iterator[dict]:
        for (batch_id, offset), sheet_rows in groupby(rows, lambda row: row[:2]):
            *_, path, xml_bytes, header_xml = next(sheet_rows)
            if path is None:
                continue
            if posixpath.isabs(path) or ":/" in path or ".." in path.split("/"):
                raise ValueError(
                    f"A workbook of a set must lie inside its folder, but {path} does not."
                )
            with new_file(self._folder, path) as stream:
                row_count = xlsx.write_sheet(
                    stream,
                    chain([header_xml], (row[-1] for row in sheet_rows)),
                    xml_bytes,
                )
            yield {
                "batch_id": batch_id,
                "first": offset,
                "path": path,
                "rows": row_count - 1,
            }
