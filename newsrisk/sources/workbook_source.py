"""A Spark data source for a folder of link and truth workbooks.

The latest upload of each batch is determined from the file listing alone. Each task opens its own files, so workbooks
are never shuffled, and superseded or pruned files are never opened. Workbooks aren't splittable, but the format bounds
their size: a large file gets its own partition, and small files are packed together.
"""

import operator
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsrisk.schemas import LONG, STRING, build_schema
from newsrisk.sources.folders import (
    Folder,
    read_file_bytes,
    resolve_arrow_path,
    materialize,
    register_data_source,
)
from newsrisk.sources.uploads import (
    CLASH,
    SUPERSEDED,
    UPLOAD_SCHEMA,
    Upload,
    read_column,
    parse_upload_path,
)

SHEETS_SCHEMA = StructType(
    [*UPLOAD_SCHEMA, *build_schema(state=STRING, row_idx=LONG, value=STRING)]
)

# Sheets decompress to roughly 10x their file size. The cost of opening a file is estimated in equivalent bytes read.
_MAX_PARTITION_BYTES = 8 * 2**20
_OPEN_COST_BYTES = 4 * 2**10
_ROWS_PER_BATCH = 10_000

# These columns come from the file listing and are never null, so filters on them can prune whole files.
_PUSHDOWN_COLUMNS = {("file_id",), ("batch_id",), ("kind",), ("file_name",)}
_FILTER_PREDICATES = {
    datasource.IsNotNull: lambda column_value, _: True,
    datasource.In: lambda column_value, values: column_value in values,
    datasource.EqualTo: operator.eq,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.StringContains: operator.contains,
    datasource.StringEndsWith: str.endswith,
}

# An upload, its size in bytes, and its state if that is known without opening the file.
ListedFile = tuple[Upload, int, str | None]


def scan_sheets(
    spark: SparkSession,
    path: str,
    kind: str | None = None,
    predicate: Column | None = None,
) -> DataFrame:
    """Read the xlsx file at ``path``, or all xlsx files under it, as rows of ``SHEETS_SCHEMA``.

    The latest upload per batch and kind produces one row per cell, with ``row_idx`` and ``value``. Any other file
    (superseded, corrupt, empty or with a name conflict) produces one row with its ``state`` and a null ``row_idx``.

    ``predicate`` is pushed down so that only files that can match are opened; passing it enables filter pushdown for
    the session. The result is then materialized, because Spark 4.1 would otherwise leak pushed filters from one query
    on the DataFrame into the next.
    """
    folder = Folder(spark, path)
    if not folder.has("."):
        raise FileNotFoundError(f"There is no workbook or folder at {path}.")
    options = {
        "kind": kind or "",
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    reader = spark.read.format(register_data_source(spark, WorkbookSource)).options(
        **options
    )
    if predicate is None:
        return reader.load(folder.absolute())
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    return materialize(
        reader.option("pushFilters", True).load(folder.absolute()).where(predicate),
        "sheets",
    )


class WorkbookSource(DataSource):
    """Loads a ``Folder.absolute()`` for ``scan_sheets``. Options: ``kind``, ``minPartitions`` and ``pushFilters``."""

    @classmethod
    def name(cls) -> str:
        return "uploaded_sheets"

    def schema(self) -> StructType:
        return SHEETS_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        reader_cls = (
            _PruningReader
            if self.options.get("pushFilters") == "true"
            else _SheetReader
        )
        return reader_cls(
            self.options["path"],
            self.options.get("kind"),
            int(self.options.get("minPartitions", 1)),
        )


class _SheetReader(DataSourceReader):
    def __init__(self, path: str, kind: str | None, min_partitions: int):
        self._path = path
        self._kind = kind
        self._min_partitions = min_partitions
        self._filters: list[Filter] = []

    def partitions(self) -> list[InputPartition]:
        matching_files = [
            file
            for file in _assign_upload_states(self._uploads())
            if self._passes(file[0])
        ]
        return [
            InputPartition(files)
            for files in _pack_partitions(matching_files, self._min_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(SHEETS_SCHEMA)
        for upload, _, state in partition.value:
            state, values = (
                (state, [])
                if state
                else read_column(read_file_bytes("", upload.file_name), upload.kind)
            )
            cell_arrays = pa.array(range(len(values)) or [None], pa.int64()), pa.array(
                values or [None], pa.string()
            )
            metadata_arrays = (
                pa.repeat(pa.scalar(*value_and_type), len(cell_arrays[0]))
                for value_and_type in zip((*upload, state), schema.types)
            )
            yield from pa.table(
                [*metadata_arrays, *cell_arrays], schema=schema
            ).to_batches(_ROWS_PER_BATCH)

    def _uploads(self) -> Iterator[tuple[Upload, int]]:
        filesystem, root = resolve_arrow_path("", self._path)
        root_info = filesystem.get_file_info(root)
        for entry in (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(FileSelector(root, recursive=True))
        ):
            relative_path = entry.path.removeprefix(root)
            # Spark treats names starting with "." or "_" as hidden. A "~" prefix marks an open workbook's lock file.
            is_hidden = any(
                part.startswith((".", "_", "~")) for part in relative_path.split("/")
            )
            if (
                entry.type == FileType.File
                and entry.extension.lower() == "xlsx"
                and not is_hidden
            ):
                yield parse_upload_path(
                    self._path + relative_path,
                    self._path,
                    (entry.mtime_ns or 0) // 1000,
                    self._kind,
                ), entry.size

    def _passes(self, upload: Upload) -> bool:
        comparisons = (
            (type(f), getattr(upload, *f.attribute), getattr(f, "value", None))
            for f in self._filters
        )
        return all(
            _FILTER_PREDICATES[filter_type](column_value, filter_value)
            for filter_type, column_value, filter_value in comparisons
        )


class _PruningReader(_SheetReader):
    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self._filters = [
            f
            for f in filters
            if type(f) in _FILTER_PREDICATES and f.attribute in _PUSHDOWN_COLUMNS
        ]
        return [f for f in filters if f not in self._filters]


def _assign_upload_states(
    uploads: Iterable[tuple[Upload, int]],
) -> Iterator[ListedFile]:
    """Flag superseded and conflicting uploads. Runs before filtering, so pruning the latest never promotes an older one."""
    sheet_key = operator.attrgetter("batch_id", "kind")
    recency_key = operator.attrgetter("uploaded_at", "file_id", "file_name")
    newest_first = sorted(
        uploads,
        key=lambda file: (sheet_key(file[0]), recency_key(file[0])),
        reverse=True,
    )
    for candidates in (
        list(files)
        for _, files in groupby(newest_first, lambda file: sheet_key(file[0]))
    ):
        has_conflict = len(candidates) > 1 and any(
            upload.batch_name is not None for upload, _ in candidates
        )
        for rank, (upload, size) in enumerate(candidates):
            yield upload, size, CLASH if has_conflict else SUPERSEDED if rank else None


def _pack_partitions(
    files: list[ListedFile], min_partitions: int
) -> Iterator[list[ListedFile]]:
    """Bin-pack files into partitions of roughly equal cost, largest first. Always yields at least one partition."""

    def estimate_cost(file: ListedFile) -> int:
        _, size, state = file
        return _OPEN_COST_BYTES + (0 if state else size)

    target_cost = min(
        _MAX_PARTITION_BYTES, sum(map(estimate_cost, files)) / min_partitions
    )
    partition_files = []
    partition_cost = 0
    for file in sorted(files, key=estimate_cost, reverse=True):
        if partition_files and partition_cost >= target_cost:
            yield partition_files
            partition_files, partition_cost = [], 0
        partition_files.append(file)
        partition_cost += estimate_cost(file)
    yield partition_files
