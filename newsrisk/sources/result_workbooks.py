"""Export rows as one xlsx workbook per batch, and read the exported workbooks.

``publish_workbooks`` atomically replaces a whole set of workbooks. ``write_workbooks`` writes files to fixed paths.
"""

import shutil
import string
from collections.abc import Iterator, Sequence
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.batches import to_record_batches, iter_rows
from newsrisk.functions.text import fill_template
from newsrisk.operators.groups import with_running_aggregates, get_shuffle_partitions
from newsrisk.schemas import LONG, RESULT_COLUMNS, STRING, SchemaError, build_schema
from newsrisk.sources import xlsx
from newsrisk.sources.folders import (
    Folder,
    read_file_bytes,
    resolve_arrow_path,
    new_file,
    register_data_source,
)
from newsrisk.sources.tables import VersionedTable
from newsrisk.sources.uploads import MISSING, NO_COLUMN, OK, UNREADABLE
from newsrisk.sources.workbook_sink import (
    MANIFEST_SCHEMA,
    SHEET_COLUMNS,
    WorkbookSink,
    list_committed_exports,
)

_ROWS_PER_BLOCK = 10_000
_TASKS_PER_CORE = 3
_MAX_BUFFER_BYTES = 4 * 2**20
_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
# An unescaped carriage return would be read back as a line feed.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Characters to escape or strip. Listed individually, as Java uses a lookup table for those but checks ranges one by one.
_NEEDS_ESCAPING_PATTERN = (
    "[&<>_"
    + "".join(rf"\x{code:02x}" for code in range(32) if chr(code) not in "\t\n")
    + r"\ufffe-\uffff]"
)

# Inline strings stay text even if they look like a number or a formula.
_CELL_TEMPLATE = '<c r="{letter}{number}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
_ROW_TEMPLATE = '<row r="{number}">{cells}</row>'


class ExportResult(NamedTuple):
    """The files written by this export, and stale files from earlier exports that the caller may want to delete."""

    current: DataFrame
    stale: DataFrame


def _escape_cell_text(value: Column) -> Column:
    """Strip invalid characters, truncate to the cell length limit and escape the text for XML."""
    escaped = F.substring(
        F.regexp_replace(value, _INVALID_XML_CHARS, ""), 1, xlsx.MAX_CELL_CHARACTERS
    )
    # Readers decode "_x0041_" as a character code unless its leading underscore is itself escaped.
    escaped = F.regexp_replace(escaped, r"_(?=x\p{XDigit}{4}_)", "_x005F_")
    for character, escape in _XML_ESCAPES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(escape))
    # Most values need no escaping, so a single check lets them skip the passes above.
    return F.when(
        (F.octet_length(value) > xlsx.MAX_CELL_CHARACTERS)
        | value.rlike(_NEEDS_ESCAPING_PATTERN),
        escaped,
    ).otherwise(value)


def _build_row_xml(row_number: Column, values: Sequence[Column | str]) -> Column:
    def build_cell_xml(value: Column, column_letter: Column) -> Column:
        return F.when(
            value != "",
            fill_template(
                _CELL_TEMPLATE,
                letter=column_letter,
                number=row_number,
                text=_escape_cell_text(value),
            ),
        )

    cells = F.zip_with(
        F.array(*values),
        F.lit(list(string.ascii_uppercase[: len(values)])),
        build_cell_xml,
    )
    return fill_template(
        _ROW_TEMPLATE, number=row_number, cells=F.array_join(cells, "")
    ).alias("xml")


def _build_sheet_xml(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    data_rows_per_sheet: int,
) -> DataFrame:
    """Render each row as a ``<row>`` element, with its row ``number`` and its sheet's starting offset (``first``)."""
    indexed_df = with_running_aggregates(
        rows.select(*dict.fromkeys(["batch_id", *order, *columns])),
        ["batch_id"],
        F.floor(F.col(order[0]) / _ROWS_PER_BLOCK),
        order,
        position=(F.sum, F.lit(1)),
    ).fillna(0, ["position"])
    index_in_sheet = F.col("position") % data_rows_per_sheet
    numbered_df = indexed_df.withColumns(
        {"first": F.col("position") - index_in_sheet, "number": index_in_sheet + 2}
    )
    return numbered_df.select(
        "batch_id", "first", "number", _build_row_xml(F.col("number"), columns)
    )


def _continuation_path(path_col: str) -> Column:
    """Return the batch's path, with the ``first`` offset added to the file name for continuation sheets."""
    suffixed_path = F.concat(
        F.regexp_replace(path_col, r"(?i)\.xlsx\z", ""),
        F.lit(".first="),
        "first",
        F.lit(".xlsx"),
    )
    return (
        F.when(F.col("first") > 0, suffixed_path)
        .otherwise(F.col(path_col))
        .alias(path_col)
    )


def _build_header_rows(
    rows: DataFrame, names: DataFrame, columns: Sequence[str], data_rows_per_sheet: int
) -> DataFrame:
    """Build the header row of each output file, with the file metadata that the sink needs."""
    max_escape_length = max(map(len, _XML_ESCAPES.values()))
    text_bytes = F.octet_length(F.concat_ws("", *columns)).cast("long")
    row_bytes = max_escape_length * text_bytes + len(
        _ROW_TEMPLATE + _CELL_TEMPLATE * len(columns)
    )
    sizes_df = rows.groupBy("batch_id").agg(
        (F.count("*") - 1).alias("last"), F.sum(row_bytes).alias("xml_bytes")
    )
    batches_df = names.join(sizes_df, "batch_id", "left").fillna(
        0, ["last", "xml_bytes"]
    )
    sheets_df = batches_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "last", F.lit(data_rows_per_sheet)))
    )
    header_cols = F.lit(1).alias("number"), _build_row_xml(
        F.lit(1), [F.lit(name) for name in columns]
    )
    return sheets_df.select(
        "batch_id", "first", _continuation_path("path"), "xml_bytes", *header_cols
    )


def _save_export(
    rows: DataFrame,
    names: DataFrame,
    destination: str,
    columns: Sequence[str],
    order: Sequence[str],
    rows_per_sheet: int,
    min_rows: int = 0,
) -> str:
    if not 2 <= rows_per_sheet <= xlsx.MAX_ROWS:
        raise ValueError(
            f"A sheet has from 2 to {xlsx.MAX_ROWS} rows, the header included."
        )
    spark = rows.sparkSession
    sheet_key = ["batch_id", "first"]
    data_df = _build_sheet_xml(rows, columns, order, rows_per_sheet - 1)
    xml_df = _build_header_rows(rows, names, columns, rows_per_sheet - 1).unionByName(
        data_df, allowMissingColumns=True
    )
    # Every file has a fixed overhead, so set the partition count explicitly instead of deriving it from data size.
    sorted_df = xml_df.repartition(
        get_shuffle_partitions(rows), *sheet_key
    ).sortWithinPartitions(*sheet_key, "number")
    writer = sorted_df.select(*SHEET_COLUMNS).write.format(
        register_data_source(spark, WorkbookSink)
    )
    writer.mode("overwrite").option("minRows", min_rows).save(
        Folder(spark, destination).uri()
    )
    return get_published_folder(spark, destination)


def publish_workbooks(
    rows: DataFrame,
    destination: str,
    names: DataFrame | None = None,
    columns: Sequence[str] = RESULT_COLUMNS,
    order: Sequence[str] = ("row_idx",),
    rows_per_sheet: int = xlsx.MAX_ROWS,
    min_rows: int = 0,
) -> str:
    """Publish one workbook per batch at ``destination``, replacing the previous set, and return their folder.

    Publishing is atomic: readers always see exactly one complete export. The published set is unchanged if the export
    fails or has fewer than ``min_rows`` rows, which guards against publishing a broken run. An empty export leaves
    no workbooks published.

    ``names`` (``batch_id``, ``path``) selects the batches, including empty ones, and sets their relative paths. A batch
    too long for one sheet is split into continuation files, each named after its starting offset. The first column of
    ``order`` must be a row position.
    """
    if names is None:
        names = build_numbered_targets(rows)
    elif (
        len(
            set(
                names.agg(
                    F.count("*"), F.count_distinct("batch_id"), F.count_distinct("path")
                ).first()
            )
        )
        > 1
    ):
        raise SchemaError("names: each workbook needs a batch_id and a path of its own")
    return _save_export(
        rows, names, destination, columns, order, rows_per_sheet, min_rows
    )


def get_published_folder(spark: SparkSession, destination: str) -> str:
    """Return the folder of the latest committed export at ``destination``, which holds only the published workbooks."""
    for folder in list_committed_exports(spark, destination):
        return folder
    raise FileNotFoundError(f"No export to {destination} has finished yet.")


def read_published(
    spark: SparkSession, destination: str, columns: Sequence[str] = RESULT_COLUMNS
) -> DataFrame:
    """Read the rows of the currently published workbooks, with their ``batch_id`` and ``position``."""
    folder = get_published_folder(spark, destination)
    return _filter_readable_rows(
        read_workbooks(_read_export_manifest(spark, folder), folder, columns)
    )


def _read_export_manifest(spark: SparkSession, export_path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{export_path}/manifest")


def manifest_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the manifest of all files ``write_workbooks`` wrote for ``folder``. ``current`` marks the latest export."""
    return VersionedTable(spark, f"{folder}/manifest")


def write_workbooks(
    rows: DataFrame,
    targets_df: DataFrame,
    folder: str,
    columns: Sequence[str] = RESULT_COLUMNS,
    order: Sequence[str] = ("row_idx",),
    rows_per_sheet: int = xlsx.MAX_ROWS,
) -> ExportResult:
    """Like ``publish_workbooks``, but write each workbook to its exact path in ``targets_df`` (``batch_id``, ``path``).

    Relative paths are resolved against ``folder``. All workbooks are staged first, so a failure while generating them
    changes no target file. Each file is then replaced atomically; an interruption at that stage leaves a mix of old and
    new files until the rerun. No other files are modified, so those left by earlier exports are returned as stale.
    """
    spark = rows.sparkSession
    output_folder = Folder(rows.sparkSession, folder)
    with output_folder.staging() as staging_dir:
        staged_path = _save_export(
            rows,
            build_numbered_targets(targets_df),
            f"{folder}/{staging_dir}",
            columns,
            order,
            rows_per_sheet,
        )
        staged_df = _read_export_manifest(spark, staged_path).withColumnRenamed(
            "path", "source"
        )
        files_df = staged_df.join(targets_df, "batch_id").select(
            "batch_id", "first", _continuation_path("path"), "rows", "source"
        )
        entries_df = _copy_files(
            files_df, Folder(spark, staged_path).uri(), output_folder.uri()
        ).withColumn("current", F.lit(True))
        manifest = manifest_table(spark, folder)
        if manifest.exists():
            stale_df = manifest.read().join(files_df, "path", "left_anti")
            entries_df = entries_df.unionByName(
                stale_df.withColumn("current", F.lit(False)), allowMissingColumns=True
            )
        entries_df = manifest.replace(entries_df)
    return ExportResult(
        *(
            entries_df.filter(F.col("current") == is_current).drop("current", "rows")
            for is_current in (True, False)
        )
    )


def _copy_files(files_df: DataFrame, source_uri: str, target_uri: str) -> DataFrame:
    """Copy each file from ``source`` to ``path`` when the returned DataFrame is evaluated. The copy is idempotent."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_path, target_path in zip(
                batch["source"].to_pylist(), batch["path"].to_pylist()
            ):
                filesystem, resolved_path = resolve_arrow_path(source_uri, source_path)
                with filesystem.open_input_stream(
                    resolved_path
                ) as input_stream, new_file(target_uri, target_path) as output_stream:
                    shutil.copyfileobj(input_stream, output_stream)
            yield batch

    return (
        files_df.repartition(get_shuffle_partitions(files_df))
        .mapInArrow(copy_partition, files_df.schema)
        .drop("source")
    )


def read_workbooks(
    files_df: DataFrame, folder: str, columns: Sequence[str] = RESULT_COLUMNS
) -> DataFrame:
    """Read the workbooks in ``files_df`` (``batch_id``, ``first``, ``path``), numbering ``position`` from ``first``.

    ``columns`` are matched by header, and empty cells are null. A file that is missing, is corrupt or lacks a required
    header produces one row with the corresponding ``state`` and a null position.
    """
    schema = build_schema(
        batch_id=LONG,
        path=STRING,
        state=STRING,
        position=LONG,
        **dict.fromkeys(columns, STRING),
    )
    base_uri = Folder(files_df.sparkSession, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, offset, path in iter_rows(batches):
            content = (
                None
                if path is None
                else read_file_bytes(base_uri, path) if path else b""
            )
            rows = (
                (batch_id, path, OK, *row)
                for row in _read_rows_by_header(content, columns, offset)
            )
            try:
                yield from _buffer_batches(to_record_batches(rows, schema))
            except _UnusableWorkbookError as exc:
                yield from to_record_batches(
                    [(batch_id, path, *exc.args, *[None] * (1 + len(columns)))], schema
                )

    return (
        _schedule_largest_first(files_df)
        .select("batch_id", "first", "path")
        .mapInArrow(read_partition, schema)
    )


def _schedule_largest_first(files_df: DataFrame) -> DataFrame:
    """Repartition so that files with a high ``rows`` count start first. Workbooks aren't splittable, so this limits stragglers."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    if "rows" not in files_df.columns:
        return files_df.repartition(parallelism)
    is_large = F.coalesce(F.col("rows") > _ROWS_PER_BLOCK, F.lit(False))
    return (
        files_df.filter(is_large)
        .repartition(parallelism)
        .union(files_df.filter(~is_large).repartition(_TASKS_PER_CORE * parallelism))
    )


class _UnusableWorkbookError(Exception):
    """Raised when a workbook is missing, is corrupt or lacks a required header. The argument is its state."""


def _read_rows_by_header(
    content: bytes | None, columns: Sequence[str], offset: int
) -> Iterator[tuple]:
    if content is None:
        raise _UnusableWorkbookError(MISSING)
    try:
        sheet_rows = xlsx.iter_sheet_rows(content)
        row_number, header = next(sheet_rows, (1, {}))
        index_by_header = {
            text: index for index, text in sorted(header.items(), reverse=True)
        }
        if row_number == 1 and index_by_header.keys() >= set(columns):
            column_indices = [index_by_header[name] for name in columns]
            yield from (
                (offset + row_number - 2, *map(cells.get, column_indices))
                for row_number, cells in sheet_rows
            )
            return
    except (
        Exception
    ) as exc:  # A corrupt file can raise almost any error from the zip, XML or number parsers.
        raise _UnusableWorkbookError(UNREADABLE) from exc
    raise _UnusableWorkbookError(NO_COLUMN)


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, as corruption may only surface at the end. Large buffers spill to disk."""
    with SpooledTemporaryFile(_MAX_BUFFER_BYTES) as buffer:
        batch_metadata = [
            (buffer.write(batch.serialize()), batch.schema) for batch in batches
        ]
        buffer.seek(0)
        for size, schema in batch_metadata:
            yield pa.ipc.read_record_batch(pa.py_buffer(buffer.read(size)), schema)


def build_numbered_targets(df: DataFrame) -> DataFrame:
    """Assign a file name to each distinct ``batch_id``."""
    return (
        df.select("batch_id")
        .distinct()
        .withColumn("path", F.format_string("batch=%s.xlsx", "batch_id"))
    )


def read_export(
    spark: SparkSession, folder: str, columns: Sequence[str] = RESULT_COLUMNS
) -> DataFrame:
    """Read the rows of the current workbooks in the manifest of ``folder``, with their ``batch_id`` and ``position``."""
    return _filter_readable_rows(
        read_workbooks(
            manifest_table(spark, folder).read().filter("current"), folder, columns
        )
    )


def _filter_readable_rows(rows: DataFrame) -> DataFrame:
    readable_check = F.assert_true(
        F.col("state") == OK, F.concat_ws(" is ", "path", "state")
    ).isNull()
    return rows.filter(readable_check).drop("path", "state")
