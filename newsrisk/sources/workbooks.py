"""Read link and truth workbooks from a table, a path list or a stream, and query the parsed rows from any source.

See ``workbook_source`` for reading a folder of workbooks, and ``uploads`` for the file naming convention.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType

from newsrisk.functions.batches import make_row_udf, values_of
from newsrisk.schemas import LONG, ROW_KEY, STRING, TIMESTAMP, build_schema
from newsrisk.sources.folders import Folder, read_file_bytes, new_file
from newsrisk.sources.uploads import (
    CLASH,
    HEADERS,
    LINKS,
    MISSING,
    OK,
    SUPERSEDED,
    TRUTH,
    UPLOAD_SCHEMA,
    read_column,
    parse_upload_path,
)

SHEET_KEY = ["batch_id", "kind"]
UPLOAD_ORDER = ["uploaded_at", "file_id"]

_FILE_COLUMNS = ["file_id", *SHEET_KEY, "file_name", "uploaded_at", "state"]
_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)
_PARSED_SHEET_SCHEMA = build_schema(state=STRING, values=ArrayType(STRING))


def read_upload_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the xlsx files that arrive under ``input_dir`` as uploads with their ``content``."""
    folder = Folder(spark, input_dir).absolute()

    @F.arrow_udf(UPLOAD_SCHEMA)
    def parse_upload_metadata(
        paths: pa.Array, modification_times: pa.Array
    ) -> pa.Array:
        files = zip(paths.to_pylist(), modification_times.to_pylist())
        return pa.array(
            [
                parse_upload_path(path, folder, modified_at)
                for path, modified_at in files
            ],
            to_arrow_type(UPLOAD_SCHEMA),
        )

    # Skip names starting with "~", which are the lock files of open workbooks.
    options = {"pathGlobFilter": "[!~]*.{xlsx,XLSX}", "recursiveFileLookup": True}
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(input_dir)
    )
    upload_metadata = parse_upload_metadata("path", F.unix_micros("modificationTime"))
    return files_df.withColumn("upload", upload_metadata).select("upload.*", "content")


def read_named_sheets(runs_df: DataFrame) -> DataFrame:
    """Like ``read_sheets``, but read the files at each row's ``links_path`` and ``truth_path`` for its ``batch_id``."""
    paths_by_kind = F.create_map(
        *(expr for kind in HEADERS for expr in (F.lit(kind), F.col(f"{kind}_path")))
    )
    files_df = runs_df.select(
        "batch_id", F.explode(paths_by_kind).alias("kind", "file_name")
    ).where(F.col("file_name").isNotNull())
    default_metadata = {
        "file_id": F.xxhash64("file_name"),
        "uploaded_at": F.lit(None).cast(TIMESTAMP),
        "clash": F.lit(False),
    }
    base_uri = Folder(runs_df.sparkSession, ".").uri()

    def read_file(file_name: str, kind: str) -> tuple:
        return read_column(
            read_file_bytes(base_uri, file_name) if file_name else b"", kind
        )

    repartitioned_df = files_df.repartition(
        runs_df.sparkSession.sparkContext.defaultParallelism
    )
    return _explode_cells(
        repartitioned_df.withColumns(default_metadata), read_file, "file_name"
    )


def unpacked_file_path() -> Column:
    """Return the relative path that ``unpack_uploads`` writes an upload to."""
    uploaded_at = F.unix_micros("uploaded_at")
    return F.format_string(
        "%s/batch=%s.at=%s.file=%s.xlsx", "kind", "batch_id", uploaded_at, "file_id"
    )


def unpack_uploads(uploads_df: DataFrame, path: str) -> None:
    """Write a table of uploads to files, with one subfolder per kind and the metadata encoded in the file names."""
    folder = Folder(uploads_df.sparkSession, path)
    for kind in HEADERS:
        folder.create(kind)
    base_uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(*map(values_of, batch.columns)):
                with new_file(base_uri, file_name) as stream:
                    # The streaming source skips empty files, but an empty upload must still be reported as unreadable.
                    stream.write(content or b"\0")
        yield from ()

    files_df = uploads_df.where(F.col("kind").isin(*HEADERS)).select(
        unpacked_file_path().alias("name"), "content"
    )
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_sheets(uploads_df: DataFrame) -> DataFrame:
    """Read the latest upload per batch and kind into one row per cell, with ``state``, ``row_idx`` and ``value``.

    ``row_idx`` is assigned before any filtering, and blank rows keep their index. A file without data rows produces
    one row with a null ``row_idx`` to preserve its state. Files with conflicting names produce no data rows.
    """
    non_key_columns = [name for name in uploads_df.columns if name not in SHEET_KEY]
    has_batch_name = (
        F.count("batch_name") > 0 if "batch_name" in non_key_columns else F.lit(False)
    )
    latest_df = uploads_df.groupBy(*SHEET_KEY).agg(
        F.max_by(F.struct(*non_key_columns), F.struct(*UPLOAD_ORDER)).alias("upload"),
        (has_batch_name & (F.count("*") > 1)).alias("clash"),
    )
    return _explode_cells(
        latest_df.select(*SHEET_KEY, "clash", "upload.*").select(
            *uploads_df.columns, "clash"
        ),
        read_column,
    )


def _explode_cells(
    files_df: DataFrame, read_fn: Callable[..., tuple], source_col: str = "content"
) -> DataFrame:
    # Each result holds an entire sheet column, so emit it from the Python worker before reading the next file.
    sheets_df = files_df.withColumn(
        "sheet", make_row_udf(read_fn, _PARSED_SHEET_SCHEMA, size=1)(source_col, "kind")
    )
    state = F.when(F.col("clash"), CLASH).otherwise(F.col("sheet.state")).alias("state")
    cells = F.posexplode_outer(F.when(~F.col("clash"), F.col("sheet.values"))).alias(
        "row_idx", "value"
    )
    exploded_df = sheets_df.select(
        *files_df.drop("content", "clash").columns, state, cells
    )
    return exploded_df.withColumn("row_idx", F.col("row_idx").cast("long"))


def filter_data_rows(sheets_df: DataFrame) -> DataFrame:
    """Return the link and truth data rows from the output of ``read_sheets``."""
    return sheets_df.where(F.col("row_idx").isNotNull()).select(
        *SHEET_KEY, "row_idx", "file_id", "value"
    )


def select_sheet_column(sheets_df: DataFrame, kind: str, output_col: str) -> DataFrame:
    """Select the row key and value of each data row of the given ``kind``, with the value aliased to ``output_col``."""
    return (
        filter_data_rows(sheets_df)
        .where(F.col("kind") == kind)
        .select(*ROW_KEY, F.col("value").alias(output_col))
    )


def get_runnable_batches(sheets_df: DataFrame) -> DataFrame:
    """Return one row per usable link workbook in the output of ``read_sheets``, including those without data rows."""
    return _one_row_per_sheet(sheets_df).where(
        (F.col("kind") == LINKS) & (F.col("state") == OK)
    )


def get_file_states(sheets_df: DataFrame) -> DataFrame:
    """Return one row per file in ``sheets_df``, with its ``state`` and its data row count (``rows``)."""
    return sheets_df.groupBy(*_FILE_COLUMNS).agg(F.count("row_idx").alias("rows"))


def filter_unusable_files(files_df: DataFrame) -> DataFrame:
    """Filter ``read_sheets`` or ``get_file_states`` output to files that are missing, corrupt, in conflict or lack their header."""
    return files_df.where(~F.col("state").isin(OK, SUPERSEDED)).select(*_FILE_COLUMNS)


def _one_row_per_sheet(sheets_df: DataFrame) -> DataFrame:
    return sheets_df.where(F.col("row_idx").isNull() | (F.col("row_idx") == 0)).drop(
        "row_idx", "value"
    )


def validate_batches(sheets_df: DataFrame) -> DataFrame:
    """Report the state and row count of both workbooks per batch. A batch is ``ready`` if they are readable and aligned."""

    def when_kind(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    # Each flag is null if the sheet has no row at that position, and otherwise indicates whether the row has a value.
    row_flags_df = (
        sheets_df.where(F.col("state") != SUPERSEDED)
        .groupBy(*ROW_KEY)
        .agg(
            *(
                F.max(when_kind(kind, F.col("state"))).alias(f"{kind}_state")
                for kind in HEADERS
            ),
            *(
                F.max(
                    when_kind(
                        kind, F.when(F.isnotnull("row_idx"), F.isnotnull("value"))
                    )
                ).alias(kind)
                for kind in HEADERS
            ),
        )
    )
    batch_stats_df = row_flags_df.groupBy("batch_id").agg(
        *(
            F.coalesce(F.max(f"{kind}_state"), F.lit(MISSING)).alias(f"{kind}_state")
            for kind in HEADERS
        ),
        F.count(LINKS).alias("link_count"),
        F.count(TRUTH).alias("truth_count"),
        F.count_if(~F.col(LINKS)).alias("blank_links"),
        F.count_if(F.col(LINKS) & ~F.col(TRUTH).eqNullSafe(True)).alias(
            "unlabelled_links"
        ),
    )
    is_readable = (F.col("links_state") == OK) & (F.col("truth_state") == OK)
    is_aligned = (F.col("link_count") == F.col("truth_count")) & (
        F.col("unlabelled_links") == 0
    )
    return batch_stats_df.withColumn("ready", is_readable & is_aligned)
