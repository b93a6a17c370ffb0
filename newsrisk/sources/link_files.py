"""CSV reader and writer for link lists too large for a workbook."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from newsrisk.schemas import LINK_ROWS_SCHEMA, STRING, require_schema, build_schema

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
_ROWS_PER_FILE = 1_000_000


def write_link_files(links: DataFrame, path: str) -> None:
    """Write links as CSV files to a new directory. Nulls become empty fields and empty strings are quoted."""
    writer = require_schema(links, LINK_ROWS_SCHEMA, "links").write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.csv(path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", **_CSV_OPTIONS)


def read_link_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with identical headers, using the column types in ``LINK_ROWS_SCHEMA``.

    Columns may appear in any order, and extra columns are dropped. A missing column raises ``SchemaError``
    immediately, and a value of the wrong type fails the job instead of silently becoming null.
    """
    header = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).columns
    column_types = {field.name: field.dataType for field in LINK_ROWS_SCHEMA}
    df = spark.read.csv(
        path,
        schema=build_schema(
            **{name: column_types.get(name, STRING) for name in header}
        ),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Use a random sentinel: the default, "", would also read quoted empty strings as null.
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    return require_schema(df, LINK_ROWS_SCHEMA, path)
