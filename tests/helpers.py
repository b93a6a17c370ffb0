"""Test helpers for building small tables and comparing results."""

import hashlib
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsrisk.schemas import TABLE_SCHEMAS

MONDAY = datetime(2024, 9, 23, tzinfo=UTC)


def time_at(**offset) -> datetime:
    """Return a timestamp offset from the start of a week that includes an Auckland DST transition."""
    return MONDAY + timedelta(**offset)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema: StructType | str, rows):
    """Build a DataFrame from tuples or dicts using ``make_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=_sort_key,
    )


def evaluate_expression(spark, expression, texts) -> list:
    """Evaluate an expression on the ``text`` column and return one result per input text."""
    df = make_df(spark, "n int, text string", enumerate(texts))
    return [
        value for _, value in collect_tuples(df.select("n", expression.alias("value")))
    ]


def _sort_key(values: tuple) -> list:
    non_float_keys = [
        (value is not None, value) for value in values if not isinstance(value, float)
    ]
    return non_float_keys + [
        (True, value) for value in values if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual_df, expected_rows: list[dict]) -> None:
    """Assert that a DataFrame has the expected columns and rows, ignoring row order and floating-point error."""

    def sort_rows(rows: list[dict]) -> list[dict]:
        def format_value(value) -> str:
            value = value.timestamp() if isinstance(value, datetime) else value
            return f"{value:.6f}" if isinstance(value, float) else str(value)

        return sorted(
            rows,
            key=lambda row: [
                (value is None, format_value(value)) for value in row.values()
            ],
        )

    actual_rows = collect_dicts(actual_df)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sort_rows(actual_rows), sort_rows(expected_rows)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


@cache
def table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.register(name, pq.read_table(path))
        return pa.table(connection.sql(sql)).to_pylist()


def get_physical_plan(df) -> str:
    """Return the physical plan before adaptive query execution modifies it."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
