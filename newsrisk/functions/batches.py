"""Convert between Arrow batches and Python rows in small chunks to limit memory use.

Spark sends thousands of rows per batch, and they take several times as much memory once converted to Python objects.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 256
# Caps Spark's default batch of 10,000 rows at 2.56 million characters.
TEXT_CHUNK_CHARS = 256


def values_of(column: pa.Array) -> Iterator:
    """Lazily convert the values of an Arrow column to Python objects."""
    return (value.as_py() for value in column)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the record batches as tuples."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_BATCH).columns
                )
            )


def to_struct_arrays(
    rows: Iterable[tuple], schema: StructType, size: int = ROWS_PER_BATCH
) -> Iterator[pa.StructArray]:
    """Convert rows to Arrow struct arrays of at most ``size`` rows each."""
    arrow_type = to_arrow_type(schema)
    return (pa.array(batch, arrow_type) for batch in batched(rows, size))


def to_record_batches(
    rows: Iterable[tuple], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches of at most ``ROWS_PER_BATCH`` rows each."""
    return map(pa.RecordBatch.from_struct_array, to_struct_arrays(rows, schema))


def make_row_udf(
    func: Callable[..., tuple], schema: StructType, size: int = ROWS_PER_BATCH
) -> Callable[..., Column]:
    """Build a UDF that calls ``func`` per row, holding only one row's arguments and ``size`` results at a time."""

    @F.arrow_udf(schema)
    def map_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            yield from to_struct_arrays(
                map(func, *map(values_of, columns)), schema, size
            )

    return map_rows


def parse_text_column(
    df: DataFrame,
    text_col: str,
    parse: Callable[..., tuple],
    schema: StructType,
    *extra_cols: str,
) -> DataFrame:
    """Replace ``text_col`` with the fields returned by calling ``parse`` on the values of it and ``extra_cols``.

    Spark puts thousands of rows in a batch, and a worker retains the memory of several batches. To keep batches small
    regardless of text length, texts are exploded into one short chunk per row and reassembled one at a time.
    """

    @F.arrow_udf(schema)
    def parse_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return to_struct_arrays(_parse_chunked_texts(parse, batches), schema)

    # The last match of each text is empty, and a null text produces a single null chunk.
    chunks = F.regexp_extract_all(
        F.make_valid_utf8(text_col), F.lit(f"(?s).{{0,{TEXT_CHUNK_CHARS}}}"), 0
    )
    is_last = F.col("_piece").isNull() | (F.col("_piece") == "")
    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and parse texts twice.
    result = parse_chunks.asNondeterministic()(
        "_piece", *(F.when(is_last, F.col(name)) for name in extra_cols)
    )
    parsed_df = df.withColumn("_piece", F.explode_outer(chunks)).withColumn(
        "_result", result
    )
    return parsed_df.where(F.col("_result").isNotNull()).select(
        *df.drop(text_col).columns, "_result.*"
    )


def _parse_chunked_texts(
    parse: Callable[..., tuple], batches: Iterator[pa.Array]
) -> Iterator[tuple | None]:
    """Yield the parsed result for each text's last chunk and None for the others. A text may span batches."""
    buffer = []
    for batch in batches:
        chunks, *extra_columns = batch if isinstance(batch, tuple) else (batch,)
        for index, chunk in enumerate(values_of(chunks)):
            if chunk:
                buffer.append(chunk)
                yield None
            else:
                text, buffer = "".join(buffer) or chunk, []
                yield parse(text, *(column[index].as_py() for column in extra_columns))
