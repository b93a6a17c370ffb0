"""Shared helpers for corpus operators: word splitting, row identity, and size-bounded batches and models."""

import json
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes rows even when IDs are null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "digest")

# Exceeds the number of ISO 639-3 codes. Bounds the size of the per-language models broadcast to every task.
MAX_LANGUAGES = 10_000
UNDETERMINED_LANG = "und"


def sanitize_text(col_name: str = "text") -> Column:
    """Sanitize a text column for the operators: nulls become empty and invalid UTF-8 becomes replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def digest() -> Column:
    """Return a 64-bit hash of the ``text`` column."""
    return F.xxhash64("text").alias("digest")


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``num_folds`` equals ``fold``. False for null IDs."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def nested_literal(value: list, data_type: str) -> Column:
    """Encode a nested or long list as a single literal, since ``F.lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix for temporary columns that no column of ``df`` starts with."""
    return "_" * (1 + max(len(name) - len(name.lstrip("_")) for name in df.columns))


def null_safe_join_key(df: DataFrame, *cols: Column | str) -> Column:
    """Combine columns into a struct join key in which nulls compare equal.

    All fields are declared nullable. Otherwise Spark would cast one side of the join, lose its partitioning
    information, and add another shuffle for the next operation on this key.
    """
    key = F.struct(*cols)
    return key.cast(df.select(key).dtypes[0][1])


def join_by_identity(
    docs: DataFrame, annotations: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join ``annotations``, which is unique on ``IDENTITY_COLUMNS``. Its other columns replace those of the same name.

    If ``once`` is true, the result is deduplicated on the identity key.
    """
    key_col = f"{unused_column_prefix(docs)}identity"
    value_cols = [name for name in annotations.columns if name not in IDENTITY_COLUMNS]
    keyed = docs.withColumn(key_col, null_safe_join_key(docs, "doc_id", digest())).drop(
        *value_cols
    )
    joined = keyed.join(
        annotations.select(F.struct(*IDENTITY_COLUMNS).alias(key_col), *value_cols),
        key_col,
        how,
    )
    return (joined.dropDuplicates([key_col]) if once else joined).drop(key_col)


def per_language(model: DataFrame) -> list[dict]:
    """Collect a materialized model, which has one bounded-size row per language, sorted by ``lang``."""
    if (num_languages := model.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has {num_languages:,} different values, so it cannot hold language codes."
        )
    return sorted(model.toArrow().to_pylist(), key=lambda row: row["lang"])


def broadcast_model(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definitions, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return df.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields in a DDL string appended."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields_ddl).fields])


def _text_byte_lengths(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch["text"])


def slices(
    batches: Iterable[pa.RecordBatch],
    max_size: int = 2**20,
    size_func: Callable[[pa.RecordBatch], pa.Array] = _text_byte_lengths,
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of at most ``max_size`` plus one row. Size defaults to bytes of ``text``."""
    for batch in batches:
        sizes = size_func(batch).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame,
    func: Callable[[str], tuple],
    fields_ddl: str,
    *keep_cols: Column | str,
) -> DataFrame:
    """Apply ``func`` to each document's text, returning ``doc_id``, ``keep_cols`` and the ``fields_ddl`` results."""
    texts = docs.select("doc_id", *keep_cols, sanitize_text().alias("text"))
    schema = extend_schema(texts.drop("text"), fields_ddl)
    result_type = to_arrow_type(StructType.fromDDL(fields_ddl))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            results = pa.array(
                [func(text) for text in batch["text"].to_pylist()], result_type
            )
            yield pa.record_batch(
                [*batch.columns[:-1], *results.flatten()], names=schema.names
            )

    return texts.mapInArrow(process_batches, schema)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
