"""Shared utilities for the streaming jobs.

No job uses a watermark, because late data must never be dropped. Each job stores its checkpoint in its output
folder and processes micro-batches idempotently, so Spark can safely replay them after a crash.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BatchHandler = Callable[[DataFrame, int], None]
# Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "5 minutes"}``.
Trigger = Mapping[str, Any]
# Process all available data and then stop, which suits scheduled jobs.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Without a watermark, rows can stay in state indefinitely, so use RocksDB to keep state on disk instead of the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path, recursiveFileLookup=True)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame, batch_handler: BatchHandler, output_path: str, trigger: Trigger
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``batch_handler``, resuming from the checkpoint under ``output_path``."""
    writer = stream.writeStream.foreachBatch(batch_handler).option(
        "checkpointLocation", f"{output_path}/checkpoint"
    )
    with default_settings(stream.sparkSession, _STATE_STORE_CONFIG):
        return writer.trigger(**trigger).start()
