"""SparkSession factory with tuned defaults. The jobs also run in any other session."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this writes Parquet timestamp statistics, which enable predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cap file listing tasks: a stream lists each new workbook by path, by default with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One run generates more classes than the default cache holds, so a stream would recompile them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Local inputs are small: use smaller input splits and avoid allocating a 64 MB page for every sort.
_SMALL_DATA_CONFIG = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.buffer.pageSize": "2m",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("newsrisk")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
        builder = builder.config(map=_SMALL_DATA_CONFIG)
    return builder.config(map=_DEFAULT_CONFIG | (settings or {})).getOrCreate()
