"""Stream history, partitioned by day so that each micro-batch reads only the partitions it affects."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newsrisk.sources.folders import Folder


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct ``day`` values to the driver, which is safe because dates have low cardinality."""
    return [row.day for row in df.select("day").distinct().collect()]


class DailyHistory:
    """An append-only Parquet table partitioned by ``day``. Replaying a micro-batch appends duplicate rows."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark = spark
        self.path = path
        self._schema = f"{columns}, day date"
        self._folder = Folder(spark, path)

    def add(self, df: DataFrame) -> None:
        """Append rows to their ``day`` partitions."""
        df.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(
            self.path
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` without listing the others, or all partitions if ``days`` is None."""
        partition_dirs = ["."] if days is None else [f"day={day}" for day in days]
        paths = [
            f"{self.path}/{name}" for name in partition_dirs if self._folder.has(name)
        ]
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
