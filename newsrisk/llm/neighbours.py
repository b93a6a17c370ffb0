"""Pair each document with the next document's text, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrisk.llm.corpus import nested_literal, sanitize_text
from newsrisk.operators.groups import get_shuffle_partitions

_RANGES_PER_TASK = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next`` text in id order, wrapping from the last document to the first.

    Null text is treated as empty, and long text is not truncated. Null ids sort first. Rows with the same id,
    including duplicates, are ordered by text. Other columns are ignored, and empty input returns an empty
    DataFrame.

    Ids are range-partitioned by quantile and each range is sorted independently. The first document of each range is
    replicated to the end of the previous range (flagged as ``guest``), so the texts are shuffled only once.
    """
    key = F.col("key")
    texts_df = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(2**63))).alias("key"),
        sanitize_text().alias("text"),
    )
    num_ranges = _RANGES_PER_TASK * get_shuffle_partitions(docs)
    boundaries = sorted(
        set(
            texts_df.approxQuantile(
                "key", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
            )
        )
    )
    bucketed_df = texts_df.withColumn(
        "range",
        _bisect_right(
            nested_literal(boundaries, "array<double>"),
            len(boundaries),
            key.cast("double"),
        ),
    )
    # Quantiles are doubles, which cannot represent every long id exactly, so look up each range's minimum id.
    min_ids = sorted(
        row[1] for row in bucketed_df.groupBy("range").agg(F.min(key)).collect()
    )
    lower_bounds = nested_literal(min_ids, "array<long>")

    range_id = F.col("range")
    primary = F.struct(range_id.alias("place"), F.lit(False).alias("guest"))
    replica = F.struct(
        F.pmod(range_id - 1, F.lit(max(len(min_ids), 1))).alias("place"),
        F.lit(True).alias("guest"),
    )
    assignments = F.when(
        key == F.get(lower_bounds, range_id), F.array(primary, replica)
    ).otherwise(F.array(primary))
    range_window = Window.partitionBy("place").orderBy("guest", "doc_id", "text")
    return (
        texts_df.withColumn("range", _bisect_right(lower_bounds, len(min_ids), key) - 1)
        .select("doc_id", key, "text", F.inline(assignments))
        .withColumn("next", F.lead("text").over(range_window))
        .filter(~F.col("guest"))
        .select("doc_id", "text", "next")
    )


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([2**power for power in range(length.bit_length(), -1, -1)]),
        F.lit(0),
        advance,
    )
