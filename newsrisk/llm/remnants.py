"""Line deduplication that also removes leftover fragments unsuitable for training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.corpus import (
    IDENTITY_COLUMNS,
    digest,
    unused_column_prefix,
    sanitize_text,
    split_words,
)
from newsrisk.llm.line_dedup import dedup_lines
from newsrisk.llm.simhash import cluster_near_duplicates
from newsrisk.sources.folders import materialize


def dedup_lines_without_remnants(docs: DataFrame, min_words: int) -> DataFrame:
    """Run ``dedup_lines``, then empty the text of documents reduced to a remnant, as is done for exact duplicates.

    The remaining text is a remnant if it has fewer than ``min_words`` words or comes from a near duplicate of an earlier
    document. In the latter case only the edited lines remain, which no later search could match to the original.
    Documents with no deleted lines are unchanged. Null, empty and long texts, duplicate rows, other columns and empty
    input are handled as in ``dedup_lines``.
    """
    join_key, is_duplicate_col = (
        unused_column_prefix(docs) + name for name in ("uncut", "is_copy")
    )
    near_duplicates = cluster_near_duplicates(docs).filter(
        F.col("component_id") < F.col("doc_id")
    )
    duplicate_flags = near_duplicates.select(
        F.struct(*IDENTITY_COLUMNS).alias(join_key), F.lit(True).alias(is_duplicate_col)
    ).distinct()
    keyed = docs.withColumn(join_key, F.struct("doc_id", digest()))
    deduplicated = dedup_lines(keyed).join(
        materialize(duplicate_flags, "near-copies"), join_key, "left"
    )
    is_remnant = (F.size("deleted_lines") > 0) & (
        F.col(is_duplicate_col) | (F.size(split_words(sanitize_text())) < min_words)
    )
    return deduplicated.withColumn(
        "text", F.when(is_remnant, "").otherwise(F.col("text"))
    ).drop(join_key, is_duplicate_col)
