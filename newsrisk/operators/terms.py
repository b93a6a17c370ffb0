"""Join-based matching of dictionary terms against a text column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.functions.text import normalize_term, tokenize
from newsrisk.operators.groups import (
    MAX_BROADCAST_BYTES,
    fits_in_broadcast,
    skew_safe_join,
)


class TermDictionary:
    """A lookup table whose entries have a ``term`` of one or more words, plus any other columns.

    Exact duplicate rows are dropped, but two spellings of the same term both count. A table within the size limit is
    broadcast, so tokens are never shuffled; a larger one uses salted joins.
    """

    def __init__(
        self, entries: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._fields = entries.columns
        self._is_small = fits_in_broadcast(entries, max_broadcast_bytes)
        normalized = entries.distinct().withColumn("term", normalize_term("term"))
        self._entries = normalized.withColumn("_length", F.size(F.split("term", " ")))

    def hits(self, df: DataFrame, keys: list[str], text: Column | str) -> DataFrame:
        """Return one row per occurrence of each entry in ``text``, including overlapping matches.

        ``entry`` is a struct of the entry's columns and ``position`` is the index of its first token. ``keys`` must
        uniquely identify the input rows, each of which yields at least one row, possibly with a null ``entry``. Non-key
        columns are populated at the first position only; ``passthrough_aggs`` restores them when grouping by ``keys``,
        avoiding a join back to the input. The result is partitioned by ``keys``, at no cost if the input already is.
        """
        tokenized = df.withColumn("_tokens", tokenize(text))
        is_first = F.coalesce("position", F.lit(0)) == 0
        positions = tokenized.select(
            "*", F.posexplode_outer("_tokens").alias("position", "_head")
        ).select(
            *(
                name if name in keys else F.when(is_first, F.col(name)).alias(name)
                for name in df.columns
            ),
            "position",
            "_head",
            "_tokens",
            (F.col("position") + 1).alias("_start"),
        )
        if not self._is_small:
            # These rows will be shuffled, so keep only as many tokens as the longest term can span.
            max_term_length = self._entries.agg(F.max("_length")).scalar()
            positions = positions.withColumns(
                {
                    "_tokens": F.slice("_tokens", "_start", max_term_length),
                    "_start": F.lit(1),
                }
            )
        # Few tokens start a term, so build phrases only for those, and only at the lengths of the terms they start.
        first_tokens = self._entries.select(
            F.substring_index("term", " ", 1).alias("_head"), "_length"
        ).distinct()
        phrases = (
            self._join(positions, first_tokens, ["_head"], keys)
            .filter(F.col("_length").isNotNull() | is_first)
            .withColumn(
                "_phrase", F.array_join(F.slice("_tokens", "_start", "_length"), " ")
            )
        )
        entry = F.struct(*self._fields).alias("entry")
        entries = self._entries.select(F.col("term").alias("_phrase"), "_length", entry)
        return (
            self._join(phrases, entries, ["_phrase", "_length"], keys)
            .filter(F.col("entry").isNotNull() | is_first)
            .select(*df.columns, "position", "entry")
            .repartition(*keys)
        )

    def _join(
        self, df: DataFrame, lookup: DataFrame, on: list[str], keys: list[str]
    ) -> DataFrame:
        return (
            df.join(F.broadcast(lookup), on, "left")
            if self._is_small
            else skew_safe_join(df, lookup, on, keys)
        )


def passthrough_aggs(df: DataFrame, keys: list[str]) -> list[Column]:
    """Return the aggregates that restore the non-key columns of ``df`` from ``TermDictionary.hits(df, keys, ...)``."""
    # Unlike first, collect_list doesn't copy its buffered value for every subsequent row in the group.
    return [
        F.get(F.collect_list(name), 0).alias(name)
        for name in df.columns
        if name not in keys
    ]
