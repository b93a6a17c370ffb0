"""Bin-pack document chunks into as few fixed-length training sequences as possible.

At most two chunks larger than a third of the capacity fit in one sequence, so placing them is a matching problem,
which a greedy pass solves exactly. The smaller chunks are then placed using best-fit decreasing.

Chunks are randomly assigned to shards that are packed independently. Each shard has the same length distribution as
the corpus, so the overhead is about one sequence per shard.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.corpus import extend_schema, unused_column_prefix
from newsrisk.sources.folders import materialize

PIECES_PER_SHARD = 8192

# A sequence id is the shard index times this stride, plus the sequence's index within the shard.
_SHARD_STRIDE = 2**32


def pack_pieces(
    chunks_df: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, laid out contiguously from 0.

    Only ``length`` is read. Null or negative lengths count as 0, and a chunk longer than ``capacity`` gets its own
    sequence. Duplicate rows are separate chunks, and chunks of equal length keep their input order. Other columns
    pass through, unless their names collide with the two added columns; drop the token ids first if only the layout
    is needed. Empty input returns an empty DataFrame.
    """
    row_id_col = f"{unused_column_prefix(chunks_df)}row"
    # Sharding on a materialized row id avoids skew regardless of the data and is deterministic across task retries.
    indexed_df = chunks_df.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, "pieces")
    num_shards = max(1, math.ceil(materialized_df.count() / shard_pieces))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(row_id_col).drop_columns(row_id_col)
        lengths = [max(length or 0, 0) for length in shard["length"].to_pylist()]
        sequence_ids = [0] * len(lengths)
        offsets = [0] * len(lengths)
        for sequence_id, members in enumerate(
            pack_bins(lengths, capacity), key[0].as_py() * _SHARD_STRIDE
        ):
            offset = 0
            for member in members:
                sequence_ids[member], offsets[member] = sequence_id, offset
                offset += lengths[member]
        return shard.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = extend_schema(
        materialized_df.drop(row_id_col), "sequence_id long, offset long"
    )
    return materialized_df.groupBy(
        F.pmod(F.xxhash64(row_id_col), F.lit(num_shards))
    ).applyInArrow(pack_shard, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with its ``length``, ``token_ids`` and ordered ``members``.

    Chunks with null or empty token ids add no tokens, ``doc_id`` may be null, and duplicate rows are separate members.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    sorted_members = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_members.alias("members")
    )
    token_chunks = F.array_compact("members.token_ids")
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            token_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
        ).alias("token_ids"),
        F.transform("members", lambda member: member.dropFields("token_ids")).alias(
            "members"
        ),
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``lengths``."""
    longest_first = sorted(range(len(lengths)), key=lambda item: -lengths[item])
    large_items = [
        item for item in reversed(longest_first) if 3 * lengths[item] > capacity
    ]
    small_items = longest_first[len(large_items) :]

    bins = []
    while large_items:
        members = [large_items.pop()]
        if num_candidates := bisect_right(
            large_items, capacity - lengths[members[0]], key=lengths.__getitem__
        ):
            members.append(large_items.pop(num_candidates - 1))
        bins.append(members)

    residuals = sorted(
        (capacity - sum(lengths[item] for item in members), bin_index)
        for bin_index, members in enumerate(bins)
    )
    for item in small_items:
        if (best_fit := bisect_left(residuals, (lengths[item], 0))) < len(residuals):
            free_space, bin_index = residuals.pop(best_fit)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(item)
        insort(residuals, (free_space - lengths[item], bin_index))
    return bins
