"""Deduplicate blocks of lines that a document shares with an earlier one, using pairwise alignment.

1. Reduce each text to a line index: the hash and length of every line.
2. For each rare line, pair the first document containing it with each later one, so the number of candidate pairs
   is at most linear in the number of lines.
3. Shuffle the shorter index of each pair to the longer one and align the two with patience diff. Alignment preserves
   order and so misses moved blocks; unmatched lines are realigned until nothing more matches.
4. Delete aligned blocks that are too long to be coincidental from the later document.

Only the last step reads the texts again.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from newsrisk.llm.corpus import (
    IDENTITY_COLUMNS,
    WHITESPACE_CHARS,
    bind_once,
    digest,
    extend_schema,
    join_by_identity,
    slices,
)
from newsrisk.operators.groups import skew_safe_join, get_shuffle_partitions
from newsrisk.sources.folders import materialize

MIN_BLOCK_CHARS = 40
MAX_RARE_DOC_FREQ = 100

_SALTS_PER_TASK = 4
_LINES_PER_BATCH = 100_000
_PAIRS_PER_BATCH = 1_000
# Odd multiplier for the polynomial hash that combines consecutive line hashes.
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)

Match = tuple[int, int]
Span = tuple[int, int]


def dedup_lines(
    docs: DataFrame,
    min_block_chars: int = MIN_BLOCK_CHARS,
    max_rare_holders: int = MAX_RARE_DOC_FREQ,
) -> DataFrame:
    """Remove duplicate blocks from ``text`` and list their zero-based line numbers in ``deleted_lines``.

    Lines are split on line feeds and trimmed before comparison. A block is a run of lines that are consecutive in both
    documents, ignoring blank lines, and is removed if it has at least ``min_block_chars`` characters. Documents are
    ordered by ``doc_id``, so the first document containing a line always keeps it. Every occurrence of a block in the
    later document is removed, regardless of position.

    No rows are dropped. Null, empty and blank texts are unchanged, a fully duplicated text becomes empty, and long
    texts are not truncated. Rows with the same ID are not compared with each other, so duplicate rows get the same
    result. Rows with a null ID are neither changed nor compared. Other columns pass through, except that an existing
    ``deleted_lines`` is overwritten. Empty input returns an empty DataFrame.
    """
    line_indexes = materialize(_build_line_indexes(docs), "line-outlines")
    pairs = find_candidate_pairs(line_indexes, min_block_chars, max_rare_holders)
    annotated_docs = join_by_identity(
        docs, _find_duplicate_lines(pairs, line_indexes, min_block_chars), "left"
    )
    deleted_lines = F.col("deleted_lines")
    return annotated_docs.withColumns(
        {
            "text": F.when(deleted_lines.isNull(), F.col("text")).otherwise(
                _remove_lines(F.col("text"), deleted_lines)
            ),
            "deleted_lines": F.coalesce(deleted_lines, F.array().cast("array<int>")),
        }
    )


def _build_line_indexes(docs: DataFrame) -> DataFrame:
    lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE_CHARS))
    )
    return (
        docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
        .select("doc_id", digest(), lines.alias("lines"))
        .select(
            *IDENTITY_COLUMNS,
            F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
            F.transform("lines", lambda line: F.length(line)).alias("lengths"),
        )
        .distinct()
    )


def find_candidate_pairs(
    line_indexes: DataFrame, min_block_chars: int, max_rare_holders: int
) -> DataFrame:
    """Return the (``doc_id``, ``earlier_id``) pairs to align, with the ID of the longer document in ``longer_id``.

    One shared line with a document frequency of at most ``max_rare_holders`` is enough to form a pair. More frequent
    lines, such as menu items, don't indicate copying on their own. They form a pair once their combined length reaches
    ``min_block_chars``, so a passage is found however many documents contain it. Short lines are also hashed together
    with their neighbours, because the first document containing a block may not be the first for any of its lines.
    """
    lines = line_indexes.select(
        "doc_id",
        F.size("hashes").alias("size"),
        F.inline(F.arrays_zip("hashes", "lengths")).alias("hash", "length"),
    ).where(F.col("length") > 0)
    keys = lines.unionByName(_hash_short_line_blocks(line_indexes, min_block_chars))
    doc_hashes = materialize(
        keys.groupBy("doc_id", "size", "hash").agg(F.sum("length").alias("chars")),
        "held-lines",
    )
    first_doc_aggs = F.min("doc_id").alias("earlier_id"), F.min_by(
        "size", "doc_id"
    ).alias("earlier_size")
    shared_hashes = (
        doc_hashes.groupBy("hash")
        .agg(*first_doc_aggs, F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    longer_id = F.when(
        F.max("size") > F.max("earlier_size"), F.col("doc_id")
    ).otherwise(F.col("earlier_id"))
    return (
        skew_safe_join(doc_hashes, shared_hashes, ["hash"], ["doc_id"], "inner")
        .where(F.col("earlier_id") < F.col("doc_id"))
        .groupBy("doc_id", "earlier_id")
        .agg(
            longer_id.alias("longer_id"),
            F.min("holders").alias("holders"),
            F.sum("chars").alias("chars"),
        )
        .where(
            (F.col("holders") <= max_rare_holders) | (F.col("chars") >= min_block_chars)
        )
        .drop("holders", "chars")
    )


def _hash_short_line_blocks(line_indexes: DataFrame, min_block_chars: int) -> DataFrame:
    """Return ``hash`` and ``length`` for the minimal blocks that start or end with a line under ``min_block_chars``."""
    sized_indexes = line_indexes.select(
        "doc_id", F.size("hashes").alias("size"), "hashes", "lengths"
    )
    schema = extend_schema(
        sized_indexes.select("doc_id", "size"), "hash long, length long"
    )

    def hash_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_line_index_batches(batches):
            columns = (
                batch["hashes"].value_parent_indices(),
                batch["hashes"].flatten(),
                batch["lengths"].flatten(),
            )
            non_blank = columns[-1].to_numpy() > 0
            doc_indices, *line_arrays = (
                column.to_numpy()[non_blank] for column in columns
            )
            first_lines, _, hashes, lengths = _find_minimal_blocks(
                doc_indices, *line_arrays, min_block_chars
            )
            block_docs = batch.select(["doc_id", "size"]).take(doc_indices[first_lines])
            yield pa.record_batch(
                [*block_docs.columns, hashes, lengths], names=schema.names
            )

    has_short_line = F.exists(
        "lengths", lambda length: length.between(1, min_block_chars - 1)
    )
    return sized_indexes.where(has_short_line).mapInArrow(hash_blocks, schema)


def _find_minimal_blocks(
    doc_indices: np.ndarray, hashes: np.ndarray, lengths: np.ndarray, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimal block's first line, last line, hash and length, given arrays with one entry per line."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    short_lines = np.flatnonzero(lengths < min_chars)
    first_lines = np.concatenate(
        [
            short_lines,
            np.searchsorted(offsets, offsets[short_lines + 1] - min_chars, "right") - 1,
        ]
    )
    last_lines = np.concatenate(
        [np.searchsorted(offsets, offsets[short_lines] + min_chars) - 1, short_lines]
    )
    # Append a sentinel so that blocks overrunning either end of the batch fail the same-document check.
    doc_indices = np.append(doc_indices, -1)
    in_one_document = doc_indices[first_lines] == doc_indices[last_lines]
    first_lines = first_lines[in_one_document]
    last_lines = last_lines[in_one_document]
    block_hashes = hashes[first_lines]
    for step in range(1, (last_lines - first_lines).max(initial=0) + 1):
        active = first_lines + step <= last_lines
        block_hashes[active] = (
            block_hashes[active] * _HASH_MULTIPLIER + hashes[first_lines[active] + step]
        )
    return (
        first_lines,
        last_lines,
        block_hashes,
        offsets[last_lines + 1] - offsets[first_lines],
    )


def _slice_line_index_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return slices(
        batches, _LINES_PER_BATCH, lambda batch: batch["hashes"].value_lengths()
    )


def _find_duplicate_lines(
    pairs: DataFrame, line_indexes: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return the sorted duplicate line numbers for each later document, merged across all its pairs.

    The cost of a pair is roughly proportional to its shorter document. Pairs are grouped by the longer document and a
    salt, so the longer document is shuffled and indexed once per group.
    """
    shorter_id = F.when(
        F.col("doc_id") == F.col("longer_id"), F.col("earlier_id")
    ).otherwise(F.col("doc_id"))
    salt = F.pmod(
        F.xxhash64(shorter_id), F.lit(_SALTS_PER_TASK * get_shuffle_partitions(pairs))
    ).alias("salt")
    members = pairs.select(
        "longer_id", salt, F.explode(F.array("doc_id", "earlier_id")).alias("doc_id")
    ).distinct()
    groups = (
        skew_safe_join(
            materialize(members, "alignment-groups"),
            line_indexes,
            ["doc_id"],
            ["longer_id", "salt"],
            "inner",
        )
        .repartition("longer_id", "salt")
        .sortWithinPartitions(
            "longer_id", "salt", F.col("doc_id") != F.col("longer_id")
        )
    )

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in _slice_line_index_batches(batches)
            for row in batch.to_pylist()
        )
        for results in batched(_align_groups(rows, min_block_chars), _PAIRS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    schema = extend_schema(line_indexes.select(*IDENTITY_COLUMNS), "lines array<int>")
    row_type = to_arrow_type(schema)
    return (
        groups.mapInArrow(align_partition, schema)
        .select(*IDENTITY_COLUMNS, F.explode("lines").alias("line"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_set("line")).alias("deleted_lines"))
    )


def _align_groups(rows: Iterable[dict], min_block_chars: int) -> Iterator[tuple]:
    """Align each group's pairs. The longer document must come first, and has several indexes if rows share its ID."""
    for (longer_id, _), group in groupby(
        rows, lambda row: (row["longer_id"], row["salt"])
    ):
        longer_indexes = []
        for line_index in (
            LineIndex(row["doc_id"], row["digest"], row["hashes"], row["lengths"])
            for row in group
        ):
            if line_index.doc_id == longer_id:
                longer_indexes.append(line_index)
                continue
            for earlier, later in (
                sorted((line_index, other), key=lambda index: index.doc_id)
                for other in longer_indexes
            ):
                yield later.doc_id, later.digest, find_shared_block_lines(
                    earlier, later, min_block_chars
                )


def _remove_lines(text: Column, deleted_lines: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), deleted_lines
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return bind_once(F.split(text, "\n"), join_remaining_lines)


class LineIndex:
    """Index of a document's non-blank lines. Positions (``places``) skip blank lines; line ``numbers`` count them."""

    def __init__(
        self,
        doc_id: int,
        text_digest: int,
        hashes: Sequence[int],
        lengths: Sequence[int],
    ):
        self.doc_id = doc_id
        self.digest = text_digest
        self.lengths = lengths
        self.numbers = [
            line_number for line_number, length in enumerate(lengths) if length
        ]
        self.hashes = [hashes[line_number] for line_number in self.numbers]
        self.places: dict[int, list[int]] = defaultdict(list)
        for pos, line_hash in enumerate(self.hashes):
            self.places[line_hash].append(pos)
        self._units: dict[int, dict[int, list[Span]]] = {}

    def units(self, min_chars: int) -> dict[int, list[Span]]:
        """Return the spans of minimal blocks by hash: long lines, and runs that start or end with a short line."""
        if min_chars not in self._units:
            hashes = np.array(self.hashes, np.int64)
            lengths = np.array(self.lengths)[self.numbers]
            short_line_blocks = _find_minimal_blocks(
                np.zeros_like(hashes), hashes, lengths, min_chars
            )[:3]
            long_lines = np.flatnonzero(lengths >= min_chars)
            columns = (
                np.append(*parts).tolist()
                for parts in zip(
                    short_line_blocks, (long_lines, long_lines, hashes[long_lines])
                )
            )
            spans = self._units[min_chars] = defaultdict(list)
            for first, last, block_hash in sorted({*zip(*columns)}):
                spans[block_hash].append((first, last + 1))
        return self._units[min_chars]

    def excerpt(self, line_hashes: set[int]) -> tuple[list[int], list]:
        """Return the positions and hashes of the given lines, with a unique sentinel for each run of other lines."""
        hash_by_pos = {
            pos: line_hash
            for line_hash in line_hashes
            for pos in self.places[line_hash]
        }
        gap_starts = {0, *(pos + 1 for pos in hash_by_pos)} - {
            *hash_by_pos,
            len(self.numbers),
        }
        positions = sorted([*hash_by_pos, *gap_starts])
        return positions, [hash_by_pos.get(pos, object()) for pos in positions]


def find_shared_block_lines(
    earlier: LineIndex, later: LineIndex, min_block_chars: int
) -> list[int]:
    """Return the line numbers of ``later`` in aligned blocks of sufficient length, including interior blank lines."""
    common_hashes = earlier.places.keys() & later.places.keys()
    duplicate_lines = set()

    def has_unmatched_lines(span: Span) -> bool:
        return not duplicate_lines.issuperset(later.numbers[slice(*span)])

    def add_block(earlier_start: int, span: Span) -> None:
        if has_unmatched_lines(span):
            lines = later.numbers[
                _extend_match(earlier.hashes, later.hashes, (earlier_start, span[0]))
            ]
            if sum(later.lengths[line] for line in lines) >= min_block_chars:
                duplicate_lines.update(range(lines[0], lines[-1] + 1))

    (earlier_positions, left), (later_positions, right) = earlier.excerpt(
        common_hashes
    ), later.excerpt(common_hashes)
    for i, j in patience_diff(left, right):
        add_block(earlier_positions[i], (later_positions[j], later_positions[j] + 1))
    if any(
        later.numbers[pos] not in duplicate_lines
        for line_hash in common_hashes
        for pos in later.places[line_hash]
    ):
        # Short lines repeat too often to serve as anchors, so the remaining passes align minimal blocks instead.
        earlier_blocks = earlier.units(min_block_chars)
        later_blocks = later.units(min_block_chars)
        unmatched_hashes = [
            block_hash
            for block_hash in earlier_blocks.keys() & later_blocks.keys()
            if any(map(has_unmatched_lines, later_blocks[block_hash]))
        ]
        for block_hash in _align_repeatedly(
            sorted(unmatched_hashes, key=earlier_blocks.get),
            sorted(unmatched_hashes, key=later_blocks.get),
        ):
            for span in later_blocks[block_hash]:
                add_block(earlier_blocks[block_hash][0][0], span)
    return sorted(duplicate_lines)


def _align_repeatedly(left: list[int], right: list[int]) -> Iterator[int]:
    """Yield the items aligned by patience diff, then recursively align the unmatched items.

    Unmatched items are split in half, so a document in reverse order takes a few passes rather than one per line.
    """
    aligned = dict.fromkeys(right[j] for _, j in patience_diff(left, right))
    yield from aligned
    if aligned and (unmatched := [item for item in right if item not in aligned]):
        for half in (
            unmatched[: len(unmatched) // 2],
            unmatched[len(unmatched) // 2 :],
        ):
            yield from _align_repeatedly(
                list(filter(set(half).__contains__, left)), half
            )


def _extend_match(left: Sequence, right: Sequence, match: Match) -> slice:
    """Extend a match in both directions while the sequences are equal, and return the matching slice of ``right``."""
    shift = match[0] - match[1]
    start = match[1]
    end = match[1] + 1
    while min(start, start + shift) > 0 and left[start + shift - 1] == right[start - 1]:
        start -= 1
    while end < min(len(right), len(left) - shift) and left[end + shift] == right[end]:
        end += 1
    return slice(start, end)


def patience_diff(left: Sequence, right: Sequence) -> list[Match]:
    """Return the sorted pairs of positions aligned by patience diff.

    The common prefix and suffix are matched first. Between them, items that occur exactly once on each side are
    anchors. The longest increasing subsequence of anchors is matched, and its gaps are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, left_end, j, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if i == left_end or j == right_end:
            continue
        left_unique, right_unique = _unique_item_positions(
            left, i, left_end
        ), _unique_item_positions(right, j, right_end)
        if anchors := _longest_increasing_subsequence(
            [
                (pos, right_unique[item])
                for item, pos in left_unique.items()
                if item in right_unique
            ]
        ):
            matches.extend(anchors)
            boundaries = [(i - 1, j - 1), *anchors, (left_end, right_end)]
            gaps.extend(
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in pairwise(boundaries)
            )
    return sorted(matches)


def _unique_item_positions(items: Sequence, start: int, end: int) -> dict:
    counts = Counter(items[start:end])
    return {items[pos]: pos for pos in range(start, end) if counts[items[pos]] == 1}


def _longest_increasing_subsequence(anchors: list[Match]) -> list[Match]:
    """Find the longest subsequence increasing in right position by patience sorting. Expects left-position order."""
    pile_tops, linked_lists = [], []
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1])
        pile_tops[pile : pile + 1] = [anchor[1]]
        linked_lists[pile : pile + 1] = [
            (anchor, linked_lists[pile - 1] if pile else None)
        ]
    subsequence = []
    node = linked_lists[-1] if linked_lists else None
    while node:
        anchor, node = node
        subsequence.append(anchor)
    return subsequence[::-1]
