"""Count a corpus's frequent phrases by sorting its suffixes with multikey quicksort (Bentley and Sedgewick, 1997).

Every word starts a suffix, truncated to the maximum phrase length. Suffixes are sharded by their leading words, so all
occurrences of a phrase land in one shard. Within a shard, suffix pointers are three-way partitioned on a pivot word.
The size of the equal partition is a phrase's count, and partitions too small to hold a frequent phrase are pruned.

To mitigate skew, a suffix's routing key is its shortest prefix that is not hot (too frequent for a single shard). A
hot phrase is therefore spread over many shards, and its partial counts are summed. Hot phrases are detected by
sampling, which affects only the shard that counts a suffix, so the counts remain exact.
"""

import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.corpus import UNDETERMINED_LANG, concat_ranges, slices, sanitize_text
from newsrisk.operators.groups import get_shuffle_partitions

# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
# Approximate amount of input text whose suffixes make up one shard.
SHARD_BYTES = 8 * 2**20

_END_TOKEN = "."
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + PHRASE_DELIMITERS).encode(),
    (string.ascii_lowercase + _END_TOKEN * len(PHRASE_DELIMITERS)).encode(),
)
_SLICE_BYTES, _BYTES_PER_WORD = 6 * 2**20, 6
# A phrase is hot if it would fill an eighth of a shard.
_SAMPLES_PER_SHARD, _HOT_SAMPLES = 256, 32
# Hot phrases are tracked in a fixed 8 MB bitmap. A hash collision only causes another phrase to be spread out too.
_BUCKET_BITS = 26
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SUFFIX_GROUP_SCHEMA = (
    "lang string, lead int, shard int, words string, weights array<int>"
)
_PHRASE_COUNT_SCHEMA = "lang string, phrase string, length int, count long"


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each ``phrase`` per ``lang`` with ``length`` up to ``max_words`` and ``count`` of at least ``min_count``.

    Text is split into words on spaces, tabs and ``PHRASE_DELIMITERS``, and ASCII letters are lowercased. Overlapping
    occurrences are all counted, and the count of the empty phrase is the total number of words.

    Null or empty text has no words, long text is read in full, and a null language becomes "und". Duplicate rows are
    counted separately, other columns are ignored, and empty input returns an empty DataFrame.
    """
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
    )
    texts_df = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    text_bytes = (
        docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 1
    )
    num_shards = max(get_shuffle_partitions(docs), math.ceil(text_bytes / shard_bytes))
    sample_rate = _SAMPLES_PER_SHARD * num_shards * _BYTES_PER_WORD / text_bytes
    hot_bitmap = docs.sparkSession.sparkContext.broadcast(
        _hot_phrases(texts_df, max_words, sample_rate)
    )

    def route_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, suffixes in _iter_suffixes(batches, max_words):
            yield _group_suffixes_by_shard(
                lang, vocabulary, suffixes, hot_bitmap.value, num_shards
            )

    shard_cols = ["lang", "lead", "shard"]
    grouped_suffixes = (
        texts_df.mapInArrow(route_suffixes, _SUFFIX_GROUP_SCHEMA)
        .repartition(get_shuffle_partitions(docs), *shard_cols)
        .groupBy(*shard_cols)
    )
    partial_counts_df = grouped_suffixes.applyInArrow(
        lambda suffix_groups: _count_shard_phrases(suffix_groups, max_words, min_count),
        _PHRASE_COUNT_SCHEMA,
    )
    totals_df = partial_counts_df.groupBy("lang", "phrase", "length").agg(
        F.sum("count").alias("count")
    )
    return totals_df.filter(F.col("count") >= min_count)


def count_by_multikey_sort(
    words: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    min_counts: np.ndarray,
    end_token_id: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort suffixes of ``words`` to depth ``len(min_counts)``, yielding each frequent phrase's start, length and count.

    A partition at depth ``d`` is pruned if its total weight is below ``min_counts[d]``, and a suffix terminates at
    ``end_token_id``. Each pass splits all active partitions at once. The pointers are shuffled, so the last one in each
    partition serves as a random pivot. A pointer advances by one word whenever its word equals the pivot.
    """
    permutation = np.random.default_rng(0).permutation(len(pointers))
    pointers = pointers[permutation]
    weights = weights[permutation].astype(np.float64)
    partition_ids = np.zeros(len(pointers), np.intp)
    depths = np.zeros(1, np.intp)
    while len(pointers):
        pivots = np.empty(len(depths), np.intp)
        pivots[partition_ids] = pointers
        comparisons = np.sign(words[pointers] - words[pivots][partition_ids])
        subpartition_ids = 3 * partition_ids + (comparisons + 1)
        sizes = np.bincount(subpartition_ids, weights, 3 * len(depths)).reshape(-1, 3)
        is_active = sizes >= min_counts[depths, None]
        is_phrase = is_active[:, 1] & (words[pivots] != end_token_id)
        yield (pivots - depths)[is_phrase], depths[is_phrase] + 1, sizes[
            is_phrase, 1
        ].astype(np.int64)

        is_active[:, 1] = is_phrase & (depths + 1 < len(min_counts))
        depths = (depths[:, None] + [0, 1, 0])[is_active]
        active_indices = np.flatnonzero(is_active.ravel()[subpartition_ids])
        pointers = (pointers + (comparisons == 0))[active_indices]
        weights = weights[active_indices]
        partition_ids = (np.cumsum(is_active) - 1)[subpartition_ids[active_indices]]


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], max_words: int, sample_rate: float = 1.0
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield the vocabulary and the (optionally sampled) suffixes, as columns of word ids, per slice and language."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    end_token = _END_TOKEN.encode()
    for batch in slices(batches, _SLICE_BYTES):
        for lang in batch["lang"].unique().to_pylist():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["lang"], lang))
                .cast(pa.large_binary())
                .to_pylist()
            )
            normalized = (
                end_token.join([b"", *texts, b""])
                .translate(_NORMALIZATION_TABLE)
                .replace(end_token, b" %s " % end_token)
                .strip()
            )
            encoded = (
                pc.ascii_split_whitespace(pa.array([normalized], pa.large_string()))
                .flatten()
                .dictionary_encode()
            )
            # The end token appears first, so its id is 0. A suffix that reaches it is padded with it.
            words = encoded.indices.to_numpy()
            pointers = np.flatnonzero(words)
            if sample_rate < 1:
                pointers = rng.choice(
                    pointers, rng.binomial(len(pointers), sample_rate)
                )
            suffixes = np.empty((max_words, len(pointers)), np.int32)
            for depth in range(max_words):
                suffixes[depth] = words[pointers]
                pointers += suffixes[depth] != 0
            if len(pointers):
                yield lang, encoded.dictionary, suffixes


def _prefix_hashes(lang: str, vocabulary: pa.Array, suffixes: np.ndarray) -> np.ndarray:
    """Hash every prefix of each suffix (first word, first two words, etc.), consistently across tasks."""
    used_ids = np.flatnonzero(np.bincount(suffixes.ravel()))
    word_hashes = np.zeros(len(vocabulary), np.uint64)
    word_bytes = (
        vocabulary.take(used_ids).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    word_hashes[used_ids] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(used_ids)
    )
    hashes = word_hashes[suffixes]
    previous = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    for row in hashes:
        row += previous ^ previous >> 29
        row *= _HASH_MULTIPLIER
        previous = row
    return hashes


def _hot_phrases(texts_df: DataFrame, max_words: int, sample_rate: float) -> np.ndarray:
    """Build a bitmap of hot phrases from the prefixes that occur frequently in a sample of the suffixes."""

    def sample_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffix_batch in _iter_suffixes(batches, max_words, sample_rate):
            yield pa.record_batch(
                [_hash_buckets(_prefix_hashes(*suffix_batch).ravel())], names=["slot"]
            )

    hot_buckets_df = (
        texts_df.mapInArrow(sample_buckets, "slot long")
        .groupBy("slot")
        .count()
        .filter(F.col("count") >= _HOT_SAMPLES)
    )
    bitmasks = (
        hot_buckets_df.groupBy(F.shiftright("slot", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")))
        .toArrow()
    )
    bitmap = np.zeros(2**_BUCKET_BITS // 64, np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _group_suffixes_by_shard(
    lang: str,
    vocabulary: pa.Array,
    suffixes: np.ndarray,
    hot_bitmap: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Group suffixes by shard and routing prefix length (``lead``), pre-aggregating duplicates into counts."""
    hashes = _prefix_hashes(lang, vocabulary, suffixes)
    prefix_lengths = np.ones(hashes.shape[1], np.uint64)
    routing_hashes = hashes[0].copy()
    pending = np.arange(hashes.shape[1])
    # If the entire suffix is hot, salt its hash with the input partition id.
    salted_hashes = (
        hashes[-1] + np.uint64(TaskContext.get().partitionId())
    ) * _HASH_MULTIPLIER
    for next_hashes in (*hashes[1:], salted_hashes):
        buckets = _hash_buckets(routing_hashes[pending])
        pending = pending[hot_bitmap[buckets >> 6] >> (buckets & 63) & 1 == 1]
        prefix_lengths[pending] += 1
        routing_hashes[pending] = next_hashes[pending]
    group_keys = prefix_lengths * num_shards + (
        (routing_hashes >> 32) * num_shards >> 32
    )

    # Sort suffixes with a common prefix next to each other, so duplicates are merged and the rest compress well.
    order = np.argsort(
        group_keys << 32
        | routing_hashes >> 32 << 56 >> 32
        | hashes[:2][-1] >> 52 << 12
        | hashes[-1] >> 52
    )
    suffixes = suffixes[:, order]
    run_starts = np.flatnonzero(np.diff(suffixes, prepend=-1).any(axis=0))
    weights = np.diff(run_starts, append=len(order)).astype(np.int32)
    group_keys = group_keys[order[run_starts]].view(np.int64)
    group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
    offsets = np.append(group_starts, len(run_starts))
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(group_starts)),
            "lead": (group_keys[group_starts] // num_shards).astype(np.int32),
            "shard": (group_keys[group_starts] % num_shards).astype(np.int32),
            "words": _decode_phrases(
                vocabulary, suffixes[:, run_starts].T.ravel(), offsets * len(suffixes)
            ),
            "weights": pa.ListArray.from_arrays(offsets, weights),
        }
    )


def _count_shard_phrases(
    suffix_groups: pa.Table, max_words: int, min_count: int
) -> pa.Table:
    """Count one shard's phrases. Those shorter than ``lead`` span multiple shards, so they are never pruned here."""
    encoded = (
        pc.split_pattern(suffix_groups["words"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    words = encoded.indices.to_numpy()
    weights = pc.list_flatten(suffix_groups["weights"]).to_numpy()
    min_counts = np.where(
        np.arange(1, max_words + 1) < suffix_groups["lead"][0].as_py(),
        1,
        max(min_count, 1),
    )
    pointers = np.arange(0, len(words), max_words)
    end_token_id = encoded.dictionary.index(_END_TOKEN).as_py()
    empty_phrase = [0], [0], [weights.sum(dtype=np.int64)]
    phrases = count_by_multikey_sort(words, pointers, weights, min_counts, end_token_id)
    starts, lengths, counts = map(np.concatenate, zip(empty_phrase, *phrases))
    return pa.table(
        {
            "lang": pa.repeat(suffix_groups["lang"][0], len(counts)),
            "phrase": _decode_phrases(
                encoded.dictionary,
                words[concat_ranges(starts, lengths)],
                np.append(0, np.cumsum(lengths)),
            ),
            "length": lengths.astype(np.int32),
            "count": counts,
        }
    )


def _decode_phrases(
    vocabulary: pa.Array, words: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Decode the word ids between consecutive ``offsets`` into space-separated strings."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, vocabulary.cast(pa.string()).take(words)), " "
    )
