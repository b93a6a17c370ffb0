"""Find all 64-bit fingerprints within a given Hamming distance of each other using vantage-point trees.

Each node partitions fingerprints into an inner and an outer child by their distance to its vantage point. By the
triangle inequality, that distance differs by at most ``r`` for two fingerprints within ``r`` bits of each other. If
the children overlap by ``r``, every matching pair shares at least one child, so no comparisons across children are
needed. The top levels of a tree assign fingerprints to shards, and each task builds the subtree for its shard.

Using all 64 bits prunes poorly: nearly all distances lie between 28 and 36, and an overlap of 4 covers much of that
range. The bits are therefore split into bands, with one tree per band. A matching pair differs by at most one bit in
some band, so that band's tree needs only a one-bit overlap to keep the pair together. If a band has too few bits to
partition a large shard, its leaves get their own trees, built on bands of the remaining bits.

The top levels are fitted on a bounded sample, so a very large corpus initially produces oversized shards. Each of these
is repartitioned with trees fitted on its own sample, until no task has more than a fixed number of fingerprints.
"""

import json
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, chain, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrisk.llm.components import union_labels
from newsrisk.llm.corpus import broadcast_model
from newsrisk.operators.groups import skew_safe_join
from newsrisk.sources.folders import materialize

BITS = 64
ALL_BITS = 2**BITS - 1
SHARD_SIZE = 16_384
# Sharding trees are fitted on SAMPLE_PER_SHARD fingerprints per shard, up to MAX_SAMPLE per fit.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 2**18

_LEAF_SIZE = 384
_VANTAGE_CANDIDATES = 3
# A split must eliminate this fraction of comparisons to justify duplicating the points in the overlap.
_MIN_SPLIT_GAIN = 0.1
# Shards larger than this multiple of the target size are split again, or tiled if they can't be split.
_TILE_SHARDS = 2
_BLOCK_CELLS = 2**20
# Tree traversal has a per-node overhead, so several Arrow batches are processed together.
_BATCHES_AT_ONCE, _POINTS_AT_ONCE = 25, 2**18

# ``band`` is a path of band indices: the top-level band, followed by any nested bands of the remaining bits.
_SHARD = ["band", "shard"]
_DEALT = "band binary, shard long, fingerprint long"


class HammingBound(NamedTuple):
    """A constraint that matching pairs differ in at most ``radius`` of the bits in ``mask``."""

    mask: int
    radius: int


class Split(NamedTuple):
    """A tree node. The inner child takes distances up to ``limit``, the outer child those above ``limit - radius``."""

    bound: HammingBound
    vantage: int
    limit: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _hamming_distances(points, self.vantage, self.bound.mask)
        return (
            points[distances <= self.limit],
            points[distances + self.bound.radius > self.limit],
        )


# Splits keyed by heap index: the root is 1, and the children of node n are 2n and 2n + 1.
Tree = dict[int, Split]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``(node, neighbour)`` edges connecting exactly the fingerprints transitively within ``max_distance`` bits.

    ``fingerprints_df`` must have a long ``fingerprint`` column of distinct values and is scanned several times. Every
    matching pair is found, but each task emits at most one edge per fingerprint, so a large cluster of near-duplicates
    doesn't produce a quadratic number of edges. Sampling affects only shard balance, never which matches are found.
    """

    def find_edges(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        points, (band, unused_bits) = np.unique(
            _to_fingerprint_array(shard)
        ), _resolve_band(key[0].as_py(), max_distance)
        labels = label_connected_components(points, band, max_distance, unused_bits)
        is_non_root = labels != np.arange(len(points))
        return pa.table(
            {
                "node": points[is_non_root].view(np.int64),
                "neighbour": points[labels[is_non_root]].view(np.int64),
            }
        )

    groups = search_groups(fingerprints_df, max_distance, shard_size).groupBy(
        *_SHARD, "tile"
    )
    return groups.applyInArrow(find_edges, "node long, neighbour long")


def search_groups(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign each fingerprint to every (``band``, ``shard``, ``tile``) group that it must be searched in.

    Each group has at most about twice ``shard_size`` members, regardless of the input size.
    """
    leaf_size = min(shard_size, SAMPLE_PER_SHARD)
    tile_size = _TILE_SHARDS * shard_size
    sample_df = fingerprints_df.filter(
        _is_sampled(F.lit(max(fingerprints_df.count(), 1)), shard_size)
    )
    sample = np.sort(_to_fingerprint_array(sample_df.select("fingerprint").toArrow()))
    sharded_df = _assign_shards(
        fingerprints_df, _build_forest(sample, b"", max_distance, leaf_size)
    )
    finalized_dfs = []
    while True:
        sharded_df = materialize(sharded_df, "fingerprint-shards")
        oversized_df = materialize(
            sharded_df.groupBy(*_SHARD).count().filter(F.col("count") > tile_size),
            "crowded-shards",
        )
        with_counts_df = skew_safe_join(
            sharded_df, oversized_df, _SHARD, ["fingerprint"]
        )
        if (
            oversized_df.isEmpty()
            or (
                forests_df := _build_shard_forests(
                    with_counts_df, max_distance, shard_size, leaf_size
                )
            ).isEmpty()
        ):
            return _assign_tiles(
                reduce(DataFrame.unionByName, finalized_dfs, with_counts_df), tile_size
            )
        with_blocks_df = skew_safe_join(
            with_counts_df, forests_df.drop("forest"), _SHARD, ["fingerprint"]
        )
        finalized_dfs.append(
            with_blocks_df.filter(F.col("blocks").isNull()).drop("blocks")
        )
        sharded_df = _split_shards(
            with_blocks_df.filter(F.col("blocks").isNotNull()), forests_df
        )


def compute_band_bounds(max_distance: int, mask: int = ALL_BITS) -> list[HammingBound]:
    """Split ``mask`` into bands such that any pair within ``max_distance`` satisfies at least one band's bound.

    Violating a bound takes ``radius + 1`` differing bits, so violating all of them takes more than ``max_distance``.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"The distance must be at least 0 and below {BITS}, not {max_distance}."
        )
    radii = [1] * ((max_distance + 1) // 2) + [0] * ((max_distance + 1) % 2)
    bits = [1 << position for position in range(BITS) if mask >> position & 1]
    return [
        HammingBound(sum(bits[i :: len(radii)]), radius)
        for i, radius in enumerate(radii)
    ]


def build_tree(points: np.ndarray, bounds: list[HammingBound], leaf_size: int) -> Tree:
    """Split ``points`` until each leaf has at most ``leaf_size`` points or is too dense for any bound to split."""
    tree, stack = {}, [(1, points)]
    while stack:
        node, members = stack.pop()
        if len(members) > leaf_size and (split := _find_best_split(members, bounds)):
            tree[node] = split
            stack.extend(zip((2 * node, 2 * node + 1), split.sides(members)))
    return tree


def assign_to_leaves(
    tree: Tree, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty leaf with its points. Points near a split boundary are assigned to multiple leaves."""
    stack = [(1, points)]
    while stack:
        node, members = stack.pop()
        if len(members) and node in tree:
            stack.extend(zip((2 * node, 2 * node + 1), tree[node].sides(members)))
        elif len(members):
            yield node, members


def iter_candidate_groups(
    points: np.ndarray,
    band: HammingBound,
    max_distance: int,
    available_bits: int = ALL_BITS,
) -> Iterator[np.ndarray]:
    """Yield groups of ``points``, as small as the bounds allow, so each matching pair within ``band`` shares one."""

    def partition(
        members: np.ndarray, bound: HammingBound, unused_bits: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        tree = build_tree(members, _get_split_bounds(bound, max_distance), _LEAF_SIZE)
        return (
            (leaf, unused_bits & ~bound.mask)
            for _, leaf in assign_to_leaves(tree, members)
        )

    def refine(members: np.ndarray, unused_bits: int) -> Iterator[np.ndarray]:
        bands = (
            compute_band_bounds(max_distance, unused_bits)
            if len(members) > _LEAF_SIZE
            else []
        )
        parts = [
            part for bound in bands for part in partition(members, bound, unused_bits)
        ]
        if (
            parts
            and sum(len(leaf) ** 2 for leaf, _ in parts)
            < (1 - _MIN_SPLIT_GAIN) * len(members) ** 2
        ):
            return chain.from_iterable(starmap(refine, parts))
        return iter([members])

    return chain.from_iterable(starmap(refine, partition(points, band, available_bits)))


def label_connected_components(
    points: np.ndarray,
    band: HammingBound,
    max_distance: int,
    available_bits: int = ALL_BITS,
) -> np.ndarray:
    """Label each point with the lowest index in its connected component, using matches within the candidate groups.

    ``points`` must be sorted and distinct.
    """
    labels = np.arange(len(points))
    for members in iter_candidate_groups(points, band, max_distance, available_bits):
        positions = np.searchsorted(points, members)
        step = max(1, _BLOCK_CELLS // len(members))
        for start in range(0, len(members), step):
            distances = np.bitwise_count(
                members[start : start + step, None] ^ members[start:]
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), distances.shape[1]
            )
            union_labels(labels, positions[start + rows], positions[start + columns])
    return union_labels(labels, np.arange(len(points)), np.arange(len(points)))


def _get_split_bounds(band: HammingBound, max_distance: int) -> list[HammingBound]:
    """Return the band's bound, plus a 64-bit fallback to separate fingerprints that are similar within the band."""
    return [band, HammingBound(ALL_BITS, max_distance)]


def _hamming_distances(points: np.ndarray, vantage: int, mask: int) -> np.ndarray:
    return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(mask))


def _find_best_split(points: np.ndarray, bounds: list[HammingBound]) -> Split | None:
    """Return the split with the fewest comparisons over a few vantage points, for the first bound that gains enough."""
    best_split = None
    min_comparisons = (1 - _MIN_SPLIT_GAIN) * len(points) ** 2
    for bound in bounds:
        for vantage in points[
            len(points)
            // (2 * _VANTAGE_CANDIDATES) :: len(points)
            // _VANTAGE_CANDIDATES
            + 1
        ].tolist():
            inner_counts = np.cumsum(
                np.bincount(_hamming_distances(points, vantage, bound.mask)),
                dtype=np.float64,
            )
            outer_counts = (
                len(points)
                - np.concatenate([np.zeros(bound.radius), inner_counts])[
                    : len(inner_counts)
                ]
            )
            comparisons = inner_counts**2 + outer_counts**2
            if comparisons.min() < min_comparisons:
                best_split = Split(bound, vantage, int(comparisons.argmin()))
                min_comparisons = comparisons.min()
        if best_split:
            break
    return best_split


def _to_fingerprint_array(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _resolve_band(
    band_path: bytes, max_distance: int
) -> tuple[HammingBound | None, int]:
    """Follow a path of nested band indices and return the last band and the mask of bits still unused."""
    band, unused_bits = None, ALL_BITS
    for band_index in band_path:
        band = compute_band_bounds(max_distance, unused_bits)[band_index]
        unused_bits &= ~band.mask
    return band, unused_bits


def _build_forest(
    sample: np.ndarray, parent_path: bytes, max_distance: int, leaf_size: int
) -> dict[bytes, Tree]:
    """Build one tree for each band of the bits not used by the bands in ``parent_path``."""
    bands = compute_band_bounds(
        max_distance, _resolve_band(parent_path, max_distance)[1]
    )
    trees = (
        build_tree(sample, _get_split_bounds(band, max_distance), leaf_size)
        for band in bands
    )
    return {
        parent_path + bytes([band_index]): tree for band_index, tree in enumerate(trees)
    }


def _is_sampled(total: Column, shard_size: int) -> Column:
    fraction = F.least(F.lit(SAMPLE_PER_SHARD / shard_size), MAX_SAMPLE / total)
    return total.isNotNull() & (
        F.pmod(F.xxhash64("fingerprint", total), F.lit(2**32)) < fraction * 2**32
    )


def _build_shard_forests(
    with_counts_df: DataFrame, max_distance: int, shard_size: int, leaf_size: int
) -> DataFrame:
    """Return a ``forest`` and a number of processing ``blocks`` for each splittable shard with a non-null ``count``."""

    def fit_forest(key: tuple[pa.Scalar, ...], sample_table: pa.Table) -> pa.Table:
        sample = np.sort(_to_fingerprint_array(sample_table))
        band_path = key[0].as_py()
        tree = build_tree(
            sample,
            _get_split_bounds(_resolve_band(band_path, max_distance)[0], max_distance),
            leaf_size,
        )
        forest = (
            {band_path: tree}
            if tree
            else _build_forest(sample, band_path, max_distance, leaf_size)
        )
        comparisons = sum(
            len(leaf) ** 2
            for tree in forest.values()
            for _, leaf in assign_to_leaves(tree, sample)
        )
        forest_json = json.dumps({band.hex(): tree for band, tree in forest.items()})
        row = (
            sample_table.drop_columns("fingerprint")
            .slice(0, 1)
            .append_column("forest", [[forest_json]])
        )
        return (
            row
            if comparisons < (1 - _MIN_SPLIT_GAIN) * len(sample) ** 2
            else row.slice(0, 0)
        )

    num_blocks = F.ceil(F.col("count") / _POINTS_AT_ONCE).alias("blocks")
    sample_df = with_counts_df.filter(_is_sampled(F.col("count"), shard_size)).select(
        *_SHARD, num_blocks, "fingerprint"
    )
    forests_df = sample_df.groupBy(*_SHARD).applyInArrow(
        fit_forest, "band binary, shard long, blocks long, forest string"
    )
    return materialize(forests_df, "shard-forests")


def _traverse_forest(
    forest: dict[bytes, Tree], points: np.ndarray, parent_shard: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tree, with a row for each point and each leaf it is assigned to."""
    for band, tree in forest.items():
        nodes, members = zip(*assign_to_leaves(tree, points))
        shards = np.repeat(
            [hash((parent_shard, node)) for node in nodes],
            [len(leaf) for leaf in members],
        )
        columns = [
            pa.repeat(band, len(shards)),
            shards,
            np.concatenate(members).view(np.int64),
        ]
        yield pa.record_batch(columns, names=[*_SHARD, "fingerprint"])


def _assign_shards(fingerprints_df: DataFrame, forest: dict[bytes, Tree]) -> DataFrame:
    broadcast_forest = broadcast_model(fingerprints_df, forest)

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(filter(len, batches), _BATCHES_AT_ONCE):
            yield from _traverse_forest(
                broadcast_forest.value,
                np.concatenate([_to_fingerprint_array(batch) for batch in batch_group]),
                0,
            )

    return fingerprints_df.select("fingerprint").mapInArrow(assign_batches, _DEALT)


def _split_shards(members_df: DataFrame, forests_df: DataFrame) -> DataFrame:
    def reassign_block(
        key: tuple[pa.Scalar, ...], block: pa.Table, forest_table: pa.Table
    ) -> pa.Table:
        forest = {
            bytes.fromhex(band): {
                int(node): Split(HammingBound(*bound), *rest)
                for node, (bound, *rest) in tree.items()
            }
            for band, tree in json.loads(forest_table["forest"][0].as_py()).items()
        }
        return pa.Table.from_batches(
            _traverse_forest(forest, _to_fingerprint_array(block), key[1].as_py())
        )

    blocks_df = members_df.select(
        *_SHARD,
        F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"),
        "fingerprint",
    )
    replicated_forests_df = forests_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        blocks_df.groupBy(*_SHARD, "block")
        .cogroup(replicated_forests_df.groupBy(*_SHARD, "block"))
        .applyInArrow(reassign_block, _DEALT)
    )


def _assign_tiles(with_counts_df: DataFrame, tile_size: int) -> DataFrame:
    """Add a ``tile`` column. Unsplittable oversized shards are hashed into buckets, with one tile per bucket pair."""
    num_buckets = F.ceil(F.col("count") * 2 / tile_size)
    bucket = F.pmod(F.xxhash64("fingerprint", "band"), num_buckets)
    other_buckets = F.array_remove(F.sequence(F.lit(0), num_buckets - 1), bucket)
    tiles = F.transform(
        other_buckets,
        lambda other: F.least(bucket, other) * num_buckets + F.greatest(bucket, other),
    )
    return with_counts_df.withColumn("tile", F.explode_outer(tiles)).drop("count")
