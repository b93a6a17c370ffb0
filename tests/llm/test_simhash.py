"""Tests for SimHash fingerprinting, near-duplicate search and clustering."""

import random

import numpy as np
import pytest

from newsrisk.llm import vantage_trees
from newsrisk.llm.components import connected_components
from newsrisk.llm.queries import near_copy_groups
from newsrisk.llm.simhash import drop_near_duplicates, cluster_near_duplicates, simhash
from tests.helpers import make_df, table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import LONG_TEXT, prose

SHORT_TEXTS = ["", " \n", "One", "a b c", "A\tb\vc\fd\re É", "a a a a a", "x\xa0y z"]


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def generate_clustered_fingerprints() -> list[int]:
    """Generate random pairs at Hamming distances 1 to 7, a long chain, and a cluster too dense to prune by distance."""
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(700)]
    values += [
        flip_random_bits(rng, value, 1 + index % 7)
        for index, value in enumerate(values)
    ]
    for _ in range(40):
        values.append(flip_random_bits(rng, values[-1], 4))
    return sorted(
        {
            *values,
            *(flip_random_bits(rng, values[0], rng.randint(2, 4)) for _ in range(700)),
            0,
            2**64 - 1,
        }
    )


@pytest.mark.parametrize("text", [*SHORT_TEXTS, LONG_TEXT], ids=len)
def test_simhash_matches_reference(text):
    assert simhash(text) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("max_distance", range(8))
def test_single_task_tree_search_matches_reference_components(max_distance):
    points = np.array(generate_clustered_fingerprints(), np.uint64)
    bands = vantage_trees.compute_band_bounds(max_distance)
    edges = [
        pair
        for band in bands
        for pair in enumerate(
            vantage_trees.label_connected_components(points, band, max_distance)
        )
    ]
    actual = brute_force.smallest_reachable(list(range(len(points))), edges)
    assert actual == brute_force.hamming_components(
        dict(enumerate(points.tolist())), max_distance
    )


@pytest.mark.parametrize("alike_in_one_band", [False, True])
def test_tree_search_prunes_most_comparisons_and_finds_all_injected_pairs(
    alike_in_one_band,
):
    rng = random.Random(1)
    bands = vantage_trees.compute_band_bounds(4)
    values = [
        rng.getrandbits(64) & ~(bands[0].mask * alike_in_one_band)
        for _ in range(100_000)
    ]
    near_duplicates = [flip_random_bits(rng, value, 4) for value in values[:3_000]]
    points, inverse_indices = np.unique(
        np.array(near_duplicates + values, np.uint64), return_inverse=True
    )
    group_sizes = [
        len(group)
        for band in bands
        for group in vantage_trees.iter_candidate_groups(points, band, 4)
    ]
    assert sum(size**2 for size in group_sizes) < len(points) ** 2 / 10
    labels = np.array(
        [
            vantage_trees.label_connected_components(points, band, 4)[inverse_indices]
            for band in bands
        ]
    )
    assert (labels[:, :3_000] == labels[:, 3_000:6_000]).any(axis=0).all()


def test_sharded_and_tiled_search_matches_reference_components(spark, no_broadcast):
    signed_to_unsigned = {
        int(np.uint64(value).view(np.int64)): value
        for value in generate_clustered_fingerprints()
    }
    fingerprints = make_df(
        spark, "fingerprint long", [(value,) for value in signed_to_unsigned]
    )
    edges = vantage_trees.find_near_duplicate_edges(fingerprints, 4, shard_size=100)
    assert brute_force.smallest_reachable(
        list(signed_to_unsigned), collect_tuples(edges)
    ) == brute_force.hamming_components(signed_to_unsigned, 4)


@pytest.mark.parametrize("count", [2_000, 12_000])
def test_small_sample_keeps_group_size_bounded_and_preserves_components(
    spark, monkeypatch, count
):
    rng = random.Random(count)
    first_band_mask = vantage_trees.compute_band_bounds(4)[0].mask
    values = [
        rng.getrandbits(64) & ~(first_band_mask * (n % 3 == 0)) for n in range(count)
    ]
    values += [
        flip_random_bits(rng, value, 1 + n % 5) for n, value in enumerate(values[:500])
    ]
    signed_to_unsigned = {
        int(np.uint64(value).view(np.int64)): value for value in values
    }
    fingerprints = make_df(spark, "fingerprint long", zip(signed_to_unsigned))
    monkeypatch.setattr(vantage_trees, "MAX_SAMPLE", 200)
    groups = vantage_trees.search_groups(fingerprints, 4, shard_size=300)
    # Tiles are assigned by hash, so a tile may exceed twice the shard size by a few standard deviations.
    assert collect_tuples(groups.groupBy("band", "shard", "tile").count(), "count")[
        -1
    ] <= (600 + 4 * 600**0.5,)

    monkeypatch.setattr(vantage_trees, "search_groups", lambda *_: groups)
    edges = collect_tuples(vantage_trees.find_near_duplicate_edges(fingerprints, 4))
    assert brute_force.smallest_reachable(
        list(signed_to_unsigned), edges
    ) == brute_force.hamming_components(signed_to_unsigned, 4)


def test_connected_components_on_path_star_and_random_graphs(spark, no_broadcast):
    rng = random.Random(1)
    path = rng.sample(range(-40, 0), 40)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(900, 999)), (7, 7)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    expected = brute_force.smallest_reachable(
        [node for edge in edges for node in edge], edges
    )
    actual = connected_components(make_df(spark, "node long, neighbour long", edges))
    assert collect_tuples(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    clusters = collect_tuples(
        cluster_near_duplicates(odd_docs), "doc_id", "component_id"
    )
    min_long, max_long = -(2**63), 2**63 - 1
    assert clusters[:6] == [
        (None, 1),
        (None, 5),
        (min_long, min_long),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert clusters[6:] == [(4, 4), *[(5, 5)] * 3, (max_long, 4)]
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert collect_tuples(deduplicated, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in (min_long, 1, 4, 5, 5)
    ]
    assert drop_near_duplicates(no_docs).count() == 0


def test_small_edit_yields_small_hamming_distance():
    text = prose(1, 3000)
    assert (simhash(text) ^ simhash(f"Edited {text}")).bit_count() <= 4
    assert (simhash(text) ^ simhash(prose(2))).bit_count() > 4


def test_clusters_match_reference_on_sample_data(spark, data_dir):
    fingerprints = {
        row["doc_id"]: brute_force.simhash(row["text"])
        for row in table(data_dir, "documents")
    }
    clusters = brute_force.hamming_components(fingerprints, 4)
    assert collect_tuples(near_copy_groups(spark, data_dir)) == [
        (n, f"{fingerprints[n]:016x}", clusters[n]) for n in sorted(fingerprints)
    ]
