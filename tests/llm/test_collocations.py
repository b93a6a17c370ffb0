"""Test phrase counts and collocations against a brute-force n-gram count."""

import random
from collections import Counter
from dataclasses import asdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from newsrisk.llm import collocations, phrase_counts
from newsrisk.llm.collocations import CollocationConfig, mine_collocations
from newsrisk.llm.phrase_counts import count_phrases, count_by_multikey_sort
from newsrisk.llm.queries import top_collocations
from tests.helpers import make_df, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import create_documents_df

WORDS = ["of", "The", "the", "É", "é", "a b", "\x1c", "😀", "\uffff", *"pqrstuvw"]
SEPARATORS = [*" " * 30, "  ", "\t", *phrase_counts.PHRASE_DELIMITERS, " . "]


def generate_random_rows(seed: int, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    word_lists = (
        rng.choices(WORDS, weights, k=rng.randrange(200)) for _ in range(n_rows)
    )
    texts = [
        "".join(word + rng.choice(SEPARATORS) for word in words) for words in word_lists
    ]
    return [
        (doc_id, text, rng.choice(["a", "a", "a", "b c.", "", "und", None]))
        for doc_id, text in enumerate(texts)
    ]


def expected_frequent_phrases(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts = brute_force.phrase_counts([row[1:3] for row in rows], max_words)
    return sorted(
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts.items()
        if n >= min_count
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 6), st.integers(1, 5))
def test_multikey_sort_counts_frequent_phrases(words, min_count, max_words):
    weights = [1 + i % 3 for i in range(len(words))]
    expected = Counter()
    for start, weight in enumerate(weights):
        phrases = {
            tuple(words[start : start + length]) for length in range(1, max_words + 1)
        }
        expected.update({phrase: weight for phrase in phrases if 0 not in phrase})
    passes = count_by_multikey_sort(
        np.array([*words, 0]),
        np.arange(len(words)),
        np.array(weights),
        np.full(max_words, min_count),
        0,
    )
    actual = [
        (tuple(words[start : start + length]), count)
        for results in passes
        for start, length, count in zip(*results)
    ]
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


def test_multikey_sort_prunes_infrequent_partitions():
    def count_passes(min_count: int) -> int:
        words = np.arange(1, 10_005)
        return len(
            list(
                count_by_multikey_sort(
                    words, np.arange(10_000), np.ones(10_000), np.full(4, min_count), 0
                )
            )
        )

    assert count_passes(2_000) < count_passes(1) / 3


@pytest.mark.parametrize(
    "max_words, min_count, shard_bytes",
    [(4, 5, 10**6), (4, 60, 500), (1, 1, 500), (6, 2, 200)],
)
def test_counts_are_independent_of_sharding(spark, max_words, min_count, shard_bytes):
    rows = generate_random_rows(min_count, 300)
    counts_df = count_phrases(
        create_documents_df(spark, rows).repartition(3),
        max_words,
        min_count,
        shard_bytes,
    )
    assert collect_tuples(counts_df) == expected_frequent_phrases(
        rows, max_words, min_count
    )


@pytest.mark.parametrize("bits", [0, -1, 0x5555555555555555])
def test_counts_are_independent_of_hot_phrase_detection(spark, monkeypatch, bits):
    monkeypatch.setattr(phrase_counts, "_hot_phrases", lambda *_: np.full(2**20, bits))
    rows = generate_random_rows(1, 100)
    assert collect_tuples(
        count_phrases(create_documents_df(spark, rows).repartition(3), 4, 7, 1_000)
    ) == expected_frequent_phrases(rows, 4, 7)


def test_hot_bigram_does_not_skew_shards(spark, monkeypatch):
    shard_loads = []
    apply_in_arrow = GroupedData.applyInArrow

    def record_shard_loads(shards, *args):
        shard_loads.extend(
            row.load
            for row in shards.agg(F.sum(F.size("weights")).alias("load")).collect()
        )
        return apply_in_arrow(shards, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_shard_loads)
    rows = [
        (n, " ".join(f"of the w{n}x{k}" for k in range(100)), "a") for n in range(200)
    ]
    assert collect_tuples(
        count_phrases(create_documents_df(spark, rows), 4, 30, 10_000)
    ) == expected_frequent_phrases(rows, 4, 30)
    assert max(shard_loads) < sum(shard_loads) / 30


@pytest.mark.parametrize(
    "rules",
    [
        CollocationConfig(min_count=3, per_language=40),
        CollocationConfig(3, 10, 30, 2_000),
    ],
)
def test_scores_ties_and_subsumed_phrases(spark, no_broadcast, rules):
    rows = (
        generate_random_rows(2, 150)
        + [(None, "New York City Hall. york city. la la la la la", "a")] * 12
    )
    expected = brute_force.collocations([row[1:] for row in rows], **asdict(rules))
    assert (
        collect_tuples(
            mine_collocations(create_documents_df(spark, rows), rules, 2_000)
        )
        == expected
    )


def test_intermediate_products_do_not_overflow_int64(spark, no_docs, monkeypatch):
    phrase_count = 2**62 - 1
    left = 2**62 + 1
    right = 2**63 - 1
    counts = [
        ("x", "", 0, right),
        ("x", "p", 1, left),
        ("x", "q", 1, right),
        ("x", "p q", 2, phrase_count),
    ]
    counts += [("x", "q q", 2, phrase_count), ("x", "p q q", 3, phrase_count * 4 // 5)]
    counts_df = make_df(
        spark, "lang string, phrase string, length int, count long", counts
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    score = 2_000_000 * phrase_count // (left + right)
    assert collect_tuples(mine_collocations(no_docs))[0] == (
        "x",
        1,
        "p q",
        phrase_count,
        left,
        right,
        right,
        score,
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    expected = brute_force.collocations(collect_tuples(odd_docs, "text", "lang"))
    assert {row[0] for row in expected} == {"north", "und"}
    assert collect_tuples(mine_collocations(odd_docs)) == expected
    assert mine_collocations(no_docs).count() == 0
    assert mine_collocations(odd_docs.filter("doc_id BETWEEN 1 AND 3")).count() == 0


def test_matches_brute_force_on_sample_data(spark, data_dir, sample_docs):
    assert collect_tuples(
        top_collocations(spark, data_dir)
    ) == brute_force.collocations(collect_tuples(sample_docs, "text", "lang"))
