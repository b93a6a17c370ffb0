"""Tests for weighted source mixing."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from newsrisk.llm.mixing import (
    mix_sources,
    plan_mix,
    assign_round_robin_weights,
    compute_source_targets,
)
from newsrisk.llm.queries import mix_plan
from tests.helpers import collect_dicts, make_df, settings, table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_ROWS, create_documents_df, prose

WEIGHTS_SCHEMA = "source string, weight int"
SKEWED_ROWS = [
    (
        n,
        prose(n, 1 + n % 17),
        None,
        "hot" if n % 3 else ("a", "B", None, "é")[n // 3 % 4],
    )
    for n in range(400)
]
SKEWED_ROWS += [(400, "just three words", None, "tiny"), (401, "", None, "void")]


def assert_plan_matches_reference(plan: list[dict], rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.compute_mix_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    )
    assert len(plan) == len(rows)
    for row in plan:
        source = row["source"]
        assert (row["source_size"], row["target"]) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        epochs = round(targets[source]) // max(sizes[source], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        sampled_words[source] += row["taken"]
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)
    assert set(
        Counter(
            row["source"] for row in plan if row["taken"] % max(row["size"], 1)
        ).values()
    ) <= {1}


def test_source_targets_match_reference(spark):
    rng = random.Random(1)
    sizes = {f"s{n}": int(rng.paretovariate(0.7)) - 1 for n in range(60)}
    weights = {source: rng.randint(1, 9) for source in list(sizes)[5:]}
    weights_df = make_df(
        spark,
        WEIGHTS_SCHEMA,
        [*weights.items(), ("s0", 0), ("s1", None), ("absent", 4)],
    )
    targets = compute_source_targets(
        make_df(spark, "source string, source_size long", sizes.items()),
        weights_df,
        0.75,
        2,
    )
    expected = brute_force.compute_mix_targets(sizes, weights, Fraction(3, 4), 2)
    assert dict(collect_tuples(targets, "source", "target")) == pytest.approx(
        {name: float(expected[name]) for name in expected}
    )


def test_mix_is_exact_and_independent_of_partitioning(spark, no_broadcast):
    docs = create_documents_df(spark, SKEWED_ROWS)
    weights = assign_round_robin_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights)
    assert_plan_matches_reference(collect_dicts(plan), SKEWED_ROWS)

    texts = {row[0]: row[1] for row in SKEWED_ROWS}
    sampled_words = Counter()
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        for doc_id, text in collect_tuples(
            mix_sources(docs.repartition(7), weights), "doc_id", "text"
        ):
            assert texts[doc_id].startswith(text)
            sampled_words[doc_id] += len(text.split())
    assert sorted(sampled_words.items()) == collect_tuples(
        plan.filter("taken > 0"), "doc_id", "taken"
    )


def test_sampled_words_per_document_match_reference(spark):
    docs = create_documents_df(spark, SKEWED_ROWS)
    plan = collect_dicts(plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3))))
    for source, target in {(row["source"], row["target"]) for row in plan}:
        rows = [row for row in plan if row["source"] == source]
        expected = brute_force.count_sampled_words(
            [(row["doc_id"], row["text"]) for row in rows], int(target + 0.5)
        )
        assert Counter({row["doc_id"]: row["taken"] for row in rows}) == expected


def test_keep_text_false_only_drops_text_column(spark, odd_docs, no_docs):
    for docs in (create_documents_df(spark, SKEWED_ROWS), odd_docs):
        weights = assign_round_robin_weights(docs, (1, 2, 3))
        assert collect_tuples(
            plan_mix(docs, weights, keep_text=False)
        ) == collect_tuples(plan_mix(docs, weights).drop("text"))
    assert plan_mix(no_docs, weights, keep_text=False).count() == 0


def test_handles_edge_case_rows(odd_docs, no_docs):
    weights = assign_round_robin_weights(odd_docs, (1, 2, 3))
    assert_plan_matches_reference(
        collect_dicts(plan_mix(odd_docs, weights)), EDGE_CASE_ROWS
    )
    mixed = mix_sources(odd_docs, weights)
    assert mixed.columns == odd_docs.columns
    assert set(collect_tuples(mixed, "size", "taken", "__key")) == {("extra",) * 3}
    assert (
        mix_sources(no_docs, assign_round_robin_weights(no_docs, (1, 2, 3))).count()
        == 0
    )


def test_plan_matches_reference_on_sample_data(spark, data_dir):
    assert_plan_matches_reference(
        collect_dicts(mix_plan(spark, data_dir)),
        [tuple(row.values())[:4] for row in table(data_dir, "documents")],
    )
