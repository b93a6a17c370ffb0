"""Tests for approximate and machine learning queries, validated against exact results or held-out labels."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest

from newsrisk.functions.labels import IMPACT_AREAS, CATEGORIES
from newsrisk.operators.evaluate import resampled_correct
from newsrisk.operators.learning import ComplementNaiveBayes
from newsrisk.operators.sentences import compute_textrank
from newsrisk.operators.sketches import find_frequent_inputs
from newsrisk.operators.topics import discover_themes, compute_term_informativeness
from newsrisk.plans.training import train_and_predict
from newsrisk.queries import accuracy, articles, estimates, learning
from newsrisk.queries.accuracy_sql import SCORE_EVENTS
from newsrisk.queries.articles_sql import ROUTE_UNCERTAIN_ARTICLES
from newsrisk.sources.tables import VersionedTable
from tests.brute_force import text as plain
from tests.brute_force.queries import group_by, week_start, position, standardize_label
from tests.helpers import collect_dicts, make_df, run_sql, table, collect_tuples


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def distinct(data_dir: str, table_name: str, key_col: str) -> dict:
    return {row[key_col]: row for row in table(data_dir, table_name)}


def test_latency_quantiles(spark, folder):
    latencies = defaultdict(list)
    log_specs = [
        ("fetch", "fetch_log", "fetch_id", "host"),
        ("model", "model_calls", "call_id", "task"),
    ]
    for stage, name, key_col, group_col in log_specs:
        for row in distinct(folder, name, key_col).values():
            if row["elapsed_s"] is not None:
                latencies[stage, row[group_col]].append(row["elapsed_s"])
    rows = collect_dicts(estimates.approx_latency_quantiles(spark, folder))
    sample_counts = {(row["stage"], row["name"]): row["timed"] for row in rows}
    assert sample_counts == {key: len(samples) for key, samples in latencies.items()}
    for row in rows:
        values = sorted(latencies[row["stage"], row["name"]])
        rank_tolerance = 0.002 * row["timed"] + 1
        for name, quantile in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row["timed"]
                <= max_rank + rank_tolerance
            )


def test_distinct_urls(spark, folder):
    urls_by_group = defaultdict(set)
    for row in table(folder, "fetch_log"):
        for period in (
            (str(week_start(row["fetched_at"])), "all") if row["status"] == 200 else ()
        ):
            urls_by_group[row["host"], period].add(row["url"])
    actual = {
        (host, period): count
        for host, period, count in collect_tuples(
            estimates.approx_distinct_urls(spark, folder)
        )
    }
    assert actual == {
        key: pytest.approx(len(urls), rel=0.05, abs=2)
        for key, urls in urls_by_group.items()
    }
    assert min(actual.values()) >= 1


def assert_frequent_items(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.005 * total} <= {
        key for key, _, _ in actual
    }
    for key, calls, total_calls in actual:
        assert exact_counts[key] >= 0.004 * total
        assert (calls, total_calls) == (
            pytest.approx(exact_counts[key], abs=0.001 * total),
            total,
        )


def test_frequent_inputs(spark, folder):
    exact_counts = Counter(row["input_sha256"] for row in table(folder, "model_calls"))
    assert_frequent_items(
        collect_tuples(estimates.approx_frequent_inputs(spark, folder)), exact_counts
    )


def test_frequent_inputs_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'just enough' WHEN id % 252 = 1 THEN 'too few' ELSE string(id) END"
    calls_df = spark.range(400_000).selectExpr(f"{key_expr} AS input_sha256")
    assert_frequent_items(
        collect_tuples(find_frequent_inputs(calls_df)),
        Counter(row["input_sha256"] for row in collect_dicts(calls_df)),
    )


def binomial_quantile(n: int, num_correct: int, quantile: float) -> int:
    cumulative_counts = accumulate(
        math.comb(n, k) * num_correct**k * (n - num_correct) ** (n - k)
        for k in range(n + 1)
    )
    return next(
        k for k, total in enumerate(cumulative_counts) if total / n**n >= quantile
    )


def test_accuracy_interval_matches_exact_bootstrap(spark, folder):
    week_by_position = {
        position(row): str(week_start(row["written_at"]))
        for row in table(folder, "past_events")
    }
    scored_rows = [
        row for row in run_sql(SCORE_EVENTS, folder) if row["score"] is not None
    ]
    expected = {}
    for period, rows in (
        group_by(scored_rows, lambda row: week_by_position[position(row)])
        | {"all": scored_rows}
    ).items():
        n, num_correct = len(rows), sum(row["score"] for row in rows) // 100
        counts = (
            num_correct,
            binomial_quantile(n, num_correct, 0.025),
            binomial_quantile(n, num_correct, 0.975),
        )
        expected[period] = pytest.approx([n, *(100 * count / n for count in counts)])
    assert {
        period: metrics
        for period, *metrics in collect_tuples(
            accuracy.accuracy_interval(spark, folder)
        )
    } == expected


def test_bootstrap_matches_normal_approximation_for_large_samples():
    n = 10**11
    assert resampled_correct(n, n // 2, 0.975) - n // 2 == pytest.approx(
        1.959964 * math.sqrt(n) / 2, rel=1e-4
    )


def test_sentence_ranks(spark, folder):
    ranked_df = articles.rank_summary_sentences(spark, folder).orderBy("sentence_idx")
    rows_by_article = group_by(collect_dicts(ranked_df), lambda row: row["article_id"])
    for article_id, article in distinct(folder, "raw_articles", "article_id").items():
        sentences, rows = plain.sentences(
            plain.clean_text(article["raw_body"] or "")
        ), rows_by_article.pop(article_id, [])
        assert [(row["sentence_idx"], row["sentence"]) for row in rows] == list(
            enumerate(sentences)
        )
        assert [row["score"] for row in rows] == pytest.approx(
            plain.centrality(sentences), abs=1e-9
        )
        word_count = 0
        for row in sorted(rows, key=lambda row: -row["score"]):
            assert row["selected"] == (word_count <= 100)
            word_count += len(row["sentence"].split())
    assert not rows_by_article


@pytest.mark.parametrize("held_blocks", [0, 1, 9])
def test_textrank_scores_are_independent_of_cached_block_count(held_blocks):
    sentences = ["a b", "b a", "b c d", "", "", "e", "a d", "f", "f"]
    assert compute_textrank(sentences, 12, held_blocks) == pytest.approx(
        plain.centrality(sentences)
    )


def held_out_accuracy(predictions: list[tuple], labels: dict) -> float:
    """Return the fraction of rows in the test split that were predicted correctly."""
    is_unlabelled = {key: split == "unlabelled" for key, split, _ in predictions}
    assert is_unlabelled == {key: label is None for key, label in labels.items()}
    is_correct = [
        predicted == labels[key]
        for key, split, predicted in predictions
        if split == "test"
    ]
    return sum(is_correct) / len(is_correct)


def test_category_classifier_on_held_out_articles(spark, data_dir):
    complete_articles = [
        row
        for row in table(data_dir, "raw_articles")
        if row["raw_title"] and row["raw_body"]
    ]
    rows = collect_tuples(learning.learn_category_classifier(spark, data_dir))
    assert all(
        category in CATEGORIES and 0 <= confidence <= 1
        for _, _, category, confidence in rows
    )
    labels = {
        row["article_id"]: standardize_label(row["true_category"])
        for row in complete_articles
    }
    assert held_out_accuracy([row[:3] for row in rows], labels) >= 0.8


def test_impact_classifier_on_held_out_events(spark, data_dir):
    events = [row for row in table(data_dir, "past_events") if row["content"]]
    predictions_df = learning.learn_impact_classifier(spark, data_dir)
    rows = [
        (position(row), row["split"], row["area"])
        for row in collect_dicts(predictions_df)
    ]
    assert all(area in IMPACT_AREAS for _, _, area in rows)
    labels = {
        position(row): standardize_label(row["supply_chain_impact"], IMPACT_AREAS)
        for row in events
    }
    assert held_out_accuracy(rows, labels) >= 0.58


EXAMPLES_SCHEMA = "id int, split string, label string, features array<string>"


def test_training_uses_only_train_split_labels_and_saves_model(spark, tmp_path):
    rows = [
        (0, "train", "b", ["x"]),
        (1, "train", "b", ["x"]),
        (2, "train", "c", ["y"]),
    ]
    rows += [
        (3, "test", "a", ["z"]),
        (4, "test", "c", ["y"]),
        (5, "unlabelled", None, None),
    ]
    classifier = ComplementNaiveBayes(["a", "b", "c"], default="none")
    examples_df = make_df(spark, EXAMPLES_SCHEMA, rows)
    predictions_df = train_and_predict(examples_df, ["id"], classifier, str(tmp_path))
    assert collect_tuples(predictions_df, "id", "prediction") == list(
        enumerate("bbcbcb")
    )
    assert collect_tuples(VersionedTable(spark, f"{tmp_path}/accuracy").read()) == [
        ("test", 2, 1, 50.0),
        ("train", 3, 3, 100.0),
    ]
    assert collect_tuples(
        classifier.predict(
            examples_df, ["id"], VersionedTable(spark, f"{tmp_path}/model").read()
        )
    ) == collect_tuples(predictions_df)


def test_predicts_default_label_without_training_rows(spark, tmp_path):
    examples_df = make_df(spark, EXAMPLES_SCHEMA, [(0, "test", "a", ["x"])])
    predictions_df = train_and_predict(
        examples_df,
        ["id"],
        ComplementNaiveBayes(["a", "b"], default="none"),
        str(tmp_path),
    )
    assert collect_tuples(predictions_df, "prediction", "confidence") == [("none", 0.0)]


def test_discovers_synthetic_themes(spark):
    samples = [
        ("Others", "museum gallery"),
        ("Others", "league stadium"),
        *[("Trade", "tariffs")] * 4,
    ]
    rows = [
        (n, samples[n % 6][0], f"Officials said {samples[n % 6][1]} {n}")
        for n in range(120)
    ]
    articles_df = make_df(
        spark, "id int, category string, body string", [*rows, (120, "Others", None)]
    )
    themes = discover_themes(articles_df, "id")
    assert collect_tuples(themes.summary, "terms", "articles") == [
        ("", 1),
        ("gallery, museum", 20),
        ("league, stadium", 20),
    ]
    assert themes.members.count() == 41


def test_discovers_rare_theme_among_thousands_of_higher_scoring_terms(spark):
    large_vocab_text = " said ".join(map("".join, product("bcdfghjklmnpq", repeat=3)))
    samples = [
        *[("Others", large_vocab_text)] * 2,
        ("Others", "museum gallery"),
        *[("Trade", "tariffs")] * 5,
    ]
    rows = [
        (n, samples[n % 8][0], f"Officials said {samples[n % 8][1]}")
        for n in range(160)
    ]
    summary_df = discover_themes(
        make_df(spark, "id int, category string, body string", rows), "id"
    ).summary
    assert ("gallery, museum", 20) in collect_tuples(summary_df, "terms", "articles")


def test_proper_nouns_and_foreign_language_text_do_not_form_themes(spark):
    samples = [
        ("Others", "A museum said."),
        ("Others", "Le café reste fermé."),
        ("Others", "Orvyt Works said."),
    ]
    samples += [("Trade", "Tariffs.")] * 5
    rows = [
        (n, samples[n % 8][0], f"Officials said. {samples[n % 8][1]}")
        for n in range(160)
    ]
    summary_df = discover_themes(
        make_df(spark, "id int, category string, body string", rows), "id"
    ).summary
    assert collect_tuples(summary_df, "terms", "articles") == [("", 40), ("museum", 20)]


def test_themes_use_all_sentences_and_sentence_initial_words(spark):
    attack_text = "Hackers encrypted hospital servers overnight. Ransomware hit the clinics in the city of Orvyt."
    samples = [
        ("Others", attack_text),
        ("Others", "Crowds saw the museum."),
        *[("Trade", "Tariffs hit the city.")] * 6,
    ]
    rows = [
        (n, samples[n % 8][0], f"News of the day in brief. {samples[n % 8][1]}")
        for n in range(160)
    ]
    articles_df = make_df(spark, "id int, category string, body string", rows)
    informativeness = dict(collect_tuples(compute_term_informativeness(articles_df)))
    assert (
        0
        < informativeness["orvyt"]
        < informativeness["hackers"]
        < informativeness["ransomware"]
        == 1
    )
    assert collect_tuples(discover_themes(articles_df, "id").summary, "terms") == [
        (
            "clinics, ransomware, encrypted, hackers, hospital, overnight, servers, orvyt",
        ),
        ("crowds, museum, saw",),
    ]


def test_themes_cover_all_articles_in_others_category(spark, folder):
    others_count = sum(
        row["category"] == "Others" for row in run_sql(ROUTE_UNCERTAIN_ARTICLES, folder)
    )
    totals_df = (
        learning.discover_other_topics(spark, folder).groupBy().sum("articles", "share")
    )
    assert collect_tuples(totals_df) == [(others_count, pytest.approx(1))]
