"""Tests for splitting articles into event segments, using synthetic articles and a synthetic lexicon."""

import random
from itertools import combinations, pairwise

import pytest

from newsrisk.functions.labels import CATEGORIES
from newsrisk.operators.segments import split_events
from newsrisk.plans.enrichers import MainEventEnricher, OfflineEnricher
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import GAZETTEER_SCHEMA, IMPACT_PRIORS_SCHEMA, LEXICON_SCHEMA
from tests.helpers import make_df, collect_tuples

TERMS = [
    ("port", "category", "Transport", 3),
    ("strike", "category", "Labour", 3),
    ("union", "category", "Labour", 1),
    ("tariff", "category", "Trade", 2),
    ("calm", "category", "Transport", -2),
    ("shut the", "category", "Trade", 99),
    ("freight", "area", "Logistics", 2),
    ("plant", "area", "Production", 1),
]
STRIKE_TEXT = "A strike began in Germany. The union backs the strike in Germany! The strike stopped a plant."
PORT_TEXT = (
    "In China, a port is shut. The freight waits at the port. Nobody knows more."
)


@pytest.fixture
def dictionaries(spark) -> tuple:
    return make_df(spark, LEXICON_SCHEMA, TERMS), make_df(
        spark, IMPACT_PRIORS_SCHEMA, [("Transport", "Logistics", 2)]
    )


def create_bodies_df(spark, texts: list):
    return make_df(
        spark,
        "url string, body string",
        [(f"{n:04d}", text) for n, text in enumerate(texts)],
    )


def brute_force_segmentation(sentences: list[list[str]], cut_cost: int) -> tuple:
    def score_segment(segment: list[list[str]]) -> int:
        words = sum(segment, [])
        return max(
            sum(
                weight * words.count(term)
                for term, _, label, weight in TERMS
                if label == c
            )
            for c in CATEGORIES
        )

    def compute_loss(cuts: tuple) -> int:
        return cut_cost * len(cuts) - sum(
            score_segment(sentences[a:b])
            for a, b in pairwise((0, *cuts, len(sentences)))
        )

    cut_positions = range(1, len(sentences))
    return min(
        (
            cuts
            for count in range(len(sentences))
            for cuts in combinations(cut_positions, count)
        ),
        key=compute_loss,
    )


@pytest.mark.parametrize("cut_cost", [0, 1, 4])
def test_segmentation_matches_brute_force_optimum(spark, dictionaries, cut_cost):
    rng = random.Random(cut_cost)
    words = ["port", "strike", "union", "tariff", "calm", "other", "words"]
    articles = [
        [rng.choices(words, k=rng.randint(1, 3)) for _ in range(1 + n % 9)]
        for n in range(200)
    ]
    bodies_df = create_bodies_df(
        spark,
        [
            " ".join(f"{' '.join(sentence)}." for sentence in article)
            for article in articles
        ],
    )
    expected_starts = [
        (0, *brute_force_segmentation(article, cut_cost)) for article in articles
    ]
    actual = collect_tuples(
        split_events(bodies_df, ["url"], *dictionaries, cut_cost),
        "url",
        "first_sentence",
    )
    assert actual == [
        (f"{n:04d}", start)
        for n, starts in enumerate(expected_starts)
        for start in starts
    ]
    assert len(actual) > len(articles)


def test_concatenated_articles_are_split_at_boundary(spark, dictionaries):
    bodies_df = create_bodies_df(
        spark, [f"{STRIKE_TEXT}\n\n{PORT_TEXT}", "No terms here", "", None]
    )
    assert collect_tuples(split_events(bodies_df, ["url"], *dictionaries)) == [
        ("0000", 0, 3, "Labour", "Production", 1, False),
        ("0000", 3, 3, "Transport", "Logistics", 4, True),
        ("0001", 0, 1, "Others", "Unclear Impact", 0, True),
    ]


def test_long_article_is_split_at_every_event_boundary(spark, dictionaries):
    segments_df = split_events(
        create_bodies_df(
            spark, [f"{STRIKE_TEXT} {STRIKE_TEXT} {PORT_TEXT} {PORT_TEXT} " * 200]
        ),
        ["url"],
        *dictionaries,
    )
    assert collect_tuples(segments_df.groupBy("category").count()) == [
        ("Labour", 200),
        ("Transport", 200),
    ]
    assert collect_tuples(segments_df.filter("is_primary"), "first_sentence") == [(6,)]


def test_main_event_enricher_uses_only_primary_segment(spark, dictionaries):
    gazetteer_df = make_df(
        spark, GAZETTEER_SCHEMA, [(name, None, name) for name in ("Germany", "China")]
    )
    base_enricher = OfflineEnricher(gazetteer_df, *dictionaries)
    bodies_df = create_bodies_df(spark, [f"{STRIKE_TEXT} {PORT_TEXT}", ""])
    events_df = MainEventEnricher(base_enricher, *dictionaries).enrich(
        bodies_df, WorkFolder(spark)
    )
    columns = "content", "location", "supply_chain_impact"
    assert collect_tuples(events_df, *columns) == [
        ("", None, "Unclear Impact"),
        (PORT_TEXT, "China", "Logistics"),
    ]
    assert collect_tuples(
        base_enricher.enrich(bodies_df, WorkFolder(spark)), "location"
    ) == [(None,), ("Germany",)]
