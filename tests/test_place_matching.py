"""Matching of misspelled and ambiguous place names, using synthetic names and events."""

import random

import pytest

from newsrisk.operators.place_matching import find_place_candidates, repair_locations
from newsrisk.operators.similarity import EditTolerance, fuzzy_join
from newsrisk.queries import archive
from newsrisk.schemas import GAZETTEER_SCHEMA, PAST_EVENTS_SCHEMA
from tests.brute_force.text import levenshtein
from tests.helpers import make_df, collect_tuples

PLACES = [
    ("Springfield", "Illinois", "United States"),
    ("Springfield", "Canterbury", "New Zealand"),
    ("Springfields", "Canterbury", "New Zealand"),
    ("Chicago", "Illinois", "United States"),
    ("New York", "New York", "United States"),
    ("Auckland", "Auckland", "New Zealand"),
    ("São Paulo", "São Paulo", "Brazil"),
    ("Peru", None, "Peru"),
]
EVENTS = [
    ("Springfield", "Chicago, Chicago", "and New York, not Auckland"),
    ("SPRINGFEILD, near Auckland", None, None),
    ("Springfield", "All is new", "York says so of Springfields"),
    ("Sao Paulo", None, None),
    ("Pero", None, "Peru"),
    ("Chicago", None, None),
    (None, "Chicago", None),
    ("Springfield " * 5_000, None, None),
]


@pytest.fixture
def tables(spark) -> tuple:
    columns = "batch_id", "row_idx", "location", "title", "content"
    rows = [dict(zip(columns, (1, n, *texts))) for n, texts in enumerate(EVENTS)]
    return make_df(spark, PAST_EVENTS_SCHEMA, rows), make_df(
        spark, GAZETTEER_SCHEMA, PLACES * 2
    )


@pytest.mark.parametrize(
    "tolerance", [EditTolerance(), EditTolerance(3, 3), EditTolerance(0)]
)
def test_fuzzy_join_matches_brute_force_edit_distance(spark, no_broadcast, tolerance):
    rng, alphabet = random.Random(tolerance.max_edits), "aab é🙂#"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    names = sorted(
        {"".join(rng.choices(alphabet[: 1 + n % 7], k=1 + n % 16)) for n in range(130)}
    )
    probes = {add_typos(name) for name in names * 2}
    distances = [
        (probe, name, levenshtein(probe, name))
        for probe in sorted(probes)
        for name in names
    ]
    expected = [
        row
        for row in distances
        if row[2]
        <= min(tolerance.max_edits, len(row[0]) / tolerance.characters_per_edit)
    ]
    matches_df = fuzzy_join(
        make_df(spark, "probe string", zip(probes)),
        make_df(spark, "name string", zip(names)),
        tolerance,
    )
    assert collect_tuples(matches_df) == expected
    assert {distance for *_, distance in expected} == set(
        range(tolerance.max_edits + 1)
    )


def test_ambiguous_places_are_ranked_by_co_occurring_places(tables):
    illinois = "Illinois, United States"
    canterbury = "Canterbury, New Zealand"
    assert collect_tuples(
        find_place_candidates(*tables),
        "row_idx",
        "place_rank",
        "place",
        "distance",
        "support",
    ) == [
        (0, 1, illinois, 0, 2),
        (0, 2, canterbury, 0, 1),
        (1, 1, canterbury, 2, 1),
        (1, 2, illinois, 2, 0),
        (2, 1, canterbury, 0, 0),
        (2, 2, illinois, 0, 0),
        (3, 1, "São Paulo, Brazil", 1, 0),
        (5, 1, illinois, 0, 0),
    ]


def test_repairs_location_only_when_best_match_is_unambiguous(tables):
    assert [
        row[1:]
        for row in collect_tuples(
            repair_locations(*tables), "row_idx", "outcome", "state"
        )
    ] == [
        ("disambiguated", "Illinois"),
        ("corrected", "Canterbury"),
        ("ambiguous", None),
        ("corrected", "São Paulo"),
        ("unknown", None),
        ("resolved", "Illinois"),
        ("unknown", None),
        ("unknown", None),
    ]


def test_repair_resolves_more_sample_locations_and_preserves_exact_matches(
    spark, data_dir
):
    exact_matches, repaired_matches = (
        set(collect_tuples(query(spark, data_dir).dropna(subset="place")))
        for query in (archive.normalize_locations, archive.repair_locations)
    )
    assert exact_matches < repaired_matches
