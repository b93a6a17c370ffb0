"""Test language identification using rank-order n-gram profiles."""

import zlib

import pytest

from newsrisk.llm.language import identify_languages, learn_profiles, spell
from newsrisk.llm.queries import predicted_languages
from tests.helpers import table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import LANGUAGES, LONG_TEXT, create_documents_df, prose

PROFILE_SIZE = 60


def test_profiles_and_distances_match_brute_force(spark):
    train_texts = {
        lang: [prose(seed, lang=lang) for seed in range(3)] for lang in LANGUAGES
    }
    train_texts["north"].append(LONG_TEXT)
    profiles_df = learn_profiles(
        create_documents_df(
            spark,
            [(0, text, lang) for lang in train_texts for text in train_texts[lang]],
        ),
        PROFILE_SIZE,
    )
    expected_profiles = {
        lang: brute_force.ngram_profile(train_texts[lang], PROFILE_SIZE)
        for lang in train_texts
    }
    assert {
        lang: list(map(spell, ngrams)) for lang, ngrams in collect_tuples(profiles_df)
    } == expected_profiles

    test_texts = [prose(9), prose(9, 5, "south"), "THE, wick!", "日本語", LONG_TEXT]
    predictions = collect_tuples(
        identify_languages(
            create_documents_df(spark, enumerate(test_texts)), profiles_df, PROFILE_SIZE
        ).drop("margin")
    )
    for text, (_, lang, score) in zip(test_texts, predictions, strict=True):
        profile = brute_force.ngram_profile([text], PROFILE_SIZE)
        distance, nearest_lang = min(
            (
                brute_force.out_of_place_distance(
                    profile, expected_profiles[name], PROFILE_SIZE
                ),
                name,
            )
            for name in expected_profiles
        )
        assert (lang, score) == (
            nearest_lang,
            pytest.approx(1 - distance / (PROFILE_SIZE * len(profile))),
        )


def test_handles_edge_case_rows(odd_docs, no_docs):
    profiles_df = learn_profiles(odd_docs)
    predictions = collect_tuples(
        identify_languages(odd_docs, profiles_df).filter("doc_id BETWEEN 1 AND 5"),
        "doc_id",
        "lang_pred",
    )
    assert predictions == [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "north"),
        (5, "north"),
        (5, "south"),
        (5, "south"),
    ]
    assert identify_languages(no_docs, profiles_df).count() == 0
    assert set(
        collect_tuples(
            identify_languages(odd_docs, learn_profiles(no_docs)), "lang_pred", "score"
        )
    ) == {("und", 0.0)}


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in table(data_dir, "documents")}
    rows = collect_tuples(
        predicted_languages(spark, data_dir), "doc_id", "held_out", "lang_pred"
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    is_correct = [lang == labels[doc_id] for doc_id, held_out, lang in rows if held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
