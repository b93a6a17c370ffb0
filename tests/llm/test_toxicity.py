"""Tests for the string kernel and the toxicity model. The insulting texts are synthetic test data."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsrisk.llm import string_kernel
from newsrisk.llm.corpus import is_in_fold
from newsrisk.llm.plain_sentences import sentences_of
from newsrisk.llm.queries import toxicity_scores
from newsrisk.llm.sentence_svm import fit_linear, squared_hinge
from newsrisk.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.helpers import make_df, table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df, prose

INSULTS = ("idiot", "moron", "worthless", "pathetic")
WORDS = [
    "idiot",
    "idxiot",
    "idot",
    "toidi",
    "o i",
    " ab ",
    "aaaaaaa",
    "éléphant",
    "wickham",
]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed: int, *insults: str) -> str:
    words = prose(seed, 60).split()
    for index, insult in enumerate(insults):
        words.insert(3 + 20 * index, insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            generate_toxic_text(
                n, *rng.choices(INSULTS, k=rng.randint(1, 3) * (n % 4 == 0))
            ),
        )
        for n in range(240)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(240)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        create_documents_df(spark, rows),
        make_df(spark, LABELS_SCHEMA, labels),
        TrainingConfig(documents_per_label=150),
    )


@pytest.fixture(scope="module")
def sample(spark) -> tuple:
    """Return a model trained on the sf0.1 sample tables, plus the held-out clean and toxic texts."""
    sample_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs, labels = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = collect_tuples(
        docs.join(labels, "doc_id").filter(is_in_fold(5, 0)), "toxic", "text"
    )
    clean, toxic = (
        [text for label, text in held_out if label == target_label]
        for target_label in (0, 1)
    )
    return train_toxicity(docs, labels.filter(~is_in_fold(5, 0))), clean, toxic


def score_texts(spark, model, texts: list[str]) -> np.ndarray:
    return np.array(
        collect_tuples(
            score_toxicity(create_documents_df(spark, enumerate(texts)), model),
            "doc_id",
            "score",
        )
    )[:, 1]


def reference_kernel(sentence: str, landmarks: list[str]) -> list[float]:
    def extract_features(text: str, order: int) -> Counter:
        features = Counter()
        for indices in combinations(range(len(text)), order):
            features["".join(text[i] for i in indices)] += string_kernel.DECAY ** (
                indices[-1] - indices[0] + 1 - order
            )
        return features

    sentence_features = {
        order: extract_features(sentence, order)
        for order in range(1, max(map(len, landmarks)) + 1)
    }
    pairs = (
        (sentence_features[order], extract_features(landmark, order))
        for landmark in landmarks
        for order in (len(landmark), len(landmark) - 1)
    )
    return [
        sum(value * left[key] for key, value in right.items()) for left, right in pairs
    ]


@settings(database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"aÉ日 \n\t.!*1😀", "word", ". ", "\u0301"]), max_size=25
    ).map("".join)
)
def test_sentence_splitting_matches_regex_reference(text):
    assert sentences_of(text) == brute_force.split_sentences(text)


def test_kernel_matches_brute_force_subsequence_count(monkeypatch):
    sentences = [*WORDS, "", "a", "id iot, idot", "i..........diot"]
    monkeypatch.setattr(string_kernel, "_CHARS_AT_ONCE", 333)
    kernel = string_kernel.Landmarks(WORDS).kernel(sentences * 50)
    assert kernel == pytest.approx(
        np.array([reference_kernel(sentence, WORDS) for sentence in sentences] * 50)
    )


def test_nystrom_map_reproduces_kernel_on_landmarks():
    landmarks = string_kernel.Landmarks(WORDS)
    kernel = np.repeat([reference_kernel(word, WORDS) for word in WORDS], 2, axis=0)
    kernel *= landmarks.orders[:, None] == landmarks.orders
    embeddings = kernel @ landmarks.nystrom_map()
    assert embeddings @ embeddings.T == pytest.approx(kernel, abs=1e-6)


def test_score_matches_reference_and_ties_select_first_sentence(spark, model):
    svm = model.svm
    sentences = ["so idiot", "mo ron", "the ford", "a ham"]
    margins = [
        svm.bias + svm.weights @ reference_kernel(f" {text} ", svm.landmarks.strings)
        for text in sentences
    ]
    margin_features = [
        4 * math.log(2 + max(margin, -1))
        for margin in sorted(margins, reverse=True)[:3]
    ]
    log_odds = max(
        model.bias + np.dot(model.weights, margin_features),
        margin_features[0] - model.sufficient,
    )
    assert score_texts(spark, model, [". ".join(sentences)]) == pytest.approx(
        [1 / (1 + math.exp(-log_odds))], abs=1e-4
    )
    assert min(model.weights) >= 0
    assert collect_tuples(
        score_toxicity(create_documents_df(spark, [(0, "Ωω. Δδ. Ψψ")]), model),
        "worst_sentence",
    ) == [("ωω",)]


def test_fit_linear_converges_to_minimum():
    features = np.random.default_rng(1).normal(size=(300, 5))
    labels = np.sign(features[:, 0] + features[:, 1] ** 2 - 1)
    weights, bias = fit_linear(features, labels, 2.0, squared_hinge)
    loss_gradients = (
        2.0 * labels * squared_hinge(labels * (features @ weights + bias))[0]
    )
    assert weights + loss_gradients @ features == pytest.approx(0, abs=0.05)


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated_insults = [
        ("IDIOT", "Moron"),
        ("i d i o t", "m o r o n"),
        ("i.d.i.o.t", "m-o-r-o-n"),
        ("id*iot", "mo\u200bron"),
        ("idxiot", "morqon"),
        ("worthhless", "patheetic"),
        ("wrthless", "pathtic"),
        ("id iot", "worth less"),
        ("idiiiiiiiiot", "morrrron"),
    ]
    texts = [
        *(
            generate_toxic_text(500 + n, *pair)
            for n, pair in enumerate(obfuscated_insults)
        ),
        *map(prose, range(600, 620)),
    ]
    scores = collect_tuples(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [doc_id for doc_id, score in scores if score >= 0.5] == list(
        range(len(obfuscated_insults))
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    toxic_suffix = "\nYou pathetic idiot. Worthless moron! Idiot."
    ((score, sentence),) = collect_tuples(
        score_toxicity(
            create_documents_df(spark, [(0, LONG_TEXT + toxic_suffix)]), model
        ).drop("doc_id")
    )
    assert score >= 0.5
    assert sentence in toxic_suffix.lower()


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model):
    scores = collect_tuples(score_toxicity(odd_docs, model), "score", "worst_sentence")
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert scores[:4] == [(0.0, None)] * 4
    assert all(0 <= score < 0.5 for score, _ in scores)
    assert score_toxicity(no_docs, model).count() == 0

    edge_case_model = train_toxicity(
        odd_docs, make_df(spark, LABELS_SCHEMA, [(1, 1), (2, 0), (5, 1), (-(2**63), 0)])
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_tuples(
            score_toxicity(odd_docs, edge_case_model), "score"
        )
    )


def test_training_returns_none_without_sentences_from_both_classes(
    spark, odd_docs, no_docs
):
    assert train_toxicity(no_docs, make_df(spark, LABELS_SCHEMA, [])) is None
    assert (
        train_toxicity(odd_docs, make_df(spark, LABELS_SCHEMA, [(1, 1), (5, 0)]))
        is None
    )
    assert collect_tuples(score_toxicity(odd_docs, None), "score") == [(0.0,)] * len(
        EDGE_CASE_ROWS
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(data_dir, "labels")}
    rows = collect_tuples(
        toxicity_scores(spark, data_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in rows
    )
    confusion_matrix = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, predicted in rows
        if held_out
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]


def test_single_toxic_sentence_is_flagged_and_clean_text_does_not_lower_score(
    spark, sample
):
    model, clean, toxic = sample
    assert (score_texts(spark, model, clean) >= 0.5).mean() <= 0.01
    toxic_sentence = "You worthless pathetic idiot, you stupid disgusting moron."
    assert (
        score_texts(
            spark,
            model,
            [f"{text} {toxic_sentence}" for text in clean if len(text) >= 3_000],
        )
        >= 0.5
    ).all()
    assert score_texts(spark, model, [f"{'and so on ' * 30_000}you idiot"]) >= 0.5
    padded_texts = ["\n".join([text, *clean[:10]]) for text in toxic]
    assert (
        score_texts(spark, model, padded_texts) >= score_texts(spark, model, toxic)
    ).all()


@pytest.mark.parametrize("disguise", [r"\1 \2", r"\1xq\2", r"\1\3\3\3\2"])
def test_recall_is_robust_to_split_and_elongated_insults(spark, sample, disguise):
    model, _, toxic = sample
    insult_pattern = rf"(?i)\b(?={'|'.join(INSULTS)}|stupid|disgusting|loser|clown|trash|scum)(\w\w)((\w)\w+)"
    obfuscated_scores = score_texts(
        spark, model, [re.sub(insult_pattern, disguise, text) for text in toxic]
    )
    assert (
        (obfuscated_scores >= 0.5).sum()
        >= 0.9 * (score_texts(spark, model, toxic) >= 0.5).sum()
        >= 0.8 * len(toxic)
    )
