"""Summarization of texts that exceed the model's input limit, using synthetic texts and fake models."""

import random

import pytest

from newsrisk.functions.text import split_into_chunks
from newsrisk.operators.completion import HostedModel, LeadSentenceModel
from newsrisk.plans.enrichers import ModelEnricher
from newsrisk.plans.long_texts import Summarizer
from newsrisk.plans.work import RunStopped, WorkFolder
from tests.brute_force import text as plain
from tests.helpers import evaluate_expression, make_df, collect_tuples
from tests.stand_ins import LengthLimitedModel

SENTENCES = [f"Report {n} says that the port stays shut." for n in range(2_500)]


def make_length_limited_model(notes, max_words: int) -> HostedModel:
    return HostedModel(
        LengthLimitedModel(notes, max_words),
        tasks=1,
        threads_per_task=1,
        pause=notes.pause,
    )


def texts(spark, *values: str | None):
    return make_df(spark, "id int, text string", enumerate(values))


@pytest.mark.parametrize("max_words", [1, 2, 7, 50])
def test_chunking_matches_reference_implementation(spark, max_words):
    rng = random.Random(max_words)
    words = ["a", "é🙂", "b.c", "d,", "word", "end.", "?", "no!"]
    samples = [
        " ".join(rng.choices(words, [9] * 5 + [n % 4] * 3, k=n)) for n in range(150)
    ]
    assert evaluate_expression(
        spark, split_into_chunks("text", max_words), samples
    ) == [plain.split_chunks(text, max_words) for text in samples]


def test_oversized_body_is_enriched_without_dropping_sentences(spark, notes):
    body = "\n".join(SENTENCES)
    rows = [("long", body, 1.0), ("copy", body, 1.0), ("short", "Ships\n wait.", 1.0)]
    articles_df = make_df(spark, "url string, body string, elapsed_s double", rows)
    assert len(body) > 100_000

    enriched_df = ModelEnricher(
        make_length_limited_model(notes, 200), max_input_words=200
    ).enrich(articles_df, WorkFolder(spark))
    assert collect_tuples(
        enriched_df, "url", "content", "location", "reject_reason"
    ) == [
        ("copy", "Report 0 says.", "Germany", None),
        ("long", "Report 0 says.", "Germany", None),
        ("short", "Ships wait.", "Germany", None),
    ]
    summary_inputs = [text for task, text in notes.of("ask") if task == "summary"]
    assert {
        sentence for text in summary_inputs for sentence in plain.sentences(text)
    } >= set(SENTENCES)
    assert max(len(text.split()) for _, text in notes.of("ask")) <= 200
    assert (
        len(summary_inputs) == len(set(summary_inputs))
        and "Ships\n wait." in summary_inputs
    )

    unchunked_df = ModelEnricher(make_length_limited_model(notes, 200)).enrich(
        articles_df, WorkFolder(spark)
    )
    assert collect_tuples(unchunked_df, "reject_reason") == [
        (None,),
        ("model_error",),
        ("model_error",),
    ]


def test_restart_does_not_repeat_requests(spark, notes, tmp_path, no_broadcast):
    summarizer = Summarizer(make_length_limited_model(notes, 16), 16)
    texts_df = texts(spark, " ".join(SENTENCES[:30]))
    with pytest.raises(RunStopped):
        summarizer.summarize(
            texts_df,
            ["id"],
            WorkFolder(spark, str(tmp_path / "work"), stop_after="replies-1"),
        )
    assert len(notes.of("ask")) == 15
    summaries_df, requests_df = summarizer.summarize(
        texts_df, ["id"], WorkFolder(spark, str(tmp_path / "work"))
    )
    assert collect_tuples(requests_df.groupBy("round_no", "is_final").count()) == [
        (1, False, 15),
        (2, False, 3),
        (3, True, 1),
    ]
    assert len(notes.of("ask")) == 19
    assert collect_tuples(summaries_df, "summary", "error", "rounds") == [
        ("Report 0 says.", None, 3)
    ]


def test_failed_chunks_yield_error_instead_of_partial_summary(spark, notes):
    texts_df = texts(
        spark,
        f"{SENTENCES[0]} This is refused.",
        "hush " * 20,
        SENTENCES[1],
        None,
        " \n",
    )
    summaries_df, _ = Summarizer(make_length_limited_model(notes, 8), 8).summarize(
        texts_df, ["id"], WorkFolder(spark)
    )
    expected = [
        (0, None, "refused"),
        (1, None, "empty_replies"),
        (2, "Report 1 says.", None),
    ]
    assert collect_tuples(summaries_df, "id", "summary", "error") == expected


def test_summarization_stops_when_output_is_not_shorter(spark):
    summaries_df, _ = Summarizer(LeadSentenceModel(), 50).summarize(
        texts(spark, "word " * 120), ["id"], WorkFolder(spark)
    )
    assert collect_tuples(summaries_df, "summary", "error", "rounds") == [
        (None, "not_shorter", 1)
    ]
