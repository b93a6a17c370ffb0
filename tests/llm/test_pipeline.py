"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newsrisk.sources.folders import materialize
from tests.helpers import get_physical_plan, collect_tuples
from tests.llm.made_up import create_documents_df, prose


def with_lengths(docs):
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def test_each_stage_produces_expected_output(spark):
    shared_line = prose(100, 60)
    long_line = prose(101, 3000)
    texts = [f"{prose(n, 100)}\n{shared_line}" for n in range(30)]
    texts += [
        "Too short.",
        prose(31).upper(),
        texts[3],
        long_line,
        f"Edited {long_line}",
        texts[4],
    ]
    docs = with_lengths(
        create_documents_df(
            spark, [(n, text, "north", "ab"[n < 10]) for n, text in enumerate(texts)]
        )
    )
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        assert docs.dtypes == input_dtypes
        assert all(
            len(text) == n_chars
            for text, n_chars in collect_tuples(docs, "text", "n_chars")
        )
        stage_outputs[name] = collect_tuples(docs, "doc_id", "text")

    assert stage_outputs["quality_rules"] == [
        row for row in enumerate(texts) if row[0] not in (30, 31)
    ]
    deduplicated_rows = [(0, texts[0]), *((n, prose(n, 100)) for n in range(1, 30))]
    assert stage_outputs["line_dedup"] == [
        *deduplicated_rows,
        (32, ""),
        (33, texts[33]),
        (34, texts[34]),
        (35, ""),
    ]
    assert stage_outputs["simhash_dedup"] == [
        *deduplicated_rows,
        (32, ""),
        (33, texts[33]),
    ]
    word_counts = Counter()
    for doc_id, text in stage_outputs["mixing"]:
        word_counts["ab"[doc_id < 10]] += len(text.split())
    assert word_counts == {"a": 6060 - 3 * 1060, "b": 3 * 1060}
    first_chunks = corpus_pipeline.STAGES[-1][1](spark, docs, "").filter("piece = 0")
    assert collect_tuples(first_chunks, "doc_id") == [
        row[:1] for row in stage_outputs["mixing"]
    ]


def test_dedup_stages_remove_near_duplicate_remnants_and_short_fragments(spark):
    lines = [prose(n, 100) for n in range(40)]
    near_duplicate = [*lines[:-1], f"Edited {lines[-1]}"]
    texts = map(
        "\n".join,
        [lines, near_duplicate, [lines[0], prose(50, 49)], [lines[0], prose(51, 50)]],
    )
    docs = with_lengths(create_documents_df(spark, enumerate(texts)))
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, ""), name)
    assert collect_tuples(docs.filter("n_chars > 0"), "doc_id", "text") == [
        (0, "\n".join(lines)),
        (3, prose(51, 50)),
    ]


@pytest.mark.parametrize(
    ("name", "rows"), [("quality_rules", 6), ("line_dedup", 11), ("simhash_dedup", 5)]
)
def test_stage_handles_edge_case_rows_and_returns_document_columns(
    spark, odd_docs, name, rows
):
    result = dict(corpus_pipeline.STAGES)[name](spark, with_lengths(odd_docs), "")
    assert (result.columns, result.count()) == (corpus_pipeline.DOCUMENT_COLUMNS, rows)


@pytest.mark.parametrize("name", ["simhash_dedup", "mixing"])
def test_stage_shuffles_text_only_once(spark, odd_docs, no_broadcast, name):
    plan = get_physical_plan(
        dict(corpus_pipeline.STAGES)[name](spark, with_lengths(odd_docs), "")
    )
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]


@pytest.mark.parametrize(
    ("fixture", "doc_ids"), [("odd_docs", [(4,), (5,)]), ("no_docs", [])]
)
def test_pipeline_runs_end_to_end(spark, request, tmp_path, fixture, doc_ids):
    with_lengths(request.getfixturevalue(fixture)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct()
        )
        == doc_ids
    )
