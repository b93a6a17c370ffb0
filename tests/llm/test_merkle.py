"""Test that the Merkle manifest matches in-memory reference trees and that its proofs detect tampering."""

import pytest
from pyspark.sql import functions as F

from newsrisk.llm.merkle import (
    LEAF_FIELDS,
    MANIFEST_COLUMNS,
    NodePriorityQueue,
    TreeShape,
    build_manifest,
    verify_documents,
)
from newsrisk.llm.queries import build_audited_manifest
from newsrisk.sources.folders import materialize
from tests.helpers import collect_dicts, sha256, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import create_documents_df

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "text")


def assert_manifest(docs_df, fields=DOCUMENT_FIELDS, shape=TreeShape()) -> None:
    rows = collect_dicts(build_manifest(docs_df, fields, shape=shape))
    actual = [
        (*list(row.values())[:-1], [tuple(step.values()) for step in row["proof"]])
        for row in rows
    ]
    expected = brute_force.merkle_manifest(
        collect_tuples(docs_df, *fields), shape.arity
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_queue_yields_initial_and_sent_messages_in_label_order():
    queue = NodePriorityQueue(
        iter([((3, 1), (1, 0), "a"), ((3, 1), (2, 0), "b"), ((12, 1), (10, 0), "c")])
    )
    dequeued = []
    for label, digests in queue:
        dequeued.append((label, digests))
        if label == (3, 1):
            queue.send((27, 3), label, "late")
            queue.send((9, 2), label, "soon")
    assert dequeued == [
        ((3, 1), ["a", "b"]),
        ((9, 2), ["soon"]),
        ((12, 1), ["c"]),
        ((27, 3), ["late"]),
    ]


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 3), TreeShape(5, 1)])
def test_matches_brute_force_across_tree_sizes_and_shapes(spark, no_broadcast, shape):
    source_sizes = {
        None: 1,
        "": 2,
        "Z": 3,
        "a": 4,
        "b": 8,
        "c": 9,
        "d": 10,
        "e": 27,
        "é": 28,
        "\uffff": 81,
        "😀": 82,
        "z": 1,
    }
    rows = [
        (-7 * n, f"text {n}", None, source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    assert_manifest(create_documents_df(spark, rows), shape=shape)


def test_root_of_single_leaf_tree_equals_leaf_hash(spark):
    leaf = sha256("1:7--2:é")
    assert collect_tuples(
        build_manifest(create_documents_df(spark, [(7, "é")]), DOCUMENT_FIELDS)
    ) == [(7, None, 0, leaf, leaf, leaf, [])]


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert_manifest(
        odd_docs.withColumns(
            dict.fromkeys(["tree", "cargo", "position", "end", "level"], F.lit("extra"))
        )
    )
    empty_df = build_manifest(
        no_docs.withColumn("root", F.lit(1)), DOCUMENT_FIELDS, keep=["lang", "root"]
    )
    assert (empty_df.columns, empty_df.count()) == ([*MANIFEST_COLUMNS, "lang"], 0)


def test_matches_brute_force_on_sample_data(sample_docs):
    assert_manifest(sample_docs, LEAF_FIELDS)


def test_audit_detects_modified_added_missing_and_duplicate_rows(spark):
    rows = [(n, f"text {n}", None, "ab"[n % 2]) for n in range(20)] + [
        (None, None),
        (None, None),
    ]
    manifest_df = materialize(
        build_manifest(create_documents_df(spark, rows), DOCUMENT_FIELDS), "manifest"
    )
    root = manifest_df.first().root

    def collect_failures(
        audit_rows: list[tuple], audit_manifest_df=manifest_df
    ) -> list[tuple]:
        report_df = verify_documents(
            create_documents_df(spark, audit_rows),
            audit_manifest_df,
            root,
            DOCUMENT_FIELDS,
        )
        return collect_tuples(
            report_df.filter("NOT verified"), "doc_id", "found", "proven"
        )

    assert collect_failures(rows[::-1]) == []
    tampered_rows = [(0, "text 0 ", None, "a"), *rows[2:], rows[5], (77, "new")]
    assert collect_failures(tampered_rows) == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 1),
        (5, 2, 1),
        (77, 1, 0),
    ]

    forged_leaf = F.when(
        F.col("doc_id") == 0, brute_force.merkle_leaf(0, "a", None, "text 0 ")
    )
    forged_df = manifest_df.withColumn("leaf", F.coalesce(forged_leaf, "leaf")).union(
        manifest_df.filter("doc_id = 5")
    )
    assert collect_failures([tampered_rows[0], *rows[1:], rows[5]], forged_df) == [
        (0, 1, 0),
        (5, 2, 1),
    ]


def test_audit_verifies_only_exact_text_copies(spark):
    docs_df = create_documents_df(spark, enumerate(["a", "A", "", None])).withColumn(
        "n_chars", F.length("text")
    )
    audited_df = build_audited_manifest(
        docs_df.withColumn("copy", F.nullif(F.lower("text"), F.lit(""))), "copy"
    )
    assert collect_tuples(audited_df, "doc_id", "verified") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]
