"""Tests that Python workers release processed data from memory, using synthetic pages and replies."""

import gc
import sys
import tracemalloc

import pyarrow as pa
import pytest

from newsrisk.functions.markup import Page, per_page
from newsrisk.functions.selectors import BASE_PROFILE
from newsrisk.operators.redirects import _build_local_chains, _whole_chains
from newsrisk.queries.catalog import discover_queries
from newsrisk.queries.crawl_sql import FETCH_WITH_RETRY
from newsrisk.schemas import INT, STRING, build_schema
from newsrisk.sources import xlsx
from newsrisk.sources.result_workbooks import read_workbooks
from tests.helpers import (
    assert_same_rows,
    time_at,
    make_df,
    get_physical_plan,
    run_sql,
    settings,
    collect_tuples,
)
from tests.made_up import calls_for, page, response, workbook
from tests.odd_tables import write_tables

BODIES = [f"Report number {n}" for n in range(4)]


def measure_peak_memory(func, *args) -> tuple:
    """Call ``func`` and return its result and its peak Python memory allocation in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def watched(spark, tmp_path, monkeypatch):
    """Return a query runner that fails if a worker still references a page when it parses the next one."""
    refcount_log = tmp_path / "held.txt"
    parsed_pages = []

    def parse_spy(html, close_paragraphs):
        if parsed_pages:
            # Exclude the two references held by the list and the getrefcount argument.
            extra_refs = sys.getrefcount(parsed_pages[-1]) - 2
            with refcount_log.open("a") as log_file:
                print(extra_refs, file=log_file)
        parsed_pages.append(html)
        return Page(html, close_paragraphs)

    def run_query(name: str, *columns: str) -> list[tuple]:
        rows = collect_tuples(
            discover_queries()[name](spark, write_tables(tmp_path, tables)), *columns
        )
        assert set(refcount_log.read_text().split()) == {"0"}
        return rows

    tables = {
        "fetch_log": [
            response(n, f"url {n}", html=page("Title", body))
            for n, body in enumerate(BODIES)
        ],
        "link_rows": [(1, n, f"url {n}", time_at()) for n in range(len(BODIES))],
        "model_calls": [
            call for n, body in enumerate(BODIES) for call in calls_for(4 * n, body)
        ],
    }
    monkeypatch.setattr("newsrisk.operators.extract.Page", parse_spy)
    return run_query


def test_extraction_holds_one_page_at_a_time(watched):
    assert watched("extract_articles_extended", "fetch_id", "raw_body") == list(
        enumerate(BODIES)
    )


def test_event_table_upsert_holds_one_page_at_a_time(watched):
    assert watched("upsert_event_table", "content", "action") == [
        (f"In short: {body}", "inserted") for body in BODIES
    ]


def test_long_redirect_chain_uses_bounded_memory_per_hop():
    def make_redirect_batches(num_hops: int) -> list[pa.RecordBatch]:
        redirect = {"attempt": 1, "fetch_id": 0, "status": 301, "elapsed_s": 1.0}
        rows = [
            {"url": f"hop {n}", "responses": [redirect | {"target": f"hop {n + 1}"}]}
            for n in range(num_hops)
        ]
        return [
            pa.RecordBatch.from_pylist(
                [*rows, {"url": f"hop {num_hops}", "responses": []}]
            )
        ]

    row_count, peak_bytes = measure_peak_memory(
        lambda batches: sum(map(len, _build_local_chains(iter(batches)))),
        make_redirect_batches(10_000),
    )
    assert row_count == 30_000
    assert peak_bytes < 800 * 10_000


def test_offline_evaluation_holds_one_page_at_a_time(watched):
    assert watched("evaluated_run_offline", "links", "events") == [(4, 4)]


def test_sheet_reader_memory_does_not_scale_with_row_count():
    def count_rows(content: bytes) -> int:
        return sum(1 for _ in xlsx.iter_sheet_rows(content))

    (small_count, small_peak), (large_count, large_peak) = (
        measure_peak_memory(count_rows, workbook(*["text"] * n))
        for n in (2_000, 40_000)
    )
    assert (small_count, large_count) == (2_000, 40_000)
    assert large_peak < 1.5 * small_peak


def test_large_sheet_is_read_by_one_worker_and_returns_all_rows_or_none(
    spark, tmp_path
):
    texts = [f"{n} " + "x" * 2_000 for n in range(3_000)]
    content = workbook("title", *texts)
    (tmp_path / "whole.xlsx").write_bytes(content)
    (tmp_path / "damaged.xlsx").write_bytes(content.replace(b"<t>2999 ", b"<<<2999 "))
    file_names = ["whole.xlsx", "damaged.xlsx", "absent.xlsx"]
    files_df = make_df(
        spark,
        "batch_id long, first long, path string",
        [(n, 5, name) for n, name in enumerate(file_names)],
    )
    result_df = read_workbooks(files_df, str(tmp_path), ["title"])
    assert "content#" not in get_physical_plan(result_df)
    assert collect_tuples(result_df, "batch_id", "state", "position", "title") == [
        *((0, "ok", 5 + n, text) for n, text in enumerate(texts)),
        (1, "unreadable", None, None),
        (2, "missing", None, None),
    ]


def test_links_to_events_holds_one_page_at_a_time(watched):
    assert watched("links_to_events", "content") == [
        (f"In short: {body}",) for body in BODIES
    ]


def test_profile_comparison_holds_one_page_at_a_time(watched):
    assert watched(
        "compare_rule_profiles", "pages", "complete_extended", "body_differs"
    ) == [(4, 4, 0)]


@pytest.fixture
def on_long_pages(spark, tmp_path, monkeypatch, notes):
    """Return a query runner for 5 MB pages that fails if a worker receives an Arrow batch of 3 MB or more."""

    def parse_spy(html, close_paragraphs):
        gc.collect()
        notes.add(
            "batch",
            max(obj.nbytes for obj in gc.get_objects() if type(obj) is pa.RecordBatch),
        )
        return Page(html, close_paragraphs)

    def run_query(name: str, *columns: str) -> list[tuple]:
        rows = collect_tuples(
            discover_queries()[name](spark, write_tables(tmp_path, tables)), *columns
        )
        assert max(size for (size,) in notes.of("batch")) < 3_000_000
        return rows

    pages = [f"<h1>Title</h1><!--{'x' * 5_000_000}--><p>{body}</p>" for body in BODIES]
    tables = {
        "fetch_log": [
            response(n, f"url {n}", html=html) for n, html in enumerate(pages)
        ],
        "link_rows": [(1, n, f"url {n}", time_at()) for n in range(len(BODIES))],
        "model_calls": [
            call for n, body in enumerate(BODIES) for call in calls_for(4 * n, body)
        ],
    }
    monkeypatch.setattr("newsrisk.operators.extract.Page", parse_spy)
    return run_query


def test_offline_evaluation_receives_large_pages_in_small_batches(on_long_pages):
    assert on_long_pages("evaluated_run_offline", "links", "events") == [(4, 4)]


@pytest.mark.parametrize("batch_rows", ["1", "3", "10000"])
def test_per_page_passes_complete_html_and_matching_arguments(spark, batch_rows):
    mixed_chars = "a\r\n\0é\u2028\U0001f6a2" * 300
    texts = [
        None,
        "",
        None,
        *(mixed_chars[:length] for length in (1, 255, 256, 257, 512, 2_100)),
        "",
        "x" * 256,
        None,
    ]
    pages_df = make_df(spark, "n int, html string", [*enumerate(texts)] * 2).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = collect_tuples(
            per_page(
                pages_df,
                lambda html, n: (html, n),
                build_schema(text=STRING, argument=INT),
                "n",
            )
        )
    assert actual == [(n, text, n) for n, text in enumerate(texts) for _ in range(2)]


def test_links_to_events_receives_large_pages_in_small_batches(on_long_pages):
    assert on_long_pages("links_to_events", "content") == [
        (f"In short: {body}",) for body in BODIES
    ]


@pytest.mark.parametrize("sites", [1, 50])
def test_all_redirect_chains_resolve_with_bounded_block_size(
    spark, tmp_path, monkeypatch, notes, sites
):
    def whole_chains_spy(steps, targets):
        notes.add("block", len(steps))
        return _whole_chains(steps, targets)

    # Each chain has six URLs, and every other chain loops back to its third URL.
    urls = [f"https://site{n // 6 % sites}.example/{n}" for n in range(300)]
    fetch_log = [
        response(n, url, 301, redirect_to=urls[n + 1 if n % 6 < 5 else n - 3])
        for n, url in enumerate(urls)
    ]
    fetch_log[5::12] = [response(n, urls[n], html="found") for n in range(5, 300, 12)]
    folder = write_tables(
        tmp_path,
        {
            "fetch_log": fetch_log,
            "link_rows": [(1, n, url, time_at()) for n, url in enumerate(urls)],
        },
    )
    monkeypatch.setattr("newsrisk.operators.redirects._whole_chains", whole_chains_spy)
    monkeypatch.setattr(
        "newsrisk.operators.redirects.SITE_BLOCK_URLS", 40, raising=False
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        assert_same_rows(
            discover_queries()["fetch_with_retry"](spark, folder),
            run_sql(FETCH_WITH_RETRY, folder),
        )
    assert max(size for (size,) in notes.of("block")) <= 40


def test_profile_comparison_receives_large_pages_in_small_batches(on_long_pages):
    assert on_long_pages(
        "compare_rule_profiles", "pages", "complete_extended", "body_differs"
    ) == [(4, 4, 0)]


@pytest.fixture
def on_unclosed_paragraphs(spark, tmp_path, monkeypatch, notes):
    """Return a query runner for pages whose bodies expand to 50 MB. It fails if reading a page uses 5 MB or more."""

    def traced_per_page(pages, read, schema):
        def traced_read(html):
            tracemalloc.start()
            result = read(html)
            notes.add("peak", tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()
            return result

        return per_page(pages, traced_read, schema)

    def run_query(name: str, *columns: str) -> list[tuple]:
        rows = collect_tuples(
            discover_queries()[name](
                spark, write_tables(tmp_path, {"fetch_log": fetch_log})
            ),
            *columns,
        )
        assert max(size for (size,) in notes.of("peak")) < 5_000_000
        return rows

    body = f"<p>{'x' * 100}" * 1_000
    titles = ["<h1>Title</h1>", "<div class=alert_title>Title</div>"]
    fetch_log = [
        response(n, f"url {n}", html=title + body) for n, title in enumerate(titles)
    ]
    monkeypatch.setattr("newsrisk.operators.extract.per_page", traced_per_page)
    return run_query


def test_profile_comparison_uses_bounded_memory_for_unclosed_paragraphs(
    on_unclosed_paragraphs,
):
    assert on_unclosed_paragraphs("compare_rule_profiles") == [
        ("a.example", 2, 1, 2, 1, 0)
    ]


def test_rule_coverage_uses_bounded_memory_for_unclosed_paragraphs(
    on_unclosed_paragraphs,
):
    rows = on_unclosed_paragraphs(
        "selector_rule_coverage", "won", "field", "rule_rank", "won_empty"
    )
    assert [row for row in rows if row[0]] == [
        (1, "title", 4, 0),
        (1, "title", 9, 0),
        (2, "body", 2, 0),
    ]


@pytest.mark.parametrize(("ending", "differs"), [("", False), ("<p>", True)])
def test_comparing_large_bodies_from_different_elements_uses_bounded_memory(
    ending, differs
):
    _, div_body = Page(f"<div data-testid=paragraph-1>{'x' * 100}" * 1_000).fields(
        BASE_PROFILE
    )
    _, paragraph_body = Page(f"<p>{'x' * 100}" * 1_000 + ending).fields(BASE_PROFILE)
    result, peak_bytes = measure_peak_memory(div_body.differs_from, paragraph_body)
    assert result == differs
    assert peak_bytes < 5_000_000
