"""Physical plan properties that the jobs rely on at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from newsrisk.operators.completion import RecordedModel
from newsrisk.operators.extract import PageReader
from newsrisk.operators.fetch import (
    RecordedCrawl,
    get_distinct_urls,
    compute_link_outcomes,
)
from newsrisk.plans.briefs import with_briefs
from newsrisk.plans.enrichers import ModelEnricher
from newsrisk.plans.work import WorkFolder
from newsrisk.queries.catalog import discover_queries
from newsrisk.schemas import MODEL_CALLS_SCHEMA, PAST_EVENTS_SCHEMA
from newsrisk.sources.folders import materialize
from newsrisk.sources.tables import read_table, read_tables
from tests.helpers import make_df, get_physical_plan, collect_tuples

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, data_dir, no_broadcast):
    """Return a function that gets a query's physical plan as if its tables were too large to broadcast."""
    return lambda name: get_physical_plan(QUERIES[name](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "clean_text",
        "summarize_lead",
        "classify_category",
        "assess_impact",
        "locate_articles",
        "split_article_events",
    ],
)
def test_article_text_is_shuffled_once_and_stays_in_the_jvm(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("Exchange hashpartitioning(article_id") == 1
    assert "Python" not in physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "extract_articles_base",
        "compare_rule_profiles",
        "selector_rule_coverage",
        "layout_drift",
        "category_counts",
    ],
)
def test_status_filter_is_pushed_down_and_pages_are_parsed_once_before_shuffle(
    plan, name
):
    _, below_udf = plan(name).split("ArrowEvalPython")
    between_udf_and_scan, scan = below_udf.split("FileScan", 1)
    assert "Exchange" not in between_udf_and_scan
    assert "EqualTo(status,200)" in scan.splitlines()[0]


@pytest.mark.parametrize("name", ["host_fetch_health", "approx_latency_quantiles"])
def test_response_reports_prune_html_column(plan, name):
    assert "html" not in plan(name)


def test_fetch_attempts_are_ranked_without_html_column(plan, monkeypatch):
    materialized_plans = []

    def spy_materialize(df, purpose):
        materialized_plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    for module in ("fetch", "redirects"):
        monkeypatch.setattr(f"newsrisk.operators.{module}.materialize", spy_materialize)
    scans = re.findall(r"FileScan parquet \[([^]]*)]", plan("run_metrics"))
    assert sum("html" in columns for columns in scans) == 1
    assert any(
        "WindowGroupLimit" in physical_plan for physical_plan in materialized_plans
    )
    assert not any("html" in physical_plan for physical_plan in materialized_plans)


def test_replay_parses_pages_before_shuffle(spark, data_dir, plan):
    links_df, fetch_log_df = read_tables(spark, data_dir, "link_rows", "fetch_log")
    pages_df = RecordedCrawl(fetch_log_df).articles(
        get_distinct_urls(links_df), PageReader()
    )
    for physical_plan in (
        plan("run_metrics"),
        get_physical_plan(compute_link_outcomes(links_df, RecordedCrawl(fetch_log_df))),
        get_physical_plan(pages_df),
    ):
        above_udf, below_udf = physical_plan.split("ArrowEvalPython")
        assert "html" not in above_udf
        assert "Exchange" not in below_udf.split("FileScan", 1)[0]
    assert (
        "raw_body"
        not in plan("run_metrics").split("ArrowEvalPython")[0].rpartition("Exchange")[0]
    )


def test_each_model_stage_pushes_down_its_task_filter(spark, data_dir, no_broadcast):
    stage_plans = []

    class SpyWorkFolder(WorkFolder):
        def keep(self, stage, build):
            stage_plans.append(get_physical_plan(build()))
            return super().keep(stage, build)

    articles_df = make_df(
        spark, "url string, body string, elapsed_s double", [("u", "text", 0.0)]
    )
    ModelEnricher(RecordedModel(read_table(spark, data_dir, "model_calls"))).enrich(
        articles_df, SpyWorkFolder(spark)
    )
    pushed_filters = [
        re.search(r"(?:In|EqualTo)\(task, ?\[?([\w,]+)", physical_plan)[1]
        for physical_plan in stage_plans
    ]
    assert pushed_filters == ["location,summary", "category", "impact"]


@pytest.mark.parametrize(
    "name",
    ["knock_on_events", "disruption_episodes", "fetch_with_retry", "truth_shift_check"],
)
def test_large_tables_avoid_broadcast_cartesian_product_and_single_partition(
    plan, name
):
    assert not re.search("Broadcast|CartesianProduct|SinglePartition", plan(name))


def test_event_texts_are_not_shuffled_once_per_supply_chain(spark, no_broadcast):
    rows = [
        {"batch_id": 1, "row_idx": n, "category": "Trade", "content": text}
        for n, text in enumerate("aab")
    ]
    chain_names = [None, "Energy", "Food", "Food"]
    chains_df = make_df(spark, "chain string", [(name,) for name in chain_names])
    model = RecordedModel(make_df(spark, MODEL_CALLS_SCHEMA, []))
    briefs_df = with_briefs(
        make_df(spark, PAST_EVENTS_SCHEMA, rows), chains_df, model, WorkFolder(spark)
    )
    with redirect_stdout(io.StringIO()) as explain_output:
        briefs_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", explain_output.getvalue())
    assert [columns for columns in shuffle_inputs if "content#" in columns]
    assert not [
        columns
        for columns in shuffle_inputs
        if "content#" in columns and "chain#" in columns
    ]
    assert collect_tuples(briefs_df, "row_idx", "chain") == [
        (n, name) for n in range(3) for name in chain_names
    ]
