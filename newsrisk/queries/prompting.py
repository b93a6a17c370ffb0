"""Queries that build model prompts and analyze recorded replies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.prompts import build_impact_input
from newsrisk.operators import completion, model_reports
from newsrisk.plans.briefs import (
    build_chain_prompts,
    build_recorded_brief_model,
    get_supply_chains,
    write_briefs,
    write_request_files,
)
from newsrisk.plans.stores import split_into_incremental_loads
from newsrisk.queries.articles import prepare_articles
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import new_scratch_path
from newsrisk.sources.tables import read_table, read_tables


def build_required_prompts(raw_articles: DataFrame, events: DataFrame) -> DataFrame:
    """Build summary and location prompts for complete articles, and category and impact prompts for events."""
    articles = prepare_articles(raw_articles).filter("complete")
    prompts = [
        completion.render_prompts(articles, F.col("body"), "summary", "location"),
        completion.render_prompts(events, F.col("content"), "category"),
        completion.render_prompts(
            events, build_impact_input("category", "content"), "impact"
        ),
    ]
    return reduce(DataFrame.union, prompts)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct prompts for articles and archived events, with the number of rows using each."""
    raw_articles, events = read_tables(spark, data_dir, "raw_articles", "past_events")
    return build_required_prompts(raw_articles, events).drop("input")


def model_request_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model requests per task in a dry run, excluding duplicate prompts and those with recorded replies."""
    raw_articles, events, calls = read_tables(
        spark, data_dir, "raw_articles", "past_events", "model_calls"
    )
    return model_reports.estimate_request_budget(
        build_required_prompts(raw_articles, events), calls
    )


def render_chain_prompts(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write request files prompting for the impact and affected businesses per event and supply chain."""
    events, lexicon = read_tables(spark, data_dir, "past_events", "lexicon")
    requests = build_chain_prompts(events, get_supply_chains(lexicon)).select(
        *ROW_KEY, "chain", "category", "prompt"
    )
    output_dir = output_path or new_scratch_path(spark, "chain-prompts")
    return write_request_files(requests, f"{output_dir}/requests")


def business_impact_briefs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a table of briefs from recorded model replies, one per archived event and supply chain."""
    events, lexicon, calls = read_tables(
        spark, data_dir, "past_events", "lexicon", "brief_calls"
    )
    output_dir = output_path or new_scratch_path(spark, "briefs")
    return write_briefs(
        events, lexicon, build_recorded_brief_model(calls), f"{output_dir}/briefs"
    )


def merge_reply_store(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Incrementally upsert the call log into a store with one reply per task and input."""
    output_dir = output_path or new_scratch_path(spark, "reply-store")
    store = completion.reply_store(spark, f"{output_dir}/replies")
    for batch_df in split_into_incremental_loads(
        read_table(spark, data_dir, "model_calls"), "call_id"
    ):
        completion.upsert_replies(store, completion.parse_call_outcomes(batch_df))
    store.compact()
    return store.read().drop("called_at")


def parse_impact_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model's free-text impact replies into an area and a reason."""
    return model_reports.parse_impact_replies(
        read_table(spark, data_dir, "model_calls")
    )


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily calls, failures and tokens per task, with the potential savings from caching replies."""
    return model_reports.compute_model_usage(read_table(spark, data_dir, "model_calls"))


def reply_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agreement rate and majority answer for repeated location and category calls on the same input."""
    return model_reports.compute_reply_agreement(
        read_table(spark, data_dir, "model_calls")
    )
