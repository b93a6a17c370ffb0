"""Enrichers that derive a summary, location, category and supply-chain impact from a cleaned article."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.prompts import TEMPLATES, build_impact_input, input_cache_key
from newsrisk.functions.replies import parse_impact_fields
from newsrisk.functions.text import lead_summary, normalize_whitespace, word_count
from newsrisk.operators.classify import assess_impact
from newsrisk.operators.completion import PROMPT_KEY, Model, render_prompts
from newsrisk.operators.fetch import MODEL_ERROR
from newsrisk.operators.groups import skew_safe_join
from newsrisk.operators.places import extract_location
from newsrisk.operators.segments import SPLIT_PENALTY, main_events
from newsrisk.plans.long_texts import Summarizer
from newsrisk.plans.work import WorkFolder
from newsrisk.sources.tables import read_tables


class Enricher(Protocol):
    """Interface for deriving event fields from articles."""

    def enrich(self, articles: DataFrame, work: WorkFolder) -> DataFrame:
        """Replace ``body`` with content, location, category, supply_chain_impact and reason_for_impact.

        Both ``articles`` and the result have one row per ``url``. Implementations add the time spent on external
        calls to ``elapsed_s`` and set ``reject_reason`` on rows that fail.
        """


@dataclass(frozen=True)
class OfflineEnricher:
    """Enricher based on lead sentences, a gazetteer and weighted terms. Needs no network and never rejects a row."""

    gazetteer: DataFrame
    lexicon: DataFrame
    priors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create an enricher from the ``gazetteer``, ``lexicon`` and ``impact_priors`` tables in ``data_dir``."""
        return cls(
            *read_tables(spark, data_dir, "gazetteer", "lexicon", "impact_priors")
        )

    def enrich(self, articles: DataFrame, work: WorkFolder) -> DataFrame:
        """See ``Enricher.enrich``."""
        summarized = articles.withColumn("content", lead_summary("body"))
        with_location = extract_location(summarized, ["url"], self.gazetteer).drop(
            "body", "mentions"
        )
        return assess_impact(
            with_location, ["url"], self.lexicon, self.priors, summary="content"
        )


@dataclass(frozen=True)
class ModelEnricher:
    """Enricher that prompts a language model in three stages.

    It derives the summary and location from the body, the category from the summary, and the impact from the summary
    and category. Each stage deduplicates its inputs and is checkpointed before the next starts, so a failure never
    repeats the fetch or an earlier stage. Replies are not validated and may be empty or outside the label sets.

    Bodies longer than ``max_input_words`` are first summarized in chunks to fit the model's input limit.
    """

    model: Model
    templates: Mapping[str, str] = field(default_factory=TEMPLATES.copy)
    max_input_words: int | None = None

    def enrich(self, articles: DataFrame, work: WorkFolder) -> DataFrame:
        """See ``Enricher.enrich``."""
        if self.max_input_words:
            articles = work.keep(
                "condensed",
                partial(self._condensed, articles, work.part("long-bodies")),
            )
        summaries = work.keep("summaries", lambda: self._summaries(articles, work))
        categories = work.keep("categories", lambda: self._categories(summaries, work))
        impacts = work.keep("impacts", lambda: self._impacts(categories, work))

        keyed_summaries = summaries.withColumn(
            "summary_key", input_cache_key("content")
        )
        enrichments = skew_safe_join(
            keyed_summaries,
            impacts,
            ["summary_key"],
            spread_by=["body_key"],
            how="inner",
        )
        keyed_articles = articles.withColumn("body_key", input_cache_key("body")).drop(
            "body"
        )
        return (
            skew_safe_join(keyed_articles, enrichments, ["body_key"], spread_by=["url"])
            .withColumn(
                "reject_reason", F.when(F.col("summary_key").isNull(), MODEL_ERROR)
            )
            .withColumn(
                "elapsed_s",
                F.col("elapsed_s")
                + F.coalesce(F.col("body_s") + F.col("summary_s"), F.lit(0.0)),
            )
            .drop("body_key", "summary_key", "body_s", "summary_s")
        )

    def _condensed(self, articles: DataFrame, work: WorkFolder) -> DataFrame:
        """Condense bodies that exceed the word limit, setting ``body`` to null on failure.

        Bodies within the limit are left unchanged so that their cached replies remain valid.
        """
        is_long = word_count(normalize_whitespace("body")) > self.max_input_words
        long_articles = articles.filter(is_long).withColumn(
            "body_key", input_cache_key("body")
        )
        bodies = long_articles.select(
            "body_key", F.col("body").alias("text")
        ).dropDuplicates(["body_key"])
        texts, _ = Summarizer(
            self.model, self.max_input_words, self.templates
        ).condense(bodies, ["body_key"], work)
        condensed_bodies = texts.select(
            "body_key", F.col("text").alias("body"), "total_s"
        )
        joined = skew_safe_join(
            long_articles.drop("body"),
            condensed_bodies,
            ["body_key"],
            spread_by=["url"],
        )
        condensed_articles = joined.withColumn(
            "elapsed_s", F.col("elapsed_s") + F.col("total_s")
        )
        return articles.filter(~is_long).union(
            condensed_articles.select(*articles.columns)
        )

    def _ask(
        self, df: DataFrame, text: Column, work: WorkFolder, *tasks: str
    ) -> DataFrame:
        prompts = render_prompts(df, text, *tasks, templates=self.templates)
        responses = self.model.answer(prompts, work.journal("-".join(tasks)), tasks)
        seconds = F.coalesce("elapsed_s", F.lit(0.0)).alias("seconds")
        return responses.filter(F.col("reply").isNotNull()).select(
            *PROMPT_KEY, "input", "reply", seconds
        )

    def _summaries(self, articles: DataFrame, work: WorkFolder) -> DataFrame:
        """Return one row per distinct body for which the model returned both a summary and a location."""

        def get_reply(task: str) -> Column:
            return F.max(F.when(F.col("task") == task, F.col("reply")))

        responses = self._ask(articles, F.col("body"), work, "summary", "location")
        reply_columns = [
            get_reply("summary").alias("content"),
            get_reply("location").alias("location"),
        ]
        by_body = responses.groupBy(F.col("input_sha256").alias("body_key"))
        return by_body.agg(*reply_columns, F.sum("seconds").alias("body_s")).dropna()

    def _categories(self, summaries: DataFrame, work: WorkFolder) -> DataFrame:
        """Return one row per categorized summary, including the input for the impact prompt."""
        return self._ask(summaries, F.col("content"), work, "category").select(
            F.col("input_sha256").alias("summary_key"),
            F.col("reply").alias("category"),
            F.col("seconds").alias("category_s"),
            build_impact_input("reply", "input").alias("impact_input"),
        )

    def _impacts(self, categories: DataFrame, work: WorkFolder) -> DataFrame:
        """Return one row per summary for which the model returned both a category and an impact."""
        responses = self._ask(categories, F.col("impact_input"), work, "impact")
        return (
            categories.withColumn("input_sha256", input_cache_key("impact_input"))
            .join(responses, "input_sha256")
            .select(
                "summary_key",
                "category",
                "reply",
                (F.col("category_s") + F.col("seconds")).alias("summary_s"),
            )
            .withColumns(parse_impact_fields("reply"))
            .drop("reply")
        )


@dataclass(frozen=True)
class MainEventEnricher:
    """Wrapper that passes only the segment covering an article's highest-impact event to another enricher.

    The summary, location, category and impact then all describe the same event, even if the article covers several.
    """

    enricher: Enricher
    lexicon: DataFrame
    priors: DataFrame
    cut_cost: int = SPLIT_PENALTY

    def enrich(self, articles: DataFrame, work: WorkFolder) -> DataFrame:
        """See ``Enricher.enrich``."""
        extract_main_events = partial(
            main_events, articles, ["url"], self.lexicon, self.priors, self.cut_cost
        )
        return self.enricher.enrich(work.keep("main-events", extract_main_events), work)
