"""Article cleaning and offline enrichment queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.text import clean, lead_summary, remove_phrases, word_count
from newsrisk.operators import classify, places, segments, sentences
from newsrisk.operators.completion import LeadSentenceModel, Model
from newsrisk.operators.evaluate import fill_missing_categories
from newsrisk.operators.extract import (
    FIELDS,
    clean_articles,
    extract_complete_articles,
    is_complete,
)
from newsrisk.operators.groups import latest
from newsrisk.plans.long_texts import Summarizer
from newsrisk.plans.work import WorkFolder
from newsrisk.schemas import RESPONSE_ORDER
from newsrisk.sources.folders import new_scratch_path
from newsrisk.sources.tables import VersionedTable, read_table, read_tables

ARTICLE_KEY = ["article_id"]
MODEL_INPUT_WORDS = 1_000


def prepare_articles(raw_articles: DataFrame) -> DataFrame:
    """Deduplicate articles and add a ``complete`` flag, cleaned ``title`` and ``body``, and a lead ``summary``.

    Deduplication partitions the rows by article ID, and downstream term lookups reuse that partitioning.
    """
    articles = raw_articles.withColumn("complete", is_complete()).dropDuplicates(
        ARTICLE_KEY
    )
    return clean_articles(articles).withColumn("summary", lead_summary("body"))


def _load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_articles(read_table(spark, data_dir, "raw_articles"))


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate phrases from titles and bodies, leaving the remaining text unchanged."""
    articles = read_table(spark, data_dir, "raw_articles").dropDuplicates(ARTICLE_KEY)
    return articles.select(
        "article_id", *(remove_phrases(f"raw_{name}").alias(name) for name in FIELDS)
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate, symbols and surrounding whitespace from titles and bodies."""
    return _load_articles(spark, data_dir).select(
        "article_id", "title", "body", "complete"
    )


def suggest_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate candidates: sentences that appear in at least half of a site's articles."""
    return sentences.suggest_boilerplate(read_table(spark, data_dir, "raw_articles"))


def summarize_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a summary of just over 100 words from each article's leading sentences."""
    return _load_articles(spark, data_dir).select(
        "article_id", "summary", word_count("summary").alias("word_count")
    )


def summarize_long_articles(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    model: Model = LeadSentenceModel(),
    max_words: int = MODEL_INPUT_WORDS,
) -> DataFrame:
    """Summarize articles in chunks that fit the model's input limit, save the summaries and return the requests."""
    bodies = (
        _load_articles(spark, data_dir)
        .filter("complete")
        .select("article_id", F.col("body").alias("text"))
    )
    summaries, requests = Summarizer(model, max_words).summarize(
        bodies, ARTICLE_KEY, WorkFolder(spark)
    )
    output_dir = output_path or new_scratch_path(spark, "long-summaries")
    VersionedTable(spark, f"{output_dir}/summaries").replace(summaries)
    return requests.drop("error", "elapsed_s")


def rank_summary_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sentence by centrality within its article and flag those selected for the summary."""
    return sentences.rank_sentences(_load_articles(spark, data_dir), ARTICLE_KEY)


def locate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the state or country each article is about using the gazetteer."""
    bodies = _load_articles(spark, data_dir).select("article_id", "body")
    return places.extract_location(
        bodies, ARTICLE_KEY, read_table(spark, data_dir, "gazetteer")
    ).drop("body")


def classify_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article a disruption category based on the lexicon terms in its summary."""
    summaries = _load_articles(spark, data_dir).select("article_id", "summary")
    return classify.classify(
        summaries, ARTICLE_KEY, read_table(spark, data_dir, "lexicon")
    ).drop("summary", "margin")


def assess_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most affected supply-chain area for each article, with a supporting sentence from its summary."""
    summaries = _load_articles(spark, data_dir).select("article_id", "summary")
    lexicon, priors = read_tables(spark, data_dir, "lexicon", "impact_priors")
    return classify.assess_impact(summaries, ARTICLE_KEY, lexicon, priors).drop(
        "summary"
    )


def split_article_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each article by event category and flag the segment with the highest impact."""
    lexicon, priors = read_tables(spark, data_dir, "lexicon", "impact_priors")
    return segments.split_events(
        _load_articles(spark, data_dir), ARTICLE_KEY, lexicon, priors
    )


def route_uncertain_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route only the 20% of articles with the lowest lexicon score margin to the model."""
    summaries = (
        _load_articles(spark, data_dir)
        .filter("complete")
        .select("article_id", "summary")
    )
    classified = classify.classify(
        summaries, ARTICLE_KEY, read_table(spark, data_dir, "lexicon")
    )
    return classify.route_uncertain(
        classified.select("article_id", "category", "margin"), ARTICLE_KEY
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled URLs and distinct hosts per category, using the latest complete article for each URL."""
    articles = extract_complete_articles(read_table(spark, data_dir, "fetch_log"))
    latest_articles = latest(
        articles.select("url", "host", *RESPONSE_ORDER, "raw_body"),
        ["url"],
        RESPONSE_ORDER,
    )
    summaries = latest_articles.select(
        "url", "host", lead_summary(clean("raw_body")).alias("summary")
    )
    classified = classify.classify(
        summaries, ["url"], read_table(spark, data_dir, "lexicon")
    )
    counts = classified.groupBy("category").agg(
        F.count("*").alias("articles"), F.count_distinct("host").alias("hosts")
    )
    return fill_missing_categories(counts)
