"""Machine learning queries over labelled articles and historical runs."""

from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.labels import (
    IMPACT_AREAS,
    CATEGORIES,
    OTHERS_CATEGORY,
    UNCLEAR_AREA,
    normalize_area,
    normalize_category,
)
from newsrisk.operators import conformal
from newsrisk.operators.classify import classify, compute_term_quality
from newsrisk.operators.learning import (
    ComplementNaiveBayes,
    impact_priors,
    get_top_terms,
    train_test_split_by_time,
    word_features,
)
from newsrisk.operators.topics import discover_themes
from newsrisk.plans.training import train_and_predict
from newsrisk.queries.articles import ARTICLE_KEY, prepare_articles
from newsrisk.schemas import ROW_KEY
from newsrisk.sources.folders import materialize, new_scratch_path
from newsrisk.sources.tables import VersionedTable, read_table

# Rows at or after these cutoffs are held out from training.
ARTICLES_TEST_FROM = datetime(2024, 10, 7, tzinfo=UTC)
EVENTS_TEST_FROM = datetime(2024, 8, 12, tzinfo=UTC)


def _load_complete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_articles(read_table(spark, data_dir, "raw_articles")).filter(
        "complete"
    )


def _load_category_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    label = normalize_category("true_category").alias("label")
    features = word_features("body").alias("features")
    return _load_complete_articles(spark, data_dir).select(
        "article_id", "fetched_at", label, features
    )


def learn_category_classifier(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    test_from: datetime = ARTICLES_TEST_FROM,
) -> DataFrame:
    """Train on manually labelled bodies and predict each article's category, as a cheap alternative to model calls."""
    examples = _load_category_examples(spark, data_dir)
    dataset = examples.withColumn(
        "split", train_test_split_by_time("fetched_at", test_from)
    ).drop("fetched_at")
    classifier = ComplementNaiveBayes(CATEGORIES, default=OTHERS_CATEGORY)
    predictions = train_and_predict(
        dataset,
        ARTICLE_KEY,
        classifier,
        output_path or new_scratch_path(spark, "category-model"),
    )
    return predictions.select(
        "article_id", "split", F.col("prediction").alias("category"), "confidence"
    )


def learn_impact_classifier(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    test_from: datetime = EVENTS_TEST_FROM,
) -> DataFrame:
    """Train on summaries and categories to predict the supply-chain area, as a fallback for invalid model responses."""
    category_feature = F.concat(
        F.lit("category:"), F.coalesce(normalize_category("category"), F.lit(""))
    )
    dataset = (
        read_table(spark, data_dir, "past_events")
        .filter(F.col("content") != "")
        .withColumn("label", normalize_area("supply_chain_impact"))
        .select(
            *ROW_KEY,
            "label",
            F.array_append(word_features("content"), category_feature).alias(
                "features"
            ),
            train_test_split_by_time("written_at", test_from).alias("split"),
        )
    )
    classifier = ComplementNaiveBayes(IMPACT_AREAS, default=UNCLEAR_AREA)
    predictions = train_and_predict(
        dataset,
        ROW_KEY,
        classifier,
        output_path or new_scratch_path(spark, "impact-model"),
    )
    return predictions.select(*ROW_KEY, "split", F.col("prediction").alias("area"))


def _calibrate_and_predict_sets(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    level: Fraction,
    test_from: datetime,
) -> DataFrame:
    """Calibrate and save ``thresholds``, build prediction sets from the saved table, and save test set ``coverage``."""
    is_test = F.col("fetched_at") >= test_from
    label = normalize_category("true_category").alias("label")
    articles = _load_complete_articles(spark, data_dir).select(
        "article_id", "fetched_at", label, "summary"
    )
    scored = conformal.with_category_shares(
        articles, ARTICLE_KEY, read_table(spark, data_dir, "lexicon")
    )
    shares = materialize(scored.drop("summary"), "category-shares")
    thresholds = VersionedTable(spark, f"{folder}/thresholds").replace(
        conformal.calibrate(shares.filter(~is_test), level)
    )
    predictions = conformal.predict_sets(shares, thresholds)
    VersionedTable(spark, f"{folder}/coverage").replace(
        conformal.compute_set_coverage(predictions.filter(is_test))
    )
    return predictions


def predict_category_sets(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    level: Fraction = conformal.COVERAGE_LEVEL,
    test_from: datetime = ARTICLES_TEST_FROM,
) -> DataFrame:
    """Build a conformal prediction set for each article, targeting the given coverage ``level`` in every category."""
    predictions = _calibrate_and_predict_sets(
        spark,
        data_dir,
        output_path or new_scratch_path(spark, "category-sets"),
        level,
        test_from,
    )
    return predictions.select("article_id", F.inline_outer("verdicts"))


def category_set_coverage(
    spark: SparkSession,
    data_dir: str,
    level: Fraction = conformal.COVERAGE_LEVEL,
    test_from: datetime = ARTICLES_TEST_FROM,
) -> DataFrame:
    """Compute per-category coverage and mean prediction set size on held-out articles to detect drift."""
    output_dir = new_scratch_path(spark, "category-sets")
    _calibrate_and_predict_sets(spark, data_dir, output_dir, level, test_from)
    return VersionedTable(spark, f"{output_dir}/coverage").read()


def learn_category_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most discriminative terms per category as weighted lexicon candidates."""
    return get_top_terms(
        _load_category_examples(spark, data_dir), CATEGORIES
    ).withColumnRenamed("label", "category")


def lexicon_term_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each lexicon category term's precision against manual labels to find unused and misleading terms."""
    label = normalize_category("true_category").alias("label")
    labelled = _load_complete_articles(spark, data_dir).select(
        "article_id", label, "summary"
    )
    return compute_term_quality(
        labelled, ARTICLE_KEY, read_table(spark, data_dir, "lexicon")
    )


def learn_impact_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate supply-chain area probabilities per category from past events, to compare with the manual priors."""
    return impact_priors(read_table(spark, data_dir, "past_events"))


def discover_other_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics and their top terms among articles classified as Others, to reveal event types with no category."""
    articles = _load_complete_articles(spark, data_dir).select(
        "article_id", "body", "summary"
    )
    classified = classify(articles, ARTICLE_KEY, read_table(spark, data_dir, "lexicon"))
    return discover_themes(classified, "article_id").summary
