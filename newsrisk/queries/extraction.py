"""Queries that extract titles and bodies from fetched pages and evaluate the selector rules."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrisk.functions.selectors import BASE_PROFILE, EXTENDED_PROFILE, SelectorProfile
from newsrisk.operators import extract, rule_learning
from newsrisk.schemas import SITE_RULES_SCHEMA
from newsrisk.sources.folders import new_scratch_path
from newsrisk.sources.tables import VersionedTable, read_table

# Pages fetched at or after this cutoff are held out from rule learning.
PAGES_TEST_FROM = datetime(2024, 10, 7, tzinfo=UTC)


def _extract_fetched_articles(
    spark: SparkSession, data_dir: str, profile: SelectorProfile
) -> DataFrame:
    pages = (
        read_table(spark, data_dir, "fetch_log")
        .filter(extract.is_http_ok())
        .select("fetch_id", "url", "html")
    )
    return extract.extract_articles(pages, profile).dropDuplicates(["fetch_id"])


def extract_articles_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw title and body of each fetched page using the base rules."""
    return _extract_fetched_articles(spark, data_dir, BASE_PROFILE)


def extract_articles_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw title and body of each fetched page using the extended rules."""
    return _extract_fetched_articles(spark, data_dir, EXTENDED_PROFILE)


def extract_unclosed_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the bodies of malformed pages with and without the duplicate text caused by unclosed paragraph tags."""
    return extract.extract_body_variants(read_table(spark, data_dir, "pages"))


def extract_with_site_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetched page's raw title and body using site-specific rules, falling back to the extended rules."""
    pages = (
        read_table(spark, data_dir, "fetch_log")
        .filter(extract.is_http_ok())
        .select("fetch_id", "host", "html")
    )
    articles = extract.extract_with_site_rules(
        pages, read_table(spark, data_dir, "site_rules")
    )
    return articles.drop("host").dropDuplicates(["fetch_id"])


def learn_site_rules(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    test_from: datetime = PAGES_TEST_FROM,
) -> DataFrame:
    """Learn and save rules for sites where extraction fails, then apply them to the later, held-out pages."""
    output_dir = output_path or new_scratch_path(spark, "learned-rules")
    pages = read_table(spark, data_dir, "fetch_log").filter(extract.is_http_ok())
    is_test = F.col("fetched_at") >= test_from
    learned_rules = rule_learning.learn_rules(pages.filter(~is_test)).select(
        *SITE_RULES_SCHEMA.names
    )
    rules = VersionedTable(spark, f"{output_dir}/site_rules").replace(learned_rules)
    manual_rules = read_table(spark, data_dir, "site_rules")
    test_results = rule_learning.evaluate_rules(
        pages.filter(is_test).select("fetch_id", "host", "html"), rules, manual_rules
    )
    articles = VersionedTable(spark, f"{output_dir}/articles").replace(
        test_results.dropDuplicates(["fetch_id"])
    )
    VersionedTable(spark, f"{output_dir}/report").replace(
        rule_learning.build_recovery_report(articles)
    )
    return articles.drop("host", "agrees")


def compare_rule_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the extraction results of the base and extended rules for each site."""
    return extract.compare_profiles(read_table(spark, data_dir, "fetch_log"))


def selector_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each extended rule matches and is selected, to find unused rules and empty extractions."""
    return extract.compute_rule_coverage(read_table(spark, data_dir, "fetch_log"))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's weekly extraction success rate and flag drops that suggest a redesign."""
    return extract.layout_drift(read_table(spark, data_dir, "fetch_log"))
