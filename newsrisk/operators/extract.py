"""Extract titles and bodies from HTML pages and report on selector rule coverage for each site.

Pages are parsed in the scan stage and ``html`` is dropped immediately, so only text or flags are shuffled.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from newsrisk.functions.dates import utc_week_start
from newsrisk.functions.markup import Article, Page, per_page
from newsrisk.functions.selectors import (
    BASE_PROFILE,
    EXTENDED_PROFILE,
    AttributeCondition,
    SelectorProfile,
    SelectorRule,
)
from newsrisk.functions.text import BOILERPLATE_PHRASES, clean, has_text
from newsrisk.operators.groups import PRECEDING_ROWS, join_reference_table
from newsrisk.schemas import INT, STRING, build_schema

HTTP_OK = 200
FIELDS = ("title", "body")
RULE_COLUMNS = ("title_rules", "body_rules")

_ARTICLE_SCHEMA = build_schema(
    raw_title=STRING, raw_body=STRING, title_rank=INT, body_rank=INT
)


def is_http_ok() -> Column:
    """Check that the response has status 200. Other success codes don't return a full page."""
    return F.col("status") == HTTP_OK


def is_complete() -> Column:
    """Check that the article has both a title and a body, using the raw text before cleaning."""
    return has_text("raw_title") & has_text("raw_body")


def extract_articles(
    pages: DataFrame, profile: SelectorProfile = EXTENDED_PROFILE
) -> DataFrame:
    """Replace ``html`` with ``raw_title`` and ``raw_body``, each null if no rule in the profile matches."""
    parsed = per_page(
        pages,
        lambda html: Page(html, profile.close_paragraphs).article(profile),
        _ARTICLE_SCHEMA,
    )
    return parsed.drop("title_rank", "body_rank")


def clean_articles(
    articles: DataFrame, phrases: Iterable[str] = BOILERPLATE_PHRASES
) -> DataFrame:
    """Replace ``raw_title`` and ``raw_body`` with the cleaned ``title`` and ``body``."""
    phrases = tuple(phrases)
    cleaned = articles.withColumns(
        {field: clean(f"raw_{field}", phrases) for field in FIELDS}
    )
    return cleaned.drop("raw_title", "raw_body")


def extract_complete_articles(
    responses: DataFrame, profile: SelectorProfile = EXTENDED_PROFILE
) -> DataFrame:
    """Return the responses that contain a complete article, with its raw text. Rows are not deduplicated."""
    return extract_articles(responses.filter(is_http_ok()), profile).filter(
        is_complete()
    )


def extract_body_variants(
    pages: DataFrame, profile: SelectorProfile = BASE_PROFILE
) -> DataFrame:
    """Replace ``html`` with ``raw_title`` and two body variants that show the effect of unclosed paragraphs.

    In ``body_repeated`` an unclosed paragraph contains the later ones; in ``body_once`` the next paragraph closes it.
    """

    def parse_page(html: str | None) -> tuple:
        nested_article = Page(html).article(profile)
        return (
            nested_article.raw_title,
            nested_article.raw_body,
            Page(html, close_paragraphs=True).article(profile).raw_body,
        )

    schema = build_schema(raw_title=STRING, body_repeated=STRING, body_once=STRING)
    return per_page(pages, parse_page, schema)


def with_site_rules(
    df: DataFrame, site_rules: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Add ``RULE_COLUMNS`` with the rules for each row's ``host`` in priority order, or null if it has none."""
    conditions = F.transform(
        F.coalesce("conditions", F.array()),
        lambda cond: F.array(F.lower(cond["attr"]), cond["op"], cond["val"]),
    )
    rule_struct = F.struct(
        "priority",
        "rule_id",
        F.lower("tag").alias("tag"),
        conditions.alias("conditions"),
    )
    rules_by_host = site_rules.groupBy("host").agg(
        *(
            F.sort_array(
                F.collect_list(F.when(F.col("field") == name, rule_struct))
            ).alias(f"{name}_rules")
            for name in FIELDS
        )
    )
    return join_reference_table(df, rules_by_host, ["host"], spread_by)


def _parse_rules(entries: Iterable[dict] | None) -> tuple[SelectorRule, ...]:
    if entries is None:
        return ()
    return tuple(
        SelectorRule(
            entry["tag"],
            tuple(AttributeCondition(*cond) for cond in entry["conditions"]),
        )
        for entry in entries
    )


def build_site_profile(
    fallback: SelectorProfile,
    title_rules: Iterable[dict] | None = None,
    body_rules: Iterable[dict] | None = None,
) -> SelectorProfile:
    """Build a profile that tries the rules from ``with_site_rules`` before those of ``fallback``."""
    return fallback._replace(
        title=_parse_rules(title_rules) + fallback.title,
        body=_parse_rules(body_rules) + fallback.body,
    )


def extract_with_site_rules(
    responses: DataFrame,
    site_rules: DataFrame,
    fallback: SelectorProfile = EXTENDED_PROFILE,
) -> DataFrame:
    """Extract articles like ``extract_articles``, trying the ``site_rules`` for each page's host first.

    Supporting a new layout then only needs a row in that table, not a release. ``title_rule_id`` and ``body_rule_id``
    identify the site rules that were applied, and are null where the fallback profile was used.
    """

    def parse_page(html: str | None, *rules: Iterable[dict] | None) -> Article:
        return Page(html, fallback.close_paragraphs).article(
            build_site_profile(fallback, *rules)
        )

    pages = with_site_rules(responses, site_rules, spread_by=["fetch_id"])
    articles = per_page(pages, parse_page, _ARTICLE_SCHEMA, *RULE_COLUMNS)
    applied_rule_ids = {
        f"{name}_rule_id": F.try_element_at(f"{name}_rules", f"{name}_rank")["rule_id"]
        for name in FIELDS
    }
    return articles.withColumns(applied_rule_ids).drop(
        *RULE_COLUMNS, "title_rank", "body_rank"
    )


@dataclass(frozen=True)
class PageReader:
    """Parses pages using their host's ``site_rules``, if any, and falls back to ``profile``."""

    profile: SelectorProfile = EXTENDED_PROFILE
    site_rules: DataFrame | None = None

    def read(self, responses: DataFrame) -> DataFrame:
        """Replace ``html`` with ``raw_title`` and ``raw_body``. Error pages are not parsed and get null for both."""
        pages = responses.withColumn("html", F.when(is_http_ok(), F.col("html")))
        if self.site_rules is None:
            return extract_articles(pages, self.profile)
        return extract_with_site_rules(pages, self.site_rules, self.profile)


def compare_profiles(
    fetch_log: DataFrame,
    base: SelectorProfile = BASE_PROFILE,
    extended: SelectorProfile = EXTENDED_PROFILE,
) -> DataFrame:
    """Count, per host, the complete articles each profile extracts and the pages where their output differs."""
    flags = ["complete_base", "complete_extended", "title_differs", "body_differs"]

    def compare_page(html: str | None) -> tuple:
        parsed = {
            close_paragraphs: Page(html, close_paragraphs)
            for close_paragraphs in {base.close_paragraphs, extended.close_paragraphs}
        }
        base_title, base_body = parsed[base.close_paragraphs].fields(base)
        extended_title, extended_body = parsed[extended.close_paragraphs].fields(
            extended
        )
        return (
            base_title.has_text() and base_body.has_text(),
            extended_title.has_text() and extended_body.has_text(),
            base_title.differs_from(extended_title),
            base_body.differs_from(extended_body),
        )

    pages = fetch_log.filter(is_http_ok()).select("fetch_id", "host", "html")
    compared = per_page(
        pages, compare_page, build_schema(**dict.fromkeys(flags, BooleanType()))
    )
    counts = (F.count_if(flag).alias(flag) for flag in flags)
    return compared.distinct().groupBy("host").agg(F.count("*").alias("pages"), *counts)


def compute_rule_coverage(
    fetch_log: DataFrame, profile: SelectorProfile = EXTENDED_PROFILE
) -> DataFrame:
    """Count, per rule, the pages where it ``matched``, was applied (``won``) and gave empty text (``won_empty``)."""
    rules = [
        (name, rank, rule)
        for name in FIELDS
        for rank, rule in enumerate(getattr(profile, name), start=1)
    ]
    metrics = ["matched", "won", "won_empty"]

    def evaluate_rules(html: str | None) -> tuple:
        page = Page(html, profile.close_paragraphs)
        applied_rules = {
            (name, field.rank): field
            for name, field in zip(FIELDS, page.fields(profile))
        }
        empty_text_rules = {
            rule_key
            for rule_key, field in applied_rules.items()
            if not field.has_text()
        }
        # Each metric implies the previous ones, so a rule's result is encoded as the number of metrics it satisfies.
        levels = [
            bool(page.select(rule))
            + ((name, rank) in applied_rules)
            + ((name, rank) in empty_text_rules)
            for name, rank, rule in rules
        ]
        return (levels,)

    pages = fetch_log.filter(is_http_ok()).select("fetch_id", "html")
    page_results = per_page(
        pages, evaluate_rules, build_schema(reached=ArrayType(INT))
    ).distinct()
    # Add an all-zero row so that every rule appears in the output even if there are no pages.
    zero_row = fetch_log.sparkSession.range(1).select(
        F.array_repeat(F.lit(0), len(rules))
    )
    counts = (
        page_results.select("reached")
        .union(zero_row)
        .select(F.posexplode("reached").alias("index", "reached"))
        .groupBy("index")
        .agg(
            *(
                F.count_if(F.col("reached") > level).alias(name)
                for level, name in enumerate(metrics)
            )
        )
    )
    return counts.select(
        F.get(F.lit([name for name, _, _ in rules]), "index").alias("field"),
        F.get(F.lit([rank for _, rank, _ in rules]), "index").alias("rule_rank"),
        *metrics,
    )


def layout_drift(
    fetch_log: DataFrame, profile: SelectorProfile = EXTENDED_PROFILE
) -> DataFrame:
    """Compute the share of pages with a complete article per host and week.

    ``drifted`` flags a week whose share is below half that of all earlier weeks combined, which suggests a redesign.
    """
    pages = extract_articles(fetch_log.filter(is_http_ok()), profile).select(
        "fetch_id",
        "host",
        utc_week_start("fetched_at").alias("week"),
        is_complete().alias("is_complete"),
    )
    weekly = pages.distinct().groupBy("host", "week")
    counts = weekly.agg(
        F.count("*").alias("pages"), F.count_if("is_complete").alias("complete")
    )
    prior_weeks = (
        Window.partitionBy("host").orderBy("week").rowsBetween(*PRECEDING_ROWS)
    )
    return counts.withColumns(
        {
            "complete_share": F.col("complete") / F.col("pages"),
            "earlier_share": F.sum("complete").over(prior_weeks)
            / F.sum("pages").over(prior_weeks),
        }
    ).withColumn(
        "drifted",
        F.coalesce(F.col("complete_share") < F.col("earlier_share") / 2, F.lit(False)),
    )
