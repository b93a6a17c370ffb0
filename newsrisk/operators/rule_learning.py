"""Learn title and body rules by wrapper induction for sites where the base rules fail to extract an article.

1. Compute element-level features for every page that fails extraction. Text repeated across a site is template text.
2. Score the selectors on each page: title selectors by similarity to the page's own title, and body selectors by the
   non-template text they match minus the template text. Propose the best selector if the base rules miss it.
3. Test the proposals on the site's successfully extracted pages, and drop those that cause too many regressions.
4. Let each page vote for its best-supported matching proposal, so a site with several layouts gets several rules.

All statistics are distributed aggregations over a site's pages, so no task has to hold a whole site, however large.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsrisk.functions.markup import Page, per_page
from newsrisk.functions.outline import (
    ELEMENT_SCHEMA,
    MAX_HEADLINE_CHARS,
    NO_HEADLINE,
    SHORT_TEXT,
    PageOutline,
    selector_to_rule,
)
from newsrisk.functions.selectors import EXTENDED_PROFILE, SelectorProfile
from newsrisk.operators.extract import (
    FIELDS,
    RULE_COLUMNS,
    build_site_profile,
    with_site_rules,
)
from newsrisk.operators.groups import (
    join_reference_table,
    first_row_per_key,
    skew_safe_join,
)
from newsrisk.schemas import BOOLEAN, SITE_RULES_SCHEMA, STRING, build_schema
from newsrisk.sources.folders import materialize

TITLE, BODY = FIELDS

_PAGE = ["host", "url", "fetch_id"]
_PROPOSAL = ["host", "field", "selector"]
# Tie-break order for equally supported selectors: these operators are the most robust to small layout changes.
_OPERATORS = ["class", "prefix", "equals", ""]


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for learning a rule. Shares are fractions of a site's distinct failed URLs, so refetches don't count."""

    min_urls: int = 2
    # This also bounds the number of proposals per site.
    min_share: float = 0.01
    template_share: float = 0.3
    min_body_chars: int = 40
    # Maximum number of regressed URLs per supporting URL.
    max_harm: float = 0.1


def learn_rules(
    pages: DataFrame,
    base_profile: SelectorProfile = EXTENDED_PROFILE,
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Learn rows for the ``site_rules`` table from ``pages`` (``host``, ``url``, ``fetch_id``, ``html``).

    Each rule also has ``support``, the number of URLs that proposed it, and ``harm``, the number of successfully
    extracted URLs whose output it changes. The result is independent of row order and duplicate rows.
    """
    pages = pages.select(*_PAGE, "html")
    outlines = materialize(_outline_unreadable_pages(pages, base_profile), "outlines")
    site_sizes = materialize(
        outlines.groupBy("host").agg(F.count_distinct("url").alias("urls")),
        "unread-sites",
    )
    candidates = materialize(
        _find_candidate_selectors(
            _annotate_elements(outlines, site_sizes, thresholds), thresholds
        ),
        "selector-options",
    )

    support_counts = (
        candidates.filter("is_proposed")
        .groupBy(*_PROPOSAL)
        .agg(F.count_distinct("url").alias("support"))
    )
    has_min_support = F.col("support") >= F.greatest(
        F.lit(thresholds.min_urls), thresholds.min_share * F.col("urls")
    )
    proposals = materialize(
        skew_safe_join(support_counts, site_sizes, ["host"], ["selector"])
        .filter(has_min_support)
        .drop("urls"),
        "proposals",
    )
    evaluated = proposals.join(
        _count_regressions(pages, proposals, base_profile), _PROPOSAL, "left"
    ).fillna(0, ["harm"])
    accepted = materialize(
        evaluated.filter(F.col("harm") <= thresholds.max_harm * F.col("support")),
        "accepted-proposals",
    )

    tag, attr, op, val = (F.get(F.split("selector", " ", 4), part) for part in range(4))
    priority_order = [
        -F.col("support"),
        "harm",
        F.array_position(F.lit(_OPERATORS), F.coalesce(op, F.lit(""))),
        "selector",
    ]
    votes = first_row_per_key(
        skew_safe_join(candidates, accepted, _PROPOSAL, ["fetch_id"], "inner"),
        ["fetch_id", "field"],
        priority_order,
    )
    conditions = F.when(attr.isNotNull(), F.array(F.struct(attr, op, val))).otherwise(
        F.array()
    )
    return (
        votes.select(*accepted.columns)
        .distinct()
        .select(
            F.shiftrightunsigned(F.xxhash64(*_PROPOSAL), 1).alias("rule_id"),
            "host",
            "field",
            F.row_number()
            .over(Window.partitionBy("host", "field").orderBy(*priority_order))
            .alias("priority"),
            tag.alias("tag"),
            conditions.cast(SITE_RULES_SCHEMA["conditions"].dataType).alias(
                "conditions"
            ),
            "support",
            "harm",
        )
    )


def evaluate_rules(
    pages: DataFrame,
    rules: DataFrame,
    trusted_rules: DataFrame,
    base_profile: SelectorProfile = EXTENDED_PROFILE,
) -> DataFrame:
    """Replace ``html`` with the output of ``extract_with_site_rules`` for ``rules`` and evaluate it, in one parse.

    ``rescued`` is true if the article is complete with ``rules`` but not with the base rules alone. ``agrees`` is true
    if ``trusted_rules`` give the same body and a title that starts with the extracted title.
    """

    def evaluate_page(html: str | None, *rule_lists: Iterable[dict] | None) -> tuple:
        page = Page(html, base_profile.close_paragraphs)
        candidate, trusted, baseline = (
            page.article(build_site_profile(base_profile, *rule_set))
            for rule_set in (rule_lists[:2], rule_lists[2:], ())
        )
        title_matches = bool(candidate.raw_title) and (
            trusted.raw_title or ""
        ).startswith(candidate.raw_title)
        rescued = candidate.is_complete() and not baseline.is_complete()
        return (
            candidate.raw_title,
            candidate.raw_body,
            rescued,
            title_matches and candidate.raw_body == trusted.raw_body,
        )

    trusted_names = {name: f"trusted_{name}" for name in RULE_COLUMNS}
    with_trusted = with_site_rules(
        pages, trusted_rules, ["fetch_id"]
    ).withColumnsRenamed(trusted_names)
    schema = build_schema(
        raw_title=STRING, raw_body=STRING, rescued=BOOLEAN, agrees=BOOLEAN
    )
    with_rules = with_site_rules(with_trusted, rules, ["fetch_id"])
    evaluated = per_page(
        with_rules, evaluate_page, schema, *RULE_COLUMNS, *trusted_names.values()
    )
    return evaluated.select(*pages.drop("html").columns, *schema.names)


def build_recovery_report(evaluated: DataFrame) -> DataFrame:
    """Summarize ``evaluate_rules`` output per host: pages, ``rescued`` pages, and the count and share of those that agree."""
    counts = evaluated.groupBy("host").agg(
        F.count("*").alias("pages"),
        F.count_if("rescued").alias("rescued"),
        F.count_if(F.col("rescued") & F.col("agrees")).alias("agreeing"),
    )
    return counts.withColumn("agreement", F.try_divide("agreeing", "rescued"))


def _outline_unreadable_pages(
    pages: DataFrame, base_profile: SelectorProfile
) -> DataFrame:
    def outline_page(html: str | None) -> tuple:
        page = PageOutline(html, base_profile.close_paragraphs)
        article = page.article(base_profile)
        elements = (
            []
            if article.is_complete()
            else [element._asdict() for element in page.elements(base_profile)]
        )
        return bool(article.raw_title), elements

    outlines = per_page(
        pages.select(*_PAGE, "html"),
        outline_page,
        build_schema(has_title=BOOLEAN, elements=ArrayType(ELEMENT_SCHEMA)),
    )
    return outlines.filter(F.size("elements") > 0).dropDuplicates(["fetch_id"])


def _annotate_elements(
    outlines: DataFrame, site_sizes: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Return one row per element, with its position (``place``) and whether its text ``varies`` across the site."""
    exploded = outlines.select(
        *_PAGE, "has_title", F.posexplode("elements").alias("place", "element")
    )
    elements = exploded.select(*_PAGE, "has_title", "place", "element.*")
    repeated_texts = (
        elements.groupBy("host", "digest")
        .agg(F.count_distinct("url").alias("holders"))
        .filter("holders > 1")
    )
    is_template = F.col("holders") >= thresholds.template_share * F.col("urls")
    template_texts = (
        skew_safe_join(repeated_texts, site_sizes, ["host"], ["digest"])
        .filter(is_template)
        .drop("urls")
    )
    return skew_safe_join(
        elements, template_texts, ["host", "digest"], ["fetch_id"]
    ).withColumn("varies", F.isnull("holders"))


def _find_candidate_selectors(
    elements: DataFrame, thresholds: RuleThresholds
) -> DataFrame:
    """Return candidate selectors for each page and field that needs a rule, flagging the best with ``is_proposed``."""
    headline, own_chars, varies = map(F.col, ("headline", "own_chars", "varies"))
    is_prose = varies & (headline <= SHORT_TEXT)
    title_score = MAX_HEADLINE_CHARS * headline + F.when(
        headline > SHORT_TEXT, own_chars
    ).otherwise(-F.col("place"))

    def build_candidate(
        field: str, selectors: Column, score: Column, unextracted_chars: Column
    ) -> Column:
        values = {
            "field": F.lit(field),
            "selectors": selectors,
            "merit": score,
            "unread": unextracted_chars,
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    is_title_candidate = varies & (headline > NO_HEADLINE) & ~F.col("has_title")
    body_score = F.when(is_prose, own_chars).otherwise(-own_chars) - F.col(
        "nested_chars"
    )
    title_candidate = build_candidate(
        TITLE, F.when(is_title_candidate, F.col("leading")), title_score, F.lit(0)
    )
    body_candidate = build_candidate(
        BODY,
        F.col("selectors"),
        body_score,
        F.when(is_prose & ~F.col("is_read"), own_chars).otherwise(0),
    )

    is_title = F.col("field") == TITLE
    score = F.col("merit")
    field_window = Window.partitionBy("fetch_id", "field")
    return (
        elements.select(*_PAGE, F.inline(F.array(title_candidate, body_candidate)))
        .withColumn("selector", F.explode("selectors"))
        .groupBy(*_PAGE, "field", "selector")
        .agg(F.sum("merit").alias("merit"), F.sum("unread").alias("unread"))
        .filter(is_title | (score >= thresholds.min_body_chars))
        .withColumn(
            "is_proposed",
            (score == F.max(score).over(field_window))
            & (is_title | (2 * F.col("unread") > score)),
        )
        .withColumn("is_needed", F.max("is_proposed").over(field_window))
        .filter("is_needed")
        .select(*_PAGE, "field", "selector", "is_proposed")
    )


def _count_regressions(
    pages: DataFrame, proposals: DataFrame, base_profile: SelectorProfile
) -> DataFrame:
    """Count the successfully extracted URLs whose title or body each proposal changes. Sites with no proposal are not parsed."""

    def find_regressions(html: str | None, site_proposals: Iterable[dict]) -> tuple:
        page = Page(html, base_profile.close_paragraphs)
        baseline = page.article(base_profile)

        def changes_article(proposal: dict) -> bool:
            rules = selector_to_rule(proposal["selector"]), *getattr(
                base_profile, proposal["field"]
            )
            return (
                page.article(base_profile._replace(**{proposal["field"]: rules}))[:2]
                != baseline[:2]
            )

        return (
            (
                list(filter(changes_article, site_proposals))
                if baseline.is_complete()
                else []
            ),
        )

    proposals_by_site = proposals.groupBy("host").agg(
        F.collect_list(F.struct("field", "selector")).alias("offered")
    )
    with_proposals = join_reference_table(
        pages, proposals_by_site, ["host"], ["fetch_id"]
    ).dropna(subset="offered")
    evaluated = per_page(
        with_proposals,
        find_regressions,
        build_schema(changed=proposals_by_site.schema["offered"].dataType),
        "offered",
    )
    regressions = evaluated.select("host", "url", F.inline("changed"))
    return regressions.groupBy(*_PROPOSAL).agg(F.count_distinct("url").alias("harm"))
