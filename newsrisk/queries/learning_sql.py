"""DuckDB SQL equivalents of the queries in ``learning``."""

from newsrisk.queries.archive_sql import VALIDATE_EVENT_LABELS
from newsrisk.queries.shared_sql import (
    AREA_LIST,
    CATEGORY_LIST,
    CLASSIFICATION_CTE,
    CLEAN_ARTICLES_CTE,
    LEAD_SUMMARIES_CTE,
    hits,
    lexicon_rows,
    standardize_category,
    tokenize,
    utc_day,
    strip_symbols,
)

LEARN_CATEGORY_TERMS = f"""
    WITH {CLEAN_ARTICLES_CTE},
    examples AS (
        SELECT {standardize_category("true_category")} AS category, list_distinct({tokenize("body")}) AS terms
        FROM articles WHERE complete AND category IS NOT NULL),
    sizes AS (SELECT category, count(*) AS size, sum(count(*)) OVER () - size AS rest FROM examples GROUP BY category),
    counts AS (
        SELECT category, term, count(*) AS articles, sum(count(*)) OVER (PARTITION BY term) - articles AS elsewhere
        FROM (SELECT category, unnest(terms) AS term FROM examples) GROUP BY category, term),
    ratios AS (
        SELECT *, (articles + 1) * (rest + 2) / ((elsewhere + 1) * (size + 2)) AS ratio
        FROM counts JOIN sizes USING (category) WHERE articles >= 3 AND ratio > 1)
    SELECT category, (row_number() OVER (PARTITION BY category ORDER BY ratio DESC, term))::INT AS term_rank, term,
        articles, ln(ratio) AS weight
    FROM ratios QUALIFY term_rank <= 25"""

LEXICON_TERM_QUALITY = f"""
    WITH {LEAD_SUMMARIES_CTE},
    terms AS (
        SELECT label, {tokenize(strip_symbols("term"))} AS parts, coalesce(sum(weight), 0)::BIGINT AS weight
        FROM {lexicon_rows("category")} GROUP BY 1, 2),
    seen AS (
        SELECT DISTINCT label, parts, id, {standardize_category("true_category")} AS true_label
        FROM ({hits("summaries", lexicon_rows("category"))}) JOIN articles ON id = article_id WHERE complete)
    SELECT label AS category, coalesce(array_to_string(parts, ' '), '') AS term, weight, count(true_label) AS articles,
        count(*) FILTER (true_label = label) AS agreeing, agreeing / nullif(count(true_label), 0) AS "precision"
    FROM terms LEFT JOIN seen USING (label, parts) GROUP BY label, parts, weight"""

LEARN_IMPACT_PRIORS = f"""
    SELECT category, area, count(valid) AS events,
        (events + 1) / (sum(count(valid)) OVER (PARTITION BY category) + 8) AS probability
    FROM (SELECT category, unnest({AREA_LIST}) AS area FROM (SELECT unnest({CATEGORY_LIST}) AS category))
    LEFT JOIN ({VALIDATE_EVENT_LABELS}) ON category = category_label AND area = area_label
    GROUP BY category, area"""

_CATEGORY_SETS_CTE = f"""{LEAD_SUMMARIES_CTE}, {CLASSIFICATION_CTE},
    all_categories AS (SELECT unnest({CATEGORY_LIST}) AS category),
    shares AS (
        SELECT article_id, category, category = {standardize_category("true_category")} AS is_true,
            {utc_day("fetched_at")} >= DATE '2024-10-07' AS is_later,
            (coalesce(score, 0) + 1) / sum(coalesce(score, 0) + 1) OVER (PARTITION BY article_id) AS share
        FROM articles CROSS JOIN all_categories LEFT JOIN category_scores ON id = article_id AND label = category
        WHERE complete),
    thresholds AS (
        SELECT category, list(share ORDER BY share)[(count(*) + 1) // 10] AS kth
        FROM shares WHERE is_true AND NOT is_later GROUP BY category),
    sets AS (
        SELECT *, coalesce(kth, 0) AS threshold, share >= threshold AS included
        FROM shares LEFT JOIN thresholds USING (category))"""

PREDICT_CATEGORY_SETS = f"WITH {_CATEGORY_SETS_CTE} SELECT article_id, category, share, threshold, included FROM sets"

CATEGORY_SET_COVERAGE = f"""
    WITH {_CATEGORY_SETS_CTE},
    later AS (SELECT *, sum(included::INT) OVER (PARTITION BY article_id) AS size FROM sets WHERE is_later)
    SELECT category, count(article_id) AS articles, count(*) FILTER (included) AS covered,
        avg(included::INT) AS coverage, avg(size) AS mean_set_size
    FROM all_categories LEFT JOIN (FROM later WHERE is_true) USING (category) GROUP BY category"""
