"""DuckDB SQL equivalents of the queries in ``articles``."""

from newsrisk.queries.shared_sql import (
    AREA_LIST,
    IMPACT_ASSESSMENT_CTE,
    CATEGORY_LIST,
    CLASSIFICATION_CTE,
    CLEAN_ARTICLES_CTE,
    LEAD_SUMMARIES_CTE,
    hits,
    lexicon_rows,
    sentences,
    strip_boilerplate,
    split_words,
)

REMOVE_BOILERPLATE = f"""
    SELECT DISTINCT article_id, {strip_boilerplate("raw_title")} AS title, {strip_boilerplate("raw_body")} AS body
    FROM raw_articles"""

CLEAN_TEXT = (
    f"WITH {CLEAN_ARTICLES_CTE} SELECT article_id, title, body, complete FROM articles"
)

SUGGEST_BOILERPLATE = f"""
    WITH {CLEAN_ARTICLES_CTE},
    sites AS (SELECT host, count(DISTINCT url) AS site_urls FROM articles WHERE body IS NOT NULL GROUP BY host)
    SELECT host, sentence, count(DISTINCT url) AS urls, urls / site_urls AS share
    FROM ({sentences("bodies")}) JOIN articles ON id = article_id JOIN sites USING (host)
    GROUP BY host, sentence, site_urls HAVING urls >= 3 AND 2 * urls >= site_urls"""

SUMMARIZE_LEAD = f"""
    WITH {LEAD_SUMMARIES_CTE}
    SELECT id AS article_id, text AS summary, coalesce(len(regexp_extract_all(text, '[^ ]+')), 0)::INT AS word_count
    FROM summaries"""

# Both patterns expect a space after every word. A chunk is the longest run of whole sentences within 1,000 words,
# falling back to a hard split at 1,000 words. The lead pattern extracts a chunk's lead summary.
_CHUNK_PATTERN = "(?:[^ ]+ ){0,999}[^ ]*(?:[.!?] |[^ ] $)|(?:[^ ]+ ){1000}"
_LEAD_PATTERN = "^(?:[^ ]+ ){0,100}(?:[^ ]*[^ .!?] ){0,49}(?:[^ ]+ )?"

SUMMARIZE_LONG_ARTICLES = f"""
    WITH RECURSIVE {CLEAN_ARTICLES_CTE},
    rounds AS (
        SELECT article_id, 1 AS round_no,
            regexp_extract_all(array_to_string({split_words("body")}, ' ') || ' ', '{_CHUNK_PATTERN}') AS chunks
        FROM articles WHERE complete
        UNION ALL
        SELECT article_id, round_no + 1,
            regexp_extract_all(array_to_string([regexp_extract(chunk, '{_LEAD_PATTERN}') FOR chunk IN chunks], ''), '{_CHUNK_PATTERN}')
        FROM rounds WHERE len(chunks) > 1)
    SELECT article_id, round_no, (place - 1)::INT AS chunk_idx, (len(string_split(chunk, ' ')) - 1)::INT AS words,
        rtrim(regexp_extract(chunk, '{_LEAD_PATTERN}'), ' ') AS reply, len(chunks) = 1 AS is_final
    FROM (SELECT *, unnest(chunks) AS chunk, generate_subscripts(chunks, 1) AS place FROM rounds)"""

LOCATE_ARTICLES = f"""
    WITH {CLEAN_ARTICLES_CTE},
    winners AS (
        SELECT id, concat_ws(', ', state, country) AS location, count(DISTINCT place) AS mentions
        FROM ({hits("bodies", "(SELECT place_name AS term, state, country FROM gazetteer)")})
        GROUP BY id, state, country
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY state IS NULL, mentions DESC, min(place), location) = 1)
    SELECT id AS article_id, location, coalesce(mentions, 0)::INT AS mentions
    FROM bodies LEFT JOIN winners USING (id)"""

CLASSIFY_CATEGORY = f"WITH {LEAD_SUMMARIES_CTE}, {CLASSIFICATION_CTE} SELECT id AS article_id, category, score FROM classified"

ASSESS_IMPACT = f"WITH {LEAD_SUMMARIES_CTE}, {CLASSIFICATION_CTE}, {IMPACT_ASSESSMENT_CTE} SELECT id AS article_id, * EXCLUDE id FROM assessed"

# Backward dynamic programming: the optimal segmentation starting at each sentence builds on those of later sentences.
SPLIT_ARTICLE_EVENTS = f"""
    WITH RECURSIVE {CLEAN_ARTICLES_CTE},
    single AS (SELECT struct_pack(article := id, sentence_idx) AS id, sentence AS text FROM ({sentences("bodies")})),
    terms AS (
        FROM {lexicon_rows("category")} WHERE list_contains({CATEGORY_LIST}, label)
        UNION ALL FROM {lexicon_rows("area")} WHERE list_contains({AREA_LIST}, label)),
    weights AS (SELECT id.article, id.sentence_idx, kind, label, weight FROM ({hits("single", "terms")})),
    edges AS (SELECT id.article, unnest(range(count(*) + 1)) AS edge FROM single GROUP BY 1),
    sums AS (
        SELECT article, edge, label, coalesce(sum(weight) FILTER (sentence_idx < edge), 0)::BIGINT AS so_far
        FROM edges CROSS JOIN (SELECT unnest({CATEGORY_LIST}) AS label) LEFT JOIN weights USING (article, label)
        GROUP BY ALL),
    running AS MATERIALIZED (
        SELECT article, max(edge) AS length, list(so_far ORDER BY edge) AS before
        FROM (SELECT article, edge, list(so_far ORDER BY label) AS so_far FROM sums GROUP BY ALL) GROUP BY article),
    plans AS (
        SELECT article, length AS first, [struct_pack(loss := -4::BIGINT, parts := 0, edges := [length])] AS later
        FROM running
        UNION ALL
        SELECT article, first - 1, list_prepend(list_min([struct_pack(
            loss := plan.loss + 4 - list_max([before[plan.edges[1] + 1][n] - before[first][n] FOR n IN range(1, 7)]),
            parts := plan.parts + 1, edges := list_prepend(first - 1, plan.edges)) FOR plan IN later]), later)
        FROM plans JOIN running USING (article) WHERE first > 0),
    segments AS (
        SELECT article, unnest(later[1].edges[:-2]) AS first, unnest(later[1].edges[2:]) AS next
        FROM plans WHERE plans.first = 0),
    inside AS (FROM segments JOIN weights USING (article) WHERE sentence_idx >= first AND sentence_idx < next),
    categories AS (
        SELECT article, first, next, coalesce(label, 'Others') AS category
        FROM segments LEFT JOIN (
            SELECT article, first, label FROM inside WHERE kind = 'category' GROUP BY 1, 2, 3 HAVING sum(weight) > 0
            QUALIFY row_number() OVER (
                PARTITION BY article, first ORDER BY sum(weight) DESC, list_position({CATEGORY_LIST}, label)) = 1
        ) USING (article, first)),
    areas AS (
        SELECT article, first, label, sum(weight)::BIGINT AS score
        FROM (
            SELECT article, first, label, weight FROM inside
            UNION ALL
            SELECT article, first, area, weight
            FROM categories JOIN (SELECT DISTINCT * FROM impact_priors) USING (category))
        WHERE list_contains({AREA_LIST}, label) GROUP BY 1, 2, 3 HAVING score > 0
        QUALIFY row_number() OVER (
            PARTITION BY article, first ORDER BY score DESC, list_position({AREA_LIST}, label)) = 1)
    SELECT article AS article_id, first::INT AS first_sentence, (next - first)::INT AS sentences, category,
        coalesce(label, 'Unclear Impact') AS supply_chain_impact, coalesce(score, 0) AS impact_score,
        row_number() OVER (PARTITION BY article ORDER BY impact_score DESC, first) = 1 AS is_primary
    FROM categories LEFT JOIN areas USING (article, first)"""

ROUTE_UNCERTAIN_ARTICLES = f"""
    WITH {LEAD_SUMMARIES_CTE}, {CLASSIFICATION_CTE},
    margins AS (
        SELECT article_id, category, classified.score - coalesce(runner_up.score, 0) AS margin
        FROM classified JOIN articles ON id = article_id
        LEFT JOIN (FROM category_scores WHERE rank = 2) AS runner_up USING (id)
        WHERE complete)
    SELECT *, if(row_number() OVER (ORDER BY margin, article_id) <= ceil(count(*) OVER () / 5), 'model', 'offline')
        AS route
    FROM margins"""
