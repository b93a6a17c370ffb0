"""DuckDB SQL equivalents of the queries in ``archive``."""

from newsrisk.queries.shared_sql import (
    AREA_LIST,
    IMPACT_ASSESSMENT_CTE,
    CLASSIFICATION_CTE,
    hits,
    lexicon_rows,
    standardize_area,
    standardize_category,
    tokenize,
    utc_day,
    utc_week,
    strip_symbols,
)

_MICROS_PER_HOUR = "3600000000"

_RESOLVED_LOCATIONS_CTE = f"""
    names AS (SELECT DISTINCT {tokenize(strip_symbols("place_name"))} AS name, state, country FROM gazetteer),
    pieces AS (SELECT batch_id, row_idx, string_split(location, ',') AS pieces FROM past_events),
    named AS (
        SELECT batch_id, row_idx, state, country
        FROM pieces JOIN names ON name = {tokenize(strip_symbols("pieces[1]"))}
        WHERE len(name) > 0),
    countries AS (
        SELECT batch_id, row_idx, state, country
        FROM pieces JOIN names ON name = {tokenize(strip_symbols("pieces[-1]"))}
        WHERE len(name) > 0 AND len(pieces) > 1 AND state IS NULL),
    narrowed AS (FROM named SEMI JOIN countries USING (batch_id, row_idx, country)),
    candidates AS (
        FROM narrowed
        UNION ALL FROM named ANTI JOIN countries USING (batch_id, row_idx)
        UNION ALL FROM countries ANTI JOIN narrowed USING (batch_id, row_idx)),
    counted AS (
        SELECT batch_id, row_idx, count(*) AS found, if(found = 1, min(state), NULL) AS state,
            if(found = 1, min(country), NULL) AS country
        FROM candidates GROUP BY batch_id, row_idx),
    resolved AS (
        SELECT batch_id, row_idx, written_at, url, location, state, country,
            CASE WHEN found = 1 THEN 'resolved' WHEN found > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome,
            if(found = 1, concat_ws(', ', state, country), NULL) AS place,
            {standardize_category("category")} AS category, {standardize_area("supply_chain_impact")} AS area
        FROM past_events LEFT JOIN counted USING (batch_id, row_idx)),
    disruptions AS (FROM resolved WHERE place IS NOT NULL AND category <> 'Others')"""

_EVENT_SUMMARIES_CTE = f"""
    summaries AS (SELECT struct_pack(batch_id, row_idx) AS id, {strip_symbols("content")} AS text FROM past_events)"""

VALIDATE_EVENT_LABELS = f"""
    SELECT batch_id, row_idx, {standardize_category("category")} AS category_label,
        {standardize_area("supply_chain_impact")} AS area_label,
        category_label IS NOT NULL AND area_label IS NOT NULL AS valid
    FROM past_events"""

NORMALIZE_LOCATIONS = f"WITH {_RESOLVED_LOCATIONS_CTE} SELECT batch_id, row_idx, outcome, state, country, place FROM resolved"

UNRESOLVED_LOCATIONS = f"""
    WITH {_RESOLVED_LOCATIONS_CTE}
    SELECT location, outcome, count(*) AS events, count(DISTINCT url) AS urls
    FROM resolved WHERE place IS NULL AND location <> '' GROUP BY location, outcome"""


def _normalize_place_name(expr: str) -> str:
    return f"coalesce(array_to_string({tokenize(strip_symbols(expr))}, ' '), '')"


def _encode_single_byte(expr: str) -> str:
    """Encode each code point as its index in the probe's alphabet, because DuckDB's edit distance counts bytes."""
    return f"array_to_string([chr(coalesce(list_position(letters, c), 127)) FOR c IN string_split({expr}, '')], '')"


_PLACE_CANDIDATES_CTE = f"""
    forms AS (SELECT DISTINCT {_normalize_place_name("place_name")} AS name, state, country FROM gazetteer WHERE name <> ''),
    probed AS (
        SELECT batch_id, row_idx, {_normalize_place_name("split_part(location, ',', 1)")} AS probe,
            concat_ws(' | ', '', {_normalize_place_name("location")}, {_normalize_place_name("title")}, {_normalize_place_name("content")}, '') AS texts
        FROM past_events),
    near AS (
        SELECT probe, name, levenshtein({_encode_single_byte("probe")}, {_encode_single_byte("name")}) AS distance
        FROM (SELECT probe, list_distinct(string_split(probe, '')) AS letters FROM probed WHERE probe <> '' GROUP BY 1)
        JOIN (SELECT DISTINCT name FROM forms) ON abs(length(probe) - length(name)) <= 2
        WHERE distance <= 2 AND 5 * distance <= length(probe)),
    supports AS (
        SELECT batch_id, row_idx, country, count(DISTINCT name) AS support
        FROM probed JOIN forms ON contains(texts, ' ' || name || ' ') ANTI JOIN near USING (probe, name) GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY batch_id, row_idx ORDER BY distance, -support, place) AS place_rank
        FROM (
            SELECT batch_id, row_idx, state, country, concat_ws(', ', state, country) AS place,
                min(distance)::INT AS distance, coalesce(min(support), 0)::INT AS support
            FROM probed JOIN near USING (probe) JOIN forms USING (name)
            LEFT JOIN supports USING (batch_id, row_idx, country) GROUP BY ALL))"""

MATCH_PLACE_CANDIDATES = f"""
    WITH {_PLACE_CANDIDATES_CTE}
    SELECT batch_id, row_idx, place_rank::INT AS place_rank, place, distance, support FROM ranked"""

REPAIR_LOCATIONS = f"""
    WITH {_RESOLVED_LOCATIONS_CTE}, {_PLACE_CANDIDATES_CTE},
    best AS (
        SELECT *, count(*) OVER (PARTITION BY batch_id, row_idx, distance, support) = 1 AS is_clear
        FROM ranked SEMI JOIN (FROM resolved WHERE outcome <> 'resolved') USING (batch_id, row_idx)
        QUALIFY place_rank = 1)
    SELECT batch_id, row_idx, outcome, state, country, place FROM resolved ANTI JOIN best USING (batch_id, row_idx)
    UNION ALL
    SELECT batch_id, row_idx, if(distance > 0, 'corrected', 'disambiguated'), state, country, place
    FROM best WHERE is_clear
    UNION ALL
    SELECT batch_id, row_idx, 'ambiguous', NULL, NULL, NULL FROM best WHERE NOT is_clear"""

TAG_SUPPLY_CHAINS = f"""
    WITH {_EVENT_SUMMARIES_CTE}
    SELECT id.batch_id, id.row_idx, label AS chain, sum(weight)::BIGINT AS score,
        (row_number() OVER (PARTITION BY id ORDER BY sum(weight) DESC, label))::INT AS chain_rank
    FROM ({hits("summaries", lexicon_rows("chain"))}) GROUP BY id, label HAVING sum(weight) > 0"""

RECLASSIFY_ARCHIVE = f"""
    WITH {_EVENT_SUMMARIES_CTE}, {CLASSIFICATION_CTE}, {IMPACT_ASSESSMENT_CTE},
    redone AS (
        SELECT batch_id, row_idx, stored.category AS old_category, assessed.* EXCLUDE id
        FROM past_events AS stored JOIN assessed ON id = struct_pack(batch_id, row_idx) WHERE content IS NOT NULL
        UNION ALL
        SELECT batch_id, row_idx, category, category, supply_chain_impact, reason_for_impact
        FROM past_events WHERE content IS NULL)
    SELECT *, category IS DISTINCT FROM old_category AS changed FROM redone"""

DISRUPTION_ROLLUP = f"""
    WITH {_RESOLVED_LOCATIONS_CTE},
    filled AS (
        SELECT url, coalesce(country, 'Unknown') AS c, coalesce(category, 'Unknown') AS k,
            coalesce(area, 'Unknown') AS a
        FROM resolved)
    SELECT (3 - grouping(c) - grouping(k) - grouping(a))::INT AS level, coalesce(c, 'All') AS country,
        coalesce(k, 'All') AS category, coalesce(a, 'All') AS area, count(*) AS events, count(DISTINCT url) AS urls
    FROM filled GROUP BY ROLLUP (c, k, a) HAVING count(*) > 0"""

TOP_LOCATIONS = f"""
    WITH {_RESOLVED_LOCATIONS_CTE}
    SELECT week, category,
        (row_number() OVER (PARTITION BY week, category ORDER BY urls DESC, place))::INT AS place_rank, place, urls
    FROM (
        SELECT {utc_week("written_at")} AS week, category, place, count(DISTINCT url) AS urls
        FROM disruptions GROUP BY ALL)
    QUALIFY place_rank <= 5"""

DISRUPTION_SPIKES = f"""
    WITH {_RESOLVED_LOCATIONS_CTE},
    daily AS (
        SELECT country, category, {utc_day("written_at")} AS day, count(DISTINCT url) AS urls
        FROM disruptions GROUP BY ALL)
    SELECT country, category, day, urls, earlier / 7 AS baseline, urls >= 3 AND 7 * urls > 3 * earlier AS spike
    FROM (
        SELECT *, (
            SELECT coalesce(sum(urls), 0) FROM daily
            WHERE country = this.country AND category = this.category AND this.day - day BETWEEN 1 AND 7) AS earlier
        FROM daily AS this)"""

DISRUPTION_EPISODES = f"""
    WITH {_RESOLVED_LOCATIONS_CTE},
    gaps AS (
        SELECT *, epoch_us(written_at) - lag(epoch_us(written_at)) OVER (
            PARTITION BY place, category ORDER BY written_at) AS gap
        FROM disruptions),
    started AS (
        SELECT *, max(written_at) FILTER (gap IS NULL OR gap > 48 * {_MICROS_PER_HOUR}) OVER (
            PARTITION BY place, category ORDER BY written_at) AS started_at
        FROM gaps),
    voted AS (SELECT *, count(area) OVER (PARTITION BY place, category, started_at, area) AS votes FROM started)
    SELECT place, category, started_at, max(written_at) AS ended_at, count(*) AS events, count(DISTINCT url) AS urls,
        first(area ORDER BY votes DESC, list_position({AREA_LIST}, area)) AS main_area
    FROM voted GROUP BY place, category, started_at"""

KNOCK_ON_EVENTS = f"""
    WITH {_RESOLVED_LOCATIONS_CTE}
    SELECT cause.batch_id, cause.row_idx, cause.place, cause.category, count(effect.place) AS followers,
        min(effect.written_at) AS first_follower_at
    FROM disruptions AS cause LEFT JOIN (FROM disruptions WHERE category = 'Transport') AS effect
        ON effect.place = cause.place
        AND epoch_us(effect.written_at) - epoch_us(cause.written_at) BETWEEN 1 AND 168 * {_MICROS_PER_HOUR}
    WHERE cause.category IN ('Natural Disaster', 'Labour') GROUP BY ALL"""
