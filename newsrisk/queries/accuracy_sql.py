"""DuckDB SQL equivalents of the queries in ``accuracy``."""

from newsrisk.queries.shared_sql import CATEGORY_LIST, percent, standardize_category


def _normalize_label(expr: str) -> str:
    lowered = f"lower({expr})"
    return f"CASE {lowered} WHEN 'transportation' THEN 'transport' WHEN 'labor' THEN 'labour' ELSE {lowered} END"


SCORE_EVENTS = f"""
    SELECT batch_id, row_idx, category, true_category,
        CASE WHEN true_category <> '' THEN if(lower(category) = lower(true_category), 100, 0) END AS score,
        CASE WHEN true_category <> '' THEN if({_normalize_label("category")} = {_normalize_label("true_category")}, 100, 0) END
            AS alias_score
    FROM past_events LEFT JOIN category_rows USING (batch_id, row_idx)"""

OVERALL_ACCURACY = f"""
    SELECT count(*) AS events, count(score) AS scored, count(*) FILTER (score = 100) AS correct,
        {percent("correct", "scored")} AS accuracy_pct,
        {percent("count(*) FILTER (alias_score = 100)", "scored")} AS alias_accuracy_pct
    FROM ({SCORE_EVENTS})"""

CATEGORY_CONFUSION = f"""
    SELECT true_label, predicted_label, count(*) AS events,
        events / sum(count(*)) OVER (PARTITION BY true_label) AS share
    FROM (
        SELECT {standardize_category("true_category")} AS true_label,
            coalesce({standardize_category("category")}, 'Invalid') AS predicted_label
        FROM past_events JOIN category_rows USING (batch_id, row_idx))
    WHERE true_label IS NOT NULL GROUP BY true_label, predicted_label"""

CATEGORY_PRECISION_RECALL = f"""
    WITH pairs AS ({CATEGORY_CONFUSION}),
    counts AS (
        SELECT category,
            (SELECT coalesce(sum(events), 0) FROM pairs WHERE true_label = category)::BIGINT AS support,
            (SELECT coalesce(sum(events), 0) FROM pairs WHERE predicted_label = category)::BIGINT AS predicted,
            (SELECT coalesce(sum(events), 0) FROM pairs WHERE true_label = category AND predicted_label = category)
                ::BIGINT AS correct
        FROM (SELECT unnest({CATEGORY_LIST}) AS category))
    SELECT *, correct / nullif(predicted, 0) AS "precision", correct / nullif(support, 0) AS recall,
        2 * correct / nullif(support + predicted, 0) AS f1
    FROM counts"""

TRUTH_CONFLICTS = f"""
    SELECT url, sum(votes)::BIGINT AS labelled, count(*)::INT AS labels,
        first(label ORDER BY votes DESC, list_position({CATEGORY_LIST}, label)) AS majority_label,
        max(votes) AS majority_count
    FROM (
        SELECT url, {standardize_category("true_category")} AS label, count(*) AS votes
        FROM link_rows JOIN category_rows USING (batch_id, row_idx) GROUP BY ALL)
    WHERE url <> '' AND label IS NOT NULL GROUP BY url HAVING count(*) >= 2"""

TRUTH_SHIFT_CHECK = f"""
    WITH counts AS (
        SELECT event.batch_id, shift, count(*) AS events,
            count(*) FILTER ({standardize_category("category")} = {standardize_category("true_category")}) AS agreeing
        FROM (SELECT *, unnest([-2, -1, 0, 1, 2]) AS shift FROM past_events) AS event
        LEFT JOIN category_rows AS truth ON truth.batch_id = event.batch_id AND truth.row_idx = event.row_idx + shift
        GROUP BY ALL)
    SELECT batch_id, max(events) AS events, max(agreeing) FILTER (shift = 0) AS matches,
        first(shift ORDER BY agreeing DESC, abs(shift), shift) AS best_shift, max(agreeing) AS best_matches
    FROM counts GROUP BY batch_id"""
