"""DuckDB reference SQL for the queries in ``prompting``."""

from newsrisk.functions.prompts import TEMPLATES
from newsrisk.queries.archive_sql import TAG_SUPPLY_CHAINS
from newsrisk.queries.shared_sql import (
    CLEAN_ARTICLES_CTE,
    WHITESPACE_CHARS,
    quoted,
    trim_whitespace,
    utc_day,
)


def _prompt_sql(task: str, input_expr: str) -> str:
    prefix, suffix = TEMPLATES[task].split("{input}")
    return f"{quoted(prefix)} || {input_expr} || {quoted(suffix)}"


PROMPT_INPUTS_CTE = f"""{CLEAN_ARTICLES_CTE},
    inputs AS (
        SELECT task, sha256(input) AS input_sha256, input, count(*) AS uses
        FROM (
            SELECT unnest(['summary', 'location']) AS task, body AS input FROM articles WHERE complete
            UNION ALL SELECT 'category', content FROM past_events
            UNION ALL SELECT 'impact', category || chr(10) || content FROM past_events)
        WHERE input IS NOT NULL GROUP BY task, input)"""

VALIDATED_CALLS_CTE = f"""
    calls AS (
        SELECT *, error IS NULL AND choices[1].text IS NOT NULL AS usable, {trim_whitespace("choices[1].text")} AS reply,
            coalesce(choices[1].finish_reason = 'length', false) AS cut_off
        FROM (SELECT DISTINCT * FROM model_calls)),
    kept AS (
        FROM calls WHERE usable
        QUALIFY row_number() OVER (PARTITION BY task, input_sha256 ORDER BY called_at, call_id) = 1)"""

RENDER_PROMPTS = f"""
    WITH {PROMPT_INPUTS_CTE}
    SELECT task, input_sha256, uses,
        CASE task {" ".join(f"WHEN '{task}' THEN {_prompt_sql(task, 'input')}" for task in TEMPLATES)} END AS prompt
    FROM inputs"""

MODEL_REQUEST_BUDGET = f"""
    WITH {VALIDATED_CALLS_CTE}
    SELECT task, sum(uses)::BIGINT AS "rows", count(*) AS prompts, count(*) - count(call_id) AS to_send,
        sum(if(call_id IS NULL, length(prompt), 0))::BIGINT AS characters
    FROM ({RENDER_PROMPTS}) LEFT JOIN kept USING (task, input_sha256) GROUP BY task"""

RENDER_CHAIN_PROMPTS = f"""
    SELECT batch_id, row_idx, chain, category, {_prompt_sql("brief", "input")} AS prompt
    FROM (
        SELECT *, concat_ws(chr(10), 'Supply chain: ' || chain, 'Category: ' || category, concat('Headline: ', title),
            concat('Location: ', location), 'Summary: ' || content) AS input
        FROM (
            SELECT *, unnest((SELECT list(DISTINCT label) FROM lexicon WHERE kind = 'chain')) AS chain
            FROM past_events WHERE category <> '' AND content <> ''))"""

# Requires an ``events`` relation. Cross joins it with the supply chains and looks up each pair's recorded brief.
EVENT_BRIEFS_CTE = f"""
    answers AS (
        SELECT chain, input_sha256, error IS NULL AND choices[1].text IS NOT NULL AS usable,
            if(usable, {trim_whitespace("choices[1].text")}, NULL) AS brief,
            if(usable, NULL, coalesce(error, 'no_reply')) AS failure
        FROM brief_calls
        QUALIFY row_number() OVER (PARTITION BY chain, input_sha256 ORDER BY usable DESC, called_at, call_id) = 1),
    pairs AS (
        SELECT *, sha256(concat(title, chr(10), content, chr(10), location, chr(10), category)) AS input_sha256
        FROM events, (SELECT DISTINCT label AS chain FROM lexicon WHERE kind = 'chain')
        WHERE category <> '' AND content <> ''),
    briefed AS (FROM pairs LEFT JOIN answers USING (chain, input_sha256))"""

BUSINESS_IMPACT_BRIEFS = f"""
    WITH events AS (FROM past_events), {EVENT_BRIEFS_CTE}
    SELECT batch_id, row_idx, chain, url, title, location, category, score IS NOT NULL AS named_in_summary, brief,
        failure AS error
    FROM briefed LEFT JOIN ({TAG_SUPPLY_CHAINS}) USING (batch_id, row_idx, chain)"""

MERGE_REPLY_STORE = f"WITH {VALIDATED_CALLS_CTE} SELECT task, input_sha256, call_id, reply, cut_off AS truncated FROM kept"

PARSE_IMPACT_REPLIES = f"""
    WITH {VALIDATED_CALLS_CTE},
    found AS (
        SELECT call_id, regexp_extract_all(reply, 'supply_chain_impact:[{WHITESPACE_CHARS}]*(.*?)(?:,|$)', 1)[1] AS area,
            regexp_extract_all(reply, 'reason_for_impact:[{WHITESPACE_CHARS}]*(.*)', 1)[1] AS reason
        FROM calls WHERE usable AND task = 'impact')
    SELECT call_id, coalesce({trim_whitespace("area")}, 'Unclear Impact') AS supply_chain_impact,
        coalesce({trim_whitespace("reason")}, 'The impact on supply chain is not specified.') AS reason_for_impact
    FROM found"""

MODEL_USAGE = f"""
    WITH {VALIDATED_CALLS_CTE},
    priced AS (
        SELECT *, coalesce(token_usage.prompt_tokens, 0)::BIGINT AS asked,
            coalesce(token_usage.completion_tokens, 0)::BIGINT AS answered,
            usable AND call_id NOT IN (SELECT call_id FROM kept) AS avoidable
        FROM calls)
    SELECT {utc_day("called_at")} AS day, task, count(*) AS calls, count(*) FILTER (NOT usable) AS failed,
        count(*) FILTER (usable AND cut_off) AS truncated, sum(asked)::BIGINT AS prompt_tokens,
        sum(answered)::BIGINT AS completion_tokens, count(*) FILTER (avoidable) AS avoidable_calls,
        sum(if(avoidable, asked + answered, 0))::BIGINT AS avoidable_tokens
    FROM priced GROUP BY 1, 2"""

REPLY_AGREEMENT = f"""
    WITH {VALIDATED_CALLS_CTE},
    votes AS (
        SELECT task, input_sha256, lower(reply) AS answer, count(*) AS votes
        FROM calls WHERE usable AND task IN ('location', 'category') GROUP BY ALL)
    SELECT task, input_sha256, sum(votes)::BIGINT AS calls, count(*) AS answers,
        first(answer ORDER BY votes DESC, answer) AS majority_answer, max(votes) / sum(votes) AS majority_share
    FROM votes GROUP BY task, input_sha256 HAVING sum(votes) >= 2"""
