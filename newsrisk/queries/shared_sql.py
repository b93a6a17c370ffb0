"""SQL fragments shared by the ``*_sql`` modules.

Those modules define each query's expected output in DuckDB SQL. They favor clarity over scalability, so they can
serve as a specification and as reference implementations for testing the Spark jobs.
"""

from collections.abc import Iterable
from functools import reduce

from newsrisk.functions.labels import IMPACT_AREAS, CATEGORIES
from newsrisk.functions.text import BOILERPLATE_PHRASES

WHITESPACE_CHARS = r"\p{Z}\x09-\x0d\x1c-\x1f\x{85}"


def quoted(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def literal_list(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return f"[{', '.join(map(quoted, values))}]"


CATEGORY_LIST = literal_list(CATEGORIES)
AREA_LIST = literal_list(IMPACT_AREAS)


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def strip_boilerplate(text: str) -> str:
    """Return SQL that removes boilerplate phrases."""
    return reduce(
        lambda expr, phrase: f"replace({expr}, {quoted(phrase)}, '')",
        BOILERPLATE_PHRASES,
        text,
    )


def strip_symbols(text: str) -> str:
    """Return SQL that removes everything except word characters, whitespace and basic punctuation."""
    return rf"""regexp_replace({text}, '[^\p{{L}}\p{{N}}_{WHITESPACE_CHARS},.!?''"]', '', 'g')"""


def clean_text(text: str) -> str:
    """Return SQL that removes boilerplate and symbols, then trims whitespace."""
    return trim_whitespace(strip_symbols(strip_boilerplate(text)))


def split_words(text: str) -> str:
    """Return SQL that splits text on whitespace into a list of words."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def tokenize(text: str) -> str:
    """Return SQL that extracts lowercase tokens. DuckDB's lower lacks Unicode's final sigma and dotted capital I rules."""
    tokens_expr = rf"regexp_extract_all({text}, '[\p{{L}}\p{{N}}_]+')"
    lowercase_expr = (
        r"lower(replace(regexp_replace(run, '(\p{L})Σ$', '\1ς'), 'İ', 'i' || chr(775)))"
    )
    return f"[{lowercase_expr} FOR run IN {tokens_expr}]"


def _standardize_label(text: str, label_by_spelling: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN {quoted(spelling.lower())} THEN {quoted(label)}"
        for spelling, label in label_by_spelling.items()
    )
    return f"(CASE lower({trim_whitespace(text)}) {when_clauses} END)"


def standardize_category(text: str) -> str:
    """Return SQL that maps text to its canonical category, or NULL if unrecognized."""
    return _standardize_label(
        text,
        {name: name for name in CATEGORIES}
        | {"Transportation": "Transport", "Labor": "Labour"},
    )


def standardize_area(text: str) -> str:
    """Return SQL that maps text to its canonical supply chain impact area, or NULL if unrecognized."""
    return _standardize_label(text, {name: name for name in IMPACT_AREAS})


def utc_day(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_week(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the Monday of its UTC week."""
    return f"CAST(date_trunc('week', {utc_day(timestamp)}) AS DATE)"


def percent(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals, or 0 if the denominator is 0."""
    return f"coalesce(((20000 * ({numerator}) + ({denominator})) // (2 * nullif({denominator}, 0))) / 100, 0)::DOUBLE"


def sentences(text_relation: str) -> str:
    """Return SQL that splits an (id, text) relation into (id, sentence_idx, sentence, word_count) rows."""
    return f"""
        SELECT id, sentence_idx, string_agg(word, ' ' ORDER BY place) AS sentence, count(*) AS word_count
        FROM (
            SELECT *, count(*) FILTER (right(word, 1) IN ('.', '!', '?')) OVER (
                PARTITION BY id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sentence_idx
            FROM (
                SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                FROM (SELECT id, {split_words("text")} AS words FROM {text_relation})))
        GROUP BY id, sentence_idx"""


def hits(text_relation: str, term_relation: str) -> str:
    """Return SQL that matches (id, text) rows against (term, ...) rows, with one row per id, token position and term."""
    return f"""
        WITH keyed AS (SELECT *, {tokenize(strip_symbols("term"))} AS parts FROM {term_relation}),
        places AS (
            SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
            FROM (SELECT id, {tokenize("text")} AS tokens FROM {text_relation})),
        wanted AS (
            SELECT parts, unnest(parts) AS token, generate_subscripts(parts, 1) - 1 AS distance
            FROM (SELECT DISTINCT parts FROM keyed)),
        found AS (
            SELECT id, place - distance AS place, parts FROM places JOIN wanted USING (token)
            GROUP BY 1, 2, 3 HAVING count(*) = len(parts))
        SELECT * FROM found JOIN keyed USING (parts)"""


def lexicon_rows(kind: str) -> str:
    """Return a subquery selecting the distinct lexicon rows of the given kind."""
    return f"(SELECT DISTINCT * FROM lexicon WHERE kind = {quoted(kind)})"


# Each constant below is a chain of CTEs. CLASSIFICATION_CTE must follow a ``summaries`` (id, text) CTE, and
# IMPACT_ASSESSMENT_CTE must follow CLASSIFICATION_CTE.
CLEAN_ARTICLES_CTE = f"""
    articles AS (
        SELECT *, {clean_text("raw_title")} AS title, {clean_text("raw_body")} AS body,
            coalesce(raw_title <> '' AND raw_body <> '', false) AS complete
        FROM (SELECT DISTINCT * FROM raw_articles)),
    bodies AS (SELECT article_id AS id, body AS text FROM articles)"""

LEAD_SUMMARIES_CTE = f"""{CLEAN_ARTICLES_CTE},
    leads AS (
        SELECT id, string_agg(sentence, ' ' ORDER BY sentence_idx) AS lead
        FROM (
            SELECT * FROM ({sentences("bodies")})
            QUALIFY sum(word_count) OVER (PARTITION BY id ORDER BY sentence_idx) - word_count <= 100)
        GROUP BY id),
    summaries AS (
        SELECT id, CASE WHEN text IS NOT NULL
            THEN coalesce(array_to_string(string_split(lead, ' ')[1:150], ' '), '') END AS text
        FROM bodies LEFT JOIN leads USING (id))"""

CLASSIFICATION_CTE = f"""
    category_scores AS (
        SELECT id, label, sum(weight)::BIGINT AS score,
            row_number() OVER (PARTITION BY id ORDER BY sum(weight) DESC, list_position({CATEGORY_LIST}, label)) AS rank
        FROM ({hits("summaries", lexicon_rows("category"))})
        WHERE list_contains({CATEGORY_LIST}, label)
        GROUP BY id, label HAVING sum(weight) > 0),
    classified AS (
        SELECT id, coalesce(label, 'Others') AS category, coalesce(score, 0) AS score
        FROM summaries LEFT JOIN (FROM category_scores WHERE rank = 1) USING (id))"""

IMPACT_ASSESSMENT_CTE = f"""
    area_weights AS (
        SELECT id, label, weight FROM ({hits("summaries", lexicon_rows("area"))})
        UNION ALL
        SELECT id, area, weight FROM classified JOIN (SELECT DISTINCT * FROM impact_priors) USING (category)),
    areas AS (
        SELECT id, label FROM area_weights WHERE list_contains({AREA_LIST}, label)
        GROUP BY id, label HAVING sum(weight) > 0
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY sum(weight) DESC, list_position({AREA_LIST}, label)) = 1),
    single_sentences AS (
        SELECT struct_pack(summary := id, sentence_idx, sentence) AS id, sentence AS text
        FROM ({sentences("summaries")})),
    reasons AS (
        SELECT id.summary AS id, label, arg_min(id.sentence, id.sentence_idx) AS reason
        FROM ({hits("single_sentences", lexicon_rows("area"))}) GROUP BY 1, 2),
    assessed AS (
        SELECT id, category, coalesce(label, 'Unclear Impact') AS supply_chain_impact,
            coalesce(reason, 'The impact on supply chain is not specified.') AS reason_for_impact
        FROM classified LEFT JOIN areas USING (id) LEFT JOIN reasons USING (id, label))"""
