"""Input table schemas and column groups shared across jobs.

IDs, row positions and timestamps are never null, and row positions are unique within a table. The two logs and
``raw_articles`` may contain duplicate and out-of-order rows. No other constraints are assumed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
STRINGS = ArrayType(STRING)

# A link is identified by its row position in a sheet, which is also the only join key to its ground-truth label.
ROW_KEY = ["batch_id", "row_idx"]
# Event attributes derived from a link. ``content`` holds the summary, not the article body.
EVENT_FIELDS = [
    "title",
    "content",
    "location",
    "category",
    "supply_chain_impact",
    "reason_for_impact",
]
RESULT_COLUMNS = ["url", *EVENT_FIELDS]
# Responses for a URL are ordered by timestamp, with the ID as a tiebreaker.
RESPONSE_ORDER = ["fetched_at", "fetch_id"]


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Minimum input columns required for a run.
LINKS_SCHEMA = build_schema(batch_id=LONG, row_idx=LONG, url=STRING)
# Ingested link sheets, with raw user-entered URLs.
LINK_ROWS_SCHEMA = build_schema(
    batch_id=LONG, row_idx=LONG, url=STRING, listed_at=TIMESTAMP
)
# Outcome of each link: an event or a reject reason.
OUTCOMES_SCHEMA = build_schema(
    batch_id=LONG,
    row_idx=LONG,
    **dict.fromkeys(RESULT_COLUMNS, STRING),
    reject_reason=STRING,
    attempts=INT,
    elapsed_s=DOUBLE,
    fetch_id=LONG,
)
# Manually labeled categories, keyed by the link's row position.
CATEGORY_ROWS_SCHEMA = build_schema(batch_id=LONG, row_idx=LONG, true_category=STRING)
# Uploaded xlsx files. ``kind`` is "links" or "truth".
WORKBOOK_FILES_SCHEMA = build_schema(
    file_id=LONG,
    batch_id=LONG,
    kind=STRING,
    file_name=STRING,
    uploaded_at=TIMESTAMP,
    content=BinaryType(),
)
# Runs with caller-specified workbook paths. ``truth_path`` may be null.
NAMED_RUNS_SCHEMA = build_schema(
    batch_id=LONG, links_path=STRING, truth_path=STRING, result_path=STRING
)
# One row per fetch attempt. If an exception was raised, ``status`` is null and ``error`` describes it.
FETCH_LOG_SCHEMA = build_schema(
    fetch_id=LONG,
    url=STRING,
    host=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    error=STRING,
    elapsed_s=DOUBLE,
    redirect_to=STRING,
    html=STRING,
)
# Externally sourced pages with no fetch history.
PAGES_SCHEMA = build_schema(page_id=LONG, url=STRING, html=STRING)
# Extracted articles before cleaning, some with a manually labeled category.
RAW_ARTICLES_SCHEMA = build_schema(
    article_id=LONG,
    url=STRING,
    host=STRING,
    fetched_at=TIMESTAMP,
    raw_title=STRING,
    raw_body=STRING,
    true_category=STRING,
)
# One row per model request. ``input_sha256`` is the hash of the input, excluding the prompt template.
MODEL_CALLS_SCHEMA = build_schema(
    call_id=LONG,
    task=STRING,
    input_sha256=STRING,
    called_at=TIMESTAMP,
    elapsed_s=DOUBLE,
    error=STRING,
    choices=ArrayType(build_schema(text=STRING, finish_reason=STRING)),
    token_usage=build_schema(prompt_tokens=INT, completion_tokens=INT),
)
# One row per brief request for an event and supply chain. ``input_sha256`` is the hash of the event's input fields.
BRIEF_CALLS_SCHEMA = build_schema(
    call_id=LONG,
    chain=STRING,
    input_sha256=STRING,
    called_at=TIMESTAMP,
    error=STRING,
    choices=MODEL_CALLS_SCHEMA["choices"].dataType,
)
# Archived events from previous runs.
PAST_EVENTS_SCHEMA = build_schema(
    batch_id=LONG,
    row_idx=LONG,
    written_at=TIMESTAMP,
    **dict.fromkeys(RESULT_COLUMNS, STRING),
)
# Names of cities, states and countries. ``state`` is null for a country.
GAZETTEER_SCHEMA = build_schema(place_name=STRING, state=STRING, country=STRING)
# Weighted term-to-label mappings. ``kind`` is "category", "area" or "chain".
LEXICON_SCHEMA = build_schema(term=STRING, kind=STRING, label=STRING, weight=INT)
# Prior weight that a category adds to an impact area's score.
IMPACT_PRIORS_SCHEMA = build_schema(category=STRING, area=STRING, weight=INT)
# Per-site selector rules, evaluated in ascending priority order. ``field`` is "title" or "body".
SITE_RULES_SCHEMA = build_schema(
    rule_id=LONG,
    host=STRING,
    field=STRING,
    priority=INT,
    tag=STRING,
    conditions=ArrayType(build_schema(attr=STRING, op=STRING, val=STRING)),
)

TABLE_SCHEMAS = {
    "workbook_files": WORKBOOK_FILES_SCHEMA,
    "link_rows": LINK_ROWS_SCHEMA,
    "category_rows": CATEGORY_ROWS_SCHEMA,
    "fetch_log": FETCH_LOG_SCHEMA,
    "pages": PAGES_SCHEMA,
    "raw_articles": RAW_ARTICLES_SCHEMA,
    "model_calls": MODEL_CALLS_SCHEMA,
    "brief_calls": BRIEF_CALLS_SCHEMA,
    "past_events": PAST_EVENTS_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "impact_priors": IMPACT_PRIORS_SCHEMA,
    "site_rules": SITE_RULES_SCHEMA,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def require_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the columns in ``schema`` from ``df``, or raise ``SchemaError`` listing all missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source_name}: {'; '.join(mismatches)}")
    return df.select(*schema.names)
