"""DuckDB SQL equivalents of the queries in ``files``."""

from newsrisk.queries.shared_sql import standardize_area, standardize_category, utc_day
from newsrisk.schemas import RESULT_COLUMNS

_INVALID_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"


def as_cell_values(*columns: str) -> str:
    """Build a SELECT list that mimics a workbook round trip for the given columns.

    Strips invalid XML characters, truncates to Excel's cell length limit and converts empty strings to null.
    """
    template = "nullif(left(regexp_replace({0}, '{1}', '', 'g'), 32767), '') AS {0}"
    return ", ".join(template.format(column, _INVALID_XML_CHARS) for column in columns)


WRITE_RESULT_WORKBOOKS = f"""
    SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY row_idx) - 1 AS position,
        {as_cell_values(*RESULT_COLUMNS)}
    FROM past_events"""

REPUBLISH_WORKBOOKS = f"""
    SELECT stage, batch_id, row_number() OVER (PARTITION BY stage, batch_id ORDER BY row_idx) - 1 AS position,
        {as_cell_values(*RESULT_COLUMNS)}
    FROM (
        SELECT 'after_failure' AS stage, * FROM past_events
        UNION ALL
        SELECT 'after_rerun', * FROM past_events
        WHERE {standardize_category("category")} IS NOT NULL AND {standardize_area("supply_chain_impact")} IS NOT NULL
            AND {utc_day("written_at")} >= DATE '2024-07-29')"""

PUBLISH_EVENT_TABLE = f"""
    SELECT batch_id, row_idx, {utc_day("written_at")} AS day, written_at, {", ".join(RESULT_COLUMNS)}
    FROM past_events WHERE {" AND ".join(f"{column} IS NOT NULL" for column in RESULT_COLUMNS)}"""
