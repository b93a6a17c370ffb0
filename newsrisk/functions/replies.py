"""Column expressions for parsing text model responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrisk.functions.labels import UNCLEAR_AREA, UNSPECIFIED_REASON
from newsrisk.functions.text import SPACE_CHAR_CLASS, strip

# The two labelled fields of an impact reply. The area must end at a comma or the end of the reply, not a line break.
_AREA_PATTERN = rf"supply_chain_impact:[{SPACE_CHAR_CLASS}]*+([^,\n]*+)(?:,|\z)"
_REASON_PATTERN = rf"reason_for_impact:[{SPACE_CHAR_CLASS}]*+([^\n]*)"


def _first_choice() -> Column:
    return F.get("choices", 0)


def is_usable_call() -> Column:
    """Return whether a logged call succeeded and its first choice has non-null (possibly empty) text."""
    return F.col("error").isNull() & _first_choice()["text"].isNotNull()


def reply_text() -> Column:
    """Return the trimmed text of a logged call's first choice."""
    return strip(_first_choice()["text"])


def is_truncated() -> Column:
    """Return whether a logged call's first choice was truncated at the token limit."""
    return _first_choice()["finish_reason"].eqNullSafe("length")


def _extract_field(reply: Column | str, pattern: str, default: str) -> Column:
    # regexp_extract returns "" for both empty and missing fields, but only missing fields should get the default.
    return F.coalesce(
        strip(F.get(F.regexp_extract_all(reply, F.lit(pattern), 1), 0)), F.lit(default)
    )


def parse_impact_fields(reply: Column | str) -> dict[str, Column]:
    """Parse ``supply_chain_impact`` and ``reason_for_impact`` from a trimmed reply, with defaults if missing."""
    return {
        "supply_chain_impact": _extract_field(reply, _AREA_PATTERN, UNCLEAR_AREA),
        "reason_for_impact": _extract_field(reply, _REASON_PATTERN, UNSPECIFIED_REASON),
    }
