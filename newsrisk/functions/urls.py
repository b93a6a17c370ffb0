"""Parsing and validation of user-entered URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrisk.functions.text import SPACE_CHAR_CLASS, has_text, strip

_HTTP_URL_PATTERN = (
    rf"(?i)\Ahttps?://([^/:?#{SPACE_CHAR_CLASS}]++)[^{SPACE_CHAR_CLASS}]*+\z"
)


def url_host(url: Column | str) -> Column:
    """Return the lowercased host, or null if the value is not an HTTP(S) URL or contains whitespace."""
    return F.nullif(F.lower(F.regexp_extract(url, _HTTP_URL_PATTERN, 1)), F.lit(""))


def url_validation_error(url: Column | str) -> Column:
    """Return "missing" or "malformed" for an invalid URL, or null for a valid one."""
    return F.when(~has_text(strip(url)), "missing").when(
        url_host(url).isNull(), "malformed"
    )
