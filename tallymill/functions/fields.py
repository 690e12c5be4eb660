"""Parse raw string fields into typed values and classify parse errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.schemas import MISSING_MARKERS, Field

MISSING = "missing"
MALFORMED = "malformed"
OVERSIZE = "oversize"
FIELD_ERRORS = (MISSING, MALFORMED, OVERSIZE)

# Spark's casts are too lenient for ingestion (they accept "2022" as a date), so values are
# validated against these patterns first.
UUID_PATTERN = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
INTEGER_PATTERN = " *[+-]?[0-9]+(?:[.]0+)? *"
DECIMAL_PATTERN = " *[+-]?[0-9]+(?:[.][0-9]+)? *"
TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    "(?:[.][0-9]{1,9})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
_MILLIS_PREFIX_PATTERN = ".{10}(?:.{9}(?:[.][0-9]{1,3})?)?"
_MILLIS_TIMESTAMP_BYTES = len("2022-10-01 12:00:00.000")


def null_if_missing(raw: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return F.when(~raw.isin(*markers), raw)


def parse_field(text: Column, field: Field) -> Column:
    """Parse ``text`` as the field's type, returning null if it is invalid.

    Missing-value markers must already be null. UUIDs are lowercased because they are part of a key.
    Timestamps ignore any time zone offset and are truncated rather than rounded to milliseconds,
    so that no row rolls over into the next day.
    """
    if field.uuid:
        return F.when(_matches_pattern(text, UUID_PATTERN), F.lower(text))
    if field.type == "string":
        return (
            F.when(F.octet_length(text) <= field.max_bytes, text)
            if field.max_bytes
            else text
        )
    if field.type == "bigint":
        integer_part = F.substring_index(text, ".", 1)
        return F.when(
            _matches_pattern(text, INTEGER_PATTERN), integer_part.try_cast("bigint")
        )
    if field.numeric:
        return F.when(
            _matches_pattern(text, DECIMAL_PATTERN), text.try_cast(field.type)
        )
    truncated = F.when(F.octet_length(text) == _MILLIS_TIMESTAMP_BYTES, text).otherwise(
        F.regexp_extract(text, _MILLIS_PREFIX_PATTERN, 0)
    )
    return F.when(
        _matches_pattern(text, TIMESTAMP_PATTERN), truncated.try_cast(field.type)
    )


def parse_error_reason(text: Column, value: Column, field: Field) -> Column:
    """Return why ``text`` failed to parse (missing, malformed or oversize), or null on success."""
    if field.max_bytes:
        invalid_reason = F.lit(OVERSIZE)
    elif field.type.startswith("decimal"):
        invalid_reason = F.when(
            _matches_pattern(text, DECIMAL_PATTERN), OVERSIZE
        ).otherwise(MALFORMED)
    else:
        invalid_reason = F.lit(MALFORMED)
    return F.when(text.isNull(), MISSING).when(value.isNull(), invalid_reason)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
