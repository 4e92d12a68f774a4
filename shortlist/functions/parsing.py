"""Strict parsers for ids, numbers and dates. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortlist.functions.text import clean_text


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def to_id(text: Column | str) -> Column:
    """Parse an id of 1 to 18 ASCII digits, which always fits in a bigint."""
    return _null_unless_matches(text, "[0-9]{1,18}").cast("bigint")


def to_number(text: Column | str) -> Column:
    """Parse a plain decimal. Rejects 'nan', 'inf', '1e3', '0,25' and padded text; normalizes '-0' to 0."""
    return _null_unless_matches(text, r"-?[0-9]+(\.[0-9]+)?").cast("double") + 0.0


def to_day(text: Column | str) -> Column:
    """Parse a valid Gregorian date in dd-MM-yyyy format, from year 1 onward."""
    date_text = _null_unless_matches(text, "[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}")
    return F.regexp_replace(date_text, "(..)-(..)-(....)", "$3-$2-$1").try_cast("date")


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < float("inf")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def is_json_object(value: Column | str) -> Column:
    return F.try_variant_get(value, "$", "struct<_: variant>").isNotNull()


def as_json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_json_text(record: Column | str, path: str) -> Column:
    """Return the trimmed string at a dotted path in a JSON record, or '' if it is missing or not a string."""
    bracket_path = "".join(f"['{key}']" for key in path.split("."))
    return clean_text(
        as_json_string(F.try_variant_get(record, f"${bracket_path}", "variant"))
    )
