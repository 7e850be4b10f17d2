"""Parsers for manually entered text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    left,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Tokens used in the raw logs for missing values, distance units, cancellations and lists.
MISSING_MARKERS = ("", "null")
DISTANCE_UNIT = "km"
CANCELLED_SUFFIX = "Cancellation"
LIST_SEPARATOR = ", "

_INTEGER_PATTERN = r" *[+-]?\d+ *"
_NUMBER_PATTERN = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})? *"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_integer(text: Column) -> Column:
    """Parse an integer as bigint, allowing leading and trailing spaces."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_kilometres(text: Column) -> Column:
    """Parse a distance such as ``'4.6km'``, ``'11.25 km'`` or ``'3'`` to two decimal places."""
    return _cast_if_matches(
        replace(text, lit(DISTANCE_UNIT)), _NUMBER_PATTERN, "decimal(10,2)"
    )


def parse_minutes(text: Column) -> Column:
    """Parse all leading digits as minutes: ``'105 minutes'`` is 105 and ``'9mins'`` is 9."""
    starts_with_digit = F.ascii(text).between(ord("0"), ord("9"))
    return when(starts_with_digit, regexp_extract(text, r"\A\d+", 0).try_cast("int"))


def parse_two_character_minutes(text: Column) -> Column:
    """Parse the first two characters (original logic): ``'105 minutes'`` is 10, ``'9mins'`` null."""
    return _cast_if_matches(left(text, lit(2)), _INTEGER_PATTERN, "int")


def parse_cancellation(text: Column) -> Column:
    """Return the text if it ends with ``CANCELLED_SUFFIX``, otherwise null."""
    return when(text.endswith(CANCELLED_SUFFIX), text)


def split_list(text: Column) -> Column:
    """Split a delimited list into an array of unvalidated strings; null input returns null."""
    return split(text, LIST_SEPARATOR)


def parse_id_list(text: Column) -> Column:
    """Parse a list's integers in order, skipping other elements; null input returns an empty array.

    An id that overflows bigint becomes null, so it matches nothing.
    """
    # A single regex over the whole string supports codegen, unlike a per-element lambda.
    element_pattern = (
        rf"(?:\A|{LIST_SEPARATOR})({_INTEGER_PATTERN})(?={LIST_SEPARATOR}|\z)"
    )
    ids = regexp_extract_all(text, lit(element_pattern)).try_cast("array<bigint>")
    return coalesce(ids, array())


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    # The regex is stricter than a cast and avoids exception-handling overhead on malformed rows.
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
