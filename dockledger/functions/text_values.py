"""Strict string parsers that return null for invalid input and never trim whitespace.

Spark's casts alone are too permissive for feed data: they accept ``yes`` as a boolean and a bare
year as a timestamp, and interpret timestamps without an offset in the session time zone.

The functions take and return SQL expression strings. They are applied to dozens of columns at once,
and building such a projection from strings is much faster than from a tree of ``Column`` objects.
"""

from dockledger.functions.clock import MICROS_PER_SECOND

_INTEGER_PATTERN = r"-?[0-9]+"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATETIME_MINUTE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
_TIMESTAMP_NTZ_PATTERN = _DATETIME_MINUTE_PATTERN + r"(:[0-9]{2})?"
_TIMESTAMP_PATTERN = (
    _DATETIME_MINUTE_PATTERN + r":[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"
)

# Epoch seconds at the start of years 1 and 10000.
_FIRST_EPOCH_SECOND = -62_135_596_800
_END_EPOCH_SECOND = 253_402_300_800


def _cast_if_matches(
    text: str, pattern: str, data_type: str, condition: str = "true"
) -> str:
    matches = rf"{text} RLIKE r'\A{pattern}\z'"
    return (
        f"CASE WHEN {matches} AND {condition} THEN try_cast({text} AS {data_type}) END"
    )


def null_if_empty(text: str) -> str:
    """Replace an empty string with null."""
    return f"CASE WHEN {text} != '' THEN {text} END"


def to_count(text: str) -> str:
    """Parse a 32-bit integer with no fractional part or exponent."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def to_number(text: str) -> str:
    """Parse a finite double."""
    is_finite = f"abs(try_cast({text} AS double)) < double('inf')"
    return _cast_if_matches(text, _NUMBER_PATTERN, "double", is_finite)


def to_flag(text: str) -> str:
    """Parse 1, 0, true or false (case-insensitive) as a boolean."""
    return _cast_if_matches(text, "(?i:1|0|true|false)", "boolean")


def to_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp with seconds and either ``Z`` or a UTC offset."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ltz")


def to_wall_clock(text: str) -> str:
    """Parse a local ISO 8601 timestamp with optional seconds, without time zone conversion."""
    return _cast_if_matches(text, _TIMESTAMP_NTZ_PATTERN, "timestamp_ntz")


def epoch_to_timestamp(text: str) -> str:
    """Parse epoch seconds as a timestamp in years 1 to 9999, rounded to the nearest microsecond.

    The value is cast to a decimal because a double loses microsecond precision for distant dates.
    """
    in_range = f"abs(try_cast({text} AS double)) <= {_END_EPOCH_SECOND}"
    seconds = _cast_if_matches(text, _NUMBER_PATTERN, "decimal(18, 6)", in_range)
    return f"""
        CASE WHEN {seconds} >= {_FIRST_EPOCH_SECOND} AND {seconds} < {_END_EPOCH_SECOND}
             THEN timestamp_micros(bigint({seconds} * {MICROS_PER_SECOND})) END"""


def is_conversion_failure(text: str, converted: str) -> str:
    """Check whether a non-empty input was converted to null."""
    return f"(({text} != '') IS TRUE AND ({converted}) IS NULL)"
