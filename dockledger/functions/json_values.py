"""Conversions from JSON variant values to column types.

Feeds quote numbers, send ids as numbers, and write flags as 0/1 or booleans. ``scalar`` first turns
a value into a struct of its text and type. The converters take that struct and return null for
missing, null, empty or invalid values. Like ``text_values``, they operate on SQL strings.
"""

from dockledger.functions import text_values

# Variants store integers that overflow 64 bits as decimals with a precision of 19 to 38.
_LONG_INTEGER_TYPE = r"\ADECIMAL\((19|[23][0-9]),0\)"


def scalar(value: str) -> str:
    """Convert a variant to a struct of its ``text`` and its Spark ``type`` name."""
    return f"struct(try_cast({value} AS string) AS text, schema_of_variant({value}) AS type)"


def _is_string_or_integer(value: str) -> str:
    """Check for a string or integer type. The text alone cannot distinguish 1 from 1.0."""
    return f"{value}.type IN ('STRING', 'BIGINT')"


def as_text(value: str) -> str:
    """Return a string unchanged, or an integer's exact digits."""
    convertible = (
        f"{_is_string_or_integer(value)} OR {value}.type RLIKE r'{_LONG_INTEGER_TYPE}'"
    )
    return (
        f"CASE WHEN {convertible} THEN {text_values.null_if_empty(f'{value}.text')} END"
    )


def as_count(value: str) -> str:
    """Parse an optionally quoted 32-bit integer with no fractional part or exponent."""
    return f"CASE WHEN {_is_string_or_integer(value)} THEN {text_values.to_count(f'{value}.text')} END"


def as_number(value: str) -> str:
    """Parse an optionally quoted number as a finite double."""
    return text_values.to_number(f"{value}.text")


def as_flag(value: str) -> str:
    """Parse an optionally quoted true, false, 1 or 0 as a boolean."""
    convertible = f"{_is_string_or_integer(value)} OR {value}.type = 'BOOLEAN'"
    return f"CASE WHEN {convertible} THEN {text_values.to_flag(f'{value}.text')} END"


def as_instant(value: str) -> str:
    """Parse optionally quoted epoch seconds as a timestamp."""
    return text_values.epoch_to_timestamp(f"{value}.text")


def as_wall_clock(value: str) -> str:
    """Parse an ISO 8601 timestamp without a time zone as ``timestamp_ntz``."""
    return text_values.to_wall_clock(f"{value}.text")


def json_type(spark_type: str) -> str:
    """Map a type reported by ``schema_of_variant`` to its JSON type name."""
    return f"""
        CASE substring_index({spark_type}, '<', 1)
            WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END"""
