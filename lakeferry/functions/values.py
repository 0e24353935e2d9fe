"""Rules for validating JSON values and casting them to their declared types.

Spark's casts are too lenient for validation: they trim whitespace, accept `2024` as a date and truncate
`1.5` to `1`. Each rule here checks the format first and returns null for an invalid value.
The rules are SQL strings because a wide schema needs hundreds of them, which Spark can then parse in one call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from lakeferry.functions.charset import unmask_sql

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
WALL_CLOCK = DAY + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
OFFSET = r"(?:Z|[-+][0-9]{2}:[0-9]{2})"

# Matches the string form of a double that may differ from the original JSON number.
MAYBE_ROUNDED = r"^-?(?:[0-9]\.[0-9]++E|[0-9]{7}\.|[0-9]++\.(?:0\z|[0-9]{10})|Infinity)"


def cast_value_sql(declared_type: str, text: str, kind: str) -> str:
    """Build SQL that casts a JSON value to `declared_type`, returning null if the value is invalid.

    `text` is the SQL expression for the value as a string, and `kind` for its `schema_of_variant`.
    `kind` requires a lookup, so the rules evaluate it only when the text alone is ambiguous.
    """
    return _CASTS_BY_TYPE.get(declared_type, _cast_string)(text, kind)


def parse_timestamp(column_name: str) -> Column:
    """Parse a string column using the TIMESTAMP rule."""
    return expr(_cast_timestamp(f"`{column_name}`", "'STRING'"))


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^(?:{pattern})\z'"


def _cast_string(text: str, kind: str) -> str:
    return f"CASE WHEN left({text}, 1) NOT IN ('{{', '[') OR {kind} = 'STRING' THEN {unmask_sql(text)} END"


def _cast_integer(text: str, kind: str) -> str:
    # An unquoted number such as 1.2e3 is an integer if rounding preserves its significant digits.
    rounded = f"try_cast({_cast_decimal(text, 'DECIMAL(19, 0)')} AS BIGINT)"
    digits = f"btrim(regexp_replace({text}, '[-.]|[eE].*', ''), '0')"
    return (
        f"CASE WHEN {_full_match_sql(text, '-?[0-9]++')} THEN try_cast({text} AS BIGINT)"
        f" WHEN {text} IS NULL OR {kind} = 'STRING' THEN NULL"
        f" WHEN {digits} = btrim(string({rounded}), '-0') THEN {rounded} END"
    )


def _cast_float(text: str, kind: str) -> str:
    return f"CASE WHEN {_full_match_sql(text, _NUMBER + '|NaN|-?Infinity')} THEN try_cast({text} AS DOUBLE) END"


def _cast_numeric(text: str, kind: str) -> str:
    return f"CASE WHEN {_full_match_sql(text, _NUMBER)} THEN {_cast_decimal(text, 'DECIMAL(38, 9)')} END"


def _cast_decimal(text: str, decimal_type: str) -> str:
    # Short-circuit underflow to zero: rounding 1e-999999999 as a decimal would compute that power of ten.
    return (
        f"try_cast(IF(try_cast({text} AS DOUBLE) = 0, '0', {text}) AS {decimal_type})"
    )


def _cast_boolean(text: str, kind: str) -> str:
    return f"CASE WHEN {_full_match_sql(text, '(?i:true|false)')} THEN try_cast({text} AS BOOLEAN) END"


def _cast_bytes(text: str, kind: str) -> str:
    is_base64 = f"{_full_match_sql(text, '[A-Za-z0-9+/]*+={0,2}')} AND octet_length({text}) % 4 = 0"
    is_quoted = (
        f"NOT {_full_match_sql(text, '[-+0-9eE]++|true|Infinity')} OR {kind} = 'STRING'"
    )
    return f"CASE WHEN {is_base64} AND ({is_quoted}) THEN unbase64({text}) END"


def _cast_date(text: str, kind: str) -> str:
    return f"CASE WHEN {_full_match_sql(text, DAY)} THEN try_cast({text} AS DATE) END"


def _cast_datetime(text: str, kind: str) -> str:
    return f"CASE WHEN {_full_match_sql(text, WALL_CLOCK)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def _cast_timestamp(text: str, kind: str) -> str:
    return (
        f"try_cast(CASE WHEN {_full_match_sql(text, WALL_CLOCK + OFFSET)} THEN {text}"
        f" WHEN {_full_match_sql(text, WALL_CLOCK)} THEN {text} || 'Z' END AS TIMESTAMP_LTZ)"
    )


_CASTS_BY_TYPE = {
    "INTEGER": _cast_integer,
    "FLOAT": _cast_float,
    "NUMERIC": _cast_numeric,
    "BOOLEAN": _cast_boolean,
    "BYTES": _cast_bytes,
    "DATE": _cast_date,
    "DATETIME": _cast_datetime,
    "TIMESTAMP": _cast_timestamp,
}
