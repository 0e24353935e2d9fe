"""Fast path for parsing JSON lines that do not need full validation.

Most lines are plain: they contain only declared keys, and each value uses the standard format for its type.
A regex built from the schema detects them, and for these lines Spark's JSON reader gives the same results
as the rules in `values` at a fraction of the cost. Other lines are not necessarily invalid; they fall back
to full validation.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from lakeferry.functions import values
from lakeferry.functions.json_text import STRICT_OPTIONS_SQL
from lakeferry.schema import LEAF_TYPES, Field, Schema

# Cannot collide with a declared field name. The reader populates it on errors such as an invalid calendar date.
_CORRUPT_RECORD_COLUMN = "#unreadable"

_MAX_ALTERNATION_KEYS = 16

# The regex sees invalid UTF-8 bytes as the replacement character, so exclude it from the fast path.
_STRING_PATTERN = r'"[^"\\\x{FFFD}]*+(?:\\["\\/bfnrtu][^"\\\x{FFFD}]*+)*+"'
_DECIMAL = r"-?(?:0|[1-9][0-9]{0,28}+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]{1,2}+)?+"
_TOKENS = {
    "INTEGER": "-?(?:[0-9]{1,18}+|[1-8][0-9]{18})",
    # The reader parses -0 as an integer, which loses the sign.
    "FLOAT": f"(?!-0[^.eE]){_DECIMAL}",
    "NUMERIC": _DECIMAL,
    "BOOLEAN": "(?i:true|false)",
}
_UNQUOTED_PATTERNS = _TOKENS | {
    "BYTES": '"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?+"',
    "DATE": f'"{values.DAY}"',
    "DATETIME": f'"{values.WALL_CLOCK}"',
    "TIMESTAMP": f'"{values.WALL_CLOCK}{values.OFFSET}?+"',
}
_UNQUOTED_TYPES = {
    name: spark_type.simpleString() for name, spark_type in LEAF_TYPES.items()
}

# The reader rejects quoted values for these types, so on such lines they are read as strings and cast.
_QUOTED_PATTERNS = _UNQUOTED_PATTERNS | {
    name: f'{token}|"{token}"' for name, token in _TOKENS.items()
}
_QUOTED_TYPES = _UNQUOTED_TYPES | dict.fromkeys(
    ("INTEGER", "FLOAT", "BOOLEAN"), "string"
)


def read_sql(line: str, schema: Schema) -> str:
    """Build SQL that parses fast-path lines with Spark's JSON reader and returns null for other lines."""
    reader_schema = Schema(
        (*schema.fields, Field(_CORRUPT_RECORD_COLUMN, "STRING"))
    ).as_record()
    unquoted = reader_schema.type_sql(_UNQUOTED_TYPES)
    quoted = reader_schema.type_sql(_QUOTED_TYPES)
    options = f"map('timeZone', 'UTC', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}', {STRICT_OPTIONS_SQL})"

    def match_sql(patterns: Mapping[str, str]) -> str:
        return rf"{line} RLIKE r'^\s*+{_field_pattern(schema.as_record(), patterns)}\s*+\z'"

    return (
        f"CASE WHEN {match_sql(_UNQUOTED_PATTERNS)} THEN from_json({line}, '{unquoted}', {options})"
        f" WHEN {match_sql(_QUOTED_PATTERNS)} THEN CAST(from_json({line}, '{quoted}', {options}) AS {unquoted}) END"
    )


def matches_schema_sql(parsed: str, schema: Schema) -> str:
    """Build a SQL predicate for whether `parsed`, a result of `read_sql`, is guaranteed to match the schema."""
    failure_conditions = [
        f"{parsed} IS NULL",
        f"{parsed}.`{_CORRUPT_RECORD_COLUMN}` IS NOT NULL",
        *_missing_required_conditions(schema.fields, parsed),
    ]
    return f"NOT ({' OR '.join(failure_conditions)})"


def record_sql(parsed: str, schema: Schema) -> str:
    """Build SQL for the typed record of a line that passes `matches_schema_sql`."""
    return _fill_null_arrays(schema.as_record(), parsed)


def _field_pattern(field: Field, patterns: Mapping[str, str]) -> str:
    if field.is_repeated:
        return rf"\[ *+(?:(?:{_field_pattern(field.element, patterns)}) *+(?:, *+(?!\])|(?=\])))*+\]"
    if field.is_record:
        members = _build_key_alternation(
            {
                f'{c.name}"': f" *+: *+(?:{_field_pattern(c, patterns)}|null)"
                for c in field.fields
            }
        )
        return rf'\{{ *+(?:"(?:{members}) *+(?:, *+(?=")|(?=\}})))*+\}}'
    return patterns.get(field.type, _STRING_PATTERN)


def _build_key_alternation(members: Mapping[str, str]) -> str:
    """Build a regex alternation of keys and their value patterns. Large key sets use a trie to avoid a linear scan."""
    if len(members) <= _MAX_ALTERNATION_KEYS:
        return "|".join(key + pattern for key, pattern in members.items())
    by_prefix = groupby(sorted(members), itemgetter(0))
    return "|".join(
        f"{prefix}(?:{_build_key_alternation({key[1:]: members[key] for key in keys})})"
        for prefix, keys in by_prefix
    )


def _missing_required_conditions(
    fields: tuple[Field, ...], record: str, depth: int = 0
) -> list[str]:
    """Return SQL conditions, at least one of which is true if a required field of a non-null record is null."""
    conditions = []
    for field in fields:
        value = f"{record}.`{field.name}`"
        item = f"_item{depth}"
        nested = " OR ".join(
            _missing_required_conditions(
                field.fields, item if field.is_repeated else value, depth + 1
            )
        )
        if field.is_required:
            conditions.append(f"{value} IS NULL")
        if nested and field.is_repeated:
            conditions.append(
                f"{value} IS NOT NULL AND exists({value}, {item} -> {nested})"
            )
        elif nested:
            conditions.append(f"{value} IS NOT NULL AND ({nested})")
    return conditions


def _fill_null_arrays(field: Field, value: str, depth: int = 0) -> str:
    """Build SQL that replaces null arrays in `value` with empty arrays. Fields without arrays are unchanged."""
    has_arrays = any(chain[-1].is_repeated for chain in Schema(field.fields).chains())
    if field.is_repeated:
        item = f"_item{depth}"
        filled = f"IF({value} IS NULL, array(), {value})"
        element = _fill_null_arrays(field.element, item, depth + 1)
        return f"transform({filled}, {item} -> {element})" if has_arrays else filled
    if depth and not has_arrays:
        return value
    members = (
        f"'{child.name}', {_fill_null_arrays(child, f'{value}.`{child.name}`', depth + 1)}"
        for child in field.fields
    )
    return f"IF({value} IS NULL, NULL, named_struct({', '.join(members)}))"
