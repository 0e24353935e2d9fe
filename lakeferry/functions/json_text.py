"""Schemaless JSON parsing and serialization.

JSON is parsed into a VARIANT column. The parser is strict, except that it ignores trailing text after a
complete object. With `session.configure_session`, duplicate keys resolve to the last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    expr,
    from_json,
    is_valid_utf8,
    json_object_keys,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    schema_of_variant,
    sort_array,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from lakeferry.functions import charset, sql

# The quantifiers are possessive so that Java's regex engine loops instead of recursing on long inputs.
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# A VARIANT may round numbers with an exponent or more than 38 digits, and it drops the sign of negative zero.
NEGATIVE_ZERO = r"-0(?:\.0++)?+(?![0-9.eE])"
_WIDE_NUMBER = rf"(?:-?(?:[0-9.]++[eE][-+]?[0-9]++|[0-9.]{{39,}}+)|{NEGATIVE_ZERO})"
NEXT_WIDE_NUMBER = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++|(?!{_WIDE_NUMBER})[-0-9.]++)*+)({_WIDE_NUMBER})'
# No string in masked JSON can start with this prefix.
NUMBER_TAG = "~number:"

# Options that make Spark's JSON reader strict and remove its string and number length limits.
STRICT_OPTIONS_SQL = (
    f"'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '{2**31 - 1}',"
    f" 'maxNumLen', '{2**31 - 1}'"
)
_OBJECT_START_PATTERN = r"^[ \t\r\n]*+\{"

# Matches an object's leading null members, or a single later one. Other strings are captured to preserve them.
_NULL_MEMBERS = rf"(?<=\{{)(?:{_STRING_PATTERN}:null,?+)++|,{_STRING_PATTERN}:null|({_STRING_PATTERN})"

# Maps VARIANT type name prefixes to JSON types. All other types are numbers.
_JSON_TYPES = {
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "OBJE": "object",
    "ARRA": "array",
}

_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# The characters that `escape_markup` writes as \u escapes.
_MARKUP_CHARACTERS = "<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def parse_object(text: Column | str) -> Column:
    """Parse a JSON object into a VARIANT, or return null for other input. See `oversized_json` for parser limits."""
    return when(
        rlike(text, lit(_OBJECT_START_PATTERN)) & is_valid_utf8(text),
        try_parse_json(text),
    )


def parse_unbounded_sql(text: str) -> str:
    """Build SQL that parses JSON into a VARIANT with no string or number length limits. Null on failure."""
    unbounded = f"from_json(_json, 'v variant', map('singleVariantColumn', 'v', {STRICT_OPTIONS_SQL})).v"
    return sql.let(
        f"coalesce(try_parse_json(_json), IF(octet_length(_json) > 1000, {unbounded}, NULL))",
        _json=text,
    )


def parse_exact_object_sql(text: str) -> str:
    """Build SQL like `parse_object`, but masked. Numbers it would alter become strings prefixed with `NUMBER_TAG`."""
    tagged = f"""regexp_replace(_masked, r'{NEXT_WIDE_NUMBER}', '$1"{NUMBER_TAG}$2"')"""
    # Quoting could hide a malformed number, so also validate the untagged text if tagging changed it.
    lossless = "IF(_tagged = _masked OR try_parse_json(_masked) IS NOT NULL, try_parse_json(_tagged), NULL)"
    parsed = sql.let(lossless, _masked=charset.mask_sql(text), _tagged=tagged)
    return f"IF({text} RLIKE r'{_OBJECT_START_PATTERN}' AND is_valid_utf8({text}), {parsed}, NULL)"


def object_keys(valid_json: Column | str) -> Column:
    """Return the distinct top-level keys of a JSON object, sorted by code point."""
    return sort_array(array_distinct(json_object_keys(valid_json)))


def member_kinds(parsed: str, text: str) -> Column:
    """Return each member's `key` and JSON type (`kind`), with keys sorted by code point. Takes column names."""
    safe_variant = f"IF({charset.needs_masking_sql(text)}, try_parse_json({charset.mask_sql(text)}), {parsed})"
    type_entries = ", ".join(
        f"'{prefix}', '{kind}'" for prefix, kind in _JSON_TYPES.items()
    )
    kind = f"coalesce(map({type_entries})[substr(schema_of_variant(_member.value), 1, 4)], 'number')"
    member = f"named_struct('key', {charset.unmask_sql('_member.key')}, 'kind', {kind})"
    members = f"transform(map_entries(try_cast({safe_variant} AS map<string, variant>)), _member -> {member})"
    return when(col(parsed).isNotNull(), sort_array(expr(members)))


def get_string_field(parsed: Column | str, text: Column | str, key: str) -> Column:
    """Return the top-level field `key` if it is a string, else null. `parsed` is the VARIANT parsed from `text`."""
    path = f'$["{key}"]'
    is_string = schema_of_variant(try_variant_get(parsed, path, "variant")) == "STRING"
    value = try_variant_get(parsed, path, "string")
    # A VARIANT can corrupt non-ASCII values (see `charset`), so read those from the raw JSON.
    fallback = from_json(text, f"{sql.quoted(key)} string")[key]
    return when(
        is_string, when(octet_length(value) == length(value), value).otherwise(fallback)
    )


def array_length(parsed: Column | str, key: str) -> Column:
    """Return the length of the top-level field `key` if it is an array, else null."""
    return array_size(try_variant_get(parsed, f'$["{key}"]', "array<struct<>>"))


def compact(text: str) -> Column:
    """Minify the JSON object in column `text` and deduplicate its keys, preserving numeric precision."""
    serialized = f"""regexp_replace(to_json({parse_exact_object_sql(text)}), '"{NUMBER_TAG}([^"]++)"', '$1')"""
    return expr(sql.let(charset.unmask_sql("_written"), _written=serialized))


def drop_null_fields(compact_json: Column | str) -> Column:
    """Remove null fields at any depth from compact JSON. Null array elements are kept."""
    return regexp_replace(compact_json, _NULL_MEMBERS, "$1")


def count_fields(valid_json: Column | str) -> Column:
    """Count JSON object keys at any depth by counting colons outside strings."""
    return length(regexp_replace(valid_json, f'(?:{_STRING_PATTERN}|[^":]++)++', ""))


def row_to_json(row: Column) -> Column:
    """Serialize a struct to a compact JSON object that round-trips losslessly.

    Keys follow field order and null fields are omitted. Timestamps are ISO 8601 with microseconds,
    in UTC if timezone-aware. Binary values are base64; NaN and infinities are strings.
    """
    return to_json(row, _WRITE_OPTIONS)


def escape_markup(text: Column) -> Column:
    """Escape JSON for safe embedding in HTML and scripts, using lowercase \\u escapes."""
    # Raw control characters never occur in JSON, so one is a safe placeholder for escaped backslashes.
    escapes = {rf"\u{code:04X}": rf"\u{code:04x}" for code in range(0x20)}
    replacements = [
        ("\\\\", "\x01"),
        *((upper, lower) for upper, lower in escapes.items() if upper != lower),
    ]
    replacements += [
        ("\x01", "\\\\"),
        *((char, rf"\u{ord(char):04x}") for char in _MARKUP_CHARACTERS),
    ]
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
