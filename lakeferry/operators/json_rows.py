"""Serialize rows and documents to JSON lines, and parse JSON lines without a schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    from_json,
    get,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    struct,
    substr,
    when,
)

from lakeferry.errors import require
from lakeferry.frames import column_named, with_columns_no_pushdown
from lakeferry.functions import json_text, oversized_json
from lakeferry.session import configure_session

_FIELDS_KEY = ',"fields":'


@dataclass(frozen=True)
class JsonObject:
    """Accessors for a JSON object of any size in the column `text`. Call `parse` before selecting them."""

    text: str
    variant: str

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse the object into the VARIANT column `variant`, or into `oversized` if it exceeds Spark's limits."""
        configure_session(df.sparkSession)
        parsed = oversized_json.null_if_masking_overflows(
            json_text.parse_object(self.text), self.text
        )
        oversized_text = oversized_json.text_if_oversized(
            col(self.variant), col(self.text)
        )
        return with_columns_no_pushdown(
            with_columns_no_pushdown(df, **{self.variant: parsed}),
            oversized=oversized_json.describe(oversized_text),
        )

    def is_object(self) -> Column:
        return col(self.variant).isNotNull() | col("oversized").isNotNull()

    def compact(self) -> Column:
        """Return the object on one line, without whitespace or duplicate keys, preserving numeric precision."""
        return self._either(json_text.compact(self.text), col("oversized.compact"))

    def keys(self) -> Column:
        """Return the distinct top-level keys in code point order."""
        return self._either(
            json_text.object_keys(self.text), col("oversized.members.key")
        )

    def member_kinds(self) -> Column:
        """Return each top-level `key` and the `kind` of its value, in code point order."""
        oversized_kinds = expr(
            "transform(oversized.members, member -> struct(member.key, member.kind))"
        )
        return self._either(
            json_text.member_kinds(self.variant, self.text), oversized_kinds
        )

    def string(self, key: str) -> Column:
        """Return the top-level field `key` if it is a string, otherwise null."""
        return self._either(
            json_text.get_string_field(self.variant, self.text, key),
            self._member(key)["text"],
        ).alias(key)

    def array_length(self, key: str) -> Column:
        """Return the length of the top-level field `key` if it is an array, otherwise null."""
        return self._either(
            json_text.array_length(self.variant, key), self._member(key)["length"]
        )

    def _either(self, variant_value: Column, oversized_value: Column) -> Column:
        return when(col(self.variant).isNotNull(), variant_value).otherwise(
            oversized_value
        )

    @staticmethod
    def _member(key: str) -> Column:
        return get(
            F.filter("oversized.members", lambda member: member["key"] == key), 0
        )


LINE = JsonObject("line_text", "row")
DOCUMENT = JsonObject("doc_json", "fields")


def rows_to_json(
    df: DataFrame, *, keep: Sequence[str] = (), escape_markup: bool = False
) -> DataFrame:
    """Return the columns in `keep`, followed by `line_text`, the entire row serialized as a JSON object.

    With `escape_markup`, HTML special characters are escaped. The parsed values are the same
    either way.
    """
    line = json_text.row_to_json(struct(*map(column_named, df.columns)))
    return df.select(
        *keep,
        (json_text.escape_markup(line) if escape_markup else line).alias("line_text"),
    )


def document_to_json_line() -> Column:
    """Serialize a scanned document's fields as one JSON line, omitting its id and null fields at any depth."""
    return json_text.drop_null_fields(DOCUMENT.compact()).alias("line_text")


def wrap_in_envelope(fields_json: Column, *header_columns: str) -> Column:
    """Build a JSON line from `header_columns` and a nested `fields` object. Nesting prevents key collisions."""
    prefix = regexp_replace(
        json_text.row_to_json(struct(*header_columns)), r"\}\z", _FIELDS_KEY
    )
    return concat(prefix, fields_json, lit("}")).alias("line_text")


def unwrap_envelopes(lines: DataFrame, header_schema: str) -> DataFrame:
    """Invert `wrap_in_envelope`: replace `line_text` with the columns of `header_schema` and `doc_json`."""
    # Quotes inside strings are escaped, so the first match is the end of the header.
    line = col("line_text")
    header_end = instr("line_text", _FIELDS_KEY)
    header_json = concat(left(line, header_end - 1), lit("}"))
    fields_json = substr(
        line,
        header_end + len(_FIELDS_KEY),
        length(line) - header_end - len(_FIELDS_KEY),
    )
    unwrapped = lines.withColumns(
        {
            "_header": from_json(header_json, header_schema, {"mode": "FAILFAST"}),
            "doc_json": fields_json,
        }
    )
    return unwrapped.select("_header.*", "*").drop("_header", "line_text")


def json_to_rows(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse `line_text` with `LINE`, adding the VARIANT column `row`, which is null unless the line is a JSON object.

    With `strict`, a line that is not a JSON object fails any action, with the line included in the error message.
    """
    parsed = LINE.parse(lines)
    if not strict:
        return parsed
    return require(
        parsed, LINE.is_object(), format_string("not a JSON object: '%s'", "line_text")
    )
