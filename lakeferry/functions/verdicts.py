"""Validate a JSON line against a declared schema, using a single expression of built-in functions.

Spark's JSON reader is not strict enough: it ignores unknown keys and required fields, and accepts many
malformed values. Lines that the `plain_lines` fast path cannot validate therefore go through three steps:

1. `_texts`: cast the parsed line to the schema's structure, with every leaf as a string;
2. `_record`: convert each leaf to its declared type, or to null if the value is invalid;
3. collect errors: undeclared keys, missing required fields, and values that step 1 or 2 turned into null.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lakeferry.functions import charset, json_text, plain_lines, sql, values
from lakeferry.schema import LEAF_TYPES, Field, Schema

# In order of precedence: a line with several errors is reported under the first.
ERROR_CODES = ("not_json", "unknown_field", "missing_required", "bad_type")

ERROR_LIST_TYPE = "array<struct<rank: int, field_path: string>>"

_NO_ERRORS = f"CAST(array() AS {ERROR_LIST_TYPE})"
_EXACT_TYPES = {"INTEGER", "NUMERIC", "STRING", "BIGNUMERIC", "TIME", "GEOGRAPHY"}


def verdict(column_name: str, schema: Schema) -> Column:
    """Return a struct of each line's validation errors (`faults`) and typed `record`, valid only if there are none."""
    line = sql.quoted(column_name)
    root = schema.as_record()
    accessor = _FieldAccessor(text="_texts", value="_record")
    string_schema = root.type_sql(dict.fromkeys(LEAF_TYPES, "string"))
    masked_line = f"IF(is_valid_utf8({line}), {charset.mask_sql(line)}, NULL)"
    # In the rare case that the parser may have altered a number, reparse the line with such numbers quoted.
    reparsed = json_text.parse_unbounded_sql(
        f"regexp_replace(_readable, r'{json_text.NEXT_WIDE_NUMBER}', '$1\"$2\"')"
    )
    needs_reparse = f"{_maybe_rounded_sql(root, '_rough')} OR _readable RLIKE r'{json_text.NEGATIVE_ZERO}'"
    errors = f"IF(_texts IS NULL, {_error_sql('not_json', '')}, {_record_errors_sql(root, accessor)})"
    slow_path = sql.let(
        f"named_struct('record', _record, 'faults', {errors})",
        _readable=masked_line,
        _parsed=json_text.parse_unbounded_sql("_readable"),
        _rough=f"try_cast(_parsed AS {string_schema})",
        _texts=f"IF(_rough IS NOT NULL AND ({needs_reparse}), try_cast({reparsed} AS {string_schema}), _rough)",
        _record=_typed_value_sql(root, accessor),
    )
    fast_path = f"named_struct('record', {plain_lines.record_sql('_read', schema)}, 'faults', {_NO_ERRORS})"
    result = f"IF({plain_lines.matches_schema_sql('_read', schema)}, {fast_path}, {slow_path})"
    return expr(sql.let(result, _read=plain_lines.read_sql(line, schema)))


def get_error_code(error: Column) -> Column:
    """Return the `ERROR_CODES` entry for an element of the `faults` array produced by `verdict`."""
    return F.get(lit(list(ERROR_CODES)), error["rank"])


@dataclass(frozen=True)
class _FieldAccessor:
    """The SQL expressions that access one field at each validation step."""

    text: str
    value: str
    variant: str = "_parsed"
    path: str = "$"
    indexes: tuple[str, ...] = ()
    names: tuple[str, ...] = ()

    def child(self, field: Field) -> _FieldAccessor:
        return replace(
            self,
            text=f"{self.text}.`{field.name}`",
            value=f"{self.value}.`{field.name}`",
            path=f"{self.path}.{field.name}",
            names=(*self.names, field.name),
        )

    def get(self, data_type: str) -> str:
        path = (
            f"format_string('{self.path}', {', '.join(self.indexes)})"
            if self.indexes
            else f"'{self.path}'"
        )
        return f"try_variant_get({self.variant}, {path}, '{data_type}')"

    @property
    def kind(self) -> str:
        return f"schema_of_variant({self.get('variant')})"

    @property
    def lambda_names(self) -> tuple[str, str]:
        return f"_item{len(self.names)}", f"_index{len(self.names)}"


def _maybe_rounded_sql(field: Field, text: str, depth: int = 0) -> str:
    if field.is_repeated:
        return f"exists({text}, _item{depth} -> {_maybe_rounded_sql(field.element, f'_item{depth}', depth + 1)})"
    if field.is_record:
        children = [
            child
            for child in field.fields
            if child.is_record or child.type in _EXACT_TYPES
        ]
        return (
            " OR ".join(
                _maybe_rounded_sql(child, f"{text}.`{child.name}`", depth)
                for child in children
            )
            or "false"
        )
    return f"{text} RLIKE r'{values.MAYBE_ROUNDED}'"


def _typed_value_sql(field: Field, accessor: _FieldAccessor) -> str:
    if field.is_repeated:
        item, index = accessor.lambda_names
        element = replace(
            accessor,
            text=item,
            path=f"{accessor.path}[%d]",
            indexes=(*accessor.indexes, index),
        )
        elements = f"IF({accessor.text} IS NULL, array(), {accessor.text})"
        return f"transform({elements}, ({item}, {index}) -> {_typed_value_sql(field.element, element)})"
    if field.is_record:
        members = ", ".join(
            f"'{child.name}', {_typed_value_sql(child, accessor.child(child))}"
            for child in field.fields
        )
        return f"IF({accessor.text} IS NULL, NULL, named_struct({members}))"
    return values.cast_value_sql(field.type, accessor.text, accessor.kind)


def _error_sql(error_code: str, field_path: str) -> str:
    return f"array(named_struct('rank', {ERROR_CODES.index(error_code)}, 'field_path', '{field_path}'))"


def _record_errors_sql(record: Field, accessor: _FieldAccessor) -> str:
    declared = ", ".join(f"'{child.name}'" for child in record.fields)
    prefix = "".join(f"{name}." for name in accessor.names)
    field_path = f"'{prefix}' || {charset.unmask_sql('_key')}"
    unknown = (
        f"transform(array_except(map_keys({accessor.get('map<string, struct<>>')}), array({declared})),"
        f" _key -> named_struct('rank', {ERROR_CODES.index('unknown_field')}, 'field_path', {field_path}))"
    )
    return f"concat({unknown}, {', '.join(_field_errors_sql(child, accessor.child(child)) for child in record.fields)})"


def _field_errors_sql(field: Field, accessor: _FieldAccessor) -> str:
    field_path = ".".join(accessor.names)
    type_error = _error_sql("bad_type", field_path)
    missing = (
        _error_sql("missing_required", field_path) if field.is_required else _NO_ERRORS
    )
    if not (field.is_repeated or field.is_record):
        return f"IF({accessor.value} IS NOT NULL, {_NO_ERRORS}, IF({accessor.text} IS NULL, {missing}, {type_error}))"
    nested = (
        _array_errors_sql(field, accessor, type_error)
        if field.is_repeated
        else _record_errors_sql(field, accessor)
    )
    # Missing values and values with the wrong structure are both null in `_texts`; the variant type tells them apart.
    return f"CASE WHEN {accessor.text} IS NOT NULL THEN {nested} WHEN {accessor.kind} <> 'VOID' THEN {type_error} ELSE {missing} END"


def _array_errors_sql(field: Field, accessor: _FieldAccessor, type_error: str) -> str:
    null_errors = f"IF(exists({accessor.value}, _element -> _element IS NULL), {type_error}, {_NO_ERRORS})"
    if not field.is_record:
        return null_errors
    item, index = accessor.lambda_names
    element = _FieldAccessor(
        f"{accessor.text}[{index}]",
        f"{accessor.value}[{index}]",
        variant=item,
        names=accessor.names,
    )
    nested = f"IF({element.text} IS NULL, {_NO_ERRORS}, {_record_errors_sql(field, element)})"
    return f"concat({null_errors}, flatten(transform({accessor.get('array<variant>')}, ({item}, {index}) -> {nested})))"
