"""A catalog of the fields declared in schema files."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    expr,
    flatten,
    inline,
    lit,
    lower,
    regexp_substr,
    schema_of_variant,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    upper,
    when,
)

from lakeferry.frames import with_columns_no_pushdown
from lakeferry.functions.json_text import parse_object
from lakeferry.schema import (
    FIELD_LIST_KEY,
    FIELD_NAME,
    LEAF_TYPES,
    MAX_NESTED_RECORDS,
    MODES,
    TYPE_ALIASES,
)
from lakeferry.session import configure_session

_FIELD_COLUMNS = "field_path: string, is_valid: boolean, depth: int, field_no: int, field_type: string, field_mode: string"
_FIELDS_TYPE = f"array<struct<{_FIELD_COLUMNS}, children: array<variant>>>"


def catalog_fields(schema_files: DataFrame) -> DataFrame:
    """Return one row per field, at any depth, of each `schema_json`, or one row with an empty path if it is invalid.

    Applies the same validation rules as `Schema.parse`, one nesting level at a time.
    """
    configure_session(schema_files.sparkSession)
    declared_fields = try_variant_get(
        parse_object("schema_json"), f'$["{FIELD_LIST_KEY}"]', "array<variant>"
    )

    def add_level(fields: Column, depth: Column) -> Column:
        records = F.filter(
            fields,
            lambda field: (field["depth"] == depth - 1)
            & (field["field_type"] == "RECORD"),
        )
        nested_fields = transform(
            records,
            lambda record: _parse_fields(
                record["children"], record["field_path"], depth
            ),
        )
        return concat(fields, flatten(nested_fields))

    root_fields = _parse_fields(declared_fields, lit(None), lit(0))
    depths = sequence(lit(1), lit(MAX_NESTED_RECORDS))
    parsed_df = with_columns_no_pushdown(
        schema_files, fields=aggregate(depths, root_fields, add_level)
    )
    distinct_paths = array_distinct(
        transform("fields.field_path", lambda path: lower(path))
    )
    is_valid = array_min("fields.is_valid") & (size(distinct_paths) == size("fields"))
    invalid_marker = expr(
        f"CAST(array(struct('', false, NULL, NULL, NULL, NULL, NULL)) AS {_FIELDS_TYPE})"
    )
    return parsed_df.select(
        "schema_path", inline(when(is_valid, col("fields")).otherwise(invalid_marker))
    ).drop("children")


def _parse_fields(entries: Column, parent_path: Column, depth: Column) -> Column:
    """Parse an array of field definitions. A null or empty array yields a single invalid field."""
    aliases = create_map(*map(lit, chain.from_iterable(TYPE_ALIASES.items())))

    def parse_field(entry: Column, index: Column) -> Column:
        name = _get_identifier_attribute(entry, "name")
        declared_type = upper(_get_identifier_attribute(entry, "type"))
        field_type = coalesce(try_element_at(aliases, declared_type), declared_type)
        has_mode = try_variant_get(entry, "$.mode", "variant").isNotNull()
        mode = when(
            has_mode, upper(_get_identifier_attribute(entry, "mode"))
        ).otherwise("NULLABLE")
        is_supported_type = field_type.isin(*LEAF_TYPES) | (
            (field_type == "RECORD") & (depth < MAX_NESTED_RECORDS)
        )
        is_valid = coalesce(
            name.isNotNull() & is_supported_type & mode.isin(*MODES), lit(False)
        )
        children = try_variant_get(entry, "$.fields", "array<variant>")
        return struct(
            concat_ws(".", parent_path, name),
            is_valid,
            depth,
            index + 1,
            field_type,
            mode,
            children,
        )

    padded_entries = when(size(entries) > 0, entries).otherwise(
        array(lit(None).cast("variant"))
    )
    return transform(padded_entries, parse_field).cast(_FIELDS_TYPE)


def _get_identifier_attribute(entry: Column, key: str) -> Column:
    """Return the attribute `key` if it is a valid identifier string, otherwise null."""
    value = try_variant_get(entry, f"$.{key}", "variant")
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return regexp_substr(text, lit(rf"^{FIELD_NAME}\z"))
