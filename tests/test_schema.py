from __future__ import annotations

import json

import pytest
from pyspark.sql.types import StructType

from lakeferry.errors import InvalidSchemaError
from lakeferry.frames import create_local_df
from lakeferry.reports.schemas import catalog_fields
from lakeferry.schema import FIELD_LIST_KEY, Field, Schema
from tests.support.compare import assert_rows, get_physical_plan

LEAF_FIELD = {"name": "a", "type": "STRING"}


def parse(*fields: object) -> Schema:
    return Schema.parse(json.dumps({FIELD_LIST_KEY: fields}))


def make_nested_field(depth: int) -> dict:
    return (
        {"name": "r", "type": "RECORD", "fields": [make_nested_field(depth - 1)]}
        if depth
        else LEAF_FIELD
    )


def test_parse_normalizes_types_and_modes_and_defaults_record_mode():
    schema = parse(
        {"name": "Id", "type": "int64", "mode": "Required", "description": "ignored"},
        {"name": "buyer", "type": "struct", "fields": [LEAF_FIELD]},
    )
    assert schema.fields == (
        Field("Id", "INTEGER", "REQUIRED"),
        Field("buyer", "RECORD", fields=(Field("a", "STRING"),)),
    )
    assert Schema.parse(schema.to_json()) == schema == Schema.of(schema.struct_type())


def test_record_nesting_is_limited_to_15_levels():
    assert max(map(len, parse(make_nested_field(15)).chains())) == 16
    with pytest.raises(InvalidSchemaError, match="limit of 15"):
        parse(make_nested_field(16))


@pytest.mark.parametrize(
    "fields",
    [
        [],
        ["a"],
        [{"type": "STRING"}],
        [{"name": "a"}],
        [LEAF_FIELD | {"name": "a.b"}],
        [LEAF_FIELD | {"name": "a\n"}],
        [LEAF_FIELD | {"type": "VARCHAR"}],
        [LEAF_FIELD | {"type": ["STRING"]}],
        [LEAF_FIELD | {"mode": "OPTIONAL"}],
        [LEAF_FIELD | {"mode": None}],
        [LEAF_FIELD | {"name": True}],
        [make_nested_field(16)],
        [LEAF_FIELD | {"type": "RECORD"}],
        [LEAF_FIELD, LEAF_FIELD | {"name": "A"}],
    ],
)
def test_parser_and_catalog_reject_invalid_fields(spark, fields):
    with pytest.raises(InvalidSchemaError):
        parse(*fields)
    schemas_df = create_local_df(
        spark,
        [("s", json.dumps({FIELD_LIST_KEY: fields}))],
        "schema_path string, schema_json string",
    )
    assert_rows(catalog_fields(schemas_df), [("s", "", False, None, None, None, None)])
    assert "Python" not in get_physical_plan(catalog_fields(schemas_df))


@pytest.mark.parametrize(
    "text", ["", "[]", "{", '{"message": "no field list", "age": 41}']
)
def test_parse_rejects_non_schema_files(text):
    with pytest.raises(InvalidSchemaError):
        Schema.parse(text)


def test_only_backward_compatible_changes_are_allowed():
    required = LEAF_FIELD | {"mode": "REQUIRED"}
    record = {"name": "r", "type": "RECORD"}
    existing = parse(required, make_nested_field(1))
    assert (
        parse(
            record | {"fields": [LEAF_FIELD, LEAF_FIELD | {"name": "b"}]}, LEAF_FIELD
        ).conflicts_with(existing)
        == []
    )
    assert (
        parse(
            LEAF_FIELD,
            make_nested_field(1),
            record | {"name": "new", "fields": [required]},
        ).conflicts_with(existing)
        == []
    )
    assert parse(LEAF_FIELD).conflicts_with(existing) == [
        "r is dropped",
        "r.a is dropped",
    ]
    assert parse(LEAF_FIELD | {"type": "DATE"}, make_nested_field(1)).conflicts_with(
        existing
    ) == ["a changes its type"]
    assert parse(
        LEAF_FIELD | {"mode": "REPEATED"}, make_nested_field(1)
    ).conflicts_with(existing) == ["a changes its type"]
    assert parse(LEAF_FIELD, record | {"fields": [required]}).conflicts_with(
        existing
    ) == ["r.a becomes required"]


def test_spark_types_map_to_schema_types_losslessly(spark):
    schema = Schema.of(
        StructType.fromDDL(
            "a tinyint, b float, c decimal(12, 4), d decimal(38, 20), e array<date>"
        )
    )
    assert [field.type for field in schema.fields] == [
        "INTEGER",
        "FLOAT",
        "NUMERIC",
        "BIGNUMERIC",
        "DATE",
    ]
    with pytest.raises(InvalidSchemaError, match="cannot be declared"):
        Schema.of(StructType.fromDDL("a map<string, int>"))
