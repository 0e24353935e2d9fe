"""Tests for type conversion and schema validation of JSON lines. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from lakeferry.errors import LoadRefused, refusing
from lakeferry.frames import create_local_df
from lakeferry.functions import plain_lines
from lakeferry.functions.verdicts import ERROR_CODES
from lakeferry.operators.declared import (
    validate_lines_by_table,
    validate_lines,
    parse_typed_rows,
)
from lakeferry.operators.json_rows import rows_to_json
from lakeferry.schema import LEAF_TYPES, MODES, Field, Schema
from tests.support import plain
from tests.support.compare import assert_rows, get_physical_plan, collect_rows
from tests.support.odd_tables import INVOICE_VALUES

# Includes the column and variable names the expressions use internally, to catch name collisions.
FIELD_NAMES = [
    "a",
    "B",
    "line_text",
    "fault",
    "record",
    "_record",
    "_read",
    "_item1",
    "_key",
    "select",
    "null",
]
JSON_LITERALS = sorted(
    {value for values in INVOICE_VALUES.values() for value in values}
)
VALID_LITERALS_BY_TYPE = {
    "BYTES": ['"QUJD"', '"QQ=="', '""'],
    "INTEGER": ["7", '"-12"', "8999999999999999999"],
    "FLOAT": ["0.25", '"1e-3"', "3"],
    "NUMERIC": ["1.0000000005", '"2.5"', "12e3"],
    "BOOLEAN": ["false", '"TRUE"'],
    "TIMESTAMP": ['"2024-11-03 01:30:00"', '"0001-01-02T00:00:00.000001+05:30"'],
    "DATETIME": ['"2024-03-10T02:30:00.5"', '"9999-12-31 23:59:59"'],
    "DATE": ['"2024-02-29"', '"0001-01-01"'],
}
VALUE_STRATEGIES = {
    "BYTES": st.binary(max_size=90),
    "INTEGER": st.integers(-(2**63), 2**63 - 1),
    "FLOAT": st.floats(),
    "NUMERIC": st.integers(-(10**38) + 1, 10**38 - 1).map(
        lambda unscaled: Decimal(f"{unscaled}e-9")
    ),
    "BOOLEAN": st.booleans(),
    "TIMESTAMP": st.datetimes(timezones=st.just(dt.UTC)),
    "DATETIME": st.datetimes(),
    "DATE": st.dates(),
}


def lines_of(spark, *lines: str):
    return create_local_df(spark, [(line,) for line in lines], "line_text string")


def generate_random_fields(rng: random.Random, depth: int = 0) -> tuple[Field, ...]:
    def generate_field(name: str) -> Field:
        if depth < 3 and rng.random() < 0.3:
            return Field(
                name,
                "RECORD",
                rng.choice(MODES),
                generate_random_fields(rng, depth + 1),
            )
        return Field(name, rng.choice(list(LEAF_TYPES)), rng.choice(MODES))

    return tuple(map(generate_field, rng.sample(FIELD_NAMES, rng.randint(1, 5))))


def generate_random_json(rng: random.Random, field: Field) -> str:
    """Generate a JSON value that is usually valid for `field` and occasionally arbitrary."""
    padding = rng.choice(["", "", "", "", " ", "\t"] if rng.random() < 0.2 else [""])
    if rng.random() < 0.04:
        return rng.choice(["null", "[]", "{}", '"x"', "5", "[null]"])
    if field.is_repeated:
        return f"[{padding}{f',{padding}'.join(generate_random_json(rng, field.element) for _ in range(rng.randint(0, 2)))}]"
    if not field.is_record:
        return rng.choice(
            VALID_LITERALS_BY_TYPE.get(field.type, ['"a"', '"{\\"b\\": [1]}"', '""'])
        )
    children = [child for child in field.fields if rng.random() < 0.93]
    children += (
        [rng.choice([*field.fields, Field("extra", "STRING")])]
        if rng.random() < 0.1
        else []
    )
    rng.shuffle(children)
    return (
        "{"
        + ",".join(
            f'{padding}"{child.name}"{padding}:{padding}{generate_random_json(rng, child)}'
            for child in children
        )
        + "}"
    )


def assert_validation_matches_brute_force(
    spark, schema: Schema, lines: list[str]
) -> None:
    fields = plain.parse_schema(schema.to_json())
    expected = [
        (result.text, result.fault, result.record)
        for result in (plain.validate_line(line, fields) for line in lines)
    ]
    assert_rows(validate_lines(lines_of(spark, *lines), schema), expected)


@pytest.mark.parametrize("declared_type", VALID_LITERALS_BY_TYPE)
def test_validates_literals_as_scalars_and_array_elements(spark, declared_type):
    nested_field = Field(
        "r", "RECORD", "REPEATED", (Field("v", declared_type, "REPEATED"),)
    )
    literals = [
        *JSON_LITERALS,
        "TRUE",
        "01",
        "-",
        "9e99",
        '"9e99"',
        "9" * 19,
        f'"{"8" * 19}"',
    ]
    lines = [
        line
        for value in literals
        for line in (f'{{"v":{value}}}', f'{{"r":[{{}},{{"v":[{value}]}}]}}')
    ]
    assert_validation_matches_brute_force(
        spark, Schema((Field("v", declared_type), nested_field)), lines
    )


@pytest.mark.parametrize("seed", range(12))
def test_validates_random_lines_against_random_schemas(spark, seed):
    rng = random.Random(seed)
    schema = Schema(generate_random_fields(rng))
    lines = [generate_random_json(rng, schema.as_record()) for _ in range(200)]
    positions = [rng.randrange(len(line)) for line in lines]
    corrupted = [
        line[:pos] + rng.choice(["", ",", '"', "}", " "]) + line[pos + 1 :]
        for line, pos in zip(lines, positions)
    ]
    assert_validation_matches_brute_force(spark, schema, lines + corrupted)


def test_multi_table_validation_reports_all_errors(spark):
    rng = random.Random(1)
    schemas = {f"t{n}": Schema(generate_random_fields(rng, depth=2)) for n in range(70)}
    lines = [
        (table, generate_random_json(rng, schema.as_record()))
        for table, schema in schemas.items()
        for _ in range(15)
    ]
    lines_df = create_local_df(
        spark,
        [*lines, ("other", "{}"), (None, "{}")],
        "table_name string, line_text string",
    )
    validated_rows = collect_rows(
        validate_lines_by_table(lines_df, lines_df.table_name, schemas)
    )
    assert_rows(
        [row[:1] for row in validated_rows if row[2] is None], [("other",), (None,)]
    )
    actual = [
        (
            table,
            text,
            sorted(
                {(ERROR_CODES[error["rank"]], error["field_path"]) for error in errors}
            ),
        )
        for table, text, errors, _ in validated_rows
        if errors is not None
    ]
    fields = {
        table: plain.parse_schema(schema.to_json()) for table, schema in schemas.items()
    }
    assert_rows(
        actual,
        [
            (table, text, sorted(plain.validate_line(text, fields[table]).faults))
            for table, text in lines
        ],
    )


def values_of(field: Field) -> st.SearchStrategy:
    strategy = VALUE_STRATEGIES.get(field.type, st.text())
    if field.is_record:
        strategy = st.fixed_dictionaries(
            {child.name: values_of(child) for child in field.fields}
        )
    return (
        st.lists(strategy, max_size=2)
        if field.is_repeated
        else strategy if field.is_required else st.none() | strategy
    )


@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(seed=st.integers(0, 1000), data=st.data())
def test_rows_round_trip_through_json(spark, seed, data):
    schema = Schema(generate_random_fields(random.Random(seed), depth=1))
    rows = data.draw(
        st.lists(st.tuples(*map(values_of, schema.fields)), min_size=1, max_size=8)
    )
    assert_rows(
        parse_typed_rows(
            rows_to_json(create_local_df(spark, rows, schema.struct_type())), schema
        ),
        rows,
    )


def test_validates_repeated_records_nested_15_levels_deep(spark):
    field = Field("leaf", "INTEGER", "REQUIRED")
    for _ in range(15):
        field = Field("r", "RECORD", "REPEATED", (field,))
    lines = [
        '{"r":[' * 15 + leaf + "]}" * 15
        for leaf in ('{"leaf":1}', '{"leaf":1e2}', '{"leaf":1.5}', "{}", '{"x":1}')
    ]
    assert_validation_matches_brute_force(spark, Schema((field,)), lines)


def test_validates_against_schema_with_1000_fields(spark):
    schema = Schema(tuple(Field(f"f{n}", "INTEGER", "REQUIRED") for n in range(1000)))
    record = dict(zip(schema.names, range(1000)))
    lines = [
        json.dumps(record | override)
        for override in ({}, {"f999": 2.0}, {"f500": None}, {"f0": "x"})
    ]
    assert_validation_matches_brute_force(spark, schema, lines)


def test_validates_large_arrays_and_strings(spark):
    schema = Schema((Field("text", "STRING"), Field("numbers", "NUMERIC", "REPEATED")))
    lines = [
        json.dumps({"text": 'a"\n' * 200_000, "numbers": [1.5] * 50_000}),
        json.dumps({"numbers": [1e-100] * 20_000}),
    ]
    assert_validation_matches_brute_force(spark, schema, lines)


def test_fast_and_fallback_paths_agree_on_escapes_zeros_and_markers(spark):
    leaf_fields = (Field("s", "STRING"), Field("f", "FLOAT"), Field("i", "INTEGER"))
    schema = Schema((*leaf_fields, Field("r", "RECORD", "REPEATED", leaf_fields)))
    strings = [
        *(f"a\\{chr(code)}b" for code in range(128)),
        "~u0041",
        "\\u007eu0041",
        "~\\u00750041é",
        "~number:1e5",
    ]
    members = [
        *(f'"s":"{text}"' for text in strings),
        *(f'"{key}":{zero}' for key in "fi" for zero in ("-0.0", "0.0")),
    ]
    # A tab forces the line off the fast path.
    objects = [f"{{{padding}{member}}}" for member in members for padding in ("", "\t")]
    assert_validation_matches_brute_force(
        spark, schema, [*objects, *(f'{{"r":[{text}]}}' for text in objects)]
    )
    zeros = [
        f'{{{padding}"f":{zero}}}'
        for padding in ("", "\t")
        for zero in ("-0.0", "-0", "-0e0", '"-0.0"')
    ]
    assert {
        repr(row.f)
        for row in parse_typed_rows(lines_of(spark, *zeros), schema).collect()
    } == {"-0.0"}


def test_validates_strings_and_numbers_exceeding_default_parser_limits(spark):
    members = [
        f'"s":"{"x" * 20_000_001}"',
        f'"f":0.{"3" * 1200}',
        f'"f":0.{"3" * 1200}.',
        f"'s':'{'x' * 1200}'",
    ]
    lines = [f"{{{padding}{member}}}" for member in members for padding in ("", "\t")]
    assert_validation_matches_brute_force(
        spark, Schema.flat(s="STRING", f="FLOAT"), lines
    )


def test_invalid_utf8_is_reported_as_not_json(spark):
    lines_df = create_local_df(spark, [(b'{"a":"\xff"}',)], "raw binary").selectExpr(
        "string(raw) AS line_text"
    )
    assert (
        validate_lines(lines_df, Schema.flat(a="STRING")).select("fault").first().fault
        == "not_json"
    )


def test_typical_lines_use_fast_path(spark):
    schema = Schema(
        (
            Field("id", "INTEGER", "REQUIRED"),
            Field("tags", "STRING", "REPEATED"),
            Field("day", "DATE"),
        )
    )
    lines_df = lines_of(
        spark,
        '{"id":1}',
        '{ "day": "2024-03-07", "tags": ["a", "\\""], "id": "2" }',
        '{"id":3,"day":null}',
    )
    parsed_df = lines_df.selectExpr(
        f"{plain_lines.read_sql('line_text', schema)} AS read"
    )
    assert parsed_df.filter(plain_lines.matches_schema_sql("read", schema)).count() == 3


@pytest.mark.parametrize(
    "line", ["", "null", '[{"id":1}]', '{"id":1.5}', '{"id":1,"x":null}']
)
def test_strict_parsing_reports_invalid_line_even_if_all_columns_are_pruned(
    spark, line
):
    with pytest.raises(LoadRefused) as exc_info, refusing():
        parse_typed_rows(
            lines_of(spark, '{"id":1}', line), Schema.flat(id="INTEGER")
        ).count()
    assert str(exc_info.value).endswith(f"'{line}'")


def test_filters_do_not_duplicate_json_parsing(spark):
    typed_df = parse_typed_rows(
        spark.range(9).selectExpr("string(id) AS line_text"),
        Schema.flat(a="INTEGER", b="DATE"),
    )
    plan = get_physical_plan(typed_df.filter("a > 1 AND a < 5 AND b IS NOT NULL"))
    assert plan.count("from_json") == get_physical_plan(typed_df).count("from_json") > 0
    assert "Exchange" not in plan and "Python" not in plan
