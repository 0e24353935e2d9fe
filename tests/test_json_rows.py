from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from lakeferry.errors import LoadRefused, refusing
from lakeferry.frames import create_local_df
from lakeferry.functions import oversized_json
from lakeferry.operators.json_rows import (
    document_to_json_line,
    json_to_rows,
    rows_to_json,
)
from lakeferry.sources.documents import scan_documents
from tests.support import plain
from tests.support.compare import assert_rows, collect_rows

FRAGMENTS = [
    '"',
    "\\",
    ",",
    ":",
    "null",
    "{",
    "}",
    "1e5",
    "\n",
    "é",
    "~u0041",
    "~number:",
]
JSON_LIKE_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_LIKE_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_LIKE_TEXT, children, max_size=3),
    max_leaves=8,
)


def test_rows_serialize_to_compact_json_in_column_order(spark):
    df = create_local_df(
        spark, [("a", "1"), ("b", "2"), ("c", None)], "name string, `the.number` string"
    )
    expected = [
        '{"name":"a","the.number":"1"}',
        '{"name":"b","the.number":"2"}',
        '{"name":"c"}',
    ]
    assert_rows(rows_to_json(df), zip(expected))


def test_timestamps_keep_microseconds_and_instants_serialize_as_utc(spark):
    timestamp = dt.datetime(2024, 3, 10, 2, 30, 0, 7)
    df = create_local_df(
        spark,
        [(timestamp, timestamp.replace(tzinfo=dt.UTC))],
        "wall timestamp_ntz, instant timestamp",
    )
    assert collect_rows(rows_to_json(df)) == [
        (
            '{"wall":"2024-03-10T02:30:00.000007","instant":"2024-03-10T02:30:00.000007Z"}',
        )
    ]


def test_parses_json_line_without_schema(spark):
    lines_df = create_local_df(
        spark, [('{"message":"Hello World","age":29}',)], "line_text string"
    )
    assert json_to_rows(lines_df, strict=True).first().row.toPython() == {
        "message": "Hello World",
        "age": 29,
    }


@pytest.mark.parametrize("line", ["", "{cut", "[{}]", "null"])
def test_strict_parsing_reports_invalid_line(spark, line):
    with pytest.raises(LoadRefused) as exc_info, refusing():
        json_to_rows(
            create_local_df(spark, [("{}",), (line,)], "line_text string"), strict=True
        ).count()
    assert str(exc_info.value) == f"not a JSON object: '{line}'"


@settings(
    max_examples=25,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.dictionaries(JSON_LIKE_TEXT, JSON_VALUES, max_size=4),
        min_size=1,
        max_size=12,
    )
)
def test_document_serialization_drops_only_null_fields(spark, documents):
    json_docs = [json.dumps(document, indent=1) for document in documents]
    lines = collect_rows(
        scan_documents(
            create_local_df(spark, list(zip(json_docs)), "doc_json string")
        ).select(document_to_json_line())
    )
    assert [plain.parse_object(line) for (line,) in lines] == [
        plain.drop_null_fields(plain.parse_object(doc)) for doc in json_docs
    ]


@settings(max_examples=1000, deadline=None, derandomize=True, database=None)
@given(
    JSON_VALUES, st.integers(0, 60), st.sampled_from([*',:{}[]" 0-.', "", "NaN", "\\'"])
)
def test_oversized_json_parser_matches_reference_parser(value, position, replacement):
    valid_json = json.dumps({"a": value, "b": [value]})
    for text in (
        valid_json,
        valid_json[:position] + replacement + valid_json[position + 1 :],
    ):
        parsed = oversized_json.parse_object(text)
        assert parsed == plain.parse_object(text)
        assert (
            parsed is None
            or plain.parse_object(oversized_json._serialize(parsed)) == parsed
        )
