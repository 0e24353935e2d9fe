"""Pure-Python reference implementation of the JSON, schema and naming rules, independent of the library."""

from __future__ import annotations

import base64
import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

ERROR_CODES = ["not_json", "unknown_field", "missing_required", "bad_type"]
TEXT_TYPES = {"STRING", "TIME", "GEOGRAPHY", "BIGNUMERIC"}
NON_TEXT_TYPES = {
    "INTEGER",
    "FLOAT",
    "NUMERIC",
    "BOOLEAN",
    "BYTES",
    "DATE",
    "DATETIME",
    "TIMESTAMP",
    "RECORD",
}
NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?"
DATETIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)


def parse_object(text: str) -> dict | None:
    """Parse a JSON object with all numbers as exact decimals. Return None if the text is not a JSON object."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
    )
    try:
        value, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind_of(value: object) -> str:
    json_types = {
        str: "string",
        Decimal: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    return json_types[type(value)]


def get_string(document: dict | None, key: str) -> str | None:
    value = (document or {}).get(key)
    return value if isinstance(value, str) else None


def drop_null_fields(value: object) -> object:
    if isinstance(value, dict):
        return {
            key: drop_null_fields(child)
            for key, child in value.items()
            if child is not None
        }
    return (
        [drop_null_fields(child) for child in value]
        if isinstance(value, list)
        else value
    )


def is_whole(value: object) -> bool:
    return (
        isinstance(value, Decimal)
        and -(2**63) <= value < 2**63
        and value == value.to_integral_value()
    )


def parse_schema(text: str) -> list[SimpleNamespace] | None:
    aliases = {
        "INT64": "INTEGER",
        "FLOAT64": "FLOAT",
        "BOOL": "BOOLEAN",
        "STRUCT": "RECORD",
    }

    def parse_fields(entries: list, depth: int) -> list[SimpleNamespace]:
        assert isinstance(entries, list) and entries and depth <= 15
        assert len({entry["name"].lower() for entry in entries}) == len(entries)
        fields = []
        for entry in entries:
            field_type = aliases.get(entry["type"].upper(), entry["type"].upper())
            mode = entry.get("mode", "NULLABLE").upper()
            assert re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", entry["name"])
            assert field_type in TEXT_TYPES | NON_TEXT_TYPES and mode in (
                "NULLABLE",
                "REQUIRED",
                "REPEATED",
            )
            children = (
                parse_fields(entry["fields"], depth + 1)
                if field_type == "RECORD"
                else []
            )
            fields.append(
                SimpleNamespace(
                    name=entry["name"], type=field_type, mode=mode, fields=children
                )
            )
        return fields

    try:
        return parse_fields(parse_object(text)["BigQuery Schema"], 0)
    except (AssertionError, AttributeError, KeyError, TypeError):
        return None


def convert_value(value: object, field_type: str) -> object:
    """Cast a non-null JSON value to `field_type`. Return None if it cannot be cast."""
    text = value if isinstance(value, str) else None

    def matches(pattern: str) -> bool:
        return text is not None and re.fullmatch(pattern, text, re.ASCII) is not None

    number = (
        value
        if isinstance(value, Decimal)
        else Decimal(text) if matches(NUMBER_PATTERN) else None
    )
    try:
        if field_type in TEXT_TYPES and not isinstance(value, (dict, list)):
            return text if text is not None else str(value).lower()
        if field_type == "INTEGER" and is_whole(
            Decimal(text) if matches("-?[0-9]+") else value
        ):
            return int(value)
        if field_type == "FLOAT" and (number is not None or matches("NaN|-?Infinity")):
            return float(value)
        if field_type == "NUMERIC" and number is not None:
            return number.quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38))
        if field_type == "BOOLEAN" and (
            isinstance(value, bool) or matches("(?i)true|false")
        ):
            return str(value).lower() == "true"
        if field_type == "BYTES" and matches(
            "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
        ):
            return base64.b64decode(text)
        if field_type == "DATE" and matches("[0-9]{4}-[0-9]{2}-[0-9]{2}"):
            return dt.date.fromisoformat(text)
        if field_type == "DATETIME" and matches(DATETIME_PATTERN):
            return dt.datetime.fromisoformat(text)
        if field_type == "TIMESTAMP" and matches(
            DATETIME_PATTERN + "(Z|[-+][0-9]{2}:[0-5][0-9])?"
        ):
            timestamp = dt.datetime.fromisoformat(text)
            return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)
    except (ValueError, ArithmeticError):
        return None
    return None


def validate_line(line: str, fields: list[SimpleNamespace]) -> SimpleNamespace:
    """Validate a JSON line against the schema fields.

    The result holds all errors as (error code, field path) pairs in `faults`, the highest-priority
    error code in `fault`, and the typed `record` if the line is valid.
    """
    errors = set()

    def validate_value(value: object, field: SimpleNamespace, path: str) -> object:
        if field.type == "RECORD" and isinstance(value, dict):
            return validate_record(value, field.fields, f"{path}.")
        typed_value = None if value is None else convert_value(value, field.type)
        if typed_value is None:
            errors.add(("bad_type", path))
        return typed_value

    def validate_record(
        document: dict, schema: list[SimpleNamespace], prefix: str
    ) -> dict:
        errors.update(
            ("unknown_field", prefix + key)
            for key in document.keys() - {field.name for field in schema}
        )
        record = {}
        for field in schema:
            value, path = document.get(field.name), prefix + field.name
            record[field.name] = [] if field.mode == "REPEATED" else None
            if value is None:
                errors.update(
                    [("missing_required", path)] if field.mode == "REQUIRED" else []
                )
            elif field.mode != "REPEATED":
                record[field.name] = validate_value(value, field, path)
            elif isinstance(value, list):
                record[field.name] = [
                    validate_value(element, field, path) for element in value
                ]
            else:
                errors.add(("bad_type", path))
        return record

    document = parse_object(line)
    record = (
        errors.add(("not_json", ""))
        if document is None
        else validate_record(document, fields, "")
    )
    error_code = min((code for code, _ in errors), key=ERROR_CODES.index, default=None)
    return SimpleNamespace(
        faults=errors, fault=error_code, record=None if errors else record, text=line
    )


def chains(fields: list[SimpleNamespace]) -> list[list[SimpleNamespace]]:
    return [
        path
        for field in fields
        for path in ([field], *([field, *subpath] for subpath in chains(field.fields)))
    ]


def get_table_name(name: str) -> str:
    return re.split(r"[/\\]", name)[-1].removesuffix(".json")


def is_data_file(bucket: str | None, name: str | None) -> bool:
    return bucket == "landing" and "/data/" in name and name.endswith(".json")


def is_safe(name: str) -> bool:
    return re.fullmatch(
        "[A-Za-z][A-Za-z0-9_]*", get_table_name(name)
    ) is not None and ".." not in name.split("/")


@cache
def read(data_dir: str, table: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


@cache
def schemas(data_dir: str) -> dict[str, list[SimpleNamespace] | None]:
    return {
        row.schema_path: parse_schema(row.schema_json)
        for row in read(data_dir, "schema_files")
    }


@cache
def files(data_dir: str) -> list[SimpleNamespace]:
    """Return the bucket objects with their `lines`, (line number, text) pairs (`numbered`) and non-empty lines (`filled`)."""
    lines_by_object = defaultdict(list)
    for line in read(data_dir, "object_lines"):
        lines_by_object[line.object_id].append((line.line_no, line.line_text))
    result = []
    for bucket_object in read(data_dir, "bucket_objects"):
        file = SimpleNamespace(
            **vars(bucket_object),
            numbered=sorted(lines_by_object[bucket_object.object_id]),
        )
        file.lines = [text for _, text in file.numbered]
        file.filled = [text for text in file.lines if text]
        result.append(file)
    return result


@cache
def data_files(data_dir: str) -> dict[str, SimpleNamespace]:
    """Return the data files by object name, each with its target `table` and validation status (`verdict`).

    For routable files, `schema` and the per-line validation results (`judged`) are also populated.
    """
    files_by_name = {}
    for bucket_object in files(data_dir):
        if not is_data_file(bucket_object.bucket_name, bucket_object.object_name):
            continue
        name = bucket_object.object_name
        file = files_by_name[name] = SimpleNamespace(
            **vars(bucket_object), table=get_table_name(name), schema=None, judged=[]
        )
        schema_path = f"schema/{name.rpartition('/')[2]}"
        if not is_safe(name):
            file.verdict = "unsafe_name"
        elif not schemas(data_dir).get(schema_path):
            file.verdict = (
                "bad_schema" if schema_path in schemas(data_dir) else "no_schema"
            )
        else:
            file.schema = schemas(data_dir)[schema_path]
            file.judged = [validate_line(line, file.schema) for line in file.filled]
            file.verdict = (
                "bad_lines" if any(line.fault for line in file.judged) else "ok"
            )
    return files_by_name


@cache
def messages(data_dir: str, table: str = "topic_messages") -> list[SimpleNamespace]:
    """Return the messages with their parsed payload (`fields`), the object's `bucket` and `name`, and `is_accepted`."""
    parsed_messages = []
    for row in read(data_dir, table):
        fields = parse_object(row.payload)
        location = get_string(fields, "bucket"), get_string(fields, "name")
        bucket, name = (None, None) if None in location else location
        parsed_messages.append(
            SimpleNamespace(
                **vars(row),
                fields=fields,
                bucket=bucket,
                name=name,
                is_accepted=is_data_file(bucket, name),
            )
        )
    return parsed_messages


@cache
def documents(data_dir: str) -> list[SimpleNamespace]:
    parsed = (
        SimpleNamespace(
            **vars(row),
            fields=parse_object(row.doc_json),
            group=row.collection_path.split("/")[-1],
        )
        for row in read(data_dir, "store_documents")
    )
    return [document for document in parsed if document.fields is not None]


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
