"""Declared table schemas: schema file parsing, Spark type mapping and schema evolution rules.

A schema file is a JSON object with one list of fields. Each field has a `name`, a `type`, an
optional `mode` and, if it is a record, its own `fields`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.errors import InvalidSchemaError

# Defined by the schema file format: the field list key, the nesting limit, modes and types.
FIELD_LIST_KEY = "BigQuery Schema"
MAX_NESTED_RECORDS = 15
MODES = ("NULLABLE", "REQUIRED", "REPEATED")
TYPE_ALIASES = {
    "INT64": "INTEGER",
    "FLOAT64": "FLOAT",
    "BOOL": "BOOLEAN",
    "STRUCT": "RECORD",
}
LEAF_TYPES = {
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATETIME": TimestampNTZType(),
    "DATE": DateType(),
    "TIME": StringType(),
    "GEOGRAPHY": StringType(),
    "BIGNUMERIC": StringType(),
}

FIELD_NAME = "[A-Za-z_][A-Za-z0-9_]*"

# File-based tables do not preserve NOT NULL, so the constraint is stored in the column comment.
_REQUIRED_METADATA = {"comment": "required"}


@dataclass(frozen=True)
class Field:
    """A schema field with a normalized type and mode."""

    name: str
    type: str
    mode: str = "NULLABLE"
    fields: tuple[Field, ...] = ()

    @property
    def is_record(self) -> bool:
        return self.type == "RECORD"

    @property
    def is_required(self) -> bool:
        return self.mode == "REQUIRED"

    @property
    def is_repeated(self) -> bool:
        return self.mode == "REPEATED"

    @property
    def element(self) -> Field:
        """The field describing a single element of this repeated field."""
        return Field(self.name, self.type, fields=self.fields)

    def type_sql(self, leaf_types: Mapping[str, str]) -> str:
        """Return this field's Spark SQL type string, mapping its leaf types through `leaf_types`."""
        if self.is_repeated:
            return f"array<{self.element.type_sql(leaf_types)}>"
        if self.is_record:
            return f"struct<{', '.join(f'`{child.name}`: {child.type_sql(leaf_types)}' for child in self.fields)}>"
        return leaf_types[self.type]

    def struct_field(self) -> StructField:
        element_type = (
            Schema(self.fields).struct_type()
            if self.is_record
            else LEAF_TYPES[self.type]
        )
        data_type = ArrayType(element_type) if self.is_repeated else element_type
        return StructField(
            self.name,
            data_type,
            True,
            dict(_REQUIRED_METADATA) if self.is_required else {},
        )


@dataclass(frozen=True)
class Schema:
    """The ordered fields of a table."""

    fields: tuple[Field, ...]

    @classmethod
    def parse(cls, text: str) -> Schema:
        """Parse and validate the contents of a schema file, raising `InvalidSchemaError` if invalid."""
        try:
            document, _ = json.JSONDecoder(
                parse_constant=_reject_json_constant
            ).raw_decode(text.lstrip(" \t\r\n"))
        except (ValueError, RecursionError) as error:
            raise InvalidSchemaError(f"the schema is not JSON: {error}") from None
        raw_fields = (
            document.get(FIELD_LIST_KEY) if isinstance(document, dict) else None
        )
        return cls(_parse_fields(raw_fields, ()))

    @classmethod
    def of(cls, struct: StructType) -> Schema:
        """Convert a Spark schema to a `Schema` that can be used to reload its exported rows."""
        return cls(tuple(_field_from_spark(column) for column in struct))

    @classmethod
    def flat(cls, **types: str) -> Schema:
        """Build a schema of nullable top-level fields from `name="TYPE"` arguments."""
        return cls(tuple(Field(name, field_type) for name, field_type in types.items()))

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def as_record(self) -> Field:
        return Field("line", "RECORD", fields=self.fields)

    def to_json(self) -> str:
        """Serialize to the schema file format."""
        return json.dumps(
            {FIELD_LIST_KEY: [_field_to_dict(field) for field in self.fields]}, indent=2
        )

    def struct_type(self) -> StructType:
        return StructType([field.struct_field() for field in self.fields])

    def chains(self) -> Iterator[tuple[Field, ...]]:
        """Yield the path to every field, including nested ones, as a tuple of fields starting at the top level."""
        for field in self.fields:
            yield (field,)
            yield from (
                (field, *child_chain) for child_chain in Schema(field.fields).chains()
            )

    def conflicts_with(self, existing_schema: Schema) -> list[str]:
        """List the backward-incompatible changes from `existing_schema` to this schema; empty if compatible."""
        old_fields = {
            to_field_path(chain): chain[-1] for chain in existing_schema.chains()
        }
        new_fields = {to_field_path(chain): chain[-1] for chain in self.chains()}
        conflicts = [
            f"{path} is dropped" for path in old_fields if path not in new_fields
        ]
        for path, field in new_fields.items():
            previous = old_fields.get(path)
            parent = path.rpartition(".")[0]
            if previous and _storage_signature(previous) != _storage_signature(field):
                conflicts.append(f"{path} changes its type")
            elif (
                field.is_required
                and not (previous and previous.is_required)
                and (not parent or parent in old_fields)
            ):
                conflicts.append(f"{path} becomes required")
        return conflicts


def to_field_path(chain: tuple[Field, ...]) -> str:
    return ".".join(field.name for field in chain)


def is_required(column: StructField) -> bool:
    """Return whether a column is NOT NULL or marked as required in its metadata."""
    return not column.nullable or _REQUIRED_METADATA.items() <= column.metadata.items()


def with_required(struct: StructType, *names: str) -> StructType:
    """Return a copy of `struct` with the named top-level columns marked as required."""
    required = {struct[name].name: _REQUIRED_METADATA for name in names}
    return StructType(
        [
            StructField(
                c.name, c.dataType, c.nullable, c.metadata | required.get(c.name, {})
            )
            for c in struct
        ]
    )


def _storage_signature(field: Field) -> tuple[DataType | None, bool]:
    return LEAF_TYPES.get(field.type), field.is_repeated


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not a JSON value")


def _parse_fields(raw_fields: object, parents: tuple[str, ...]) -> tuple[Field, ...]:
    parent_label = (
        f"record {'.'.join(parents)}" if parents else f'key "{FIELD_LIST_KEY}"'
    )
    if len(parents) > MAX_NESTED_RECORDS:
        raise InvalidSchemaError(
            f"{parent_label} exceeds the limit of {MAX_NESTED_RECORDS} nested records"
        )
    if not isinstance(raw_fields, list) or not raw_fields:
        raise InvalidSchemaError(f"{parent_label} needs a non-empty list of fields")
    fields = tuple(_parse_field(entry, parents) for entry in raw_fields)
    if len({field.name.lower() for field in fields}) < len(fields):
        raise InvalidSchemaError(f"{parent_label} has two fields of one name")
    return fields


def _parse_field(entry: object, parents: tuple[str, ...]) -> Field:
    name = entry.get("name") if isinstance(entry, dict) else None
    if not isinstance(name, str) or not re.fullmatch(FIELD_NAME, name):
        raise InvalidSchemaError(f"{name!r} is not a valid field name")
    field_type = _normalize_keyword(entry.get("type"))
    mode = _normalize_keyword(entry.get("mode", "NULLABLE"))
    field_type = TYPE_ALIASES.get(field_type, field_type)
    if mode not in MODES:
        raise InvalidSchemaError(f"field {name} has the unknown mode {entry['mode']!r}")
    if field_type == "RECORD":
        return Field(
            name, field_type, mode, _parse_fields(entry.get("fields"), (*parents, name))
        )
    if field_type not in LEAF_TYPES:
        raise InvalidSchemaError(
            f"field {name} has the unknown type {entry.get('type')!r}"
        )
    return Field(name, field_type, mode)


def _normalize_keyword(value: object) -> str | None:
    return value.upper() if isinstance(value, str) and value.isascii() else None


def _field_to_dict(field: Field) -> dict:
    entry = {"name": field.name, "type": field.type, "mode": field.mode}
    return (
        entry | {"fields": [_field_to_dict(child) for child in field.fields]}
        if field.is_record
        else entry
    )


def _field_from_spark(column: StructField) -> Field:
    element_type = column.dataType
    mode = "REQUIRED" if is_required(column) else "NULLABLE"
    if isinstance(element_type, ArrayType):
        element_type = element_type.elementType
        mode = "REPEATED"
    if isinstance(element_type, StructType):
        return Field(column.name, "RECORD", mode, Schema.of(element_type).fields)
    field_type = _leaf_type_for(element_type)
    if field_type is None:
        raise InvalidSchemaError(
            f"column {column.name} of type {column.dataType.simpleString()} cannot be declared"
        )
    return Field(column.name, field_type, mode)


def _leaf_type_for(data_type: DataType) -> str | None:
    if isinstance(data_type, IntegralType):
        return "INTEGER"
    if isinstance(data_type, FloatType):
        return "FLOAT"
    if isinstance(data_type, DecimalType):
        fits_numeric = (
            data_type.scale <= 9 and data_type.precision - data_type.scale <= 29
        )
        return "NUMERIC" if fits_numeric else "BIGNUMERIC"
    return next(
        (name for name, spark_type in LEAF_TYPES.items() if spark_type == data_type),
        None,
    )
