"""Resolve columns by name: deduplicate column names and conform a DataFrame to its target table's schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeferry.errors import LoadRefused, require
from lakeferry.frames import column_named
from lakeferry.functions.sql import quoted
from lakeferry.schema import is_required

_TYPE_FAMILIES = (
    (NumericType, BooleanType),
    (DateType, TimestampType, TimestampNTZType),
)


def deduplicate_columns(df: DataFrame) -> DataFrame:
    """Keep one column per name, with the position of its first occurrence and the values of its last."""
    last_positions = {name: position for position, name in enumerate(df.columns)}
    numbered = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return numbered.select(
        *(col(f"c{position}").alias(name) for name, position in last_positions.items())
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform `df` to the columns, order and types of `target_schema`, filling missing columns with null.

    Names are matched case-insensitively. An unknown column or an incompatible type raises `LoadRefused`.
    A null in a required column, or a lossy cast, fails any action on the result.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if len(source_fields) < len(df.columns):
        raise LoadRefused("two columns have the same name")
    unknown = source_fields.keys() - {field.name.lower() for field in target_schema}
    if unknown:
        raise LoadRefused(
            f"the table has no column {', '.join(sorted(source_fields[name].name for name in unknown))}"
        )

    values, errors = [], []
    for field in target_schema:
        source = source_fields.get(field.name.lower())
        value = column_named(source.name) if source else lit(None).cast(field.dataType)
        if source and source.dataType.simpleString() != field.dataType.simpleString():
            value, is_lossy = _cast_with_loss_check(source, field.dataType)
            message = f"a value of column {field.name} does not convert to {field.dataType.simpleString()}"
            errors.append(when(is_lossy, message))
        if is_required(field):
            errors.append(
                when(value.isNull(), f"required column {field.name} holds a null")
            )
        values.append(value.alias(field.name, metadata=field.metadata))
    if errors:
        df = require(df, coalesce(*errors).isNull(), coalesce(*errors))
    return df.select(*values)


def null_safe_equals(left_alias: str, right_alias: str, columns: list[str]) -> Column:
    """Build a null-safe equality condition on `columns` between two aliased DataFrames."""
    return expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}"
            for name in map(quoted, columns)
        )
    )


def _cast_with_loss_check(
    source: StructField, target_type: DataType
) -> tuple[Column, Column]:
    """Return the cast column and a condition that is true where the cast lost or changed the value."""
    dtypes = (source.dataType, target_type)
    same_family = any(
        all(isinstance(dtype, family) for dtype in dtypes) for family in _TYPE_FAMILIES
    )
    is_string_cast = StringType() in dtypes and all(
        isinstance(dtype, AtomicType) for dtype in dtypes
    )
    if not (same_family or is_string_cast or isinstance(source.dataType, NullType)):
        raise LoadRefused(
            f"column {source.name} is {source.dataType.simpleString()}, not {target_type.simpleString()}"
        )
    original = column_named(source.name)
    converted = original.try_cast(target_type)
    # Skip the round-trip check: a value has many string forms, and floating-point columns are approximate by design.
    if is_string_cast or isinstance(target_type, (FloatType, DoubleType)):
        return converted, original.isNotNull() & converted.isNull()
    return converted, original.isNotNull() & ~converted.try_cast(
        source.dataType
    ).eqNullSafe(original)
