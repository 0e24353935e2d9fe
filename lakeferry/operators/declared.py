"""Parse and validate the JSON in a `line_text` column against declared schemas, including nested fields.

These are projections: they need no shuffle or Python UDF, and work on both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
)

from lakeferry.errors import require
from lakeferry.frames import with_columns_no_pushdown
from lakeferry.functions.verdicts import ERROR_LIST_TYPE, get_error_code, verdict
from lakeferry.schema import Schema
from lakeferry.session import configure_session

# Keeps each pass's query plan small enough for Spark to analyze quickly.
_SCHEMAS_PER_PASS = 64


def validate_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Add `fault`, the error code (null for valid lines), and `record`, the typed fields (null for invalid lines)."""
    configure_session(lines.sparkSession)
    validated = with_columns_no_pushdown(lines, _verdict=verdict("line_text", schema))
    errors = col("_verdict.faults")
    return validated.withColumns(
        {
            "fault": get_error_code(array_min(errors)),
            "record": when(size(errors) == 0, col("_verdict.record")),
        }
    ).drop("_verdict")


def parse_typed_rows(
    lines: DataFrame, schema: Schema, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each line's typed fields, followed by the columns in `keep`.

    An invalid line fails any action, with the line included in the error message.
    """
    origin = [lit(" in "), "object_name"] if "object_name" in lines.columns else []
    message = concat("fault", *origin, lit(": '"), "line_text", lit("'"))
    return require(
        validate_lines(lines, schema), col("fault").isNull(), message
    ).select("record.*", *keep)


def validate_lines_by_table(
    lines: DataFrame,
    table: Column,
    schemas: Mapping[str, Schema],
    extract: Callable[[Schema, Column], Column] = lambda schema, record: lit(None),
) -> DataFrame:
    """Validate lines from multiple tables in one pass, each against the schema named by its `table` value.

    Adds `faults`, all validation errors for the line, each with a `field_path` and decoded by `get_error_code`, and
    `picked`, the result of applying `extract` to the typed record, which must have the same type for all tables.
    Lines without a schema are not parsed and get null in both columns.
    """
    configure_session(lines.sparkSession)

    def build_validation_expr(name: str) -> Column:
        def summarize(result: Column) -> Column:
            return struct(
                result["faults"].alias("faults"),
                extract(schemas[name], result["record"]).alias("picked"),
            )

        summary = transform(array(verdict("line_text", schemas[name])), summarize)
        return when(table == name, summary)

    def validate_group(tables: tuple[str, ...], in_group: Column) -> DataFrame:
        null_result = lit(None).cast(
            f"array<struct<faults: {ERROR_LIST_TYPE}, picked: void>>"
        )
        return lines.filter(in_group).select(
            "*",
            inline_outer(coalesce(*map(build_validation_expr, tables), null_result)),
        )

    first_group, *other_groups = list(batched(sorted(schemas), _SCHEMAS_PER_PASS)) or [
        ()
    ]
    other_results = [
        validate_group(tables, table.isin(*tables)) for tables in other_groups
    ]
    not_in_other_groups = ~coalesce(
        table.isin([name for tables in other_groups for name in tables]), lit(False)
    )
    return reduce(
        DataFrame.unionByName,
        other_results,
        validate_group(first_group, not_in_other_groups),
    )
