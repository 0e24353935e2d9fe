"""Column expressions shared by the corpus operators, and helpers for passing input columns through unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lakeferry.frames import column_named


def sanitize_text(column_name: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column_named(column_name)), lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The regex skips single spaces, which is much faster."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def word_count(text: Column) -> Column:
    """Count the words in `text`, delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def deterministic_uniform(*keys: Column) -> Column:
    """Return a pseudorandom number strictly between 0 and 1. It depends only on `keys`, so it is stable on retry."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a join key from the id and a content hash, so that it also works with null or duplicate ids."""
    return struct(
        column_named(id_column).alias("id"),
        xxhash64(*map(column_named, content_columns)).alias("content"),
    )


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_columns` beside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unwrap_rows(wrapped: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the input columns and append `result_columns`, which replace any input columns of the same name."""
    replaced = {name.lower() for name in result_columns}
    passthrough_columns = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return wrapped.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *result_columns
    )
