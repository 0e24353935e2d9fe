"""Read a schema file from storage."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lakeferry import storage
from lakeferry.errors import InvalidSchemaError
from lakeferry.schema import Schema


def read_schema(spark: SparkSession, path: str) -> Schema:
    """Parse the schema file at `path`. Raises `InvalidSchemaError` if it is missing or invalid."""
    if not storage.is_file(spark, path):
        raise InvalidSchemaError(f"{path}: no such schema file")
    try:
        return Schema.parse(storage.read_text(spark, path))
    except InvalidSchemaError as error:
        raise InvalidSchemaError(f"{path}: {error}") from None
