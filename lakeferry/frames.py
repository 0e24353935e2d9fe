"""DataFrame utilities shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry import storage
from lakeferry.functions.sql import quoted
from lakeferry.session import core_count

# Maximum row count for a broadcast hint. Assumes narrow rows of one name or key each.
BROADCAST_ROWS = 100_000

_WELL_SPLIT_BYTES_PER_CORE = 32 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Materialize `rows` in a new Parquet directory, so later steps see the same data and survive executor loss."""
    rows.write.parquet(path)
    return read_materialized(rows.sparkSession, rows.schema, path)


def read_materialized(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet directories with an explicit schema to avoid a schema inference job."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*map(storage.escape_glob, paths))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Passing a Python list directly would launch Python tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row limit. Stops scanning once it is exceeded."""
    return rows.select().offset(BROADCAST_ROWS).isEmpty()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive work. Large inputs are returned unchanged.

    Small inputs split poorly: they may be a single row group, a single compressed file, or skewed toward one file.
    """
    num_cores = core_count(df.sparkSession)
    input_bytes = _get_input_bytes(df)
    if input_bytes is None or input_bytes > num_cores * _WELL_SPLIT_BYTES_PER_CORE:
        return df
    return df.repartition(min(num_cores, input_bytes // _MIN_BYTES_PER_TASK + 1))


def _get_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of a DataFrame's input files, or None if it is not file-backed."""
    if not len(df._jdf.inputFiles()):
        return None
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumn`, predicate pushdown duplicates the whole expression for each reference
    to the column in a filter. Generator output is never inlined that way.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def column_named(name: str) -> Column:
    """Return the top-level column with exactly this name, even if it contains dots or backticks."""
    return col(quoted(name))
