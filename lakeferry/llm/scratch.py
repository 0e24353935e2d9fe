"""Intermediate tables in the session's shared folder. They truncate lineage and survive executor loss.

A materialized table also gets its own shuffle in a join, which lets Spark split a skewed key on the other side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from lakeferry import storage
from lakeferry.frames import read_materialized
from lakeferry.session import configure_session, new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]


def materialize_result(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to a scratch table, which is retained because the returned DataFrame reads from it."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def temporary_tables(rows: DataFrame, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize_result` for the session of `rows`, and delete its tables on exit."""
    spark = rows.sparkSession
    folder = storage.ManagedFolder(
        spark, storage.parent(spark, new_scratch_path(spark, label)), label
    )
    try:
        yield lambda df: _write_and_reload(
            df, f"{folder.path}/{storage.unique_name('table')}"
        )
    finally:
        folder.remove()


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = configure_session(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return read_materialized(spark, rows.schema, path)
