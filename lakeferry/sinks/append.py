"""Append to an existing table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeferry import storage
from lakeferry.operators.columns import conform_to_schema
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.tables import LINEAGE_COLUMNS, LOAD_ID


def append_to_existing_table(df: DataFrame, table_name: str, temp_dir: str) -> None:
    """Atomically append `df`, matching columns by name. The table is never created.

    Raises `TableNotFoundError` if the table is missing, or `LoadRefused` for an unknown column,
    a failed cast or a null in a required column. Rows are validated as they are staged and the staged
    files are then committed, so the table is unchanged until every row has passed validation.
    """
    target = LoadTable(df.sparkSession, table_name)
    existing_df = target.read(lineage=True)
    conformed_df = conform_to_schema(df, existing_df.drop(*LINEAGE_COLUMNS).schema)
    if LOAD_ID in existing_df.columns:
        target.add(storage.unique_name("append"), conformed_df)
    else:
        target.append(conformed_df, temp_dir)
