"""Jobs that load SQL query results into tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from lakeferry import storage
from lakeferry.errors import LoadRefused, refusing
from lakeferry.frames import materialize
from lakeferry.operators import keyed
from lakeferry.operators.columns import conform_to_schema, null_safe_equals
from lakeferry.operators.decrypt import decrypt_column, is_refused
from lakeferry.session import run_concurrently
from lakeferry.sinks.append import append_to_existing_table
from lakeferry.sinks.tables import Table
from lakeferry.sources.jdbc import Database, Query, read_query
from lakeferry.sources.jdbc_tables import table_queries


def append_query(
    spark: SparkSession,
    database: Database,
    query: Query | str,
    table: str,
    temp_dir: str,
) -> None:
    """Atomically append the query result to an existing table, matching columns by name."""
    append_to_existing_table(read_query(spark, database, query), table, temp_dir)


def copy_query(
    spark: SparkSession, database: Database, query: Query | str, table: str
) -> None:
    """Create or replace a table with the schema and rows of the query result."""
    Table(spark, table).replace(read_query(spark, database, query))


def copy_database(
    spark: SparkSession,
    database: Database,
    dataset: str,
    *,
    schema: str | None = None,
    slices: int = 4,
    types: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, Table]:
    """Create or replace a table in `dataset` for each table in a database schema, and return them by name.

    Names are lowercased unless two differ only in case. A few tables are copied concurrently, each using up to
    `slices` connections. A failed copy leaves its target unchanged. `types` optionally sets `Query.types` per table.
    """
    queries = table_queries(spark, database, schema, slices)
    if len({*map(str.lower, queries)}) == len(queries):
        queries = {name.lower(): query for name, query in queries.items()}
    tables = {name: Table.named_after(spark, dataset, name) for name in queries}

    def copy_table(name: str) -> None:
        copy_query(
            spark,
            database,
            replace(queries[name], types=(types or {}).get(name, {})),
            tables[name].name,
        )

    run_concurrently(spark, copy_table, queries)
    return tables


def append_changes(
    spark: SparkSession,
    database: Database,
    query: Query | str,
    table: str,
    temp_dir: str,
    *,
    keys: Sequence[str],
    changed_at: str,
) -> None:
    """Append rows changed since the table's high-water mark, its latest `changed_at`. Reruns are idempotent.

    The high-water mark filter is pushed down to the database. Rows exactly at the mark are reread, since a
    bulk change may have been in progress during the last run, and those already loaded are skipped.
    """
    existing_df = Table(spark, table).read()
    changes_df = read_query(spark, database, query)
    high_water_mark = _max_as_literal(existing_df, changed_at)
    if high_water_mark is not None:
        join_keys = list(dict.fromkeys([*keys, changed_at]))
        known_df = (
            existing_df.filter(col(changed_at) == high_water_mark)
            .select(*join_keys)
            .distinct()
            .alias("known")
        )
        recent_df = changes_df.filter(col(changed_at) >= high_water_mark).alias(
            "recent"
        )
        changes_df = recent_df.join(
            known_df, null_safe_equals("recent", "known", join_keys), "left_anti"
        )
    append_to_existing_table(changes_df, table, temp_dir)


def upsert_query(
    spark: SparkSession,
    database: Database,
    query: Query | str,
    table: str,
    temp_dir: str,
    *,
    keys: Sequence[str],
) -> None:
    """Upsert the query result into an existing table: update rows that match on `keys` and insert the rest.

    Columns missing from the query keep their existing values. A result with duplicate keys is rejected.
    """
    target = Table(spark, table)
    existing_df = target.read()
    source_df = read_query(spark, database, query)
    update_columns = [
        name
        for name in existing_df.columns
        if name.lower() in map(str.lower, source_df.columns)
    ]
    with storage.staging(spark, temp_dir) as staging_dir:
        with refusing():
            changes_df = materialize(
                conform_to_schema(source_df, existing_df.schema),
                f"{staging_dir}/changes",
            )
        duplicate = (
            changes_df.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .filter("_rows > 1")
            .select(*keys)
            .first()
        )
        if duplicate is not None:
            raise LoadRefused(
                f"the query returns more than one row for {duplicate.asDict()}"
            )
        target.rewrite(keyed.upsert(existing_df, changes_df, keys, update_columns))


def append_decrypted(
    spark: SparkSession,
    database: Database,
    query: Query | str,
    key_ring_df: DataFrame,
    table: str,
    audit_table: str,
    temp_dir: str,
    *,
    id_column: str,
    column: str = "sealed_text",
    key_column: str = "key_name",
) -> None:
    """Append the query result to an existing table, replacing the encrypted column and key name with `plain_text`.

    Rows that cannot be decrypted are skipped. `audit_table` is overwritten with one row per source row,
    containing its id, `key_name`, `outcome` and `plain_bytes`, but not the value itself.
    """
    Table(spark, table).read()
    decrypted_df = decrypt_column(
        read_query(spark, database, query),
        key_ring_df,
        column=column,
        key_column=key_column,
    )
    with storage.staging(spark, temp_dir) as staging_dir:
        decrypted_df = materialize(decrypted_df.drop(column), f"{staging_dir}/opened")
        append_to_existing_table(
            decrypted_df.filter(~is_refused()).drop(key_column, "outcome"),
            table,
            temp_dir,
        )
        plain_bytes = octet_length("plain_text").alias("plain_bytes")
        audit_df = decrypted_df.select(
            id_column, col(key_column).alias("key_name"), "outcome", plain_bytes
        )
        Table(spark, audit_table).replace(audit_df)


def _max_as_literal(df: DataFrame, column: str) -> Column | None:
    """Return a column's maximum as a literal. Timestamps use epoch microseconds to avoid time zone conversion."""
    is_timestamp = isinstance(df.select(column).schema[0].dataType, TimestampType)
    [max_value] = df.agg(
        unix_micros(F.max(column)) if is_timestamp else F.max(column)
    ).first()
    if max_value is None:
        return None
    return timestamp_micros(lit(max_value)) if is_timestamp else lit(max_value)
