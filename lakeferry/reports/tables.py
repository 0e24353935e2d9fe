"""Reports on loaded tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    unix_micros,
    when,
)

from lakeferry.frames import column_named, create_empty_df
from lakeferry.functions.json_text import row_to_json
from lakeferry.functions.times import utc_day
from lakeferry.operators.columns import null_safe_equals
from lakeferry.operators.decrypt import is_refused
from lakeferry.schema import Field, Schema, to_field_path
from lakeferry.session import configure_session
from lakeferry.sinks.tables import LOAD_FILE, LOAD_ID, Table

_SERVER_ERROR = 500


def reconcile_copy(
    source: DataFrame, target: DataFrame, key: str, version: str
) -> DataFrame:
    """Return each key's `target_rows` count and status: `missing`, `deleted`, `same`, `stale` or `differs`.

    `source` must have one row per key. Each row is compared on the common columns with the target
    rows that have the latest `version` for that key.
    """
    configure_session(source.sparkSession)
    common_columns = [name for name in source.columns if name in target.columns]
    joined_df = target.alias("target").join(
        source.alias("source"), null_safe_equals("source", "target", [key]), "left"
    )
    is_different = ~null_safe_equals("source", "target", common_columns)
    target_version = col(f"target.`{version}`")
    target_summary = joined_df.groupBy(col(f"target.`{key}`").alias(key)).agg(
        count("*").alias("target_rows"),
        F.max(target_version).alias("latest"),
        F.max(when(is_different, target_version)).alias("latest_different"),
    )
    source_versions = source.select(
        key, col(version).alias("current"), lit(True).alias("in_source")
    )
    status = (
        when(col("target_rows").isNull(), "missing")
        .when(col("in_source").isNull(), "deleted")
        .when(~col("latest_different").eqNullSafe(col("latest")), "same")
        .when(col("current") > col("latest"), "stale")
        .otherwise("differs")
    )
    target_rows = coalesce("target_rows", lit(0)).alias("target_rows")
    return target_summary.join(source_versions, key, "full").select(
        key, target_rows, status.alias("finding")
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Count total rows, non-null values and populated rows for each table and leaf field.

    Each table is scanned once and no rows are shuffled, since arrays are counted without exploding them.
    """

    def profile_table(table: Table) -> DataFrame:
        df = table.read()
        leaf_chains = [
            chain for chain in Schema.of(df.schema).chains() if not chain[-1].is_record
        ]
        counts = df.select(
            *(
                _count_values(column_named(chain[0].name), chain).alias(f"n{i}")
                for i, chain in enumerate(leaf_chains)
            )
        )
        summaries = (
            f"struct('{to_field_path(chain)}', count(*), coalesce(sum(n{i}), 0), count_if(n{i} > 0))"
            for i, chain in enumerate(leaf_chains)
        )
        return counts.selectExpr(f"array({', '.join(summaries)}) AS fields").select(
            inline("fields")
        )

    return _union_table_reports(
        spark,
        tables,
        profile_table,
        "field_path string, row_count long, value_count long, filled_rows long",
    )


def count_distinct_values(
    spark: SparkSession, tables: Mapping[str, Table]
) -> DataFrame:
    """Return the position, row count, non-null count and exact distinct count of every column in each table.

    Each table is scanned once. Values are shuffled in a binary encoding that matches only when the values are equal.
    """

    def to_comparable_bytes(name: str, dtype: str) -> Column:
        value = column_named(name)
        if dtype == "timestamp":
            value = unix_micros(value)
        elif dtype in ("float", "double"):
            # Normalize -0.0 to 0.0.
            value = value + 0.0
        return value if dtype == "binary" else value.cast("string").cast("binary")

    def count_column_values(table: Table) -> DataFrame:
        df = table.read()
        frequencies = (
            df.select(posexplode(array(*starmap(to_comparable_bytes, df.dtypes))))
            .groupBy("pos", "col")
            .count()
        )
        counts = frequencies.groupBy("pos").agg(
            F.sum("count").alias("rows"),
            expr("sum(nvl2(col, count, 0)) AS filled"),
            count("col").alias("distinct"),
        )
        names_df = spark.range(1).select(
            posexplode(lit([name.lower() for name in df.columns]))
        )
        return (
            names_df.join(counts, "pos", "left")
            .fillna(0)
            .select("col", col("pos") + 1, *counts.columns[1:])
        )

    report_schema = "column_name string, column_no int, row_count long, value_count long, distinct_count long"
    return _union_table_reports(spark, tables, count_column_values, report_schema)


def count_rows(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Return each table's row count as `stored_rows`."""
    return _union_table_reports(
        spark, tables, lambda table: table.read().agg(count("*")), "stored_rows long"
    )


def count_rows_by_file(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Count `stored_rows` per streamed table and source file (`object_name`) by scanning the tables."""

    def count_by_file(table: Table) -> DataFrame:
        return table.read(lineage=True).groupBy(LOAD_FILE).count()

    return _union_table_reports(
        spark, tables, count_by_file, "object_name string, stored_rows long"
    )


def count_rows_by_load(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """Count `stored_rows` per append-mode table and load ID."""

    def count_by_load(table: Table) -> DataFrame:
        return table.read(lineage=True).groupBy(LOAD_ID).count()

    append_tables = {
        name: table
        for name, table in tables.items()
        if LOAD_ID in table.partition_columns()
    }
    return _union_table_reports(
        spark, append_tables, count_by_load, f"{LOAD_ID} string, stored_rows long"
    )


def list_rows(spark: SparkSession, tables: Mapping[str, Table]) -> DataFrame:
    """List rows from tables of any schema in a common format: first column value, populated field count and JSON."""

    def summarize_rows(table: Table) -> DataFrame:
        df = table.read()
        columns = [(column_named(name), dtype) for name, dtype in df.dtypes]
        first_column, first_dtype = columns[0]
        populated_flags = (
            size(column) > 0 if dtype.startswith("array") else column.isNotNull()
            for column, dtype in columns
        )
        return df.select(
            (first_column if first_dtype in ("string", "bigint") else lit(None)).cast(
                "string"
            ),
            sum(when(is_populated, 1).otherwise(0) for is_populated in populated_flags),
            row_to_json(struct(*(column for column, _ in columns))),
        )

    return _union_table_reports(
        spark,
        tables,
        summarize_rows,
        "first_value string, filled_fields int, row_json string",
    )


def summarize_decryption_audit(audit: DataFrame) -> DataFrame:
    """Aggregate stored rows, rejected rows and plaintext bytes per key name from a decryption audit table."""
    return audit.groupBy("key_name").agg(
        count_if(~is_refused()).alias("stored_rows"),
        count_if(is_refused()).alias("refused_rows"),
        coalesce(F.sum("plain_bytes"), lit(0)).alias("plain_bytes"),
    )


def daily_usage_by_country(
    calls: DataFrame, users: DataFrame, cities: DataFrame
) -> DataFrame:
    """Aggregate calls, users, server errors and fees by UTC day and the country of the caller's city.

    Calls are pre-aggregated to one row per user and day, so high-volume users do not skew the joins.
    """
    configure_session(calls.sparkSession)
    daily_user_usage = calls.groupBy(
        utc_day("called_at").alias("call_day"), "user_id"
    ).agg(
        count("*").alias("calls"),
        count_if(col("status_code") >= _SERVER_ERROR).alias("errors"),
        F.sum("fee").alias("fees"),
    )
    user_countries = users.join(cities, users.city_id == cities.doc_id).select(
        "user_id", "country"
    )
    return (
        daily_user_usage.join(user_countries, "user_id", "left")
        .groupBy("call_day", "country")
        .agg(
            F.sum("calls").alias("call_count"),
            count("user_id").alias("user_count"),
            F.sum("errors").alias("error_count"),
            F.sum("fees")
            .cast(daily_user_usage.schema["fees"].dataType)
            .alias("fee_total"),
        )
    )


def _union_table_reports(
    spark: SparkSession,
    tables: Mapping[str, Table],
    build_report: Callable[[Table], DataFrame],
    report_schema: str,
) -> DataFrame:
    """Union the per-table reports, prepending `table_name`. Their columns must match `report_schema` by position."""
    reports = (
        build_report(table).select(lit(name), "*") for name, table in tables.items()
    )
    return reduce(
        DataFrame.union,
        reports,
        create_empty_df(spark, f"table_name string, {report_schema}"),
    )


def _count_values(value: Column, chain: tuple[Field, ...]) -> Column:
    """Count the non-null values of the leaf field of `chain`, where `value` is the column for its first field."""

    def count_in_element(element: Column) -> Column:
        return (
            _count_values(element[chain[1].name], chain[1:])
            if chain[1:]
            else element.isNotNull().cast("int")
        )

    if not chain[0].is_repeated:
        return count_in_element(value)
    return coalesce(
        aggregate(
            value, lit(0), lambda total, element: total + count_in_element(element)
        ),
        lit(0),
    )
