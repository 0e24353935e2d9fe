"""Queries that parse, apply schemas to and audit the lines of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
)

from lakeferry.frames import repartition_if_small
from lakeferry.operators import json_rows
from lakeferry.operators.declared import validate_lines
from lakeferry.queries.inputs import LANDING_WATCH, read_inventory, read_table
from lakeferry.queries.notifications import IS_DATA_FILE_SQL, TABLE_NAME_SQL
from lakeferry.reports import landing
from lakeferry.reports.schemas import catalog_fields

DATA_FILES_SQL = f"SELECT *, {TABLE_NAME_SQL} AS table_name FROM bucket_objects WHERE {IS_DATA_FILE_SQL}"


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each line is a JSON object and, if so, its keys and value types."""
    parsed_df = json_rows.json_to_rows(
        repartition_if_small(read_table(spark, data_dir, "object_lines"))
    )
    return parsed_df.withColumn("members", json_rows.LINE.member_kinds()).select(
        "object_id",
        "line_no",
        json_rows.LINE.is_object().alias("is_row"),
        array_join("members.key", ",").alias("json_keys"),
        array_join("members.kind", ",").alias("value_kinds"),
    )


def apply_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line of the invoice files with its typed fields or its validation error."""
    return _validate_table_lines(spark, data_dir, "invoices").select(
        "object_id", "line_no", "fault", "record.*"
    )


def apply_nested_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each event line, including nested fields, and explode it into one row per span in source order."""
    events_df = _validate_table_lines(spark, data_dir, "api_events")
    spans_df = events_df.select(
        "*", posexplode_outer("record.spans").alias("index", "span")
    )
    return spans_df.select(
        "object_id",
        "line_no",
        coalesce(col("index") + 1, lit(0)).alias("span_no"),
        "fault",
        "record.event_id",
        "record.client.geo.country",
        array_size("record.tags").alias("tag_count"),
        "span.step",
        "span.ms",
    )


def schema_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field declared in the schema files and flag invalid schema files."""
    return catalog_fields(read_table(spark, data_dir, "schema_files"))


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each data file in the landing bucket would load and, if not, why."""
    return landing.validate_files(read_inventory(spark, data_dir), LANDING_WATCH)


def field_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations per table and field, and report when they first occurred."""
    return landing.count_field_faults(read_inventory(spark, data_dir), LANDING_WATCH)


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed lines that would become valid or invalid under the schema files in `schema_next`."""
    return landing.compare_schemas(
        read_inventory(spark, data_dir), LANDING_WATCH, "/schema_next/"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each string and integer column in every landed table."""
    return landing.estimate_cardinalities(
        read_inventory(spark, data_dir), LANDING_WATCH
    )


DUPLICATE_FILES_SQL = f"""
WITH contents AS (
    SELECT object_id, object_name, table_name, created_at, list(line_text ORDER BY line_text) AS content
    FROM ({DATA_FILES_SQL}) JOIN object_lines USING (object_id) WHERE line_text <> '' GROUP BY ALL
)
SELECT object_name, first_value(object_name) OVER copies AS original_name, len(content) AS line_count
FROM contents WINDOW copies AS (PARTITION BY table_name, content ORDER BY created_at, object_id)
QUALIFY row_number() OVER copies > 1
"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that have the same content as an earlier file and would load duplicate rows."""
    return landing.find_duplicate_files(read_inventory(spark, data_dir), LANDING_WATCH)


VOLUME_TREND_SQL = f"""
WITH daily AS (
    SELECT table_name, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS load_day,
           count(*) FILTER (line_text <> '') AS lines
    FROM ({DATA_FILES_SQL}) LEFT JOIN object_lines USING (object_id) GROUP BY ALL
), calendar AS (
    SELECT table_name, day_no, (SELECT min(load_day) FROM daily) + CAST(day_no AS INTEGER) AS load_day
    FROM (SELECT table_name, unnest(range((SELECT max(load_day) - min(load_day) + 1 FROM daily))) AS day_no
          FROM (SELECT DISTINCT table_name FROM daily))
), days AS (
    SELECT *, coalesce(lines, 0) AS line_count, day_no - avg(day_no) OVER (PARTITION BY table_name) AS x
    FROM calendar LEFT JOIN daily USING (table_name, load_day)
), fitted AS (
    SELECT table_name, load_day, line_count,
           greatest(1, avg(line_count) OVER t
               + coalesce(sum(x * line_count) OVER t / nullif(sum(x * x) OVER t, 0), 0) * x) AS expected_lines
    FROM days WINDOW t AS (PARTITION BY table_name)
)
SELECT *, abs(line_count - expected_lines)
          > 0.5 + 2 * sqrt(avg(pow(line_count - expected_lines, 2)) OVER (PARTITION BY table_name)) AS is_unusual
FROM fitted
"""


def load_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed lines per table and day, flagging drops and spikes relative to the table's trend."""
    return landing.daily_volume_trend(read_inventory(spark, data_dir), LANDING_WATCH)


def _validate_table_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validate all lines of files whose name contains `table`, in any bucket, against that table's schema."""
    inventory = read_inventory(spark, data_dir)
    files_df = inventory.objects.filter(col("object_name").contains(table)).select(
        "object_id"
    )
    return validate_lines(
        inventory.lines_of(files_df, keep_empty=True),
        inventory.schema(f"schema/{table}.json"),
    )
