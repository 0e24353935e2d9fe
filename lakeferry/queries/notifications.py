"""Queries that parse, route and audit messages from the notification topic."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakeferry.frames import read_materialized
from lakeferry.functions import paths
from lakeferry.operators import routing
from lakeferry.queries.inputs import (
    LANDING_WATCH,
    read_inventory,
    read_table,
    get_recorded_topic,
)
from lakeferry.reports import notifications as reports
from lakeferry.session import new_scratch_path
from lakeferry.streaming.archive import build_parquet_writer
from lakeferry.streaming.runs import catch_up

PARSED_MESSAGES_SQL = """
SELECT message_id, publish_time, event_type, payload_json,
       CASE WHEN coalesce(json_type(payload_json), '') <> 'OBJECT' THEN 'not_json'
            WHEN json_type(payload_json, '$.name') = 'VARCHAR' AND json_type(payload_json, '$.bucket') = 'VARCHAR'
            THEN 'ok' ELSE 'missing_field' END AS outcome,
       CASE WHEN outcome = 'ok' THEN json_extract_string(payload_json, '$.bucket') END AS bucket_name,
       CASE WHEN outcome = 'ok' THEN json_extract_string(payload_json, '$.name') END AS object_name
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS payload_json FROM topic_messages)
"""
IS_DATA_FILE_SQL = "bucket_name = 'landing' AND contains(object_name, '/data/') AND ends_with(object_name, '.json')"
TABLE_NAME_SQL = r"regexp_extract(object_name, '([^/\\]*)\.json$', 1)"
ACCEPTED_MESSAGES_SQL = f"""
SELECT *, {TABLE_NAME_SQL} AS table_name FROM ({PARSED_MESSAGES_SQL}) WHERE {IS_DATA_FILE_SQL}
"""

NOTIFICATION_OUTCOMES_SQL = (
    f"SELECT message_id, outcome, bucket_name, object_name FROM ({PARSED_MESSAGES_SQL})"
)


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket and object name of each delivery, or the reason its payload is malformed."""
    parsed_df = routing.parse_notifications(_read_messages(spark, data_dir))
    return parsed_df.select("message_id", "outcome", "bucket_name", "object_name")


WATCHED_NOTIFICATIONS_SQL = f"""
SELECT message_id, object_name FROM ({PARSED_MESSAGES_SQL})
WHERE bucket_name = 'landing' AND contains(object_name, 'data') AND ends_with(object_name, '.json')
"""


def filter_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries for JSON files in the landing bucket whose name contains `data` anywhere."""
    config = replace(LANDING_WATCH, data_folder="data")
    return routing.filter_notifications(_read_messages(spark, data_dir), config).select(
        "message_id", "object_name"
    )


ROUTES_SQL = f"""
SELECT message_id, object_name,
       'gs://landing/data/' || string_split(object_name, '/')[-1] AS data_path,
       'gs://landing/schema/' || string_split(object_name, '/')[-1] AS schema_path,
       'demo:lake.' || table_name AS table_spec,
       regexp_full_match(table_name, '[A-Za-z][A-Za-z0-9_]*')
           AND NOT list_contains(string_split(object_name, '/'), '..') AS is_safe
FROM ({ACCEPTED_MESSAGES_SQL})
"""


def route_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data path, schema path and target table of each accepted delivery."""
    routed_df = routing.route_notifications(
        routing.filter_notifications(_read_messages(spark, data_dir), LANDING_WATCH),
        LANDING_WATCH,
    )
    return routed_df.select(
        "message_id", "object_name", "data_path", "schema_path", "table_spec", "is_safe"
    )


NAME_PARTS_SQL = rf"""
SELECT object_name, regexp_extract(object_name, '([^/]*)/*$', 1) AS file_name,
       regexp_replace(regexp_extract(object_name, '[^/\\]*$'), '\.[^.]*$', '') AS base_name,
       regexp_extract(object_name, '\.([^./\\]*)$', 1) AS extension
FROM (SELECT DISTINCT object_name FROM ({PARSED_MESSAGES_SQL}) WHERE outcome = 'ok')
"""
FILE_NAMES_SQL = f"SELECT object_name, file_name FROM ({NAME_PARTS_SQL})"
BASE_NAMES_SQL = f"SELECT object_name, base_name FROM ({NAME_PARTS_SQL})"
EXTENSIONS_SQL = f"SELECT object_name, extension FROM ({NAME_PARTS_SQL})"


def path_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name, base name and extension of each distinct object name in the notifications."""
    names_df = (
        routing.parse_notifications(_read_messages(spark, data_dir))
        .select("object_name")
        .dropna()
        .distinct()
    )
    return names_df.withColumns(
        {
            "file_name": paths.file_name("object_name"),
            "base_name": paths.base_name("object_name"),
            "extension": paths.extension("object_name"),
        }
    )


def path_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object name in the notifications with its last path segment, which determines its schema file."""
    return path_name_parts(spark, data_dir).select("object_name", "file_name")


def path_base_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object name in the notifications with its base name, which determines its target table."""
    return path_name_parts(spark, data_dir).select("object_name", "base_name")


def path_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object name in the notifications with its extension, which determines whether it is watched."""
    return path_name_parts(spark, data_dir).select("object_name", "extension")


MESSAGE_WINDOWS_SQL = """
SELECT message_id, publish_time,
       to_timestamp(floor(epoch_us(publish_time) / 3600e6) * 3600) AS window_start,
       window_start + INTERVAL 60 MINUTES AS window_end
FROM topic_messages
"""


def fixed_windows(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Stream the topic and assign each delivery to a tumbling window by publish time."""
    scratch_dir = new_scratch_path(spark, "windows")
    messages_df = (
        get_recorded_topic(data_dir).stream(spark).select("message_id", "publish_time")
    )
    windowed_df = routing.assign_windows(messages_df, minutes)
    catch_up(
        build_parquet_writer(
            windowed_df, f"{scratch_dir}/rows", f"{scratch_dir}/progress"
        )
    )
    return read_materialized(spark, windowed_df.schema, f"{scratch_dir}/rows")


ROUTE_COLLISIONS_SQL = f"""
SELECT table_name, split_part(object_name, '/data/', 1) AS root_folder, count(DISTINCT object_name) AS file_count,
       count(*) AS deliveries, max(publish_time) AS last_publish
FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY 1, 2
QUALIFY count(*) OVER (PARTITION BY table_name) > 1
"""


def route_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that receive files from more than one root directory."""
    return reports.find_route_collisions(_read_messages(spark, data_dir), LANDING_WATCH)


FILE_RECONCILIATION_SQL = f"""
WITH announced AS (
    SELECT object_name, count(*) AS n, count(DISTINCT message_id) AS ids FROM ({ACCEPTED_MESSAGES_SQL}) GROUP BY 1
), listed AS (
    SELECT object_name, count(*) FILTER (line_text <> '') AS lines
    FROM bucket_objects LEFT JOIN object_lines USING (object_id) WHERE {IS_DATA_FILE_SQL} GROUP BY 1
)
SELECT object_name, coalesce(n, 0) AS deliveries, coalesce(ids, 0) AS messages,
       CASE WHEN lines IS NULL THEN 'missing' WHEN n IS NULL THEN 'unannounced'
            WHEN n = 1 THEN 'once' ELSE 'repeated' END AS finding,
       coalesce(lines * (n - 1), 0) AS surplus_lines
FROM announced FULL JOIN listed USING (object_name)
"""


def notification_file_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each data file as missing from the bucket or as having zero, one or multiple notifications."""
    return reports.reconcile_with_listing(
        _read_messages(spark, data_dir), read_inventory(spark, data_dir), LANDING_WATCH
    )


def notification_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from file change to notification publish time, per bucket and day."""
    return reports.estimate_lags(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")
