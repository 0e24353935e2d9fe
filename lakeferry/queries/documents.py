"""Queries that scan, export and profile the document store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, size

from lakeferry.frames import repartition_if_small
from lakeferry.functions import json_text
from lakeferry.operators.json_rows import (
    DOCUMENT,
    LINE,
    document_to_json_line,
    json_to_rows,
)
from lakeferry.plans import documents as jobs
from lakeferry.queries.inputs import Workspace, read_table
from lakeferry.reports import documents as reports
from lakeferry.reports.tables import profile_columns
from lakeferry.session import new_scratch_path
from lakeferry.sources.documents import group_name, scan_documents
from lakeferry.sources.text_files import read_file

_CUT_OFFS = (
    dt.datetime(2024, 3, 15, tzinfo=dt.UTC),
    dt.datetime(2024, 3, 22, tzinfo=dt.UTC),
    None,
)

DOCUMENTS_SQL = """
SELECT * FROM store_documents WHERE json_type(CASE WHEN json_valid(doc_json) THEN doc_json END) = 'OBJECT'
"""

CITY_DOCUMENTS_SQL = f"""
SELECT doc_id, CAST(len(list_distinct(json_keys(doc_json))) AS INTEGER) AS field_count,
       CASE WHEN json_type(doc_json, '$.name') = 'VARCHAR' THEN doc_json ->> '$.name' END AS name,
       CASE WHEN json_type(doc_json, '$.state') = 'VARCHAR' THEN doc_json ->> '$.state' END AS state,
       CASE WHEN json_type(doc_json, '$.country') = 'VARCHAR' THEN doc_json ->> '$.country' END AS country
FROM ({DOCUMENTS_SQL}) WHERE collection_path = 'cities'
"""


def document_collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in the `cities` collection without a schema."""
    cities_df = scan_documents(read_table(spark, data_dir, "store_documents"), "cities")
    return cities_df.select(
        "doc_id", _field_count(), *map(DOCUMENT.string, ("name", "state", "country"))
    )


def documents_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document as a JSON line without null fields, along with its top-level keys and field count."""
    non_null_members = F.filter(
        DOCUMENT.member_kinds(), lambda member: member["kind"] != "null"
    )
    keys = array_join(non_null_members["key"], ",").alias("json_keys")
    lines_df = scan_documents(_read_document_store(spark, data_dir)).select(
        "collection_path", "doc_id", document_to_json_line(), keys
    )
    return lines_df.withColumn("field_count", json_text.count_fields("line_text"))


def documents_to_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the `apps` collection to a single NDJSON file and summarize each line."""
    path = f"{new_scratch_path(spark, 'export')}/apps.json"
    jobs.export_collection(_read_document_store(spark, data_dir), "apps", path)
    return json_to_rows(
        repartition_if_small(read_file(spark, path)), strict=True
    ).select(
        "line_text",
        array_join(LINE.keys(), ",").alias("json_keys"),
        LINE.string("title"),
        LINE.array_length("hooks").alias("hook_count"),
    )


BACKED_UP_DOCUMENTS_SQL = f"""
SELECT string_split(collection_path, '/')[-1] AS group_name, collection_path, doc_id, update_time,
       CAST(len(list_distinct(json_keys(doc_json))) AS INTEGER) AS field_count
FROM ({DOCUMENTS_SQL})
"""


def documents_export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the whole store and list the documents that the backup would restore."""
    backup_dir = f"{new_scratch_path(spark, 'export')}/backup"
    jobs.back_up_store(_read_document_store(spark, data_dir), backup_dir)
    restored_df = scan_documents(jobs.read_backup(spark, backup_dir))
    return restored_df.select(
        "group_name", "collection_path", "doc_id", "update_time", _field_count()
    )


DOCUMENTS_BY_RUN_SQL = f"""
SELECT doc_id,
       CASE WHEN update_time < TIMESTAMPTZ '2024-03-15 00:00:00+00' THEN 1
            WHEN update_time < TIMESTAMPTZ '2024-03-22 00:00:00+00' THEN 2 ELSE 3 END AS run_no,
       CASE WHEN json_type(doc_json, '$.title') = 'VARCHAR' THEN doc_json ->> '$.title' END AS title,
       CAST(len([kind FOR kind IN json_type(doc_json, '$.*') IF kind <> 'NULL']) AS INTEGER) AS field_count
FROM ({DOCUMENTS_SQL}) WHERE collection_path = 'apps'
"""


def documents_incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the `apps` collection in three incremental runs and list the documents each run wrote."""
    store_df = _read_document_store(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    for cutoff in _CUT_OFFS:
        jobs.export_changes(store_df, "apps", export_dir, cutoff)
    exported_df = scan_documents(jobs.read_changes(spark, export_dir))
    return exported_df.select(
        "doc_id", "run_no", DOCUMENT.string("title"), _field_count()
    )


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each field path and value type in the store."""
    return reports.profile_fields(_read_document_store(spark, data_dir))


def document_schema_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and mode to declare in a schema file for each field of each collection group."""
    return reports.propose_schemas(_read_document_store(spark, data_dir))


def documents_derived_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all `districts` subcollections with an inferred schema and profile the resulting table.

    Every document becomes a row. The `undeclared_json` profile counts documents with fields outside the schema.
    """
    store_df = read_table(spark, data_dir, "store_documents")
    workspace = Workspace(spark)
    if store_df.filter(group_name() == "districts").isEmpty():
        return profile_columns(spark, {})
    table = workspace.table("districts")
    jobs.load_group_with_inferred_schema(
        store_df,
        "districts",
        workspace.path("schema.json"),
        table.name,
        workspace.temp_dir,
    )
    return profile_columns(spark, {"districts": table})


def _read_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "store_documents"))


def _field_count() -> Column:
    return size(DOCUMENT.keys()).alias("field_count")
