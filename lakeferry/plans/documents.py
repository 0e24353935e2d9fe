"""Jobs that export a document store dump or load a collection into a table."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    timestamp_micros,
    unix_micros,
    url_decode,
    url_encode,
    when,
)

from lakeferry import storage
from lakeferry.errors import LoadRefused
from lakeferry.frames import with_columns_no_pushdown
from lakeferry.functions.verdicts import verdict
from lakeferry.operators.json_rows import (
    DOCUMENT,
    document_to_json_line,
    wrap_in_envelope,
    unwrap_envelopes,
)
from lakeferry.plans.files import refresh_table
from lakeferry.reports.documents import infer_group_schema
from lakeferry.schema import Schema
from lakeferry.sinks import ndjson
from lakeferry.sinks.tables import Table
from lakeferry.sources.documents import group_name, scan_documents
from lakeferry.sources.text_files import read_partitioned

UNDECLARED_COLUMN = "undeclared_json"

_EPOCH = dt.datetime.fromtimestamp(0, dt.UTC)


def export_collection(
    store_df: DataFrame, collection: str, path: str, *, sharded: bool = False
) -> None:
    """Write one JSON line per document to the file `path`, omitting document ids and null fields.

    With `sharded`, `path` is a directory. An empty or unknown collection produces empty output.
    """
    lines_df = scan_documents(store_df, collection).select(document_to_json_line())
    (ndjson.write_shards if sharded else ndjson.write_file)(lines_df, path)


def load_collection(
    store_df: DataFrame,
    collection: str,
    export_path: str,
    schema_path: str,
    table: str,
    temp_dir: str,
    *,
    sharded: bool = False,
) -> None:
    """Export a collection to the file `export_path`, then refresh `table` from it using a schema file.

    With `sharded`, `export_path` is a directory.
    """
    export_collection(store_df, collection, export_path, sharded=sharded)
    pattern = storage.escape_glob(export_path) + ("/part-*" if sharded else "")
    refresh_table(store_df.sparkSession, pattern, schema_path, table, temp_dir)


def load_group_with_inferred_schema(
    store_df: DataFrame,
    group: str,
    schema_path: str,
    table: str,
    temp_dir: str,
    *,
    columns: int = 1000,
) -> None:
    """Load all collections in a group that has no schema file yet, and save the inferred schema.

    Every document becomes a row. Up to `columns` fields become columns, most frequent first, so that ids used as keys
    do not displace other fields. Documents with additional fields also keep their full JSON in `undeclared_json`.
    """
    inferred_schema = infer_group_schema(store_df, group, columns)
    schema = Schema(
        tuple(
            field
            for field in inferred_schema.fields
            if field.name.lower() != UNDECLARED_COLUMN
        )
    )
    storage.write_text(store_df.sparkSession, schema_path, schema.to_json())
    lines_df = with_columns_no_pushdown(
        scan_documents(store_df.filter(group_name() == group)),
        line_text=document_to_json_line(),
    )
    validated_df = with_columns_no_pushdown(
        lines_df, verdict=verdict("line_text", schema)
    )
    full_json = when(size("verdict.faults") > 0, col("line_text")).alias(
        UNDECLARED_COLUMN
    )
    Table(store_df.sparkSession, table).replace(
        validated_df.select("verdict.record.*", full_json), temp_dir=temp_dir
    )


def copy_collection(
    store_df: DataFrame, collection: str, table: str, string_fields: Sequence[str] = ()
) -> None:
    """Create or replace a table of a collection's ids and raw JSON, extracting `string_fields` as columns."""
    string_columns = map(DOCUMENT.string, string_fields)
    documents_df = scan_documents(store_df, collection).select(
        "doc_id", "update_time", "doc_json", *string_columns
    )
    Table(store_df.sparkSession, table).replace(documents_df)


def back_up_store(store_df: DataFrame, backup_dir: str) -> None:
    """Export every document with its path, id, update time and all fields, partitioned by group."""
    envelope = wrap_in_envelope(
        DOCUMENT.compact(), "collection_path", "doc_id", "update_time"
    )
    # URL-encode the partition value, since support for non-ASCII names depends on the file system and locale.
    encoded_group = url_encode(group_name()).alias("group_name")
    ndjson.write_shards(
        scan_documents(store_df).select(envelope, encoded_group),
        backup_dir,
        partition_by="group_name",
    )


def read_backup(spark: SparkSession, backup_dir: str) -> DataFrame:
    """Read a backup as a document store dump, including each document's `group_name`."""
    # Spark reads an empty partition value as null.
    lines_df = read_partitioned(spark, backup_dir, "group_name", "string").fillna(
        "", "group_name"
    )
    lines_df = lines_df.withColumn("group_name", url_decode("group_name"))
    return unwrap_envelopes(
        lines_df, "collection_path string, doc_id string, update_time timestamp"
    )


def export_changes(
    store_df: DataFrame,
    collection: str,
    export_dir: str,
    cutoff: dt.datetime | None = None,
    *,
    sharded: bool = False,
) -> str:
    """Export documents changed from the saved cutoff (inclusive) to `cutoff` (exclusive), and return the output path.

    Without `cutoff`, all remaining changes in the dump are exported. Each run writes ids and non-null fields to
    `run-NNNNNN.json` before saving its cutoff, so a failed run can safely be retried.
    With `sharded`, that path is a directory, which all tasks write to on any storage backend.
    """
    spark = store_df.sparkSession
    state_path = f"{export_dir}/_cut_off.json"
    has_state = storage.exists(spark, state_path)
    state = (
        json.loads(storage.read_text(spark, state_path))
        if has_state
        else {"run_no": 0, "micros": None}
    )
    start_micros = state["micros"]
    changes_df = store_df.filter(col("collection_path") == collection)
    if start_micros is not None:
        changes_df = changes_df.filter(
            col("update_time") >= timestamp_micros(lit(start_micros))
        )
    if cutoff is None:
        [end_micros] = changes_df.agg(
            coalesce(unix_micros(F.max("update_time")) + 1, lit(start_micros))
        ).first()
    else:
        end_micros = (cutoff - _EPOCH) // dt.timedelta(microseconds=1)
        if start_micros is not None and end_micros < start_micros:
            raise LoadRefused(f"{cutoff} lies before the saved cut-off")
    changes_df = changes_df.filter(
        col("update_time") < timestamp_micros(lit(end_micros).cast("long"))
    )

    run_no = state["run_no"] + 1
    path = f"{export_dir}/run-{run_no:06d}.json"
    lines_df = scan_documents(changes_df).select(
        wrap_in_envelope(document_to_json_line(), "doc_id")
    )
    (ndjson.write_shards if sharded else ndjson.write_file)(lines_df, path)
    storage.write_text(
        spark, state_path, json.dumps({"run_no": run_no, "micros": end_micros})
    )
    return path


def read_changes(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read `run_no`, `doc_id` and `doc_json` for every document that `export_changes` wrote to `export_dir`."""
    lines_df = spark.read.schema("line_text string").text(
        f"{storage.escape_glob(export_dir)}/run-*.json"
    )
    run_no = regexp_extract(
        "_metadata.file_path", r"/run-([0-9]+)\.json(/part-[^/]*)?\z", 1
    ).cast("int")
    return unwrap_envelopes(lines_df.withColumn("run_no", run_no), "doc_id string")
