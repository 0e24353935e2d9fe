"""Maintenance operations for a streaming dataset. Stop the stream first; it resumes from its checkpoint afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullifzero,
    substring_index,
    when,
)

from lakeferry.errors import LoadRefused
from lakeferry.frames import create_empty_df
from lakeferry.functions.verdicts import get_error_code
from lakeferry.operators.declared import validate_lines_by_table, parse_typed_rows
from lakeferry.reports.tables import count_rows_by_file, count_rows_by_load
from lakeferry.session import run_concurrently
from lakeferry.sinks.folded import DELTAS_PREFIX, MergeOnReadTable
from lakeferry.sinks.loads import TARGET_FILE_BYTES, LoadTable, get_load_ids
from lakeferry.sinks.tables import LOAD_FILE, LOAD_ID, LOAD_WINDOW
from lakeferry.sources.schema_files import read_schema
from lakeferry.streaming.ledger import (
    LEDGER_SCHEMA,
    Ledger,
    get_last_batch_numbers,
    make_load_id,
)
from lakeferry.streaming.loader import FileLoader

_RELEASE_SOURCE = "release"


def compact_dataset(
    spark: SparkSession, dataset: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact each streaming table's small loads into large files and return the number compacted per table.

    Appended loads that already have large files are not rewritten; a merge-on-read table has all its deltas merged.
    Loads needed for restart recovery are skipped: those of an uncommitted batch, and the ledger's latest per source.
    """
    ledger = Ledger(spark, dataset)
    ledger.save_marks()
    is_committed = ledger.finished()
    last_ledger_load_ids = _get_last_load_ids(ledger.table)

    def compact_table(table: LoadTable) -> int:
        if table.short_name.startswith(DELTAS_PREFIX):
            merge_table = MergeOnReadTable(
                spark, table.name.replace(f".{DELTAS_PREFIX}", ".")
            )
            last_load_ids = _get_last_load_ids(table)
            return merge_table.compact(
                lambda load_id: is_committed(load_id) or load_id not in last_load_ids,
                target_file_bytes,
            )
        excluded_ids = (
            last_ledger_load_ids if table.name == ledger.table.name else set()
        )
        return table.compact(
            lambda load_id: is_committed(load_id) and load_id not in excluded_ids,
            target_file_bytes,
        )

    tables = [
        table
        for table in LoadTable.all_in(spark, dataset)
        if LOAD_ID in table.partition_columns()
    ]
    return dict(
        zip(
            (table.name for table in tables),
            run_concurrently(spark, compact_table, tables),
        )
    )


def roll_back_windows(loader: FileLoader, start: dt.datetime, end: dt.datetime) -> None:
    """Roll back the rows loaded for messages published from `start` (inclusive) to `end` (exclusive).

    Both must align with window boundaries. Only the affected loads are rewritten, and they keep their
    ids, so a restart does not reload the rows. Their ledger entries are then marked `undone`, which allows
    a corrected file to be loaded. The ledger is updated last, so an interrupted run is safe to retry.
    Monitoring metrics are retained as a historical record.
    """
    window_seconds = loader.rules.window_minutes * 60
    if any(
        bound.tzinfo is None or bound.timestamp() % window_seconds
        for bound in (start, end)
    ):
        raise ValueError(
            f"start and end need a time zone and must be bounds of {window_seconds}-second windows"
        )
    in_range = (col(LOAD_WINDOW) >= lit(start)) & (col(LOAD_WINDOW) < lit(end))
    should_roll_back = in_range & col("outcome").isin("loaded", "released")
    ledger_table = loader.ledger.table
    if not ledger_table.exists():
        return
    rollback_df = ledger_table.read(lineage=True).filter(should_roll_back)
    table_names = [
        row.table_name for row in rollback_df.select("table_name").distinct().collect()
    ]
    upsert_tables = loader.upserts.keys() & table_names
    if upsert_tables:
        raise LoadRefused(
            f"rows that were merged into {', '.join(sorted(upsert_tables))} have replaced others for good"
        )

    def delete_rows(table: LoadTable) -> None:
        affected_load_ids = get_load_ids(table.read(lineage=True).filter(in_range))
        table.change(
            affected_load_ids,
            lambda df: df.filter(~in_range | col(LOAD_WINDOW).isNull()),
        )

    def mark_undone(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "outcome": when(should_roll_back, "undone").otherwise(col("outcome")),
                "stored_rows": when(should_roll_back, 0).otherwise(col("stored_rows")),
            }
        )

    tables = [
        table
        for table in (*map(loader.table, table_names), loader.quarantine)
        if table.exists()
    ]
    _require_finished(loader, tables)
    run_concurrently(loader.spark, delete_rows, tables)
    ledger_table.change(get_load_ids(rollback_df), mark_undone)


def reprocess_quarantined_lines(loader: FileLoader) -> None:
    """Revalidate quarantined lines against the current schema files and move the valid ones to their tables.

    The `fault` of each valid line is first replaced with a load id. The lines are written and recorded in the
    ledger under that id before they are deleted from quarantine, so an interrupted run is safe to retry.
    """
    quarantine = loader.quarantine
    is_releasable = col("fault").startswith(_RELEASE_SOURCE)
    table_names = [
        row.table_name
        for row in loader.quarantined().select("table_name").distinct().collect()
    ]
    if not table_names:
        return
    _require_finished(loader, [quarantine])
    schemas = {
        name: read_schema(loader.spark, loader.watch.schema_path(name))
        for name in table_names
    }
    for name, schema in schemas.items():
        loader.table(name).declare(schema)

    def revalidate(quarantined_df: DataFrame) -> DataFrame:
        validated_df = validate_lines_by_table(
            quarantined_df, col("table_name"), schemas
        )
        fault = coalesce(
            get_error_code(array_min("faults")),
            lit(loader.ledger.next_load_id(_RELEASE_SOURCE)),
        )
        return validated_df.withColumn("fault", fault).select(*quarantined_df.columns)

    if quarantine.read().filter(is_releasable).isEmpty():
        quarantine.change(quarantine.loads(), revalidate)
    releasable_df = quarantine.read(lineage=True).filter(is_releasable)
    releases = releasable_df.select("fault", "table_name").distinct().collect()
    if not releases:
        return
    load_id = releases[0].fault

    def write_table(name: str) -> None:
        lines_df = releasable_df.filter(col("table_name") == name).drop("fault")
        loader.store(
            name,
            schemas[name],
            load_id,
            parse_typed_rows(lines_df, schemas[name], keep=[LOAD_FILE, LOAD_WINDOW]),
        )

    if not loader.ledger.finished()(load_id):
        run_concurrently(
            loader.spark, write_table, [release.table_name for release in releases]
        )
        by_file = releasable_df.groupBy(
            col(LOAD_WINDOW).alias("window_start"), "object_name", "table_name"
        )
        loader.ledger.finish(
            load_id,
            by_file.agg(
                lit("released").alias("outcome"), count("*").alias("stored_rows")
            ),
        )
    quarantine.change(get_load_ids(releasable_df), lambda df: df.filter(~is_releasable))


def audit_ledger(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each table's ledger row count, actual row count and number of files with mismatched counts.

    A mismatch indicates that the table was modified externally. Mismatches are expected for upsert tables.
    """
    ledger = Ledger(spark, dataset)
    entries_df = ledger.read().filter("stored_rows > 0")
    ledger_counts_df = entries_df.selectExpr(
        "table_name", "object_name", "stored_rows AS ledger_rows"
    )
    counts_df = ledger_counts_df.unionByName(
        count_rows_by_file(spark, ledger.tables()), allowMissingColumns=True
    ).fillna(0)
    totals = [F.sum(name).alias(name) for name in ("ledger_rows", "stored_rows")]
    mismatch_count = count_if(col("ledger_rows") != col("stored_rows")).alias(
        "differing_files"
    )
    return (
        counts_df.groupBy("table_name", "object_name")
        .agg(*totals)
        .groupBy("table_name")
        .agg(*totals, mismatch_count)
    )


def summarize_loads_by_source(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the load count, distinct message count, latest publish time and stored row count per source and table.

    A stream's `source_name` is its id. Sources without message ids or publish times have null for those metrics.
    """
    ledger = Ledger(spark, dataset)
    source_col = substring_index(LOAD_ID, ".", 1).alias("source_name")
    empty_df = create_empty_df(
        spark, LEDGER_SCHEMA.struct_type().add(LOAD_ID, "string")
    )
    entries_df = (
        ledger.table.read(lineage=True) if ledger.table.exists() else empty_df
    ).filter("outcome = 'loaded'")
    load_stats_df = entries_df.groupBy(source_col, "table_name").agg(
        count("*").alias("load_count"),
        nullifzero(count_distinct("message_id")).alias("message_count"),
        F.max("publish_time").alias("last_publish"),
    )
    row_counts = count_rows_by_load(spark, ledger.tables()).groupBy(
        source_col, "table_name"
    )
    row_counts = row_counts.agg(F.sum("stored_rows").alias("stored_rows"))
    return load_stats_df.join(row_counts, ["source_name", "table_name"], "left").fillna(
        0, "stored_rows"
    )


def _get_last_load_ids(table: LoadTable) -> set[str]:
    return {
        make_load_id(source, batch_id)
        for source, batch_id in get_last_batch_numbers(table).items()
    }


def _require_finished(loader: FileLoader, tables: list[LoadTable]) -> None:
    if not all(
        map(
            loader.ledger.finished(),
            (load_id for table in tables for load_id in table.loads()),
        )
    ):
        raise LoadRefused(
            "a batch is unfinished; let the job that began it finish it first"
        )
