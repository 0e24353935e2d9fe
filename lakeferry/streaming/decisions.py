"""Plan the load for one batch of notifications, without modifying any table.

Buckets can change while a job runs, so each read is materialized once in the batch folder and all
later steps are derived from that snapshot:

    deliveries   one row per notification, parsed and routed
    files        one row per distinct file to load, with the version that was found
    lines/TABLE  per table: the typed or rejected lines of those files, each file read once
    ledger       one row per notification, with its outcome
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import Row

from lakeferry import storage
from lakeferry.errors import InvalidSchemaError, LoadRefused
from lakeferry.frames import materialize, read_materialized
from lakeferry.functions import paths, times
from lakeferry.functions.verdicts import ERROR_CODES
from lakeferry.operators.declared import validate_lines
from lakeferry.operators.routing import Watch
from lakeferry.schema import Schema
from lakeferry.session import run_concurrently, core_count
from lakeferry.sinks.folded import MergeOnReadTable
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.tables import LINE_FAULT, LINE_TEXT, LOAD_FILE, LOAD_WINDOW
from lakeferry.sources import named_files
from lakeferry.sources.schema_files import read_schema
from lakeferry.streaming.batches import (
    Batch,
    ledger_folder,
    lines_folder,
    compute_load_stats,
)
from lakeferry.streaming.ledger import LEDGER_SCHEMA, Ledger

_CHANGED_FILE = "changed_file"
_MIN_LOOKUPS_PER_TASK = 1000


@dataclass(frozen=True)
class LoadRules:
    """Rules that control which notifications trigger a load.

    `window_minutes`: the size of the publish-time windows that loaded rows are assigned to.
    `line_by_line`: load valid lines and quarantine invalid ones, instead of rejecting the whole file.
    `once`: load each file name only once, instead of once per delivery.
    `event_types`, `tables`: if set, skip notifications for other event types or tables.
    """

    window_minutes: int = 60
    line_by_line: bool = False
    once: bool = False
    event_types: Collection[str] | None = None
    tables: Collection[str] | None = None


def plan_batch(
    spark: SparkSession,
    notifications: DataFrame,
    watch: Watch,
    rules: LoadRules,
    load_id: str,
    batch_dir: str,
) -> Batch:
    """Read and validate the files referenced by parsed notifications, writing the results to `batch_dir`."""
    routed = _route(notifications, watch, rules)
    routed.write.parquet(f"{batch_dir}/deliveries")
    # Re-read with `spark`: a micro-batch has its own session, which may have adaptive query execution disabled.
    deliveries = read_materialized(spark, routed.schema, f"{batch_dir}/deliveries")
    files = materialize(_find_files(deliveries, watch, rules), f"{batch_dir}/files")
    schemas, schema_errors = _validate_files(files, watch, batch_dir)

    line_counts = _count_lines(
        spark, [lines_folder(batch_dir, table) for table in schemas]
    )
    ledger = _build_ledger_rows(
        deliveries,
        files.drop("table_name").join(line_counts, "object_name", "left"),
        schema_errors,
        rules,
    )
    load_stats = compute_load_stats(materialize(ledger, ledger_folder(batch_dir)))
    return Batch(
        spark,
        load_id,
        batch_dir,
        {table: schemas[table] for table in load_stats},
        load_stats,
    )


def _route(notifications: DataFrame, watch: Watch, rules: LoadRules) -> DataFrame:
    """Route notifications to tables and set `outcome`, leaving it null where the file must be inspected."""
    table_col = paths.base_name("object_name")
    skip_reasons = [watch.skip_reason()]
    if rules.event_types is not None:
        skip_reasons.append(
            when(col("event_type").isin(*rules.event_types), None).otherwise(
                "other_event"
            )
        )
    if rules.tables is not None:
        skip_reasons.append(when(~table_col.isin(*rules.tables), "other_table"))
    skip_reason = coalesce(*skip_reasons)
    is_malformed = col("object_name").isNull()
    outcome = (
        when(is_malformed, "malformed")
        .when(skip_reason.isNotNull(), "skipped")
        .when(~paths.is_safe_name("object_name"), "unsafe_name")
    )
    return notifications.select(
        monotonically_increasing_id().alias("delivery_no"),
        "message_id",
        "publish_time",
        times.window_start("publish_time", rules.window_minutes).alias("window_start"),
        "object_name",
        when(skip_reason.isNull(), table_col).alias("table_name"),
        outcome.alias("outcome"),
        when(is_malformed, col("payload")).otherwise(skip_reason).alias("detail"),
    )


def _find_files(deliveries: DataFrame, watch: Watch, rules: LoadRules) -> DataFrame:
    spark = deliveries.sparkSession
    pending = deliveries.filter(col("outcome").isNull())
    files = pending.groupBy("object_name", "table_name").agg(
        F.min("delivery_no").alias("first_delivery"),
        min_by("window_start", "delivery_no").alias(LOAD_WINDOW),
    )
    if rules.once:
        min_name, max_name = pending.agg(
            F.min("object_name"), F.max("object_name")
        ).first()
        in_range = (
            Ledger(spark, watch.full_dataset)
            .loaded()
            .filter(col("object_name").between(min_name, max_name))
        )
        already_loaded = in_range.join(files, "object_name", "left_semi")
        already_loaded = already_loaded.select(
            "object_name", lit(True).alias("was_loaded")
        ).distinct()
        files = files.join(already_loaded, "object_name", "left")
    else:
        files = files.withColumn("was_loaded", lit(None).cast("boolean"))
    files = files.withColumns(
        {
            "has_schema": paths.file_name("object_name").isin(
                _list_schema_files(spark, watch)
            ),
            "wanted_name": when(col("was_loaded").isNull(), col("object_name")),
        }
    )
    # Each row costs a storage request, which Spark's size-based partitioning does not account for.
    files = files.repartition(
        min(core_count(spark), pending.count() // _MIN_LOOKUPS_PER_TASK + 1),
        "object_name",
    )
    return named_files.add_file_metadata(files, watch.bucket_path, "wanted_name").drop(
        "wanted_name"
    )


def _validate_files(
    files: DataFrame, watch: Watch, batch_dir: str
) -> tuple[dict[str, Schema], dict[str, LoadRefused]]:
    """Validate and stage each table's lines. Returns the schemas used and the errors for rejected tables."""
    spark = files.sparkSession
    readable_files = files.filter(col("file_bytes").isNotNull() & col("has_schema"))
    schemas, schema_errors = {}, {}

    def validate_table(table_stats: Row) -> None:
        table, file_count, total_bytes = table_stats
        try:
            schema = read_schema(spark, watch.schema_path(table))
            deltas = MergeOnReadTable.named_after(
                spark, watch.full_dataset, table
            ).deltas
            (
                deltas
                if deltas.exists()
                else LoadTable.named_after(spark, watch.full_dataset, table)
            ).check(schema)
        except LoadRefused as error:
            schema_errors[table] = error
            return
        num_tasks = named_files.task_count(file_count, total_bytes, core_count(spark))
        table_files = readable_files.filter(col("table_name") == table)
        table_files = table_files.select(
            "object_name", "file_bytes", "modified_ns", LOAD_WINDOW
        )
        validated_lines = validate_lines(
            named_files.read_lines(table_files, watch.bucket_path, num_tasks), schema
        )
        validated_lines.select(
            "record.*",
            col("object_name").alias(LOAD_FILE),
            LOAD_WINDOW,
            when(col("line_text").isNull(), _CHANGED_FILE)
            .otherwise(col("fault"))
            .alias(LINE_FAULT),
            when(col("fault").isNotNull(), col("line_text")).alias(LINE_TEXT),
        ).write.parquet(lines_folder(batch_dir, table))
        schemas[table] = schema

    # Safe to collect: there is at most one row per schema file.
    run_concurrently(
        spark,
        validate_table,
        readable_files.groupBy("table_name")
        .agg(count("*"), F.sum("file_bytes"))
        .collect(),
    )
    return schemas, schema_errors


def _count_lines(spark: SparkSession, lines_dirs: list[str]) -> DataFrame:
    """Count the valid and invalid lines in each file, and report its most severe error."""
    error_codes = lit([_CHANGED_FILE, *ERROR_CODES])
    lines = read_materialized(
        spark, f"{LOAD_FILE} string, {LINE_FAULT} string", *lines_dirs
    ).toDF("object_name", "fault")
    return lines.groupBy("object_name").agg(
        count_if(col("fault").isNull()).alias("fit_lines"),
        count("fault").alias("unfit_lines"),
        get(
            error_codes,
            F.min(array_position(error_codes, col("fault"))).cast("int") - 1,
        ).alias("finding"),
    )


def _build_ledger_rows(
    deliveries: DataFrame,
    files: DataFrame,
    schema_errors: Mapping[str, LoadRefused],
    rules: LoadRules,
) -> DataFrame:
    """Build one ledger row per delivery, with its final outcome."""
    table_col = col("table_name")
    invalid_schema_tables = [
        name
        for name, error in schema_errors.items()
        if isinstance(error, InvalidSchemaError)
    ]
    outcome = (
        when(col("was_loaded"), "already_loaded")
        .when(col("name_refused"), "unreadable_name")
        .when(col("file_bytes").isNull(), "missing_file")
        .when(~col("has_schema"), "no_schema")
        .when(table_col.isin(invalid_schema_tables), "bad_schema")
        .when(table_col.isin(list(schema_errors)), "schema_conflict")
        .when(col("finding") == _CHANGED_FILE, _CHANGED_FILE)
        .when(col("finding").isNotNull() & lit(not rules.line_by_line), "bad_lines")
        .when(
            (col("delivery_no") != col("first_delivery")) & lit(rules.once),
            "already_loaded",
        )
        .otherwise("loaded")
    )
    error_messages = [
        when(table_col == name, str(error)) for name, error in schema_errors.items()
    ]
    evaluated = deliveries.filter(col("outcome").isNull()).join(files, "object_name")
    evaluated = evaluated.withColumns(
        {
            "outcome": outcome,
            "detail": when(
                col("file_bytes").isNotNull(), coalesce(*error_messages, "finding")
            ),
        }
    )
    return (
        evaluated.unionByName(
            deliveries.filter(col("outcome").isNotNull()), allowMissingColumns=True
        )
        .withColumn("stored_rows", when(col("outcome") == "loaded", col("fit_lines")))
        .fillna(0, ["stored_rows", "unfit_lines"])
        .select(*LEDGER_SCHEMA.names)
    )


def _list_schema_files(spark: SparkSession, watch: Watch) -> list[str]:
    """List the names in the schema folder that follow the schema file naming convention."""
    schema_dir, _, prefix = f"{watch.bucket_path}{watch.schema_folder}".rpartition("/")
    names = [
        name.removeprefix(prefix)
        for name in storage.children(spark, schema_dir)
        if name.startswith(prefix)
    ]
    return [
        name
        for name in names
        if "\\" not in name and name == watch.schema_file(name.partition(".")[0])
    ]
