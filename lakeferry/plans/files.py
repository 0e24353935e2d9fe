"""Jobs that refresh tables from newline-delimited JSON files, validated against a schema file."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lakeferry import storage
from lakeferry.errors import LoadRefused
from lakeferry.frames import materialize, repartition_if_small
from lakeferry.operators.declared import validate_lines, parse_typed_rows
from lakeferry.operators.json_rows import rows_to_json
from lakeferry.schema import Schema
from lakeferry.session import run_concurrently
from lakeferry.sinks import ndjson
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.projects import resolve_dataset
from lakeferry.sinks.tables import Table
from lakeferry.sources.schema_files import read_schema
from lakeferry.sources.text_files import read_pattern

log = logging.getLogger(__name__)

_QUARANTINE_COLUMNS = ("object_name", "line_text", "fault")


def refresh_table(
    spark: SparkSession, pattern: str, schema_path: str, table: str, temp_dir: str
) -> None:
    """Create `table`, or replace its schema and data, from all lines of the matching files.

    The schema file is validated first. A single stage then reads, validates and writes, failing on the first
    invalid line. In that case it raises `LoadRefused`, quoting the line, and leaves the table unchanged.
    """
    schema = read_schema(spark, schema_path)
    parsed_df = parse_typed_rows(
        repartition_if_small(read_pattern(spark, pattern)), schema
    )
    Table(spark, table).replace(parsed_df, schema.struct_type(), temp_dir)


def refresh_folders(
    spark: SparkSession, export_dir: str, schema_dir: str, dataset: str, temp_dir: str
) -> dict[str, str | None]:
    """For each subdirectory T, refresh table T from `export_dir/T/*.json` using the schema `schema_dir/T.json`.

    Tables are refreshed concurrently and independently. Returns a mapping from each T to its
    rejection reason, or None on success.
    """
    dataset = resolve_dataset(spark, dataset)

    def try_refresh(name: str) -> str | None:
        table = Table.named_after(spark, dataset, name)
        pattern = f"{storage.escape_glob(f'{export_dir}/{name}')}/*.json"
        try:
            refresh_table(
                spark, pattern, f"{schema_dir}/{name}.json", table.name, temp_dir
            )
        except LoadRefused as error:
            log.warning("%s was not refreshed: %s", table.name, error)
            return str(error)
        return None

    names = [
        name
        for name in storage.children(spark, export_dir)
        if not storage.is_file(spark, f"{export_dir}/{name}")
    ]
    return dict(zip(names, run_concurrently(spark, try_refresh, names)))


def refresh_with_quarantine(
    lines_df: DataFrame, schema_path: str, table: str, quarantine: str, temp_dir: str
) -> None:
    """Overwrite `table` with the valid lines from `read_pattern`, and `quarantine` with the rest and their errors."""
    spark = lines_df.sparkSession
    schema = read_schema(spark, schema_path)
    validated_df = validate_lines(repartition_if_small(lines_df), schema)
    is_valid = col("fault").isNull()
    with storage.staging(spark, temp_dir) as staging_dir:
        # Parse once so that both tables are built from the same read of the files.
        validated_df = materialize(
            validated_df.withColumn("line_text", when(~is_valid, col("line_text"))),
            f"{staging_dir}/judged",
        )
        Table(spark, quarantine).replace(
            validated_df.filter(~is_valid).select(*_QUARANTINE_COLUMNS)
        )
        Table(spark, table).replace(
            validated_df.filter(is_valid).select("record.*"), schema.struct_type()
        )


def replay_quarantine(
    spark: SparkSession, schema_path: str, table: str, quarantine: str
) -> None:
    """Evolve `table` to match a new schema file, and move quarantined lines that are now valid into it.

    Existing data files are not rewritten. The moved rows form a load named after the current quarantine version,
    so a retry after a failure between the two writes overwrites them instead of adding duplicates.
    """
    schema = read_schema(spark, schema_path)
    target = LoadTable(spark, table)
    quarantine_table = Table(spark, quarantine)
    validated_df = validate_lines(quarantine_table.read().drop("fault"), schema)
    valid_df = validated_df.filter(col("fault").isNull())
    target.declare(schema)
    if not valid_df.isEmpty():
        version = hashlib.sha256(
            quarantine_table.details()["Location"].encode()
        ).hexdigest()[:16]
        target.add(f"replay-{version}", valid_df.select("record.*"), overwrite=True)
    quarantine_table.rewrite(
        validated_df.filter(col("fault").isNotNull()).select(*_QUARANTINE_COLUMNS)
    )


def export_with_schema(
    df: DataFrame,
    path: str,
    schema_path: str,
    schema: Schema | None = None,
    *,
    sharded: bool = False,
) -> str:
    """Export `df` with a schema file for reloading it, and return a glob pattern matching the exported data."""
    schema_json = (schema or Schema.of(df.schema)).to_json()
    # Validate first: Spark allows column names that a schema file does not.
    Schema.parse(schema_json)
    (ndjson.write_shards if sharded else ndjson.write_file)(rows_to_json(df), path)
    storage.write_text(df.sparkSession, schema_path, schema_json)
    return storage.escape_glob(path) + ("/part-*" if sharded else "")
