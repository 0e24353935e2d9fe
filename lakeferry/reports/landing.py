"""Reports that validate and profile a bucket's data files without loading them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from lakeferry.frames import materialize, read_materialized, create_local_df
from lakeferry.functions.digests import multiset_digest
from lakeferry.functions.times import utc_day
from lakeferry.functions.verdicts import get_error_code
from lakeferry.operators.declared import validate_lines_by_table
from lakeferry.operators.routing import Watch
from lakeferry.schema import Schema
from lakeferry.session import new_scratch_path
from lakeferry.sources.inventory import Inventory

# 2^14 HyperLogLog registers give a standard error of 0.8 percent, and exact counts at low cardinality.
_SKETCH_LOG_REGISTERS = 14


class _LandingFiles:
    """The data files matched by a watch config, and their schemas."""

    def __init__(self, inventory: Inventory, watch: Watch) -> None:
        self.inventory = inventory
        self.files = inventory.data_files(watch)
        parsed_schemas = inventory.schemas(self.files.filter("is_safe"))
        self.schemas = {
            table: schema for (table, _), schema in parsed_schemas.items() if schema
        }
        self.has_schema = col("schema_path").isin([path for _, path in parsed_schemas])
        valid_paths = [path for (_, path), schema in parsed_schemas.items() if schema]
        self.is_routable = col("is_safe") & col("schema_path").isin(valid_paths)
        self.routable = self.files.filter(self.is_routable)

    def lines(self, *columns: str) -> DataFrame:
        """Return the non-empty lines of the routable files, with `table_name` and the given file metadata columns."""
        return self.inventory.lines_of(
            self.routable.select("object_id", "table_name", *columns)
        )


def _run_per_table_group(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a report one table group at a time, so a plan that embeds table schemas scales to any number of tables."""

    @wraps(report)
    def wrapper(inventory: Inventory, *args: object, **kwargs: object) -> DataFrame:
        spark, (*earlier_groups, last_group) = (
            inventory.lines.sparkSession,
            inventory.by_table_group(),
        )
        scratch_paths = [new_scratch_path(spark, "report") for _ in earlier_groups]
        for group, path in zip(earlier_groups, scratch_paths):
            report(group, *args, **kwargs).write.parquet(path)
        df = report(last_group, *args, **kwargs)
        return (
            df.union(read_materialized(spark, df.schema, *scratch_paths))
            if scratch_paths
            else df
        )

    return wrapper


@_run_per_table_group
def validate_files(inventory: Inventory, watch: Watch) -> DataFrame:
    """Dry-run a load, returning each file's `line_count`, status (`verdict`) and invalid line count (`unfit_lines`)."""
    landing = _LandingFiles(inventory, watch)
    target_table = when(landing.is_routable, col("table_name")).alias("routed_to")
    lines = inventory.lines_of(landing.files.select("object_id", target_table))
    counts = (
        validate_lines_by_table(lines, col("routed_to"), landing.schemas)
        .groupBy("object_id")
        .agg(count("*").alias("line_count"), count_if(~_is_valid_line()).alias("unfit"))
    )
    status = (
        when(~col("is_safe"), "unsafe_name")
        .when(~landing.has_schema, "no_schema")
        .when(~landing.is_routable, "bad_schema")
        .when(col("unfit") > 0, "bad_lines")
        .otherwise("ok")
    )
    invalid_line_count = when(landing.is_routable, col("unfit")).alias("unfit_lines")
    files = landing.files.join(counts, "object_id", "left").fillna(
        0, ["line_count", "unfit"]
    )
    return files.select(
        "object_name",
        "table_name",
        "line_count",
        status.alias("verdict"),
        invalid_line_count,
    )


@_run_per_table_group
def count_field_faults(inventory: Inventory, watch: Watch) -> DataFrame:
    """Count affected lines and files per table, field and validation error, and report when it was first seen."""
    landing = _LandingFiles(inventory, watch)
    validated_df = validate_lines_by_table(
        landing.lines("created_at"), col("table_name"), landing.schemas
    )
    errors = validated_df.withColumn("found", explode(array_distinct("faults")))
    errors_per_file = errors.groupBy(
        "table_name",
        "found.field_path",
        get_error_code(col("found")).alias("fault"),
        "object_id",
        "created_at",
    ).count()
    return errors_per_file.groupBy("table_name", "field_path", "fault").agg(
        F.sum("count").alias("line_count"),
        count("*").alias("file_count"),
        F.min("created_at").alias("first_seen"),
    )


@_run_per_table_group
def compare_schemas(
    inventory: Inventory, watch: Watch, proposed_folder: str
) -> DataFrame:
    """For each table with valid current and proposed schemas, count the lines matching both, only one or neither."""
    current = _LandingFiles(inventory, watch)
    proposed = _LandingFiles(inventory, replace(watch, schema_folder=proposed_folder))
    tables = sorted(current.schemas.keys() & proposed.schemas.keys())
    files = current.routable.filter(col("table_name").isin(tables)).select(
        "object_id", "table_name"
    )

    def add_validity_flag(
        lines: DataFrame, flag_name: str, landing: _LandingFiles, is_known_valid: Column
    ) -> DataFrame:
        schemas = {table: landing.schemas[table] for table in tables}
        validated_df = validate_lines_by_table(
            lines, when(~is_known_valid, col("table_name")), schemas
        )
        return validated_df.withColumn(
            flag_name, is_known_valid | _is_valid_line()
        ).drop("faults", "picked")

    # A valid line stays valid if its schema is only widened, so most lines are parsed just once.
    compatible_tables = [
        table
        for table in tables
        if not proposed.schemas[table].conflicts_with(current.schemas[table])
    ]
    lines = add_validity_flag(inventory.lines_of(files), "now", current, lit(False))
    lines = add_validity_flag(
        lines, "next", proposed, col("now") & col("table_name").isin(compatible_tables)
    )
    counts = lines.groupBy("table_name").agg(
        expr("count_if(now AND next) AS fits_both"),
        expr("count_if(now AND NOT next) AS only_current"),
        expr("count_if(next AND NOT now) AS only_next"),
        expr("count_if(NOT now AND NOT next) AS fits_neither"),
    )
    return (
        files.select("table_name")
        .distinct()
        .join(counts, "table_name", "left")
        .fillna(0)
    )


@_run_per_table_group
def estimate_cardinalities(inventory: Inventory, watch: Watch) -> DataFrame:
    """Count values and estimate the cardinality of each top-level string or integer column in loadable files.

    Whether a file is loadable is known only after all its lines are validated. The lines are parsed
    once and reduced to a hash per value; only HyperLogLog sketches of those hashes are shuffled.
    """
    landing = _LandingFiles(inventory, watch)
    spark = inventory.lines.sparkSession

    def get_profiled_columns(schema: Schema) -> list[str]:
        return [
            f.name
            for f in schema.fields
            if f.type in ("STRING", "INTEGER") and not f.is_repeated
        ]

    def hash_values(schema: Schema, record: Column) -> Column:
        return array(
            *(
                when(record[name].isNotNull(), xxhash64(record[name]))
                for name in get_profiled_columns(schema)
            )
        )

    validated_df = validate_lines_by_table(
        landing.lines(), col("table_name"), landing.schemas, hash_values
    ).select(
        "object_id",
        "table_name",
        _is_valid_line().alias("fits"),
        col("picked").cast("array<bigint>"),
    )
    validated_df = materialize(validated_df, new_scratch_path(spark, "value-hashes"))
    invalid_files = validated_df.filter("NOT fits").select("object_id").distinct()
    value_hashes = validated_df.join(invalid_files, "object_id", "left_anti").select(
        "table_name", posexplode("picked").alias("field_no", "hash")
    )
    counts = value_hashes.groupBy("table_name", "field_no").agg(
        count("hash").alias("value_count"),
        least(
            hll_sketch_estimate(hll_sketch_agg("hash", _SKETCH_LOG_REGISTERS)),
            count("hash"),
        ).alias("distinct_estimate"),
    )
    field_rows = [
        (table, i, name)
        for table, schema in landing.schemas.items()
        for i, name in enumerate(get_profiled_columns(schema))
    ]
    loadable_tables = (
        landing.routable.join(invalid_files, "object_id", "left_anti")
        .select("table_name")
        .distinct()
    )
    fields = create_local_df(
        spark, field_rows, "table_name string, field_no int, field_name string"
    )
    report = fields.join(loadable_tables, "table_name").join(
        counts, ["table_name", "field_no"], "left"
    )
    return report.drop("field_no").fillna(0)


def find_duplicate_files(inventory: Inventory, watch: Watch) -> DataFrame:
    """Find data files with the same lines, in any order, as an earlier file (`original_name`) of the same table."""
    files = inventory.data_files(watch)
    lines = inventory.lines_of(files.select("object_id"))
    files = files.join(
        lines.groupBy("object_id").agg(multiset_digest("line_text").alias("digest")),
        "object_id",
    )
    files = materialize(
        files.select("object_id", "object_name", "created_at", "table_name", "digest"),
        new_scratch_path(files.sparkSession, "file-digests"),
    )
    originals = (
        files.groupBy("table_name", "digest")
        .agg(
            F.min(struct("created_at", "object_id", "object_name")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    # The hint is needed because Spark only splits a skewed join key if both sides come directly from a shuffle.
    return (
        files.join(originals.hint("rebalance"), ["table_name", "digest"])
        .filter("object_id <> original.object_id")
        .selectExpr(
            "object_name",
            "original.object_name AS original_name",
            "digest.text_count AS line_count",
        )
    )


def daily_volume_trend(inventory: Inventory, watch: Watch) -> DataFrame:
    """Count landed lines per table and day, fit a least-squares trend, and flag outliers.

    Days without files count as 0. A day is an outlier if it deviates from the trend by more than twice
    the table's RMSE plus 0.5. Window partitions hold one row per day, regardless of the number of files.
    """
    files = inventory.data_files(watch).select(
        "object_id", "table_name", utc_day("created_at").alias("load_day")
    )
    files_with_counts = inventory.with_line_counts(files)
    daily_counts = files_with_counts.groupBy("table_name", "load_day").agg(
        F.sum("line_count").alias("line_count")
    )
    date_range = files.agg(sequence(F.min("load_day"), F.max("load_day"))).scalar()
    calendar = files.select("table_name").distinct().withColumn("days", date_range)
    calendar = calendar.select(
        "table_name", posexplode("days").alias("day_no", "load_day")
    )
    daily_df = calendar.join(daily_counts, ["table_name", "load_day"], "left").fillna(
        0, "line_count"
    )

    table_window = Window.partitionBy("table_name")
    # Measuring offsets in half days from the midpoint keeps the sums in integers, so summation order cannot matter.
    offset = 2 * col("day_no") - (count("*").over(table_window) - 1)
    daily_df = daily_df.withColumn("offset", offset)
    slope = try_divide(
        expr("sum(offset * line_count)").over(table_window),
        expr("sum(offset * offset)").over(table_window),
    )
    trend = avg("line_count").over(table_window) + coalesce(slope, lit(0.0)) * col(
        "offset"
    )
    residual = col("line_count") - col("expected_lines")
    is_outlier = F.abs(residual) > 0.5 + 2 * sqrt(
        avg(residual * residual).over(table_window)
    )
    return daily_df.withColumn("expected_lines", greatest(trend, lit(1.0))).select(
        "table_name",
        "load_day",
        "line_count",
        "expected_lines",
        is_outlier.alias("is_unusual"),
    )


def _is_valid_line() -> Column:
    return size("faults") == 0
