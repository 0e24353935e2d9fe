"""Bucket contents represented as tables, used as input to the landing reports."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from lakeferry import storage
from lakeferry.errors import InvalidSchemaError
from lakeferry.frames import (
    can_broadcast,
    materialize,
    create_local_df,
    repartition_if_small,
)
from lakeferry.functions import paths
from lakeferry.operators.routing import Watch
from lakeferry.schema import Schema
from lakeferry.session import core_count, configure_session
from lakeferry.sources import named_files

# Schemas determine the query plan, so they must be collected to the driver, roughly this many at a time.
_SCHEMAS_PER_GROUP = 1000
_LINES_PER_CHUNK = 1024


@dataclass(frozen=True)
class Inventory:
    """A snapshot of bucket contents as three DataFrames.

    `objects`: `object_id`, `bucket_name`, `object_name`, `created_at`; one row per file.
    `lines`: `object_id`, `line_no`, `line_text`; line numbers are unique within a file.
    `schema_files`: `schema_path`, relative to the bucket, and `schema_json`, the file's contents.
    """

    objects: DataFrame
    lines: DataFrame
    schema_files: DataFrame

    @classmethod
    def capture(
        cls,
        listing_df: DataFrame,
        watch_config: Watch,
        folder: str,
        *extra_schema_folders: str,
    ) -> Inventory:
        """Materialize a bucket's watched files as tables under `folder` for reuse across reports.

        `listing_df` has `bucket_name`, `object_name` and `created_at`, like an object store inventory report.
        """
        spark = listing_df.sparkSession
        bucket_path = storage.qualify_path(
            listing_df.sparkSession, watch_config.bucket_path
        )
        watched_df = listing_df.filter(watch_config.accepts()).select(
            "bucket_name", "object_name", "created_at"
        )
        existing_df = named_files.add_file_metadata(
            watched_df.repartition(core_count(spark)), bucket_path
        ).dropna(subset="file_bytes")
        objects_df = materialize(
            existing_df.withColumn("object_id", monotonically_increasing_id()),
            f"{folder}/objects",
        )

        lines_df = named_files.require_unchanged_files(
            named_files.read_lines(
                objects_df, bucket_path, named_files.task_count_for_files(objects_df)
            )
        )
        lines_df = lines_df.select(
            "object_id", monotonically_increasing_id().alias("line_no"), "line_text"
        )

        patterns = [
            f"{storage.escape_glob(bucket_path + name)}*"
            for name in (watch_config.schema_folder, *extra_schema_folders)
        ]
        schema_paths = [
            path for pattern in patterns for path in storage.glob_files(spark, pattern)
        ]
        schema_rows = [
            (path.removeprefix(f"{bucket_path}/"), storage.read_text(spark, path))
            for path in schema_paths
        ]
        schema_files_df = create_local_df(
            spark, schema_rows, "schema_path string, schema_json string"
        )
        return cls(
            objects_df, materialize(lines_df, f"{folder}/lines"), schema_files_df
        )

    def data_files(self, watch_config: Watch) -> DataFrame:
        """Return the files accepted by `watch_config`, adding `table_name`, `schema_path` and `is_safe`."""
        return self.objects.filter(watch_config.accepts()).withColumns(
            {
                "table_name": paths.base_name("object_name"),
                "schema_path": concat(
                    lit(watch_config.schema_folder.removeprefix("/")),
                    paths.file_name("object_name"),
                ),
                "is_safe": paths.is_safe_name("object_name"),
            }
        )

    def schema(self, schema_path: str) -> Schema:
        """Parse and validate the schema file at `schema_path`."""
        row = (
            self.schema_files.filter(col("schema_path") == schema_path)
            .select("schema_json")
            .first()
        )
        if row is None:
            raise InvalidSchemaError(f"{schema_path}: no such schema file")
        return Schema.parse(row.schema_json)

    def by_table_group(self) -> Iterator[Inventory]:
        """Hash-partition the inventory by table name into groups with few enough schemas for one query plan."""
        num_groups = max(ceil(self.schema_files.count() / _SCHEMAS_PER_GROUP), 1)
        group_col = (
            pmod(xxhash64(paths.base_name("object_name")), lit(num_groups))
            if num_groups > 1
            else lit(0)
        )
        for group_id in range(num_groups):
            yield Inventory(
                self.objects.filter(group_col == group_id),
                self.lines,
                self.schema_files,
            )

    def schemas(self, files_df: DataFrame) -> dict[tuple[str, str], Schema | None]:
        """Collect the existing schemas for one group's `data_files`, keyed by table and path; None if invalid."""
        schemas_df = (
            files_df.select("table_name", "schema_path")
            .distinct()
            .join(self.schema_files, "schema_path")
        )
        return {
            (row.table_name, row.schema_path): _try_parse_schema(row.schema_json)
            for row in schemas_df.collect()
        }

    def filled_lines(self) -> DataFrame:
        return self.lines.filter(col("line_text") != "")

    def with_line_counts(self, files_df: DataFrame) -> DataFrame:
        """Add `line_count`, the number of non-empty lines per file, aggregating before the join."""
        counts_df = (
            self.filled_lines().groupBy("object_id").agg(count("*").alias("line_count"))
        )
        return files_df.join(counts_df, "object_id", "left").fillna(0, "line_count")

    def lines_of(self, files_df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
        """Join `files_df` to its lines, distributing the result evenly across partitions.

        `files_df` is broadcast if it is small enough. Otherwise the lines are shuffled, and the join
        key includes a line-number chunk to avoid skew from very large files.
        """
        spark = configure_session(self.lines.sparkSession)
        lines_df = self.lines if keep_empty else self.filled_lines()
        if can_broadcast(files_df):
            return repartition_if_small(lines_df.join(broadcast(files_df), "object_id"))
        join_keys = ["object_id", "chunk"]
        chunk_col = expr(f"line_no DIV {_LINES_PER_CHUNK}")
        chunks_df = (
            self.lines.select("object_id", chunk_col.alias("chunk"))
            .distinct()
            .join(files_df, "object_id")
        )
        num_partitions = max(self.lines.rdd.getNumPartitions(), core_count(spark))
        lines_df = lines_df.withColumn("chunk", chunk_col).repartition(
            num_partitions, *join_keys
        )
        return lines_df.join(chunks_df.hint("shuffle_hash"), join_keys).drop("chunk")


def _try_parse_schema(schema_json: str) -> Schema | None:
    try:
        return Schema.parse(schema_json)
    except InvalidSchemaError:
        return None
