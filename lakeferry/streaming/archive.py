"""Streams that archive raw data: topic messages and the lines of the files they reference.

Readers see each row exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from lakeferry import storage
from lakeferry.frames import materialize, read_materialized
from lakeferry.functions.paths import is_safe_name
from lakeferry.functions.times import utc_day
from lakeferry.operators.keyed import tiled_join
from lakeferry.operators.routing import Watch, filter_notifications
from lakeferry.schema import Schema
from lakeferry.session import core_count
from lakeferry.sinks.loads import LoadTable
from lakeferry.sources import named_files
from lakeferry.sources.topic import MESSAGE_SCHEMA
from lakeferry.streaming.runs import for_each_load

LINES_SCHEMA = Schema.flat(
    message_id="INTEGER", object_name="STRING", line_text="STRING", problem="STRING"
)


def build_parquet_writer(
    stream: DataFrame, output_dir: str, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that appends a stream to a Parquet folder."""
    return stream.writeStream.format("parquet").options(
        path=output_dir, checkpointLocation=checkpoint
    )


def archive_messages(
    messages: DataFrame, archive_dir: str, checkpoint: str
) -> DataStreamWriter:
    """Return a writer that archives every raw delivery, partitioned by UTC day, so that loads can be replayed."""
    dated_messages = messages.withColumn("publish_day", utc_day("publish_time"))
    return build_parquet_writer(dated_messages, archive_dir, checkpoint).partitionBy(
        "publish_day"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the messages written by `archive_messages`, including the `publish_day` partition column."""
    return read_materialized(spark, f"{MESSAGE_SCHEMA}, publish_day DATE", archive_dir)


def archive_notified_lines(
    messages: DataFrame, watch: Watch, table: str, temp_dir: str, checkpoint: str
) -> DataStreamWriter:
    """Create `table` and return a writer that appends the output of `read_notified_lines` for each micro-batch."""
    target = LoadTable(messages.sparkSession, table)
    target.declare(LINES_SCHEMA)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with storage.staging(target.spark, temp_dir) as staging_dir:
            target.add(load_id, read_notified_lines(batch_df, watch, staging_dir))

    return for_each_load(messages.writeStream, write_batch, checkpoint)


def read_notified_lines(messages: DataFrame, watch: Watch, temp_dir: str) -> DataFrame:
    """Return `message_id`, `object_name` and `line_text` for each accepted delivery and non-empty line of its file.

    Each file is read once and staged in `temp_dir`, with the task count based on data size. A file that cannot be
    read in full yields no lines, only a row with a `problem`: `unsafe_name`, `unreadable_name`, `missing_file`
    or `changed_file`.
    """
    row_id = monotonically_increasing_id().alias("row_no")
    name_col = col("object_name")
    deliveries = materialize(
        filter_notifications(messages, watch).select("message_id", name_col, row_id),
        f"{temp_dir}/deliveries",
    )
    files = deliveries.groupBy(name_col).agg(count("*").alias("right_rows"))
    files = files.repartition(core_count(files.sparkSession)).withColumn(
        "safe_name", when(is_safe_name(name_col), name_col)
    )
    files = materialize(
        named_files.add_file_metadata(files, watch.bucket_path, "safe_name"),
        f"{temp_dir}/files",
    )
    existing_files = files.filter("file_bytes IS NOT NULL").select(
        name_col, "file_bytes", "modified_ns"
    )
    lines = named_files.read_lines(
        existing_files,
        watch.bucket_path,
        named_files.task_count_for_files(existing_files),
    )
    lines = materialize(
        lines.select(
            name_col, "line_text", isnull("line_text").alias("changed"), row_id
        ),
        f"{temp_dir}/lines",
    )

    error_code = (
        when(col("safe_name").isNull(), "unsafe_name")
        .when(col("name_refused"), "unreadable_name")
        .when(col("file_bytes").isNull(), "missing_file")
        .when(col("changed"), "changed_file")
    )
    line_stats = lines.groupBy(name_col).agg(
        count("*").alias("left_rows"), bool_or("changed").alias("changed")
    )
    files = materialize(
        files.join(line_stats, "object_name", "left").withColumn("problem", error_code),
        f"{temp_dir}/outcomes",
    )
    key_counts = files.filter("problem IS NULL AND left_rows > 0").select(
        name_col, "left_rows", "right_rows"
    )
    [total_rows] = key_counts.agg(
        expr("coalesce(sum(left_rows * right_rows), 0)")
    ).first()
    failed_deliveries = deliveries.join(
        files.filter("problem IS NOT NULL").select(name_col, "problem"), "object_name"
    )
    delivered_lines = tiled_join(
        lines, deliveries, key_counts, "object_name", total_rows
    )
    return delivered_lines.unionByName(
        failed_deliveries, allowMissingColumns=True
    ).select(*LINES_SCHEMA.names)
