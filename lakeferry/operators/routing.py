"""Parse notification payloads and route the files they reference to their target tables.

Every step is a projection or a filter, so each works on both streaming and batch DataFrames, and
rows are routed independently of each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_string, lit, when

from lakeferry.errors import require
from lakeferry.frames import with_columns_no_pushdown
from lakeferry.functions import json_text, paths, times
from lakeferry.session import configure_session


@dataclass(frozen=True)
class Watch:
    """Configuration for which files to load and where to find their schemas and tables.

    An object is watched if its name contains `data_folder` anywhere. Paths concatenate `root`, `bucket`,
    a folder and the file name without separators, so the folders must include their own slashes.
    """

    bucket: str
    data_folder: str = "/data/"
    schema_folder: str = "/schema/"
    extension: str = "json"
    root: str = "gs://"
    dataset: str = "default"
    project: str | None = None

    @property
    def bucket_path(self) -> str:
        return self.root + self.bucket

    @property
    def full_dataset(self) -> str:
        return f"{self.project}:{self.dataset}" if self.project else self.dataset

    def schema_file(self, table_name: str) -> str:
        """Return the name of a table's schema file, which is the same as that of its data files."""
        return f"{table_name}.{self.extension}" if self.extension else table_name

    def schema_path(self, table_name: str) -> str:
        return self.bucket_path + self.schema_folder + self.schema_file(table_name)

    def skip_reason(self) -> Column:
        """Return why the file identified by `bucket_name` and `object_name` is skipped, or null if it is watched."""
        name = col("object_name")
        return (
            when(name.isNull(), "malformed")
            .when(~name.contains(self.data_folder), "other_folder")
            .when(col("bucket_name") != self.bucket, "other_bucket")
            .when(paths.extension(name) != self.extension, "other_extension")
        )

    def accepts(self) -> Column:
        """Return a predicate for files with no `skip_reason`, in a form that can be pushed down to the scan."""
        name = col("object_name")
        bucket_matches = col("bucket_name") == self.bucket
        return (
            bucket_matches
            & name.contains(self.data_folder)
            & (paths.extension(name) == self.extension)
        )


def parse_notifications(
    messages: DataFrame, *, strict: bool = False, also: tuple[str, ...] = ()
) -> DataFrame:
    """Parse each `payload`, adding `bucket_name`, `object_name` and `outcome`.

    The outcome is `ok`, `not_json`, or `missing_field` if `name` or `bucket` is not a top-level string.
    Both names are null unless it is `ok`. `also` lists additional top-level string fields to extract.
    With `strict`, a malformed payload fails any action, with the payload included in the error message.
    """
    configure_session(messages.sparkSession)
    parsed = with_columns_no_pushdown(
        messages.withColumn("_parsed", json_text.parse_object("payload")),
        _is_object=col("_parsed").isNotNull(),
        _bucket=json_text.get_string_field("_parsed", "payload", "bucket"),
        _name=json_text.get_string_field("_parsed", "payload", "name"),
        **{key: json_text.get_string_field("_parsed", "payload", key) for key in also},
    )
    is_valid = col("_bucket").isNotNull() & col("_name").isNotNull()
    if strict:
        parsed = require(
            parsed, is_valid, format_string("malformed notification: '%s'", "payload")
        )
    return parsed.select(
        *messages.columns,
        when(is_valid, "ok")
        .when(col("_is_object"), "missing_field")
        .otherwise("not_json")
        .alias("outcome"),
        when(is_valid, col("_bucket")).alias("bucket_name"),
        when(is_valid, col("_name")).alias("object_name"),
        *also,
    )


def filter_notifications(messages: DataFrame, config: Watch) -> DataFrame:
    """Parse notifications and keep those for watched files, regardless of event type."""
    return parse_notifications(messages).filter(config.accepts()).drop("outcome")


def route_notifications(notifications: DataFrame, config: Watch) -> DataFrame:
    """Add `data_path`, `schema_path`, `table_name`, `table_spec` and `is_safe`.

    Routing uses only the file name, so files with the same name in different folders share a schema and a table.
    """
    file_name = paths.file_name("object_name")
    table_name = paths.base_name("object_name")
    return notifications.withColumns(
        {
            "data_path": concat(
                lit(config.bucket_path + config.data_folder), file_name
            ),
            "schema_path": concat(
                lit(config.bucket_path + config.schema_folder), file_name
            ),
            "table_name": table_name,
            "table_spec": concat(lit(f"{config.full_dataset}."), table_name),
            "is_safe": paths.is_safe_name("object_name"),
        }
    )


def assign_windows(messages: DataFrame, minutes: int = 60) -> DataFrame:
    """Add the tumbling window bounds for `publish_time`. This is stateless, so no row is dropped as late data."""
    return messages.withColumns(
        {
            "window_start": times.window_start("publish_time", minutes),
            "window_end": times.window_end("publish_time", minutes),
        }
    )
