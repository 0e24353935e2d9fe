"""Read a topic of file notifications as a stream."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftleft, try_element_at
from pyspark.sql.types import StructType

from lakeferry import storage
from lakeferry.errors import LoadRefused

MESSAGE_SCHEMA = (
    "message_id BIGINT, publish_time TIMESTAMP, event_type STRING, payload STRING"
)
OBJECT_FINALIZE_EVENT = "OBJECT_FINALIZE"

_OFFSET_BITS = 48
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv", "xml", "text")


@dataclass(frozen=True)
class Topic:
    """Configuration for a streaming source of notification messages.

    `format` is any streaming source. `location` is its folder or file, if it has one, or the topic
    name for `kafka`. `options` are passed to the reader, for example to limit the micro-batch size.

    Sources that do not match `MESSAGE_SCHEMA` need `columns`, which maps each field of that schema to a
    source column or SQL expression. Only `payload` is required; it may be a string or UTF-8 bytes.
    For file sources with a mapping, the schema is inferred unless `schema` is given.
    """

    location: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream one `MESSAGE_SCHEMA` row per delivery, leaving the payload unparsed.

        Raises `LoadRefused` if the column mapping is invalid.
        """
        source_df = self._records(spark)
        if self.columns:
            return map_columns(source_df, self.columns)
        return from_kafka(source_df) if self.format == "kafka" else source_df

    def _records(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.format == "kafka":
            return reader.options(subscribe=self.location, includeHeaders="true").load()
        if self.format not in _FILE_FORMATS:
            return reader.load(self.location, schema=self.schema)
        path = storage.escape_glob(self.location)
        schema = self.schema
        if schema is None:
            schema = (
                spark.read.load(path, self.format, **self.options).schema
                if self.columns
                else MESSAGE_SCHEMA
            )
        if storage.is_file(spark, self.location):
            # File streams require a folder or a glob, so express a single file as a glob.
            folder, slash, name = path.rpartition("/")
            path = f"{folder}{slash}{{{name}}}"
        return reader.load(path, schema=schema)


def map_columns(source_df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Project source records onto `MESSAGE_SCHEMA`. Unmapped fields are null; null payloads become empty strings."""
    schema = StructType.fromDDL(MESSAGE_SCHEMA)
    if "payload" not in column_mapping or column_mapping.keys() - schema.names:
        raise LoadRefused(
            f"a mapping needs the payload, and can have only {', '.join(schema.names)}"
        )
    try:
        mapped_cols = [
            expr(column_mapping.get(f.name, "NULL")).try_cast(f.dataType).alias(f.name)
            for f in schema
        ]
        return source_df.select(mapped_cols).fillna({"payload": ""})
    except AnalysisException as error:
        raise LoadRefused(
            f"the source does not fit its mapping: {error.getMessage().partition(';')[0]}"
        ) from None


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGE_SCHEMA`.

    The message ID combines the partition and offset, and the event type comes from the `eventType` header.
    """
    event_headers = F.filter("headers", lambda header: header["key"] == "eventType")
    return kafka_df.select(
        (shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        try_element_at(event_headers, lit(-1))["value"]
        .cast("string")
        .alias("event_type"),
        coalesce(col("value").cast("string"), lit("")).alias("payload"),
    )
