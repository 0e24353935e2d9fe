"""Publish file notifications to a topic, for object stores without native notifications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from lakeferry import storage
from lakeferry.errors import LoadRefused
from lakeferry.frames import create_local_df
from lakeferry.operators.routing import Watch
from lakeferry.sources.topic import OBJECT_FINALIZE_EVENT, Topic


def announce(
    spark: SparkSession, topic: Topic, watch_config: Watch, object_names: Sequence[str]
) -> None:
    """Publish one message per file to a folder-backed topic.

    The export jobs only give a file its final name once it is fully written, so an existence check is enough.
    """
    for name in object_names:
        if not storage.is_file(spark, f"{watch_config.bucket_path}/{name}"):
            raise LoadRefused(
                f"{watch_config.bucket_path}/{name} cannot be announced before it is written"
            )
    messages_df = create_local_df(
        spark, [(name,) for name in object_names], "name string"
    ).select(
        xxhash64(expr("uuid()")).alias("message_id"),
        current_timestamp().alias("publish_time"),
        lit(OBJECT_FINALIZE_EVENT).alias("event_type"),
        to_json(struct("name", lit(watch_config.bucket).alias("bucket"))).alias(
            "payload"
        ),
    )
    messages_df.write.save(topic.location, topic.format, mode="append")
