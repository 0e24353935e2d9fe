"""Audits of the notification topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    percentile_approx,
    substring_index,
    unix_micros,
    when,
)

from lakeferry.functions.paths import base_name
from lakeferry.functions.times import utc_day
from lakeferry.functions.values import parse_timestamp
from lakeferry.operators.routing import Watch, filter_notifications, parse_notifications
from lakeferry.sources.inventory import Inventory

_QUANTILES = {"p50_lag_us": 0.5, "p95_lag_us": 0.95, "p99_lag_us": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def find_route_collisions(messages: DataFrame, watch: Watch) -> DataFrame:
    """Find root folders that route to the same table, which can happen because routing uses only base names."""
    files = (
        filter_notifications(messages, watch)
        .groupBy("object_name")
        .agg(
            count("*").alias("deliveries"), F.max("publish_time").alias("last_publish")
        )
    )
    root_folder = substring_index("object_name", watch.data_folder, 1)
    roots = files.groupBy(
        base_name("object_name").alias("table_name"), root_folder.alias("root_folder")
    ).agg(
        count("*").alias("file_count"),
        F.sum("deliveries").alias("deliveries"),
        F.max("last_publish").alias("last_publish"),
    )
    multi_root_tables = roots.groupBy("table_name").count().filter("count > 1")
    # The hint is needed because Spark only splits a skewed join key if both sides come directly from a shuffle.
    return roots.join(multi_root_tables.hint("rebalance"), "table_name", "left_semi")


def reconcile_with_listing(
    messages: DataFrame, inventory: Inventory, watch: Watch
) -> DataFrame:
    """Reconcile notifications with the listing, marking each file as `missing`, `unannounced`, `once` or `repeated`.

    `surplus_lines` is the number of extra rows that duplicate deliveries would add to the file's table.
    """
    notified_files = (
        filter_notifications(messages, watch)
        .groupBy("object_name")
        .agg(
            count("*").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
        )
    )
    listed_files = inventory.with_line_counts(inventory.data_files(watch)).select(
        "object_name", "line_count"
    )
    deliveries = col("deliveries")
    status = (
        when(col("line_count").isNull(), "missing")
        .when(deliveries == 0, "unannounced")
        .when(deliveries == 1, "once")
        .otherwise("repeated")
    )
    duplicate_lines = when(
        status == "repeated", col("line_count") * (deliveries - 1)
    ).otherwise(0)
    return (
        notified_files.join(listed_files, "object_name", "full")
        .fillna(0, ["deliveries", "messages"])
        .select(
            "object_name",
            "deliveries",
            "messages",
            status.alias("finding"),
            duplicate_lines.alias("surplus_lines"),
        )
    )


def estimate_lags(messages: DataFrame) -> DataFrame:
    """Estimate the lag from file update to message publication, in microseconds, per bucket and day.

    Redeliveries are deduplicated. Quantiles come from mergeable sketches, which avoids sorting each day's data.
    """
    lags = parse_notifications(messages, also=("updated",)).select(
        "message_id",
        "bucket_name",
        utc_day("publish_time").alias("publish_day"),
        (unix_micros("publish_time") - unix_micros(parse_timestamp("updated"))).alias(
            "lag"
        ),
    )
    summary = (
        lags.dropna()
        .distinct()
        .groupBy("bucket_name", "publish_day")
        .agg(
            count("*").alias("message_count"),
            F.min("lag").alias("min_lag_us"),
            F.max("lag").alias("max_lag_us"),
            percentile_approx(
                "lag", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    # Clamp the estimates: the sketches store doubles, which can round a very large lag past the exact min or max.
    quantiles = (
        greatest(least(col("estimates")[i], "max_lag_us"), "min_lag_us").alias(name)
        for i, name in enumerate(_QUANTILES)
    )
    return summary.select(
        "bucket_name", "publish_day", "message_count", "max_lag_us", *quantiles
    )
