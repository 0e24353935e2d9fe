"""Ranking and lookup joins for skewed data, where one group may hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from lakeferry.frames import can_broadcast
from lakeferry.llm.scratch import materialize_result

_SMALL_PARTITION_ROWS = 10_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rank_within_group(df: DataFrame, group_column: str, *keys: Column) -> DataFrame:
    """Add a consecutive, zero-based `rank` within each group, ordered by a hash of `keys`. The group must not be null.

    Each group is split into buckets (`band`) by the hash's leading bits. Each bucket is ranked independently and offset
    by the row count of the preceding buckets, so no task sorts a whole group and ranks do not depend on the number of
    buckets. If a hot key makes a bucket larger than an average shuffle partition, the bucket is split further.
    """
    num_partitions = get_shuffle_partitions(df)
    bucket_keys = [group_column, "band"]
    bucketed = df.withColumn("order", xxhash64(*keys))
    bucketed = bucketed.withColumn(
        "band", shiftright("order", 62 - num_partitions.bit_length())
    )
    buckets = materialize_result(
        _count_with_offsets(bucketed, [group_column], ["band"], "rank"), "bands"
    )
    total_rows, max_bucket_rows = (
        buckets.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    skew_threshold = max(total_rows // num_partitions, _SMALL_PARTITION_ROWS)

    def add_rank(subset: DataFrame) -> DataFrame:
        return _rank_from_offset(
            subset.join(disable_broadcast(buckets.drop("count")), bucket_keys),
            bucket_keys,
            "order",
            *keys,
        )

    if max_bucket_rows <= skew_threshold:
        return add_rank(bucketed).drop("order", "band")
    # Safe to broadcast: fewer than `num_partitions` buckets can exceed the threshold.
    skewed_buckets = broadcast(
        buckets.filter(col("count") > skew_threshold).drop("count")
    )
    non_skewed = add_rank(bucketed.join(skewed_buckets, bucket_keys, "left_anti"))
    return non_skewed.unionByName(
        _rank_by_input_partition(
            bucketed.join(skewed_buckets, bucket_keys), bucket_keys, keys
        )
    ).drop("order", "band")


def join_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized lookup table with one narrow row per key.

    Small tables are broadcast; larger ones rely on Spark's skew join handling to split hot keys.
    """
    return df.join(
        broadcast(lookup_df) if can_broadcast(lookup_df) else lookup_df, key, "left"
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a materialized table that grows with the corpus.

    Spark would otherwise decide whether to broadcast it from the size of its files, which compress about 20x.
    """
    return df.hint("merge")


def _count_with_offsets(
    df: DataFrame, group_keys: list[str], subgroup_keys: list[str], offset_column: str
) -> DataFrame:
    """Return each subgroup's row `count` and, in `offset_column`, the number of rows preceding it in its group."""
    offset = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy(*subgroup_keys)
    ) - col("count")
    return (
        df.groupBy(*group_keys, *subgroup_keys)
        .count()
        .withColumn(offset_column, offset)
    )


def _rank_from_offset(
    df: DataFrame, partition_keys: list[str], *order_by: Column | str
) -> DataFrame:
    """Rank the rows in each window partition, starting from the offset already in their `rank` column."""
    row_index = (
        row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)) - 1
    )
    return df.withColumn("rank", col("rank") + row_index)


def _rank_by_input_partition(
    df: DataFrame, bucket_keys: list[str], keys: Sequence[Column]
) -> DataFrame:
    """Rank skewed buckets in subgroups by key hash and input partition, which spreads out even identical rows.

    The input is materialized first so that retried tasks assign rows to the same subgroups.
    """
    df = materialize_result(df.withColumn("origin", spark_partition_id()), "crowded")
    subgroup_keys = ["order", "origin"]
    with_offsets = df.join(
        _count_with_offsets(df, bucket_keys, subgroup_keys, "before").drop("count"),
        bucket_keys + subgroup_keys,
    )
    with_offsets = with_offsets.withColumn("rank", col("rank") + col("before"))
    return _rank_from_offset(with_offsets, bucket_keys + subgroup_keys, *keys).drop(
        "origin", "before"
    )
