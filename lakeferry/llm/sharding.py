"""Sharding by weighted rendezvous hashing.

Each shard is scored by hashing the record's key with the shard index, and the record goes to the highest-scoring one.
Shards thus receive records in proportion to their weights, and adding, retiring or reweighting a shard only moves
records to or from that shard.

Only the key is read, cast to a string, so texts may be null, empty or long. Rows with equal keys, including null,
share a shard and get consecutive slots; numbering for a hot key is spread across tasks. Output columns overwrite
existing columns of the same name. Empty input produces empty output.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, from_json, lit, log, struct, transform

from lakeferry.frames import column_named
from lakeferry.llm.columns import deterministic_uniform, unwrap_rows, wrap_rows
from lakeferry.llm.groups import rank_within_group


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's shard as an index into `weights`. A weight of 0 retires a shard without renumbering others."""
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "shard weights must be finite and not negative, and one must be positive"
        )
    active_shards = [
        {"shard": shard, "weight": weight}
        for shard, weight in enumerate(weights)
        if weight
    ]
    shards = from_json(
        lit(json.dumps(active_shards)), "array<struct<shard:int,weight:double>>"
    )

    def score_shard(entry: Column) -> Column:
        score = (
            log(deterministic_uniform(key.cast("string"), entry["shard"]))
            / entry["weight"]
        )
        return struct(score.alias("score"), entry["shard"].alias("shard"))

    return array_max(transform(shards, score_shard))["shard"]


def assign_shards(
    df: DataFrame, weights: Sequence[float], *, key_column: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based position in a deterministic permutation of the shard."""
    key = column_named(key_column).cast("string")
    ranked = rank_within_group(
        wrap_rows(df, key=key, shard=shard_for_key(key, weights)), "shard", col("key")
    )
    return unwrap_rows(ranked.withColumnRenamed("rank", "slot"), "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output to a new directory as Parquet, partitioned as `shard=N/` and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
