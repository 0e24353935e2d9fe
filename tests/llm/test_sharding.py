from __future__ import annotations

from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from lakeferry.llm import queries
from lakeferry.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm import corpora
from tests.support import plain
from tests.support.compare import assert_rows, get_physical_plan, collect_rows


def sample_shard_ids(spark, weights: list[float]) -> list[int]:
    return (
        spark.range(20_000)
        .select(shard_for_key(col("id"), weights))
        .toArrow()[0]
        .to_pylist()
    )


def assert_contiguous_slots(assigned_df) -> None:
    for slots in plain.group_by(
        collect_rows(assigned_df["shard", "slot"]), lambda row: row[0]
    ).values():
        assert sorted(slot for _, slot in slots) == list(range(len(slots)))


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(sample_shard_ids(spark, [1, 0, 2.5, 6.5]))
    assert [counts[shard] / 20_000 for shard in range(4)] == pytest.approx(
        [0.1, 0, 0.25, 0.65], abs=0.01
    )


def test_resharding_moves_rows_only_to_or_from_changed_shard(spark):
    before = sample_shard_ids(spark, [1] * 9)
    target_shards = [
        new for old, new in zip(before, sample_shard_ids(spark, [1] * 10)) if old != new
    ]
    assert set(target_shards) == {9} and len(target_shards) == pytest.approx(
        2000, rel=0.1
    )
    assert {
        old
        for old, new in zip(before, sample_shard_ids(spark, [1, 1, 0, *[1] * 6]))
        if old != new
    } == {2}


def test_slots_do_not_depend_on_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    assigned_df = assign_shards(df, [1, 5])
    assert_contiguous_slots(assigned_df)
    assert_rows(assign_shards(df.repartition(5), [1, 5]), collect_rows(assigned_df))


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_is_split_across_tasks_and_preserves_slot_order(spark, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(90_000, numPartitions=24).select(
        when(col("id") % 3 > 0, col("id")).otherwise(hot)
    )
    assigned_df = assign_shards(df.toDF("doc_id"), [1, 1]).withColumn(
        "task", spark_partition_id()
    )
    rows = sorted(assigned_df.collect(), key=lambda row: (row.shard, row.slot))
    assert_contiguous_slots(assigned_df)
    assert (
        len(rows) == 90_000
        and max(Counter(row.task for row in rows if row.doc_id == hot).values())
        < 10_000
    )

    deduped_df = assign_shards(df.distinct().toDF("doc_id"), [1, 1]).orderBy(
        "shard", "slot"
    )
    assert [key for key, _ in groupby(row.doc_id for row in rows)] == [
        row.doc_id for row in deduped_df.collect()
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assigned_df = assign_shards(odd_docs, [1, 1])
    assert_contiguous_slots(assigned_df)
    assert_rows(assigned_df[odd_docs.columns[:4]], corpora.make_edge_case_rows())
    assert assigned_df["doc_id", "shard"].distinct().count() == len(
        {row[0] for row in corpora.make_edge_case_rows()}
    )
    assert (
        corpora.preserves_conflicting_columns(assigned_df, "shard", "slot")
        and assign_shards(no_docs, [1]).count() == 0
    )


def test_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500).toDF("doc_id"), [1, 1]), str(tmp_path / "shards")
    )
    slots = pq.read_table(sorted((tmp_path / "shards/shard=1").glob("*.parquet")))[
        "slot"
    ].to_pylist()
    assert slots == list(range(len(slots))) and 200 < len(slots) < 300


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)


def test_document_shards_on_sample_data(spark, sample_dir):
    result = queries.document_shards(spark, sample_dir)
    assert_contiguous_slots(result)
    expected_sizes = [
        (doc.doc_id, len(doc.text.encode()) + 16)
        for doc in plain.read(sample_dir, "documents")
    ]
    assert_rows(result["doc_id", "size"], expected_sizes)
    assert result.filter(
        "grown_shard NOT IN (shard, 40)"
    ).isEmpty() and not corpora.uses_python(get_physical_plan(result))
