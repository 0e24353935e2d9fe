"""Data skew tests: a hot key with a third of all rows is split across tasks, even with auto-broadcast disabled."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, size, spark_partition_id

from lakeferry.frames import create_empty_df, materialize, create_local_df
from lakeferry.operators import keyed
from lakeferry.operators.routing import Watch
from lakeferry.reports import landing, notifications, tables
from lakeferry.sinks.tables import LOAD_WINDOW
from lakeferry.sources import named_files
from lakeferry.sources.inventory import Inventory
from lakeferry.streaming.decisions import LoadRules
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.odd_tables import make_timestamp
from tests.support.stages import LandingZone, write_file

ROW_COUNT = 60_000

# Spark's thresholds, scaled down for the small test dataset.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def rows(spark, work):
    """Return a skewed DataFrame where `id` is unique and `key` is 0 in a third of the rows."""
    session = spark.newSession()
    for name, value in LOW_THRESHOLD_CONF.items():
        session.conf.set(name, value)
    skewed_df = session.range(ROW_COUNT).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    return materialize(skewed_df, work.path("rows"))


def get_largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def uses_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in get_physical_plan(df)


def make_inventory(files_df, lines_df) -> Inventory:
    objects_df = files_df.selectExpr(
        "id AS object_id",
        "'b' AS bucket_name",
        "concat(text, '/data/t.json') AS object_name",
        "timestamp(id) AS created_at",
    )
    return Inventory(
        objects_df,
        lines_df,
        create_empty_df(
            files_df.sparkSession, "schema_path string, schema_json string"
        ),
    )


@pytest.mark.parametrize("broadcast_rows", [ROW_COUNT - 1, ROW_COUNT])
def test_inventory_distributes_large_file_lines_across_partitions(
    rows, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("lakeferry.frames.BROADCAST_ROWS", broadcast_rows)
    inventory = make_inventory(rows, rows.toDF("line_no", "object_id", "line_text"))
    lines_df = inventory.lines_of(inventory.objects)
    assert lines_df.count() == ROW_COUNT and get_largest_partition_share(lines_df) < 0.2
    assert ("Broadcast" in get_physical_plan(lines_df)) == (broadcast_rows == ROW_COUNT)


def test_large_file_is_read_in_parallel(spark, work):
    write_file(work.path("bucket/huge"), "a line\n" * ROW_COUNT)
    files_df = named_files.add_file_metadata(
        create_local_df(spark, [("huge",)], "object_name string"), work.path("bucket")
    )
    assert (
        get_largest_partition_share(
            named_files.read_lines(
                files_df, work.path("bucket"), tasks=8, range_bytes=10_000
            )
        )
        < 0.2
    )


@pytest.mark.parametrize("broadcast_rows", [0, ROW_COUNT])
def test_file_with_many_notifications_is_written_in_parallel(
    work, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("lakeferry.streaming.batches.BROADCAST_ROWS", broadcast_rows)
    zone = LandingZone(work)
    zone.declare("t", id="INTEGER")
    hot_file = zone.upload("hot/t", *({"id": i} for i in range(300)), "made-up damage")
    zone.announce(
        *[hot_file] * 2000, zone.upload("t", {"id": -1}), zone.upload("empty/t")
    )
    zone.run(rules=LoadRules(line_by_line=True))

    loaded_df = zone.loader().table("t").read()
    assert dict(loaded_df.groupBy("id").count().collect()) == dict.fromkeys(
        range(300), 2000
    ) | {-1: 1}
    assert zone.loader().quarantined().count() == 2000
    rows_per_file = [
        row["count"]
        for row in loaded_df.select(input_file_name().alias("f"))
        .groupBy("f")
        .count()
        .collect()
    ]
    assert max(rows_per_file) < sum(rows_per_file) / 3


@pytest.mark.parametrize("broadcast_rows", [30, ROW_COUNT])
def test_lines_are_not_shuffled_when_few_files_are_redelivered(
    work, monkeypatch, capsys, broadcast_rows
):
    monkeypatch.setattr("lakeferry.streaming.batches.BROADCAST_ROWS", broadcast_rows)
    zone = LandingZone(work)
    zone.declare("t", id="INTEGER")
    *single_delivery_files, null_time_file, redelivered_file = (
        zone.upload(f"{i}/t", {"id": i}) for i in range(42)
    )
    rejected_file = zone.upload("refused/t", {"id": -1}, "made-up damage")
    empty_file = zone.upload("empty/t")
    zone.announce(
        *single_delivery_files,
        *[redelivered_file] * 18,
        *[rejected_file, empty_file] * 50,
        when=make_timestamp(1),
    )
    zone.announce(redelivered_file, when=make_timestamp(2))
    zone.announce(null_time_file, redelivered_file, when=None)
    loader = zone.loader(monitors=[lambda batch: batch.rows("t").explain("formatted")])
    loader.replay(work.spark.read.parquet(zone.topic.location), "all")

    first_window, second_window = (
        int(make_timestamp(day).timestamp()) // 3600 for day in (1, 2)
    )
    expected = [
        *((i, first_window) for i in range(40)),
        (40, None),
        *[(41, first_window)] * 18,
        (41, second_window),
        (41, None),
    ]
    assert_rows(
        loader.table("t")
        .read(lineage=True)
        .selectExpr("id", f"bigint({LOAD_WINDOW}) DIV 3600"),
        expected,
    )
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan and not re.search(
        r"\) Exchange\nInput .*\b(?:id|record|_extract_id)#", plan
    )


def test_tiled_join_shuffles_only_the_hot_file(work, monkeypatch):
    tiled_files = []

    def spy_tiled_join(left, right, sizes, key, result_rows):
        tiled_files.extend(row[key] for row in sizes.collect())
        return keyed.tiled_join(left, right, sizes, key, result_rows)

    monkeypatch.setattr("lakeferry.streaming.batches.tiled_join", spy_tiled_join)
    zone = LandingZone(work)
    zone.declare("t", id="INTEGER")
    hot_file = zone.upload("hot/t", *[{"id": 0}] * 300)
    redelivered_file = zone.upload("twice/t", {"id": 2})
    rejected_file = zone.upload("refused/t", {"id": 3}, "made-up damage")
    zone.announce(
        *[hot_file] * 400,
        zone.upload("t", {"id": 1}),
        redelivered_file,
        redelivered_file,
        rejected_file,
    )
    zone.run()

    assert dict(zone.loader().table("t").read().groupBy("id").count().collect()) == {
        0: 120_000,
        1: 1,
        2: 2,
    }
    assert tiled_files == [hot_file]


def test_get_latest_rows_uses_skew_join(rows):
    assert uses_skew_join(
        keyed.get_latest_rows(
            rows.withColumn("version", col("key") + 1), ["key"], "version"
        )
    )


def test_upsert_and_reconcile_use_skew_join(rows):
    source_df = rows.withColumn("key", col("id"))
    assert uses_skew_join(keyed.upsert(rows, source_df, ["key"], ["text"]))
    assert uses_skew_join(tables.reconcile_copy(source_df, rows, "key", "id"))


def test_find_duplicate_files_uses_skew_join(rows):
    inventory = make_inventory(
        rows,
        rows.selectExpr("id AS object_id", "1 AS line_no", "string(key) AS line_text"),
    )
    duplicates_df = landing.find_duplicate_files(inventory, Watch("b"))
    assert duplicates_df.count() == ROW_COUNT / 3 - 1 and uses_skew_join(duplicates_df)


def test_find_route_collisions_uses_skew_join(rows):
    payload = "to_json(named_struct('bucket', 'b', 'name', concat(text, '/data/t', key, '.json')))"
    messages_df = rows.selectExpr(
        "timestamp(id) AS publish_time", f"{payload} AS payload"
    )
    assert uses_skew_join(notifications.find_route_collisions(messages_df, Watch("b")))


def test_nest_children_keeps_all_children_of_hot_key(rows):
    sizes_df = keyed.nest_children(
        rows.selectExpr("id AS key"), rows, "key", "children"
    ).select(size("children").alias("size"))
    assert tuple(sizes_df.agg(F.sum("size"), F.max("size")).first()) == (
        ROW_COUNT,
        ROW_COUNT // 3,
    )
