from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.functions import window

from lakeferry.errors import LoadRefused, refusing
from lakeferry.frames import create_local_df
from lakeferry.functions import paths
from lakeferry.operators import routing
from lakeferry.sources.topic import from_kafka
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.odd_tables import make_timestamp

NAME_PARTS = [
    ("/tmp/report.json", "report.json", "report", "json"),
    ("d/a.b.json", "a.b.json", "a.b", "json"),
    ("d.x/a", "a", "a", ""),
    ("d/.json", ".json", "", "json"),
    ("d/a.", "a.", "a", ""),
    ("d/x/", "x", "", ""),
    ("d\\a.json", "d\\a.json", "a", "json"),
]


def make_messages_df(spark, *files: tuple[str, str]):
    return create_local_df(
        spark,
        [(json.dumps({"bucket": bucket, "name": name}),) for bucket, name in files],
        "payload string",
    )


def test_extracts_file_name_base_name_and_extension(spark):
    names_df = create_local_df(spark, [row[:1] for row in NAME_PARTS], "name string")
    assert_rows(
        names_df.select(
            "name",
            paths.file_name("name"),
            paths.base_name("name"),
            paths.extension("name"),
        ),
        NAME_PARTS,
    )


def test_data_folder_matches_as_substring_and_paths_concatenate_without_separators(
    spark,
):
    config = routing.Watch(
        "someBucket",
        data_folder="test_data",
        schema_folder="test_schema",
        dataset="d",
        project="p",
    )
    messages_df = make_messages_df(
        spark,
        ("someBucket", "test_data.json"),
        ("someBucket", "test.json"),
        ("other", "test_data.json"),
    )
    routes_df = routing.route_notifications(
        routing.filter_notifications(messages_df, config), config
    )
    assert_rows(
        routes_df.select("data_path", "schema_path", "table_spec"),
        [
            (
                "gs://someBuckettest_datatest_data.json",
                "gs://someBuckettest_schematest_data.json",
                "p:d.test_data",
            )
        ],
    )


def test_routing_parses_each_payload_once(spark):
    config = routing.Watch("b")
    messages_df = spark.range(9).selectExpr("string(id) AS payload")
    plan = get_physical_plan(
        routing.route_notifications(
            routing.filter_notifications(messages_df, config), config
        ).filter("is_safe")
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("payload", ["ping", '{"name":"a"}', '{"name":7,"bucket":"b"}'])
def test_strict_parsing_rejects_malformed_payload(spark, payload):
    with pytest.raises(LoadRefused) as exc_info, refusing():
        routing.parse_notifications(
            create_local_df(spark, [(payload,)], "payload string"), strict=True
        ).count()
    assert payload in str(exc_info.value)


@pytest.mark.parametrize("minutes", [1, 7, 60, 1440])
def test_assigned_windows_match_spark_tumbling_windows(spark, minutes):
    timestamps = [
        make_timestamp(10, 10),
        make_timestamp(10, 10, -1),
        dt.datetime(1969, 12, 31, 23, 59, 1, tzinfo=dt.UTC),
    ]
    messages_df = create_local_df(
        spark, list(zip(timestamps)), "publish_time timestamp"
    )
    expected_df = messages_df.select(
        "publish_time", window("publish_time", f"{minutes} minutes")
    ).select("publish_time", "window.*")
    assert (
        routing.assign_windows(messages_df, minutes).collect() == expected_df.collect()
    )


def test_converts_kafka_records_to_messages(spark):
    header_type = "struct<key: string, value: binary>"
    schema = f"partition int, offset long, timestamp timestamp, value binary, headers array<{header_type}>"
    records = [
        (
            0,
            5,
            make_timestamp(1),
            b"{}",
            [{"key": "eventType", "value": b"OBJECT_DELETE"}],
        ),
        (1, 5, make_timestamp(2), None, None),
    ]
    expected = [
        (5, make_timestamp(1), "OBJECT_DELETE", "{}"),
        (2**48 + 5, make_timestamp(2), None, ""),
    ]
    assert_rows(from_kafka(create_local_df(spark, records, schema)), expected)
