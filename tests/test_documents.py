"""Tests for the document store export jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import size

from lakeferry import storage
from lakeferry.errors import LoadRefused
from lakeferry.frames import create_local_df
from lakeferry.operators.json_rows import DOCUMENT, LINE, json_to_rows
from lakeferry.plans import documents
from lakeferry.queries.inputs import read_table
from lakeferry.reports.documents import profile_fields, propose_schemas
from lakeferry.schema import Schema
from tests.support import plain
from tests.support.compare import (
    assert_rows,
    to_local_path,
    get_physical_plan,
    collect_rows,
)
from tests.support.odd_tables import make_timestamp
from tests.support.stages import Stopped, write_file, stop


def make_documents_df(spark, *days: int):
    rows = [
        ("cities", f"d{day}", f'{{"day": {day}, "gone": null}}', make_timestamp(day))
        for day in days
    ]
    return create_local_df(
        spark,
        rows,
        "collection_path string, doc_id string, doc_json string, update_time timestamp",
    )


def test_backup_restores_all_documents(spark, work, any_dir):
    documents.back_up_store(
        read_table(spark, any_dir, "store_documents"), work.path("backup")
    )
    restored_df = documents.read_backup(spark, work.path("backup")).select(
        "collection_path", "doc_id", "update_time", "doc_json"
    )
    assert_rows(
        [(*row[:3], plain.parse_object(row[3])) for row in collect_rows(restored_df)],
        [
            (d.collection_path, d.doc_id, d.update_time, d.fields)
            for d in plain.documents(any_dir)
        ],
    )


def test_documents_exceeding_parser_limits_are_preserved(spark, work):
    members = {
        "string": f'"v":"{"é" * 20_000_001}"',
        "key": f'"{"k" * 50_001}":true',
        "masked key": f'"{"~" * 9000}":true',
        "number": f'"v":{"7" * 5000}',
        "depth": f'"v":{"[" * 1500}{"]" * 1500}',
    }
    valid_docs = {
        name: f'{{"name":"{name}","gone":null,{member}}}'
        for name, member in members.items()
    }
    # The truncated copies are synthetic malformed input.
    rows = [
        ("apps", name, text, make_timestamp(1))
        for name, doc in valid_docs.items()
        for text in (f" {doc}", doc[:-1])
    ]
    store_df = create_local_df(
        spark,
        rows,
        "collection_path string, doc_id string, doc_json string, update_time timestamp",
    )

    scanned_df = documents.scan_documents(store_df, "apps").select(
        DOCUMENT.string("name"), size(DOCUMENT.keys())
    )
    assert_rows(scanned_df, [(name, 3) for name in members])
    documents.export_collection(store_df, "apps", work.path("apps.json"))
    exported_lines = to_local_path(work.path("apps.json")).read_text().splitlines()
    assert sorted(exported_lines) == sorted(
        text.replace('"gone":null,', "") for text in valid_docs.values()
    )
    documents.back_up_store(store_df, work.path("backup"))
    assert (
        dict(
            collect_rows(
                documents.read_backup(spark, work.path("backup"))["doc_id", "doc_json"]
            )
        )
        == valid_docs
    )
    assert json_to_rows(store_df.selectExpr("doc_json AS line_text")).filter(
        LINE.is_object()
    ).count() == len(members)
    type_counts = dict(
        profile_fields(store_df).groupBy("value_kind").sum("doc_count").collect()
    )
    assert type_counts == {
        "string": 6,
        "null": 5,
        "boolean": 2,
        "number": 1,
        "array": 1500,
    }


@pytest.mark.parametrize("report", [profile_fields, propose_schemas])
def test_report_scans_documents_once_and_shuffles_only_counts(
    spark, sample_dir, report
):
    plan = get_physical_plan(report(read_table(spark, sample_dir, "store_documents")))
    assert [
        plan.count(node)
        for node in ("FileScan", "aggregate(regexp_extract_all", "Exchange")
    ] == [1, 1, 1]
    assert "MapInArrow" not in plan


def test_collection_filter_is_pushed_down(spark, sample_dir):
    cities_df = documents.scan_documents(
        read_table(spark, sample_dir, "store_documents"), "cities"
    )
    assert "EqualTo(collection_path,cities)" in get_physical_plan(cities_df)


@pytest.mark.parametrize(
    "document", ["parse_json(doc_json)", "from_json(doc_json, 'day int, gone string')"]
)
def test_export_accepts_variant_and_struct_documents(spark, work, document):
    store_df = make_documents_df(spark, 1).selectExpr(
        "collection_path", f"{document} AS doc_json"
    )
    documents.export_collection(store_df, "cities", work.path("cities.json"))
    assert to_local_path(work.path("cities.json")).read_text() == '{"day":1}\n'


def test_unknown_collection_exports_empty_file(spark, work):
    documents.export_collection(
        make_documents_df(spark, 1), "Cities", work.path("cities.json")
    )
    assert to_local_path(work.path("cities.json")).read_bytes() == b""


def test_loads_collection_via_export_file(spark, work):
    schema_path = write_file(
        work.path("schema.json"), Schema.flat(day="STRING").to_json()
    )
    table = work.table("cities")
    documents.load_collection(
        make_documents_df(spark, 1, 2),
        "cities",
        work.path("c.json"),
        schema_path,
        table.name,
        work.temp_dir,
    )
    assert_rows(table.read(), [("1",), ("2",)])


def test_loads_collection_group_with_inferred_schema(spark, work):
    json_docs = [
        '{"n": 1, "r": {"x": [1.5], "s": {"y": true}}, "r0": "a", "gone": null}',
        '{"n": 2.0, "r": {"x": [2]}}',
        *(
            '{"mixed": 1}',
            '{"mixed": "a"}',
            '{"odd key": 1}',
            '{"twin": 1}',
            '{"Twin": 1}',
            '{"hollow": {}}',
        ),
    ]
    rows = [(f"cities/{n}/parts", "d", doc) for n, doc in enumerate(json_docs)] + [
        ("cities", "d", '{"n": "other"}')
    ]
    store_df = create_local_df(
        spark, rows, "collection_path string, doc_id string, doc_json string"
    )
    table = work.table("parts")
    documents.load_group_with_inferred_schema(
        store_df, "parts", work.path("schema.json"), table.name, work.temp_dir
    )
    typed_rows = [
        (1, {"s": {"y": True}, "x": [1.5]}, "a", None),
        (2, {"s": None, "x": [2.0]}, None, None),
    ]
    assert_rows(
        table.read(),
        typed_rows
        + [(None, None, None, doc.replace(": ", ":")) for doc in json_docs[2:]],
    )
    with pytest.raises(LoadRefused, match="no field that can be declared"):
        documents.load_group_with_inferred_schema(
            store_df, "none", work.path("none.json"), table.name, work.temp_dir
        )


def test_high_cardinality_keys_remain_in_json_column(spark, work):
    doc_expr = """format_string('{"name":"n","seen":{"u%d":true}}', id) AS doc_json"""
    store_df = spark.range(12_000).selectExpr("'apps' AS collection_path", doc_expr)
    table = work.table("apps")
    documents.load_group_with_inferred_schema(
        store_df, "apps", work.path("schema.json"), table.name, work.temp_dir, columns=2
    )
    assert_rows(table.read(), collect_rows(store_df.selectExpr("'n'", "doc_json")))


def test_all_sample_districts_match_inferred_schema(spark, work, sample_dir):
    store_df = read_table(spark, sample_dir, "store_documents")
    table = work.table("districts")
    documents.load_group_with_inferred_schema(
        store_df, "districts", work.path("s.json"), table.name, work.temp_dir
    )
    fields = plain.parse_schema(to_local_path(work.path("s.json")).read_text())
    districts = [
        plain.drop_null_fields(json.loads(d.doc_json))
        for d in plain.documents(sample_dir)
        if d.group == "districts"
    ]
    assert_rows(
        table.read(),
        [
            (*plain.validate_line(json.dumps(d), fields).record.values(), None)
            for d in districts
        ],
    )


def test_incremental_export_resumes_from_saved_watermark(spark, work, monkeypatch):
    output_dir = work.path("runs")
    documents.export_changes(
        make_documents_df(spark, 1, 2, 3), "cities", output_dir, make_timestamp(2)
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "write_text", stop)
        documents.export_changes(
            make_documents_df(spark, 1, 2, 3), "cities", output_dir, make_timestamp(3)
        )
    for days in ([1, 2, 3], [1, 2, 3], [1, 2, 3, 4]):
        documents.export_changes(make_documents_df(spark, *days), "cities", output_dir)
    exported_df = documents.read_changes(spark, output_dir).select(
        "run_no", "doc_id", "doc_json"
    )
    assert_rows(
        exported_df,
        [
            (run, f"d{day}", f'{{"day":{day}}}')
            for run, day in [(1, 1), (2, 2), (2, 3), (4, 4)]
        ],
    )
    assert to_local_path(f"{output_dir}/run-000003.json").read_bytes() == b""
    with pytest.raises(LoadRefused, match="before the saved cut-off"):
        documents.export_changes(
            make_documents_df(spark, 1), "cities", output_dir, make_timestamp(2)
        )


def test_incremental_export_and_load_support_sharded_output(spark, work, monkeypatch):
    store_df = make_documents_df(spark, 1, 2, 3)
    output_dir = work.path("changes")
    documents.export_changes(store_df, "cities", output_dir, make_timestamp(2))
    monkeypatch.setattr(documents.ndjson, "write_file", stop)
    for _ in range(2):
        assert to_local_path(
            documents.export_changes(store_df, "cities", output_dir, sharded=True)
        ).is_dir()
    assert_rows(
        documents.read_changes(spark, output_dir).select("run_no", "doc_id"),
        [(1, "d1"), (2, "d2"), (2, "d3")],
    )

    schema = Schema.of(spark.range(0).toDF("day").schema)
    table = work.table("cities")
    schema_path = write_file(work.path("cities.json"), schema.to_json())
    for collection, days in [("cities", [1, 2, 3]), ("unknown", [])]:
        documents.load_collection(
            store_df,
            collection,
            work.path("out"),
            schema_path,
            table.name,
            work.temp_dir,
            sharded=True,
        )
        assert_rows(spark.table(table.name), zip(days))
