"""Tests for table sinks and the batch jobs that write to them."""

from __future__ import annotations

from decimal import Decimal
from itertools import count

import pytest

from lakeferry import storage
from lakeferry.errors import InvalidSchemaError, LoadRefused, SchemaConflictError
from lakeferry.frames import create_local_df
from lakeferry.plans import cleanup, files
from lakeferry.schema import Schema, with_required
from lakeferry.sinks.append import append_to_existing_table
from lakeferry.sinks.folded import MergeOnReadTable, aggregate_per_key_sql
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.projects import configure_projects
from lakeferry.sinks.tables import Table, create_dataset
from lakeferry.sources.text_files import read_pattern
from lakeferry.streaming.maintenance import compact_dataset
from tests.support.compare import (
    assert_rows,
    to_local_path,
    get_physical_plan,
    collect_rows,
)
from tests.support.stages import Stopped, to_ndjson, write_file, stop


def schema_file(work, name: str = "t", **types: str) -> str:
    return write_file(work.path(f"schema/{name}.json"), Schema.flat(**types).to_json())


def refresh_table(work, *records: dict | str, **types: str) -> Table:
    write_file(work.path("in/a.json"), to_ndjson(*records))
    table_name = work.table("t").name
    files.refresh_table(
        work.spark,
        work.path("in/*.json"),
        schema_file(work, **types),
        table_name,
        work.temp_dir,
    )
    return work.table("t")


@pytest.fixture
def accounts(spark, work) -> Table:
    df = create_local_df(
        spark, [(1, "a", Decimal(1))], "id int, name string, total decimal(6, 2)"
    )
    work.table("accounts").replace(df, with_required(df.schema, "id"))
    return work.table("accounts")


def test_refresh_creates_table_then_overwrites_data_and_schema(spark, work):
    refresh_table(work, {"a": 1}, {"a": 1}, a="INTEGER")
    assert_rows(spark.sql(f"SELECT a FROM {work.dataset}.t"), [(1,), (1,)])
    refresh_table(work, {"b": "x"}, b="STRING")
    assert_rows(spark.sql(f"SELECT * FROM {work.dataset}.t"), [("x",)])
    assert [table.name for table in spark.catalog.listTables(work.dataset)] == ["t"]


def test_refresh_with_same_schema_is_atomic_and_keeps_old_files(work, monkeypatch):
    old_location = refresh_table(work, {"a": 1}, a="INTEGER").details()["Location"]
    monkeypatch.setattr(Table, "_rename", stop)
    table = refresh_table(work, {"a": 2}, a="INTEGER")
    assert_rows(table.read(), [(2,)])
    assert cleanup.list_unreferenced_folders(work.spark, table.name) == [old_location]


def test_large_refresh_avoids_shuffles_and_python_udfs(work, monkeypatch):
    plans = []
    monkeypatch.setattr("lakeferry.frames._WELL_SPLIT_BYTES_PER_CORE", 0)
    monkeypatch.setattr(
        Table, "replace", lambda table, df, *_: plans.append(get_physical_plan(df))
    )
    refresh_table(work, {"a": 1}, a="INTEGER")
    assert "FileScan text" in plans[0] and not any(
        node in plans[0] for node in ("Exchange", "Python", "Arrow")
    )


def test_failed_refresh_preserves_table_and_leaves_no_orphan_files(spark, work):
    table = refresh_table(work, {"a": 1}, a="INTEGER")
    with pytest.raises(
        LoadRefused, match=r"""bad_type in .*/in/a.json: '{"b": "x"}'"""
    ):
        refresh_table(work, {"b": 2}, {"b": "x"}, b="INTEGER")
    with pytest.raises(InvalidSchemaError, match="no such schema file"):
        files.refresh_table(
            spark,
            work.path("none/*"),
            work.path("none.json"),
            table.name,
            work.temp_dir,
        )
    for pattern in ("none/*", "in"):
        with pytest.raises(LoadRefused, match="no file matches"):
            files.refresh_table(
                spark,
                work.path(pattern),
                work.path("schema/t.json"),
                table.name,
                work.temp_dir,
            )
    assert_rows(table.read(), [(1,)])
    assert len(list(to_local_path(work.path("warehouse/t.data")).iterdir())) == 1


@pytest.mark.parametrize(("renames", "expected"), [(0, 1), (1, 2), (2, 2)])
def test_crash_during_publish_leaves_old_or_new_table(
    work, monkeypatch, renames, expected
):
    table = refresh_table(work, {"a": 1}, a="INTEGER")
    rename = Table._rename
    completed_renames = []

    def rename_until_crash(self, old, new):
        if len(completed_renames) < renames:
            completed_renames.append(rename(self, old, new))
        if len(completed_renames) == renames:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_rename", rename_until_crash)
        refresh_table(work, {"b": 2}, b="INTEGER")
    assert_rows(table.read(), [(expected,)])
    assert_rows(refresh_table(work, {"c": 3}, c="INTEGER").read(), [(3,)])


def test_replacing_managed_table_keeps_its_files(spark, work):
    spark.range(3).write.saveAsTable(work.table("t").name)
    refresh_table(work, {"a": 1}, a="INTEGER")
    assert sorted(
        table.read().count() for table in Table.all_in(spark, work.dataset)
    ) == [1, 3]


def test_refresh_rejects_non_parquet_table(spark, work):
    spark.range(3).write.saveAsTable(work.table("t").name, format="orc")
    with pytest.raises(LoadRefused, match="not a Parquet table"):
        refresh_table(work, {"a": 1}, a="INTEGER")


def test_temp_dir_can_be_on_different_filesystem(spark, work):
    to_local_path(work.path("mounted")).mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.other.link./temp",
        to_local_path(work.path("mounted")).as_uri(),
    )
    work.table("t").replace(spark.range(3), temp_dir="viewfs://other/temp")
    assert work.table("t").read().count() == 3 and not list(
        to_local_path(work.path("mounted")).iterdir()
    )


def test_folders_are_refreshed_independently(spark, work):
    for name, value in {"good": 1, "Good": 2, "bad": "x", "undeclared": 1}.items():
        write_file(work.path(f"exports/{name}/a.json"), to_ndjson({"a": value}))
    for name in ("good", "Good", "bad"):
        schema_file(work, name, a="INTEGER")
    errors = files.refresh_folders(
        spark, work.path("exports"), work.path("schema"), work.dataset, work.temp_dir
    )
    assert [name for name, error in errors.items() if error] == ["bad", "undeclared"]
    assert '{"a": "x"}' in errors["bad"]
    assert [
        Table.named_after(spark, work.dataset, name).read().first().a
        for name in ("good", "Good")
    ] == [1, 2]


def test_dataset_location_can_contain_special_characters(spark, work):
    create_dataset(spark, f"{work.dataset}_odd", work.path("it's 100%41 é"))
    table = LoadTable(spark, f"{work.dataset}_odd.t")
    for _ in range(2):
        table.replace(spark.range(1))
    table.declare(Schema.flat(id="INTEGER"))
    table.add("second", spark.range(1, 2))
    table.change(["second"], lambda df: df)
    assert_rows(table.read(), [(0,), (1,)])
    assert len(list(to_local_path(work.path("it's 100%41 é/t.data")).iterdir())) == 4


def test_append_matches_columns_by_name_and_casts_values(spark, work, accounts):
    append_to_existing_table(
        create_local_df(spark, [(2.5, "2")], "TOTAL double, id string"),
        accounts.name,
        work.temp_dir,
    )
    assert_rows(accounts.read(), [(1, "a", Decimal(1)), (2, None, Decimal("2.5"))])


@pytest.mark.parametrize(
    ("columns", "rows", "reason"),
    [
        ("id int, about string", [(2, None)], "no column about"),
        ("name string", [("b",)], "required column id"),
        ("id int", [(2,), (None,)], "required column id"),
        ("id long", [(2,), (2**40,)], "does not convert"),
        ("id double", [(2.0,), (2.5,)], "does not convert"),
        ("id string", [("2",), ("two",)], "does not convert"),
        ("id int, total double", [(2, 0.125)], "does not convert"),
        ("id timestamp", [(None,)], "is timestamp, not int"),
    ],
)
def test_rejected_append_writes_no_rows(spark, work, accounts, columns, rows, reason):
    with pytest.raises(LoadRefused, match=reason):
        append_to_existing_table(
            create_local_df(spark, rows, columns), accounts.name, work.temp_dir
        )
    assert accounts.read().count() == 1


def test_append_ignores_uncommitted_output_of_killed_job(spark, work, accounts):
    df = create_local_df(spark, [(2,)], "id int")
    # Hadoop's output committer stages a finished task's output here until the job commits.
    df.write.parquet(
        f"{accounts.details()['Location']}/_temporary/0/task_202403010000_0001_m_000000"
    )
    append_to_existing_table(df, accounts.name, work.temp_dir)
    assert_rows(accounts.read().select("id"), [(1,), (2,)])


@pytest.mark.parametrize(
    "layout", ["", "PARTITIONED BY (region)", "CLUSTERED BY (id) INTO 1 BUCKETS"]
)
def test_append_is_atomic_when_interrupted_at_any_step(
    spark, work, monkeypatch, layout
):
    table = work.table("t")
    move = storage.move
    committed_appends = 0
    spark.sql(
        f"CREATE TABLE {table.name} (id BIGINT, region STRING) USING orc {layout}"
    )
    df = spark.range(3, numPartitions=3).selectExpr(
        "id", "array('a=/b', NULL, 'c')[id] AS region"
    )
    for stop_at in range(4):
        move_counter = count()
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(
                storage,
                "move",
                lambda *args: stop() if next(move_counter) == stop_at else move(*args),
            )
            append_to_existing_table(df, table.name, work.temp_dir)
        committed_appends += stop_at > 0
        assert_rows(table.read(), collect_rows(df) * committed_appends)
    assert [entry.name for entry in spark.catalog.listTables(work.dataset)] == ["t"]


def test_tables_are_isolated_per_project(spark, work):
    session = spark.newSession()
    configure_projects(
        session,
        {"shop-prod": f"{work.dataset}_p_", "example.com:test": f"{work.dataset}_t_"},
    )
    for row_count, project in enumerate(["shop-prod", "example.com:test"], 1):
        create_dataset(session, f"{project}:lake", work.path(f"project{row_count}"))
        Table(session, f"{project}:lake.users").replace(session.range(row_count))
    assert [
        Table(session, f"{name}:lake.users").read().count()
        for name in ("shop-prod", "example.com:test")
    ] == [1, 2]
    with pytest.raises(LoadRefused, match="project other is not configured"):
        files.refresh_folders(
            session,
            work.path("exports"),
            work.path("schema"),
            "other:lake",
            work.temp_dir,
        )
    configure_projects(session, {"other": work.dataset.upper()})
    with pytest.raises(LoadRefused, match="could share tables"):
        Table(session, "other:lake.users")


def test_append_and_deduplicate_preserve_partitioning(spark, work):
    table = work.table("t")
    schema_ddl = "id int, version int, region string"
    create_local_df(spark, [(1, 1, "x"), (2, 1, "x")], schema_ddl).write.partitionBy(
        "region"
    ).saveAsTable(table.name)
    append_to_existing_table(
        create_local_df(spark, [(1, 2, "y"), (1, 2, "z"), (2, 1, "x")], schema_ddl),
        table.name,
        work.temp_dir,
    )
    for _ in range(2):
        cleanup.deduplicate_table(spark, table.name, keys=["id"], version="version")
        assert_rows(table.read(), [(1, 2, "y"), (1, 2, "z"), (2, 1, "x")])
    assert table.partition_columns() == ["region"]


def test_quarantine_replay_is_idempotent_after_crash(spark, work, monkeypatch):
    table = work.table("t")
    quarantine = work.table("held")
    write_file(
        work.path("in/a.json"),
        to_ndjson(
            {"a": 1}, {"a": 2, "b": "x"}, {"a": 2, "b": "x"}, {"a": "y", "b": "x"}, ""
        ),
    )
    lines_df = read_pattern(spark, work.path("in/*"), relative_to=work.folder)
    files.refresh_with_quarantine(
        lines_df,
        schema_file(work, a="INTEGER"),
        table.name,
        quarantine.name,
        work.temp_dir,
    )
    with pytest.raises(SchemaConflictError, match="a changes its type"):
        files.replay_quarantine(
            spark,
            schema_file(work, a="STRING", b="STRING"),
            table.name,
            quarantine.name,
        )

    evolved_schema_path = schema_file(work, a="INTEGER", b="STRING")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "rewrite", stop)
        files.replay_quarantine(spark, evolved_schema_path, table.name, quarantine.name)
    for _ in range(2):
        files.replay_quarantine(spark, evolved_schema_path, table.name, quarantine.name)
        assert_rows(table.read(), [(1, None), (2, "x"), (2, "x")])
        assert_rows(
            quarantine.read(),
            [
                ("in/a.json", '{"a": "y", "b": "x"}', "bad_type"),
                ("in/a.json", "", "not_json"),
            ],
        )


def test_compaction_uses_target_file_size_and_skips_large_loads(spark, work):
    table = LoadTable(spark, work.table("t").name)
    table.declare(Schema.flat(text="STRING"))
    for load_id, file_count in {"large": 1, "small": 20, "smaller": 30}.items():
        table.add(
            load_id,
            spark.range(3000, numPartitions=file_count).selectExpr(
                "md5(string(id)) AS text"
            ),
        )
    rows_before = collect_rows(table.read())
    assert table.compact(lambda load_id: True, file_bytes=100_000) == 2
    assert "large" in table.loads() and len(table.read().inputFiles()) == 4
    assert_rows(table.read(), rows_before)


def test_merge_writes_only_deltas_and_compaction_aggregates_them(
    spark, work, monkeypatch
):
    table = MergeOnReadTable(spark, work.table("t").name)
    schema = Schema.flat(key="STRING", total="INTEGER")
    merge_sql = aggregate_per_key_sql(schema.names, ["key"])
    work.table("t").replace(
        spark.range(200_000).selectExpr(
            "IF(id > 0, md5(string(id)), NULL) AS key", "1L AS total"
        )
    )
    table.declare(schema)
    bytes_before = storage.get_usage(spark, work.path("warehouse")).bytes
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_rename", stop)
        for load_id in ("source.0", "source.1", "source.1"):
            table.merge(
                load_id,
                create_local_df(spark, [(None, 2), ("new", 1)], schema.struct_type()),
                merge_sql,
            )
    assert storage.get_usage(spark, work.path("warehouse")).bytes < 1.001 * bytes_before

    for delta_row_count in (200_004, 200_003):
        assert_rows(
            spark.sql(f"SELECT * FROM {table.name} WHERE total > 1"),
            [(None, 5), ("new", 2)],
        )
        assert (table.read().count(), table.deltas.read().count()) == (
            200_001,
            delta_row_count,
        )
        compact_dataset(spark, work.dataset)
    assert "source.1" in table.deltas.loads()
