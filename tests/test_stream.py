"""Tests for the streaming file loader. All files and messages, including corrupt ones, are synthetic."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from lakeferry.errors import LoadRefused
from lakeferry.frames import create_local_df
from lakeferry.plans import cleanup
from lakeferry.reports import landing as landing_reports
from lakeferry.reports import tables as table_reports
from lakeferry.sinks.append import append_to_existing_table
from lakeferry.sinks.folded import DELTAS_PREFIX
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.topic import announce
from lakeferry.sources import named_files
from lakeferry.sources.inventory import Inventory
from lakeferry.sources.topic import Topic
from lakeferry.streaming import archive, maintenance
from lakeferry.streaming.decisions import LoadRules
from lakeferry.streaming.loader import UpsertConfig
from lakeferry.streaming.runs import catch_up
from tests.support.compare import assert_rows, to_local_path
from tests.support.odd_tables import make_timestamp
from tests.support.stages import LandingZone, Stopped, write_file, stop


@pytest.fixture
def landing(work) -> LandingZone:
    landing = LandingZone(work)
    landing.declare("a", id="INTEGER")
    landing.declare("b", name="STRING")
    return landing


def run_until_publish(
    landing: LandingZone, monkeypatch, short_name: str, **options: object
) -> None:
    """Run the stream and simulate a crash just before it publishes a load to the table `short_name`."""
    add_partitions = LoadTable._add_partitions

    def add_partitions_or_crash(table, entry, loads):
        if loads and table.short_name.removeprefix(DELTAS_PREFIX) == short_name:
            raise Stopped
        add_partitions(table, entry, loads)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(LoadTable, "_add_partitions", add_partitions_or_crash)
        landing.run(**options)


def make_listing_df(spark, *object_names: str):
    return create_local_df(
        spark,
        [("landing", name, make_timestamp(1)) for name in object_names],
        "bucket_name string, object_name string, created_at timestamp",
    )


def test_routes_deliveries_to_tables_and_isolates_failures(spark, landing):
    landing.declare("A", flag="BOOLEAN")
    write_file(f"{landing.watch.bucket_path}/schema/broken.json", "{")
    valid_file = landing.upload("1/a", {"id": 1}, "", {"id": "2"})
    expected = {
        valid_file: "loaded",
        landing.upload("1/b", {"name": "x"}): "loaded",
        landing.upload("1/A", {"flag": True}): "loaded",
        landing.upload("2/a", {"id": 3}, {"id": "x"}): "bad_lines",
        landing.upload("broken", {}): "bad_schema",
        landing.upload("unknown", {}): "no_schema",
        landing.upload("_ledger", {}): "unsafe_name",
        "in/data/3/a.json": "missing_file",
        "in/data/a.csv": "skipped",
        None: "malformed",
    }
    landing.announce(*expected, valid_file)
    landing.run()
    assert landing.outcomes() == [*expected.values(), "loaded"]
    assert [landing.rows(table) for table in "abA"] == [
        [(1,), (1,), (2,), (2,)],
        [("x",)],
        [(True,)],
    ]
    details = dict(landing.loader().ledger.read().select("outcome", "detail").collect())
    assert (
        details["bad_lines"] == "bad_type"
        and "not JSON" in details["bad_schema"]
        and "null" in details["malformed"]
    )
    assert [path.name for path in to_local_path(landing.work.temp_dir).iterdir()] == [
        "progress"
    ]
    assert_rows(
        table_reports.count_rows(spark, landing.loader().ledger.tables()),
        [("a", 4), ("b", 1), ("A", 1)],
    )


@pytest.mark.parametrize("stop_at", ["b", "_quarantine", "_ledger"])
def test_restart_reuses_load_decisions_made_before_crash(landing, monkeypatch, stop_at):
    rules = LoadRules(line_by_line=True)
    landing.announce(
        landing.upload("a", {"id": 1}, "cut"),
        landing.upload("b", {"name": "x"}),
        "in/data/late/a.json",
    )
    run_until_publish(landing, monkeypatch, stop_at, rules=rules)
    assert landing.rows("a") == [(1,)] and landing.outcomes() == []

    landing.upload("late/a", {"id": 2})
    landing.upload("b", {"name": "overwritten"})
    for _ in range(2):
        landing.run(rules=rules)
        assert (landing.rows("a"), landing.rows("b")) == ([(1,)], [("x",)])
        assert landing.outcomes() == ["loaded", "loaded", "missing_file"]
        assert_rows(
            landing.loader().quarantined(), [("a", "in/data/a.json", "cut", "not_json")]
        )
        landing.forget_last_commit()


def test_valid_files_delivered_once_are_not_rewritten(landing, monkeypatch):
    add, written_tables = LoadTable.add, []
    monkeypatch.setattr(
        LoadTable,
        "add",
        lambda table, *args: written_tables.append(table.short_name)
        or add(table, *args),
    )
    landing.declare("a", fault="STRING", object_name="STRING", record="INTEGER")
    valid_file = landing.upload("a", {"fault": "f", "object_name": "o", "record": 1})
    landing.announce(
        valid_file,
        landing.upload("1/b", {"name": "x"}),
        landing.upload("2/b", {}, "cut"),
        when=make_timestamp(2, 5, 9),
    )
    landing.run()
    assert written_tables == ["b", "_ledger"] and landing.rows("b") == [("x",)]
    landing.announce(valid_file, valid_file, when=make_timestamp(2, 5))
    landing.run()
    loaded_df = landing.loader().table("a").read(lineage=True)
    assert_rows(
        loaded_df[loaded_df.columns[:5]],
        [("f", "o", 1, valid_file, make_timestamp(2, 5))] * 3,
    )


def test_batches_from_different_checkpoints_do_not_collide(landing):
    landing.announce(landing.upload("a", {"id": 1}))
    for checkpoint in ("first", "second"):
        catch_up(landing.loader().follow(landing.topic, landing.work.path(checkpoint)))
    assert landing.rows("a") == [(1,), (1,)]


def test_load_once_skips_loaded_files_but_accepts_corrected_ones(landing):
    valid_file = landing.upload("1/a", {"id": 1})
    invalid_file = landing.upload("2/a", {"id": "x"})
    landing.announce(valid_file, valid_file, invalid_file)
    landing.run(rules=LoadRules(once=True))
    landing.announce(valid_file, landing.upload("2/a", {"id": 2}))
    landing.run(rules=LoadRules(once=True))
    assert landing.outcomes() == [
        "loaded",
        "already_loaded",
        "bad_lines",
        "already_loaded",
        "loaded",
    ]
    assert landing.rows("a") == [(1,), (2,)]


def test_file_overwritten_during_read_is_skipped_until_next_notification(
    landing, monkeypatch
):
    object_name = landing.upload("a", {"id": 1})
    read_lines = named_files.read_lines
    landing.announce(object_name)
    landing.run()

    def overwrite_then_read(*args, **kwargs):
        landing.upload("a", {"id": 33})
        return read_lines(*args, **kwargs)

    landing.announce(landing.upload("a", {"id": 2}))
    with monkeypatch.context() as patch:
        patch.setattr(named_files, "read_lines", overwrite_then_read)
        landing.run()
    landing.announce(object_name)
    landing.run()
    assert landing.outcomes() == ["loaded", "changed_file", "loaded"] and landing.rows(
        "a"
    ) == [(1,), (33,)]


def test_schema_evolution_allows_new_columns_but_not_drops_or_type_changes(landing):
    for types in (
        {"id": "INTEGER"},
        {"note": "STRING", "id": "INTEGER"},
        {"id": "INTEGER"},
        {"note": "STRING", "id": "STRING"},
    ):
        landing.declare("a", **types)
        landing.announce(landing.upload("a", dict.fromkeys(types, "7")))
        landing.run()
    assert landing.outcomes() == [
        "loaded",
        "loaded",
        "schema_conflict",
        "schema_conflict",
    ]
    assert landing.rows("a") == [("7", 7), (None, 7)]


@pytest.mark.parametrize("upserts", [{}, {"a": UpsertConfig(keys=["id"], order=[])}])
def test_interrupted_batch_resumes_after_another_job_adds_columns(
    spark, landing, monkeypatch, upserts
):
    landing.announce(landing.upload("1/a", {"id": 1}))
    run_until_publish(landing, monkeypatch, "a", upserts=upserts)
    landing.declare("a", id="INTEGER", note="STRING")
    landing.loader(upserts=upserts).backfill(
        make_listing_df(spark, landing.upload("2/a", {"id": 2, "note": "x"}))
    )
    landing.run(upserts=upserts)
    assert landing.rows("a") == [(1, None), (2, "x")]


def test_batch_and_streaming_jobs_can_write_to_same_table(spark, work, landing):
    work.table("a").replace(spark.range(1))
    landing.announce(landing.upload("a", {"id": 1}))
    landing.run()
    append_to_existing_table(spark.range(2, 3), work.table("a").name, work.temp_dir)
    maintenance.compact_dataset(spark, work.dataset)
    assert landing.rows("a") == [(0,), (1,), (2,)]


def test_upsert_ignores_late_arriving_older_revisions(landing):
    landing.declare("a", id="INTEGER", revision="INTEGER", note="STRING")
    upserts = {"a": UpsertConfig(keys=["id"], order=["revision"])}
    batches = [
        [(1, 2, "x"), (2, 1, "x"), (3, 1, "x")],
        [(1, 1, "late"), (2, 3, None), (2, 2, "y")],
    ]
    for i, rows in enumerate(batches):
        landing.announce(
            landing.upload(
                f"{i}/a", *(dict(zip(("id", "revision", "note"), row)) for row in rows)
            )
        )
    for _ in range(2):
        landing.run(upserts=upserts)
        assert landing.rows("a") == [(1, 2, "x"), (2, 3, None), (3, 1, "x")]
        landing.forget_last_commit()
    with pytest.raises(LoadRefused, match="merged"):
        maintenance.roll_back_windows(
            landing.loader(upserts=upserts), make_timestamp(1), make_timestamp(2)
        )


def test_compaction_reduces_file_count_and_skips_uncommitted_batch(
    spark, landing, monkeypatch
):
    table = landing.loader().table("a")
    for i in range(3):
        landing.announce(landing.upload(f"{i}/a", {"id": 1}, {"id": 1}))
    landing.run()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(LoadTable, "_add_partitions", None)
        maintenance.compact_dataset(spark, landing.work.dataset)
    assert len(table.loads()) == 3 and landing.rows("a") == [(1,)] * 6

    landing.announce(landing.upload("3/a", {"id": 2}))
    run_until_publish(landing, monkeypatch, "_ledger")
    with pytest.raises(LoadRefused, match="unfinished"):
        maintenance.roll_back_windows(
            landing.loader(), make_timestamp(1), make_timestamp(2)
        )
    assert maintenance.compact_dataset(spark, landing.work.dataset)[table.name] == 3
    assert len(table.read().inputFiles()) == 2
    landing.run()
    maintenance.compact_dataset(spark, landing.work.dataset)
    assert maintenance.compact_dataset(spark, landing.work.dataset)[table.name] == 0
    landing.forget_last_commit()
    landing.run()
    assert (
        landing.rows("a") == [(1,)] * 6 + [(2,)]
        and landing.outcomes() == ["loaded"] * 4
    )


def test_rolled_back_windows_are_not_reloaded_on_restart(landing):
    object_name = landing.upload("a", {"id": 1})
    table = landing.loader().table("a")
    for publish_time in (
        make_timestamp(2, micros=-1),
        make_timestamp(3),
        make_timestamp(2),
    ):
        landing.announce(object_name, when=publish_time)
    landing.run()
    loads_before = table.loads()
    with pytest.raises(ValueError, match="bounds"):
        maintenance.roll_back_windows(
            landing.loader(), make_timestamp(2, micros=1), make_timestamp(3)
        )
    for _ in range(2):
        maintenance.roll_back_windows(
            landing.loader(), make_timestamp(2), make_timestamp(3)
        )
        landing.forget_last_commit()
        landing.run()
        assert landing.rows("a") == [(1,), (1,)] and landing.outcomes() == [
            "loaded",
            "loaded",
            "undone",
        ]
    assert len(loads_before.items() & table.loads().items()) == 2
    assert set(cleanup.list_unreferenced_folders(landing.spark, table.name)) == {
        *loads_before.values()
    } - {*table.loads().values()}


def test_replay_of_corrected_file_after_rollback_is_idempotent(spark, landing):
    loader = landing.loader(rules=LoadRules(once=True))
    landing.announce(landing.upload("a", {"id": -1}))
    catch_up(loader.follow(landing.topic))
    maintenance.roll_back_windows(loader, make_timestamp(1), make_timestamp(2))
    landing.upload("a", {"id": 1})
    for _ in range(2):
        loader.replay(spark.read.parquet(landing.topic.location), "corrected")
    assert landing.rows("a") == [(1,)] and sorted(landing.outcomes()) == [
        "loaded",
        "undone",
    ]


@pytest.mark.parametrize("stop_at", range(1, 5))
def test_quarantine_reprocessing_loads_lines_exactly_once_after_crash(
    spark, landing, monkeypatch, stop_at
):
    loader = landing.loader(rules=LoadRules(line_by_line=True))
    landing.announce(
        landing.upload("a", {"id": 1}, {"id": 2, "note": "x"}, {"id": "y", "note": "x"})
    )
    catch_up(loader.follow(landing.topic))
    landing.declare("a", id="INTEGER", note="STRING")
    add_partitions = LoadTable._add_partitions
    write_counter = count(1)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            LoadTable,
            "_add_partitions",
            lambda *args: (
                stop() if next(write_counter) == stop_at else add_partitions(*args)
            ),
        )
        maintenance.reprocess_quarantined_lines(loader)
    maintenance.compact_dataset(spark, landing.work.dataset)
    maintenance.reprocess_quarantined_lines(loader)
    assert landing.rows("a") == [(1, None), (2, "x")]
    assert_rows(loader.quarantined().select("fault"), [("bad_type",)])
    assert_rows(maintenance.audit_ledger(spark, landing.work.dataset), [("a", 2, 2, 0)])


def test_audit_detects_mismatches_between_table_and_ledger(spark, landing):
    table = landing.loader().table("a")
    landing.announce(
        landing.upload("1/a", {"id": 1}, {"id": 2}), landing.upload("2/a", {"id": 3})
    )
    landing.run()
    table.change(table.loads(), lambda df: df.filter("id > 1"))
    append_to_existing_table(spark.range(1), table.name, landing.work.temp_dir)
    assert_rows(maintenance.audit_ledger(spark, landing.work.dataset), [("a", 3, 3, 2)])


def test_backfill_loads_files_without_notifications_exactly_once(spark, landing):
    object_names = [
        landing.upload(f"{i}/a", {"id": value}) for i, value in enumerate([0, 1, "x"])
    ]
    landing.announce(object_names[0])
    for _ in range(2):
        landing.loader().backfill(
            make_listing_df(spark, *object_names),
            spark.read.parquet(landing.topic.location),
        )
    assert landing.rows("a") == [(1,)]


def test_archived_messages_can_be_replayed(spark, work, landing):
    for day in (1, 2):
        landing.announce(
            landing.upload(f"{day}/a", f"day {day}"), when=make_timestamp(day)
        )
        landing.announce(
            "in/data/../a.json" if day == 1 else "in/data/none/a.json",
            when=make_timestamp(day),
        )
        catch_up(
            archive.archive_messages(
                landing.topic.stream(spark), work.path("archive"), work.path("progress")
            )
        )
    lines_df = archive.read_notified_lines(
        archive.read_archive(spark, work.path("archive")), landing.watch, work.temp_dir
    )
    expected = [
        (1, "day 1", None),
        (2, None, "unsafe_name"),
        (3, "day 2", None),
        (4, None, "missing_file"),
    ]
    assert_rows(lines_df.drop("object_name"), expected)


def test_read_notified_lines_discards_lines_of_changed_file(
    spark, work, landing, monkeypatch
):
    read_lines = named_files.read_lines
    file_counts = []

    def overwrite_then_read(files_df, *args):
        file_counts.append(files_df.count())
        landing.upload("1/a", "new", "and longer")
        return read_lines(files_df, *args)

    monkeypatch.setattr(named_files, "read_lines", overwrite_then_read)
    landing.announce(landing.upload("1/a", "old"), *[landing.upload("2/a", "kept")] * 2)
    lines_df = archive.read_notified_lines(
        spark.read.parquet(landing.topic.location), landing.watch, work.temp_dir
    )
    assert_rows(
        lines_df.drop("object_name"),
        [(1, None, "changed_file"), (2, "kept", None), (3, "kept", None)],
    )
    assert file_counts == [2]


def test_loader_accepts_any_streaming_source(spark, landing):
    payload = f"""to_json(named_struct('bucket', 'landing', 'name', '{landing.upload("a", {"id": 1})}'))"""
    topic = Topic(
        None,
        "rate-micro-batch",
        {"rowsPerBatch": "2"},
        {"payload": payload, "message_id": "value"},
    )
    catch_up(landing.loader().follow(topic))
    assert landing.rows("a") == [(1,), (1,)]
    for column_mapping in ({"payload": "absent"}, {"message_id": "value"}):
        with pytest.raises(LoadRefused, match="mapping"):
            landing.loader().follow(Topic(None, "rate", columns=column_mapping))


def test_announce_requires_file_to_exist(spark, landing):
    with pytest.raises(LoadRefused, match="before it is written"):
        announce(spark, landing.topic, landing.watch, ["in/data/a.json"])
    announce(spark, landing.topic, landing.watch, [landing.upload("a", {"id": 1})])
    landing.run()
    assert landing.rows("a") == [(1,)]


def test_dry_run_on_real_bucket_predicts_load_outcomes(spark, work, landing):
    object_names = [
        landing.upload("a", {"id": 1}, ""),
        landing.upload("b", {"id": 1}),
        landing.upload("c"),
    ]
    inventory = Inventory.capture(
        make_listing_df(spark, *object_names, "in/data/gone/a.json"),
        landing.watch,
        work.path("inventory"),
    )
    report_df = landing_reports.validate_files(inventory, landing.watch).drop(
        "object_name"
    )
    assert_rows(
        report_df,
        [("a", 1, "ok", 0), ("b", 1, "bad_lines", 1), ("c", 0, "no_schema", None)],
    )
