"""Tests for applying a CDC change log to replica and history tables."""

from __future__ import annotations

import pytest

from lakeferry.errors import TableNotFoundError
from lakeferry.frames import create_local_df
from lakeferry.operators.changes import ChangeLog
from lakeferry.plans.history import HistoryTable
from lakeferry.queries import changes as queries
from lakeferry.sinks.loads import LoadTable
from lakeferry.streaming.changes import Replica
from lakeferry.streaming.maintenance import compact_dataset
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.odd_tables import make_timestamp
from tests.support.stages import Stopped, stop

CHANGE_LOG = ChangeLog(keys=["id"])
CHANGES = [
    (1, make_timestamp(2), "update", 1, "b"),
    (2, make_timestamp(3), "delete", 1, None),
    (3, make_timestamp(5), "insert", 1, "b"),
    (4, make_timestamp(4), "delete", 2, None),
    (5, make_timestamp(2), "update", 2, None),
]


def make_changes_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        "change_id long, committed_at timestamp, change_kind string, id int, url string",
    )


def make_initial_snapshot_df(spark):
    return create_local_df(spark, [(1, "a"), (2, "a"), (3, "a")], "id int, url string")


def test_history_matches_sql(spark, any_dir):
    assert_matches_sql(
        queries.change_history_table(spark, any_dir), queries.CALL_PERIODS_SQL, any_dir
    )


def test_history_update_is_atomic_and_idempotent(spark, work, monkeypatch):
    history = HistoryTable(spark, work.table("history").name, CHANGE_LOG)
    changes_df = make_changes_df(spark, CHANGES)
    history.start_from(make_initial_snapshot_df(spark))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(LoadTable, "_add_partitions", stop)
        history.extend(changes_df)
    assert history.table.read().count() == 3
    for cutoff in (make_timestamp(3), None, make_timestamp(3), None):
        history.extend(changes_df, cutoff)
    assert history.table.read().count() == 6
    assert_rows(
        history.as_of(make_timestamp(2, micros=-1)), [(1, "a"), (2, "a"), (3, "a")]
    )
    assert_rows(history.as_of(make_timestamp(3)), [(2, None), (3, "a")])
    assert_rows(history.as_of(make_timestamp(9)), [(1, "b"), (3, "a")])


def test_late_arriving_change_does_not_restore_deleted_row_after_compaction(
    spark, work
):
    replica = Replica(spark, work.table("copy").name, CHANGE_LOG)
    with pytest.raises(TableNotFoundError):
        replica.apply(make_changes_df(spark, CHANGES), "log.0")
    replica.start_from(make_initial_snapshot_df(spark))
    for batch_id, rows in enumerate([CHANGES[2:4], CHANGES[:2], CHANGES[4:]]):
        replica.apply(make_changes_df(spark, rows), f"log.{batch_id}")
        compact_dataset(spark, work.dataset)
        assert_rows(
            spark.sql(f"SELECT * FROM {work.dataset}.copy"), [(1, "b"), (3, "a")]
        )
