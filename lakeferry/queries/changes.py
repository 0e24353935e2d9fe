"""Queries that build the request log's history from its change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.changes import ChangeLog
from lakeferry.plans.history import HistoryTable
from lakeferry.queries.inputs import Workspace, read_table

CALL_CHANGES = ChangeLog(keys=["call_id"])

_CUT_OFFS = (dt.datetime(2024, 3, 30, tzinfo=dt.UTC), None)

CALL_PERIODS_SQL = """
WITH states AS (
    SELECT call_id, committed_at, CASE WHEN change_kind <> 'delete'
           THEN struct_pack(user_id, endpoint, status_code, latency_ms, fee, called_at) END AS state
    FROM (SELECT * FROM db_call_changes UNION ALL BY NAME SELECT *, 'insert' AS change_kind FROM db_api_calls)
    WHERE change_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY call_id, committed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY call_id ORDER BY committed_at NULLS FIRST)
)
SELECT call_id, committed_at AS valid_from,
       lead(committed_at) OVER (PARTITION BY call_id ORDER BY committed_at NULLS FIRST) AS valid_to, state.*
FROM turns QUALIFY state IS NOT NULL
"""


def change_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each API call with its validity period, built in two incremental runs."""
    history = HistoryTable(
        spark, Workspace(spark).table("call_history").name, CALL_CHANGES
    )
    history.start_from(read_table(spark, data_dir, "db_api_calls"))
    for cutoff in _CUT_OFFS:
        history.extend(read_table(spark, data_dir, "db_call_changes"), cutoff)
    return history.table.read()
