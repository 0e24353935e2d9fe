"""Replicate a database table from its change data capture (CDC) log, including deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.functions.sql import literal, quoted
from lakeferry.operators.changes import ChangeLog
from lakeferry.sinks.folded import MergeOnReadTable, latest_per_key_sql
from lakeferry.streaming.runs import for_each_load


class Replica:
    """A table with the latest row for each key in commit order, excluding keys whose latest change is a delete.

    Deletes are retained as hidden tombstones, so late or redelivered changes cannot restore a deleted key.
    Each batch is written atomically, at a cost proportional to its size. `maintenance.compact_dataset` compacts them.
    """

    def __init__(self, spark: SparkSession, table: str, change_log: ChangeLog) -> None:
        self.table = MergeOnReadTable(spark, table)
        self.log = change_log

    def start_from(self, snapshot: DataFrame) -> None:
        """Create the table, if it does not exist, from an initial snapshot that precedes all changes."""
        if self.table.exists():
            return
        change_log = self.log
        cdc_columns = {
            change_log.committed_at: "timestamp",
            change_log.sequence: "bigint",
            change_log.kind: "string",
        }
        initial_df = snapshot.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in cdc_columns.items()}
        )
        self.table.deltas.create(initial_df.schema)
        self._merge("initial", initial_df)

    def apply(self, changes: DataFrame, load_id: str) -> None:
        """Apply changes, which may arrive out of order, once per `load_id`.

        Raises `TableNotFoundError` if called before `start_from`.
        """
        self.table.read()
        effective_changes = changes.filter(self.log.is_effective()).select(
            *map(quoted, self.table.deltas.read().columns)
        )
        self._merge(load_id, effective_changes)

    def follow(self, changes: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that applies a stream of changes. The caller sets the trigger and calls `start`."""
        return for_each_load(changes.writeStream, self.apply, checkpoint)

    def _merge(self, load_id: str, df: DataFrame) -> None:
        change_log = self.log
        order_cols = [change_log.committed_at, change_log.sequence]
        select_list = ", ".join(
            quoted(name)
            for name in df.columns
            if name not in (*order_cols, change_log.kind)
        )
        active_rows_sql = f"SELECT {select_list} FROM {{rows}} WHERE {quoted(change_log.kind)} IS DISTINCT FROM {literal(change_log.delete)}"
        self.table.merge(
            load_id,
            df,
            latest_per_key_sql(df.columns, change_log.keys, order_cols),
            then=active_rows_sql,
        )
