"""Track the full history of a table's rows (SCD Type 2) for point-in-time reporting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, timestamp_micros, unix_micros

from lakeferry import storage
from lakeferry.frames import column_named
from lakeferry.operators.changes import (
    VALID_FROM,
    VALID_TO,
    ChangeLog,
    compute_changed_periods,
)
from lakeferry.sinks.folded import MergeOnReadTable, latest_per_key_sql


class HistoryTable:
    """An SCD Type 2 table with one row per key and maximal period of unchanged values.

    A period runs from `valid_from` (inclusive) to `valid_to` (exclusive). `valid_from` is null for the initial
    snapshot, and `valid_to` is null for current rows. Each run atomically writes only the periods of changed keys.
    """

    def __init__(self, spark: SparkSession, table: str, change_log: ChangeLog) -> None:
        self.table = MergeOnReadTable(spark, table)
        self.log = change_log

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Initialize the history from a snapshot taken before any changes, unless the table already exists."""
        if self.table.exists():
            return
        validity_columns = (
            lit(None).cast("timestamp").alias(name) for name in (VALID_FROM, VALID_TO)
        )
        value_columns = (
            column_named(name)
            for name in snapshot_df.columns
            if name not in self.log.keys
        )
        periods_df = snapshot_df.select(
            *map(column_named, self.log.keys), *validity_columns, *value_columns
        )
        self.table.deltas.create(periods_df.schema)
        self.table.merge("initial", periods_df, self._fold(periods_df))

    def extend(self, changes_df: DataFrame, cutoff: dt.datetime | None = None) -> None:
        """Apply changes committed after the latest recorded change and before `cutoff`. Reruns are idempotent.

        The change log must be complete up to `cutoff`, so set it far enough back to allow for late-arriving changes.
        """
        history_df = self.table.read()
        committed_at = column_named(self.log.committed_at)
        [high_water_mark] = (
            self.table.deltas.read()
            .agg(unix_micros(F.max(greatest(VALID_FROM, VALID_TO))))
            .first()
        )
        if high_water_mark is not None:
            changes_df = changes_df.filter(
                committed_at > timestamp_micros(lit(high_water_mark))
            )
        if cutoff is not None:
            changes_df = changes_df.filter(committed_at < lit(cutoff))
        periods_df = compute_changed_periods(
            history_df.filter(col(VALID_TO).isNull()), changes_df, self.log
        )
        self.table.merge(storage.unique_name("run"), periods_df, self._fold(history_df))

    def as_of(self, timestamp: dt.datetime) -> DataFrame:
        """Return the table's rows as of `timestamp`."""
        has_started = col(VALID_FROM).isNull() | (col(VALID_FROM) <= lit(timestamp))
        has_not_ended = col(VALID_TO).isNull() | (col(VALID_TO) > lit(timestamp))
        return (
            self.table.read()
            .filter(has_started & has_not_ended)
            .drop(VALID_FROM, VALID_TO)
        )

    def _fold(self, periods_df: DataFrame) -> str:
        """Build the SQL that deduplicates periods, since closing a period writes it again with `valid_to` set."""
        return latest_per_key_sql(
            periods_df.columns, [*self.log.keys, VALID_FROM], [VALID_TO]
        )
