"""Derive row validity periods (SCD Type 2) from a database table's change data capture (CDC) log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, max_by, struct, when

from lakeferry.frames import column_named

VALID_FROM, VALID_TO = "valid_from", "valid_to"

_MICROS_PER_SLICE = 600_000_000


@dataclass(frozen=True)
class ChangeLog:
    """Column mapping for a CDC log whose rows also contain every column of the source table.

    Changes are ordered by `committed_at`, which is shared within a transaction, and then by `sequence`. A change
    whose `kind` is in `writes` carries the full row for its `keys`, `delete` removes the row, and other kinds are
    ignored.
    """

    keys: Sequence[str]
    committed_at: str = "committed_at"
    sequence: str = "change_id"
    kind: str = "change_kind"
    writes: Sequence[str] = ("insert", "update")
    delete: str = "delete"

    def is_effective(self) -> Column:
        return column_named(self.kind).isin(*self.writes, self.delete)


def compute_changed_periods(
    current: DataFrame, changes: DataFrame, log: ChangeLog
) -> DataFrame:
    """Return the validity periods that `changes` open or close. All `current` periods must start before any change.

    `current` has the table's columns, `valid_from` and a null `valid_to`; the result has the same columns. Only the
    final state of each transaction is used, and a transaction that leaves a row unchanged opens no new period.
    """
    key = struct(*map(column_named, log.keys)).alias("key")
    row = struct(
        *(
            column_named(name)
            for name in current.columns
            if name not in (*log.keys, VALID_FROM, VALID_TO)
        )
    )
    after_image = when(column_named(log.kind) != log.delete, row)
    transactions = changes.filter(log.is_effective()).groupBy(
        key, column_named(log.committed_at).alias("moment")
    )
    states = transactions.agg(
        max_by(after_image, column_named(log.sequence)).alias("state")
    )
    initial_states = current.select(
        key, col(VALID_FROM).alias("moment"), row.alias("state")
    )
    states = states.unionByName(
        initial_states.join(changes.select(key).distinct(), "key", "left_semi")
    )

    transitions = (
        _with_adjacent_value(states, "state", later=False)
        .filter("state IS DISTINCT FROM neighbour")
        .drop("neighbour")
    )
    periods = _with_adjacent_value(transitions, "moment", later=True).filter(
        "state IS NOT NULL"
    )
    flattened = periods.selectExpr(
        "key.*", "state.*", f"moment AS {VALID_FROM}", f"neighbour AS {VALID_TO}"
    )
    return flattened.select(*map(column_named, current.columns))


def _with_adjacent_value(states: DataFrame, column: str, *, later: bool) -> DataFrame:
    """Add `neighbour`: the lag of `column` (or its lead, if `later`) within each key, ordered by `moment`.

    A hot key may account for a large share of all changes, so the window is also partitioned by time slice. Rows at
    a slice boundary get their value from a summary with one row per slice.
    """
    sliced = states.withColumn(
        "slice",
        expr(f"coalesce(unix_micros(moment) DIV {_MICROS_PER_SLICE}, {-(2**62)})"),
    )
    boundary_agg, shift = (F.min, lead) if later else (F.max, lag)
    entry = struct("moment", col(column).alias("value"))
    boundaries = sliced.groupBy("key", "slice").agg(boundary_agg(entry).alias("across"))
    boundaries = boundaries.withColumn(
        "across", shift("across").over(Window.partitionBy("key").orderBy("slice"))
    )
    adjacent_in_slice = shift(entry).over(
        Window.partitionBy("key", "slice").orderBy("moment")
    )
    joined = sliced.join(boundaries, ["key", "slice"]).withColumn(
        "neighbour", coalesce(adjacent_in_slice, "across")["value"]
    )
    return joined.drop("slice", "across")
