"""Merge-on-read tables, where the cost of an upsert scales with the batch size rather than the table size.

Each batch is appended to a deltas table. The table itself is a view that merges the deltas, so plain Spark SQL
always sees current rows. Compaction replaces the deltas with the merged rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lakeferry import storage
from lakeferry.functions.sql import quoted
from lakeferry.schema import Schema
from lakeferry.sinks.loads import TARGET_FILE_BYTES, LoadTable
from lakeferry.sinks.tables import Table

DELTAS_PREFIX = "_deltas_"

_IDENTITY_SQL = "SELECT * FROM {rows}"


def latest_per_key_sql(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Build a merge query that deduplicates by key, keeping the highest row by `order_by`. Nulls sort lowest."""
    # Use the remaining columns as tiebreakers so that the result does not depend on arrival order.
    sort_columns = [
        *order_by,
        *(name for name in columns if name not in (*keys, *order_by)),
    ]
    exprs = (
        quoted(name) if name in keys else f"`#best`.{quoted(name)}" for name in columns
    )
    latest_sql = f"SELECT {_join_quoted_names(keys)}, max(struct({_join_quoted_names(sort_columns)})) AS `#best` FROM {{rows}} GROUP BY {_join_quoted_names(keys)}"
    return f"SELECT {', '.join(exprs)} FROM ({latest_sql})"


def aggregate_per_key_sql(
    columns: Sequence[str], keys: Sequence[str], agg_func: str = "sum"
) -> str:
    """Build a merge query that groups by `keys` and applies `agg_func` to every other column."""
    exprs = (
        (
            quoted(name)
            if name in keys
            else f"{agg_func}({quoted(name)}) AS {quoted(name)}"
        )
        for name in columns
    )
    return (
        f"SELECT {', '.join(exprs)} FROM {{rows}} GROUP BY {_join_quoted_names(keys)}"
    )


class MergeOnReadTable(Table):
    """A view that applies a merge query to a deltas table.

    The merge query is a SELECT from `{rows}`. Its input may include rows that it has already merged.
    """

    @property
    def deltas(self) -> LoadTable:
        return LoadTable(self.spark, f"{self.dataset}.{DELTAS_PREFIX}{self.short_name}")

    def read(self, *, lineage: bool = False) -> DataFrame:
        if self.exists():
            self.spark.catalog.refreshTable(self.deltas.sql_name)
        return super().read(lineage=lineage)

    def declare(self, schema: Schema) -> None:
        """Create the deltas table or evolve its schema. A regular table of this name becomes the initial deltas."""
        if not self.deltas.exists() and self.exists():
            LoadTable(self.spark, self.name).make_room_for(schema)
            self._rename(self.sql_name, self.deltas.sql_name)
        self.deltas.make_room_for(schema)

    def merge(
        self, load_id: str, df: DataFrame, merge_sql: str, then: str = _IDENTITY_SQL
    ) -> None:
        """Upsert `df` without reading or rewriting existing rows. Idempotent per `load_id`.

        `then` is a SELECT that the view applies after `merge_sql`, to hide rows and columns only needed for merging.
        """
        df = df.to(self.spark.table(self.deltas.sql_name).schema)
        self.deltas.add(load_id, df.sparkSession.sql(merge_sql, rows=df))
        if self._fold() != merge_sql:
            self._show(merge_sql, then)

    def compact(
        self, is_compactable: Callable[[str], bool], file_bytes: int = TARGET_FILE_BYTES
    ) -> int:
        """Replace all compactable deltas with their merged rows and return the number of loads compacted."""
        merge_sql = self._fold() or _IDENTITY_SQL
        return self.deltas.compact(
            is_compactable, file_bytes, lambda df: self.spark.sql(merge_sql, rows=df)
        )

    def _show(self, merge_sql: str, then: str) -> None:
        subquery = merge_sql.format(rows=self.deltas.sql_name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name} AS {then.format(rows=f'({subquery})')}"
        )
        storage.write_text(self.spark, self._fold_file(), merge_sql)

    def _fold(self) -> str | None:
        path = self._fold_file()
        return (
            storage.read_text(self.spark, path)
            if self.exists() and storage.exists(self.spark, path)
            else None
        )

    def _fold_file(self) -> str:
        """Return the path of the file that stores the merge query for compaction.

        A table property would be redacted if the query contained a name such as `url`.
        """
        return f"{self.deltas.home()}/_fold.sql"


def _join_quoted_names(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))
