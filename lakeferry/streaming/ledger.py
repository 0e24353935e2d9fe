"""The load ledger, which records the outcome of every notification and which loads are committed."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeferry import storage
from lakeferry.schema import Schema
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.tables import LOAD_WINDOW

LEDGER_SCHEMA = Schema.flat(
    message_id="INTEGER",
    publish_time="TIMESTAMP",
    window_start="TIMESTAMP",
    object_name="STRING",
    table_name="STRING",
    outcome="STRING",
    stored_rows="INTEGER",
    unfit_lines="INTEGER",
    file_bytes="INTEGER",
    modified_ns="INTEGER",
    detail="STRING",
)

QUARANTINE_SCHEMA = Schema.flat(
    table_name="STRING", object_name="STRING", line_text="STRING", fault="STRING"
)


def get_internal_table(spark: SparkSession, dataset: str, name: str) -> LoadTable:
    """Return an internal table of the loader. Files are never routed to names with a leading underscore."""
    return LoadTable(spark, f"{dataset}._{name}")


def make_load_id(source: str, batch_number: int) -> str:
    """Build a load id that includes the source, since batch numbers restart with each new checkpoint."""
    if not re.fullmatch(r"[\w-]+", source, re.ASCII):
        raise ValueError(
            f"{source!r} may hold only letters, digits, hyphens and underscores"
        )
    return f"{source}.{batch_number}"


def get_last_batch_numbers(table: LoadTable) -> dict[str, int]:
    """Return each source's last batch number in a table. This lists all loads, so it is meant for maintenance."""
    parsed_ids = (load_id.rpartition(".") for load_id in table.loads())
    return dict(
        sorted(
            (source, int(batch_number))
            for source, _, batch_number in parsed_ids
            if source
        )
    )


class Ledger:
    """An audit table with one row per delivered notification. `outcome` is the first of these that applies:

    - `malformed`: the payload, stored in `detail`, does not reference a file;
    - `skipped`: the file, its event type or its table is not watched; `table_name` is null;
    - `unsafe_name`: the name is not valid for a table, or the path escapes the bucket;
    - `already_loaded`: files load only once, and another delivery loaded this one;
    - `unreadable_name`: the storage client cannot request this name, whether or not the file exists;
    - `missing_file`, `no_schema`, `bad_schema`;
    - `schema_conflict`: the schema file drops an existing column, changes its type or makes it stricter;
    - `changed_file`: the file was overwritten while being read; the next notification loads it;
    - `bad_lines`: files load all-or-nothing, and a line failed validation;
    - `loaded`.

    A batch writes its ledger rows last, which commits it. Maintenance may later add rows
    for lines that were `released` from quarantine, or change an outcome to `undone`.
    """

    def __init__(self, spark: SparkSession, dataset: str) -> None:
        self.table = get_internal_table(spark, dataset, "ledger")

    def read(self) -> DataFrame:
        return self.table.read_or_empty(LEDGER_SCHEMA)

    def loaded(self) -> DataFrame:
        return self.read().filter(col("outcome") == "loaded")

    def finish(self, load_id: str, df: DataFrame) -> None:
        """Commit a load by appending its ledger rows. Call this only after all its other output is written."""
        self.table.declare(LEDGER_SCHEMA)
        # Sort by name so that name lookups can skip row groups using their min/max statistics.
        sorted_df = df.sortWithinPartitions("object_name")
        self.table.add(load_id, sorted_df.withColumn(LOAD_WINDOW, col("window_start")))

    def has(self, load_id: str) -> bool:
        """Return whether a batch is committed. The cost does not grow with the number of batches."""
        if self.table.loads(load_id):
            return True
        spark, (source, _, batch_number) = self.table.spark, load_id.rpartition(".")
        high_water_marks = (
            json.loads(storage.read_text(spark, self._marks))
            if storage.exists(spark, self._marks)
            else {}
        )
        return int(batch_number) <= high_water_marks.get(source, -1)

    def save_marks(self) -> None:
        """Save each source's high-water mark for `has`, before compaction removes the ids of earlier batches."""
        if high_water_marks := get_last_batch_numbers(self.table):
            storage.write_text(
                self.table.spark, self._marks, json.dumps(high_water_marks)
            )

    @property
    def _marks(self) -> str:
        return f"{self.table.home()}/_marks.json"

    def next_load_id(self, source: str) -> str:
        """Return the load id for a source's next batch. It stays the same until that batch is committed."""
        return make_load_id(
            source, get_last_batch_numbers(self.table).get(source, -1) + 1
        )

    def tables(self) -> dict[str, LoadTable]:
        """Return the loaded tables, keyed by the base name of their files. There is at most one per schema file."""
        names = sorted(
            row.table_name
            for row in self.loaded().select("table_name").distinct().collect()
        )
        return {
            name: LoadTable.named_after(self.table.spark, self.table.dataset, name)
            for name in names
        }

    def finished(self) -> Callable[[str], bool]:
        """Return a predicate that is true for load ids that a restart can no longer retry."""
        high_water_marks = get_last_batch_numbers(self.table)

        def is_finished(load_id: str) -> bool:
            source, _, batch_number = load_id.rpartition(".")
            return not (source and batch_number.isdigit()) or int(
                batch_number
            ) <= high_water_marks.get(source, -1)

        return is_finished
