"""Consume a topic of file notifications and append each referenced file to the table named after it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lakeferry import storage
from lakeferry.operators.routing import Watch, filter_notifications, parse_notifications
from lakeferry.schema import Schema
from lakeferry.session import run_concurrently, configure_session
from lakeferry.sinks.folded import MergeOnReadTable, latest_per_key_sql
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.projects import resolve_dataset
from lakeferry.sinks.tables import LOAD_FILE, LOAD_WINDOW
from lakeferry.sources.topic import OBJECT_FINALIZE_EVENT, Topic
from lakeferry.streaming.batches import Batch, lines_folder
from lakeferry.streaming.decisions import LoadRules, plan_batch
from lakeferry.streaming.ledger import (
    QUARANTINE_SCHEMA,
    Ledger,
    make_load_id,
    get_internal_table,
)
from lakeferry.streaming.runs import for_each_load

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertConfig:
    """Deduplicate on `keys`, keeping the row that sorts highest by the `order` columns, regardless of arrival order."""

    keys: Sequence[str]
    order: Sequence[str]


@dataclass
class FileLoader:
    """Loads the files referenced by notifications into the configured dataset, exactly once per delivery.

    Each batch is first planned in `temp_dir` without modifying any table. It is then written table by
    table, and finally committed to the ledger. A restart picks up the saved plan and writes whatever is
    still missing, so tables and ledger stay consistent even if the bucket has changed in the meantime.
    If a file cannot be loaded, the ledger records the reason and other files are not blocked.

    Tables named in `upserts` are merged instead of appended to. Each of the `monitors` runs on every batch
    before it is committed. Monitors must be idempotent, since a restart may retry a batch.
    """

    spark: SparkSession
    watch: Watch
    temp_dir: str
    rules: LoadRules = field(default_factory=LoadRules)
    upserts: Mapping[str, UpsertConfig] = field(default_factory=dict)
    monitors: Sequence[Callable[[Batch], None]] = ()
    dataset: str = field(init=False)

    def __post_init__(self) -> None:
        self.dataset = resolve_dataset(self.spark, self.watch.full_dataset)

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, self.dataset)

    @property
    def quarantine(self) -> LoadTable:
        """The table of invalid lines quarantined when `LoadRules.line_by_line` is enabled."""
        return get_internal_table(self.spark, self.dataset, "quarantine")

    def quarantined(self) -> DataFrame:
        return self.quarantine.read_or_empty(QUARANTINE_SCHEMA)

    def table(self, table_name: str) -> LoadTable:
        return LoadTable.named_after(self.spark, self.dataset, table_name)

    def follow(self, topic: Topic, checkpoint: str | None = None) -> DataStreamWriter:
        """Return the ingestion stream's writer. The caller sets the trigger and calls `start`.

        Each topic needs its own `checkpoint`.
        """
        checkpoint = checkpoint or f"{self.temp_dir}/progress/{self.dataset}"
        return for_each_load(
            parse_notifications(topic.stream(self.spark)).writeStream,
            self.load,
            checkpoint,
        )

    def backfill(self, listing: DataFrame, messages: DataFrame | None = None) -> None:
        """Load the watched files in `listing` that are neither already loaded nor referenced in `messages`.

        `listing` has the columns `bucket_name`, `object_name` and `created_at`, which is used as the publish time.
        """
        known_files = self.ledger.loaded().select("object_name")
        if messages is not None:
            known_files = known_files.union(
                filter_notifications(messages, self.watch).select("object_name")
            )
        missed_files = listing.filter(self.watch.accepts()).join(
            known_files.distinct(), "object_name", "left_anti"
        )
        notifications = missed_files.selectExpr(
            "bigint(NULL) AS message_id",
            "created_at AS publish_time",
            f"'{OBJECT_FINALIZE_EVENT}' AS event_type",
            "string(NULL) AS payload",
            "bucket_name",
            "object_name",
        )
        self.load(notifications, self.ledger.next_load_id("backfill"))

    def replay(self, messages: DataFrame, name: str) -> None:
        """Reload archived messages, for example after a rollback. Each replay `name` runs only once."""
        self.load(parse_notifications(messages), make_load_id(f"replay-{name}", 0))

    def load(self, notifications: DataFrame, load_id: str) -> None:
        """Load one batch of parsed notifications, unless `load_id` is already committed."""
        spark = configure_session(self.spark)
        if self.ledger.has(load_id):
            return
        prefix = f"batch-{self.dataset}-{load_id}"
        plan_paths = storage.glob_files(
            spark, f"{storage.escape_glob(self.temp_dir)}/{prefix}-*/decision.json"
        )
        if plan_paths:
            self._finish(
                Batch.from_json(spark, storage.read_text(spark, min(plan_paths)))
            )
            return
        batch_dir = storage.ManagedFolder(spark, self.temp_dir, prefix)
        try:
            batch = self._hand_over(
                plan_batch(
                    spark,
                    notifications,
                    self.watch,
                    self.rules,
                    load_id,
                    batch_dir.path,
                )
            )
        except BaseException:
            batch_dir.remove()
            raise
        storage.write_text(spark, f"{batch_dir.path}/decision.json", batch.to_json())
        self._finish(batch)
        batch_dir.remove()

    def store(
        self, table_name: str, schema: Schema, load_id: str, data: DataFrame | str
    ) -> None:
        """Append or upsert one load, creating the table or evolving its schema as needed.

        For appends, `data` may be the path of a folder that is ready to commit.
        """
        upsert = self.upserts.get(table_name)
        if upsert is None:
            target = self.table(table_name)
            target.make_room_for(schema)
            (target.adopt if isinstance(data, str) else target.add)(load_id, data)
            return
        table = MergeOnReadTable.named_after(self.spark, self.dataset, table_name)
        table.declare(schema)
        columns = [*table.deltas.read().columns, LOAD_FILE, LOAD_WINDOW]
        table.merge(
            load_id, data, latest_per_key_sql(columns, upsert.keys, upsert.order)
        )

    def _hand_over(self, batch: Batch) -> Batch:
        """Move each folder of validated lines that can be loaded as is to its table, to avoid rewriting the data."""
        clean_tables = [
            name
            for name, stats in batch.volumes.items()
            if stats.is_clean and name not in self.upserts
        ]
        target_dirs = {name: self.table(name).new_folder() for name in clean_tables}
        ready_dirs = {
            name: path
            for name, path in target_dirs.items()
            if storage.same_file_system(self.spark, batch.folder, path)
        }
        for name, target_dir in ready_dirs.items():
            storage.move(self.spark, lines_folder(batch.folder, name), target_dir)
        return replace(batch, ready=ready_dirs)

    def _finish(self, batch: Batch) -> None:
        steps = [
            *(partial(self._store_table, name) for name in batch.schemas),
            *self.monitors,
        ]
        if self.rules.line_by_line and batch.schemas:
            steps.append(self._set_aside)
        run_concurrently(self.spark, lambda step: step(batch), steps)
        self.ledger.finish(batch.load_id, batch.ledger())
        log.info(
            "finished batch %s, which loaded %s",
            batch.load_id,
            ", ".join(batch.schemas) or "no table",
        )

    def _store_table(self, table_name: str, batch: Batch) -> None:
        data = batch.ready.get(table_name) or batch.rows(
            table_name, per_delivery=table_name not in self.upserts
        )
        self.store(table_name, batch.schemas[table_name], batch.load_id, data)

    def _set_aside(self, batch: Batch) -> None:
        self.quarantine.declare(QUARANTINE_SCHEMA)
        self.quarantine.add(
            batch.load_id,
            reduce(DataFrame.union, map(batch.refused_lines, batch.schemas)),
        )
