"""A planned batch of notifications: its ledger rows and the rows it adds to each table."""

from __future__ import annotations

import json
import sys
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, xxhash64

from lakeferry.frames import BROADCAST_ROWS, read_materialized
from lakeferry.operators.keyed import tiled_join
from lakeferry.schema import Schema
from lakeferry.session import core_count
from lakeferry.sinks.tables import LINE_FAULT, LINE_TEXT, LOAD_FILE, LOAD_WINDOW
from lakeferry.streaming.ledger import LEDGER_SCHEMA

# Files with up to this many deliveries are replicated by the tasks that read them; others are shuffled to avoid skew.
_SMALL_DELIVERY_COUNT = 16
# Skip that shuffle if one task could write all the copies: up to this many lines, or this fraction of lines per core.
_FEW_LINES, _SMALL_SHARE = 100_000, 0.25


class LoadStats(NamedTuple):
    """Statistics for a batch's load into one table. `is_clean` means every line read is written exactly once.

    `exceptions` counts rejected files plus the deliveries of files delivered more than once. `frequent_lines` counts
    the `lines` that come from files with many deliveries. Both default to `sys.maxsize` if a saved plan omits them.
    """

    deliveries: int
    most_per_file: int
    lines: int
    is_clean: bool = False
    exceptions: int = sys.maxsize
    frequent_lines: int = sys.maxsize


@dataclass(frozen=True)
class Batch:
    """A planned batch, with the schema and load statistics of each target table.

    `ready` maps tables to the folders their validated lines were moved to, which can be committed without a rewrite.
    """

    spark: SparkSession
    load_id: str
    folder: str
    schemas: Mapping[str, Schema]
    volumes: Mapping[str, LoadStats]
    ready: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, spark: SparkSession, text: str) -> Batch:
        plan = json.loads(text)
        schemas = {
            table: Schema.parse(schema) for table, schema in plan["schemas"].items()
        }
        load_stats = {
            table: LoadStats(*stats) for table, stats in plan["volumes"].items()
        }
        return cls(
            spark,
            plan["load_id"],
            plan["folder"],
            schemas,
            load_stats,
            plan.get("ready", {}),
        )

    def to_json(self) -> str:
        schemas = {table: schema.to_json() for table, schema in self.schemas.items()}
        table_metadata = {
            "schemas": schemas,
            "volumes": self.volumes,
            "ready": self.ready,
        }
        return json.dumps(
            {"load_id": self.load_id, "folder": self.folder} | table_metadata
        )

    def ledger(self) -> DataFrame:
        return read_materialized(
            self.spark, LEDGER_SCHEMA.struct_type(), ledger_folder(self.folder)
        )

    def rows(self, table: str, *, per_delivery: bool = True) -> DataFrame:
        """Return a table's typed rows with their source file and load window, once per delivery or once per file."""
        lines = self._delivered(table, col(LINE_FAULT).isNull(), per_delivery)
        return lines.select("record.*", *_lineage_columns())

    def refused_lines(self, table: str) -> DataFrame:
        """Return the rejected lines of a table's loaded files, once per delivery."""
        lines = self._delivered(table, col(LINE_FAULT).isNotNull(), per_delivery=True)
        error_cols = col(LINE_TEXT).alias("line_text"), col(LINE_FAULT).alias("fault")
        return lines.select(
            lit(table).alias("table_name"),
            "object_name",
            *error_cols,
            *_lineage_columns(),
        )

    def _delivered(
        self, table: str, condition: Column, per_delivery: bool
    ) -> DataFrame:
        schema = self.schemas[table]
        lines_dir = self.ready.get(table) or lines_folder(self.folder, table)
        line_schema = (
            schema.struct_type()
            .add(LOAD_FILE, "string")
            .add(LINE_FAULT, "string")
            .add(LINE_TEXT, "string")
        )
        lines = read_materialized(
            self.spark, line_schema.add(LOAD_WINDOW, "timestamp"), lines_dir
        ).filter(condition)
        record = struct(*schema.names).alias("record")
        first_window = col(LOAD_WINDOW).alias("first_window")
        lines = lines.select(
            col(LOAD_FILE).alias("object_name"),
            LINE_FAULT,
            LINE_TEXT,
            record,
            first_window,
        )
        # Skip files with no lines: they add no rows regardless of their delivery count.
        ledger = self.ledger().filter(
            (col("table_name") == table) & expr("stored_rows + unfit_lines > 0")
        )
        loads = ledger.filter(col("outcome") == "loaded")
        files = _count_deliveries_per_file(ledger)
        stats = self.volumes[table]
        window = col("window_start").alias(LOAD_WINDOW)
        join_hint = _choose_join_strategy(stats.deliveries)
        if not per_delivery:
            return lines.join(
                _count_deliveries_per_file(loads)
                .select("object_name", window)
                .hint(join_hint),
                "object_name",
            )
        lines_per_task = max(
            _FEW_LINES, _SMALL_SHARE * stats.lines / core_count(self.spark)
        )
        needs_tiling = (
            stats.most_per_file > _SMALL_DELIVERY_COUNT
            and stats.frequent_lines > lines_per_task
        )
        if join_hint == "broadcast" and not needs_tiling:
            return lines.join(
                loads.select("object_name", window).hint(join_hint), "object_name"
            )

        is_skewed = lit(needs_tiling) & (col("deliveries") > _SMALL_DELIVERY_COUNT)
        repeated_loads = loads.join(
            files.filter((col("deliveries") > 1) & ~is_skewed),
            "object_name",
            "left_semi",
        )
        excluded_files = files.filter((col("deliveries") == 0) | is_skewed)
        untiled_lines = _expand_lines_by_delivery(
            lines,
            repeated_loads,
            excluded_files,
            _choose_join_strategy(stats.exceptions),
        )
        if not needs_tiling:
            return untiled_lines
        row_id = xxhash64("_metadata.file_name", "_metadata.row_index").alias("row_no")
        key_counts = files.filter(is_skewed).selectExpr(
            "object_name", "lines AS left_rows", "deliveries AS right_rows"
        )
        key_counts = key_counts.hint(
            _choose_join_strategy(stats.exceptions // _SMALL_DELIVERY_COUNT)
        )
        loads = loads.select("object_name", window, row_id)
        tiled_line_count = min(stats.frequent_lines, stats.lines)
        return untiled_lines.unionByName(
            tiled_join(
                lines.select("*", row_id),
                loads,
                key_counts,
                "object_name",
                tiled_line_count,
            )
        )


def lines_folder(batch_dir: str, table: str) -> str:
    return f"{batch_dir}/lines/{table}"


def ledger_folder(batch_dir: str) -> str:
    return f"{batch_dir}/ledger"


def compute_load_stats(ledger: DataFrame) -> dict[str, LoadStats]:
    """Compute load statistics for each target table from a batch's ledger rows."""
    totals = (
        _count_deliveries_per_file(ledger)
        .groupBy("table_name")
        .agg(
            F.sum("deliveries").alias("loads"),
            F.max("deliveries"),
            expr("sum(deliveries * lines)"),
            expr("bool_and(deliveries = 1 AND unfit = 0)"),
            expr("sum(IF(lines > 0 AND deliveries <> 1, greatest(deliveries, 1), 0))"),
            expr(
                f"sum(IF(deliveries > {_SMALL_DELIVERY_COUNT}, deliveries * lines, 0))"
            ),
        )
    )
    return {
        table: LoadStats(*stats)
        for table, *stats in sorted(totals.filter("loads > 0").collect())
    }


def _lineage_columns() -> list[Column]:
    return [col("object_name").alias(LOAD_FILE), col(LOAD_WINDOW)]


def _choose_join_strategy(row_count: int) -> str:
    """Return the hint for joining `row_count` narrow rows to the lines.

    Without a hint, Spark may broadcast the lines instead, because they compress well.
    """
    return "broadcast" if row_count <= BROADCAST_ROWS else "merge"


def _expand_lines_by_delivery(
    lines: DataFrame,
    repeated_loads: DataFrame,
    excluded_files: DataFrame,
    join_hint: str,
) -> DataFrame:
    """Replicate lines once per delivery in `repeated_loads`, and drop the lines of `excluded_files`.

    All other lines appear once, in their `first_window`. Most files load once, so the exceptions can still be
    broadcast when the full set of deliveries is too large.
    """
    overrides = repeated_loads.select(
        "object_name", "window_start", lit(True).alias("is_kept")
    )
    overrides = overrides.union(
        excluded_files.select("object_name", "window_start", lit(False))
    )
    expanded = lines.join(overrides.hint(join_hint), "object_name", "left").filter(
        "is_kept IS NOT FALSE"
    )
    return expanded.select(
        *lines.columns,
        expr("IF(is_kept, window_start, first_window)").alias(LOAD_WINDOW),
    )


def _count_deliveries_per_file(ledger: DataFrame) -> DataFrame:
    """Return one row per file read, with the number of `deliveries` that load it."""
    read_entries = ledger.filter(
        col("outcome").isin("loaded", "bad_lines", "changed_file")
    )
    return read_entries.groupBy("table_name", "object_name").agg(
        count_if(col("outcome") == "loaded").alias("deliveries"),
        F.max(col("stored_rows") + col("unfit_lines")).alias("lines"),
        F.max("unfit_lines").alias("unfit"),
        F.min("window_start").alias("window_start"),
    )
